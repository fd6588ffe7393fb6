"""Writers: text files, topics, SQL tables, key-value and wide-column stores."""
