"""Jobs that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and keeps rows spread over the
cluster; ``queries`` holds one function of ``(spark, root)`` per operator that
applies it to a whole input table.
"""
