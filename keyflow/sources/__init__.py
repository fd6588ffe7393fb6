"""Readers for tables, text folders and topics."""

from keyflow.sources.files import (
    finished_file,
    scan_text_folder,
    stream_text_folder,
    visible_file,
)
from keyflow.sources.tables import read_table, stream_table, table_path
from keyflow.sources.topic import decode_records, distinct_records, read_kafka

__all__ = [
    "decode_records",
    "distinct_records",
    "finished_file",
    "read_kafka",
    "read_table",
    "scan_text_folder",
    "stream_table",
    "stream_text_folder",
    "table_path",
    "visible_file",
]
