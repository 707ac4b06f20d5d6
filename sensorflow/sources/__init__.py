"""Readers for the raw inputs, always with declared schemas (no inference)."""

from sensorflow.sources.tables import (
    FEED_SCHEMA, HASH_SCHEMA, TEMPERATURES_SCHEMA, TEXT_LINES_SCHEMA, TOPIC_SCHEMA, read_table, table_path,
)
from sensorflow.sources.text_files import read_text_dir

__all__ = [
    "FEED_SCHEMA", "HASH_SCHEMA", "TEMPERATURES_SCHEMA", "TEXT_LINES_SCHEMA", "TOPIC_SCHEMA",
    "read_table", "read_text_dir", "table_path",
]
