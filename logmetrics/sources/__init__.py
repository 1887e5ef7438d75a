"""Readers: landed topic tables, file and Kafka streams, delimited files."""

from logmetrics.sources.topics import (
    ARRIVAL_ORDER,
    RECORD_KEY,
    TOPIC_SCHEMA,
    distinct_records,
    kafka_offsets_json,
    read_kafka_topics,
    read_table,
    read_topic_files,
    read_topic_table,
    replay_from_offsets,
    table_path,
)

__all__ = [
    "ARRIVAL_ORDER",
    "RECORD_KEY",
    "TOPIC_SCHEMA",
    "distinct_records",
    "kafka_offsets_json",
    "read_kafka_topics",
    "read_table",
    "read_topic_files",
    "read_topic_table",
    "replay_from_offsets",
    "table_path",
]
