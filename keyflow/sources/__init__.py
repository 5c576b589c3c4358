"""Reading topic logs and writing results (files, Kafka, text, maintained tables)."""

from keyflow.sources.logs import distinct_records, read_kafka, read_log, read_log_stream, topic_read
from keyflow.sources.sinks import print_lines, write_kafka, write_text, write_topic

__all__ = [
    "distinct_records",
    "print_lines",
    "read_kafka",
    "read_log",
    "read_log_stream",
    "topic_read",
    "write_kafka",
    "write_text",
    "write_topic",
]
