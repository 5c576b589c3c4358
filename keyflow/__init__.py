"""keyflow: keyed event-log and changelog analytics on Spark.

Raw topic logs (key, value, topic, partition, offset, ts) are read as batch or
streaming DataFrames, decoded strictly from JSON, and processed with
composable ``DataFrame -> DataFrame`` operators: latest value per key, keyed
aggregates, stream/table and windowed joins, tumbling/hopping/sliding
event-time windows with an exact no-grace late rule, and end-to-end jobs such
as order count and revenue per store and window.
"""

__version__ = "0.1.0"
