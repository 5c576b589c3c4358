"""Structured Streaming forms of the jobs.

Logs are read with ``readStream`` and processed per micro-batch in
``foreachBatch`` with the same DataFrame operators as the batch jobs. Each
job keeps its result tables as versioned parquet tables next to the Spark
checkpoint, one version per micro-batch. A replayed micro-batch starts from the
version before it, and only complete versions are read, so a restart neither
loses nor double-counts records.
"""
