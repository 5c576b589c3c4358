"""Complete jobs over the topic logs. Each public function takes
``(spark, tables_dir)`` and returns the job's result as a DataFrame; the
``run_*`` functions also write their side outputs (quarantines, routed
topics, maintained result tables)."""
