"""Application jobs. Each public job takes ``(spark, data_dir)``, reads the named
tables it needs from ``data_dir`` and returns its result DataFrame. Jobs whose
result is also stated in SQL keep that SQL beside them as a constant ending in
``_SQL``, written for DuckDB over the same tables."""
