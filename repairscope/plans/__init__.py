"""Named jobs over a store folder of tables: each takes ``(spark, store)`` and
returns a lazy DataFrame.  Reference SQL constants next to a job state its
result for DuckDB over the same tables and are used by the tests."""
