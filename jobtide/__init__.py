"""Job-posting analytics on Spark.

Turns stored job-portal responses and raw batches into one typed, enriched
and deduplicated posting table, and reports labour demand and field-level
data quality. Every operator is a DataFrame-to-DataFrame function built from
Spark's native expressions; the ``jobs`` package wires them to the stored
tables.
"""
