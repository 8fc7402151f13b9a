"""Structured Streaming versions of the jobs.

All streams read folders of Parquet files with declared schemas and write
through ``foreachBatch``.  Every write inside a micro-batch is keyed by the
batch id and replaces only that batch's own unfinished output (or, for the
cleaned sales table, only the hash buckets the batch touched), so a
micro-batch replayed after a failure or restart leaves the same result as
one clean run.  State that later batches need (per-project totals, the last
audit id, per-location running totals) is carried forward as one small table
per batch, or held in the streaming state store for admission.
"""
