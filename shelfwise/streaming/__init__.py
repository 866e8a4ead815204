"""Structured Streaming jobs: requests answered as they arrive, hourly
request counts, the latest fetch per URL, and an index kept current as book
files arrive.

Sources are file streams over a table folder: each new Parquet file is an
arrival, each file is read once, and progress lives in the query's
checkpoint, so a restarted query resumes where it stopped. Sinks are either
Spark's file sink (exactly-once through its commit log) or ``foreachBatch``
writers whose output is keyed by batch id, so a replayed batch overwrites
its own earlier attempt instead of adding to it.
"""
