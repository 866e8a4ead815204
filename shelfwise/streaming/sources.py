"""File-stream sources and the run-to-completion helper."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def table_stream(
    spark: SparkSession, source_dir: str, glob: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` whose names match
    ``glob`` (for example ``book_requests*.parquet``), each file once."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A table may be one file or a folder of part files. The file source takes
    # a plain path for a folder but lists either for a pattern, so the last
    # character is written as one.
    source = source_dir.rstrip("/")
    return reader.parquet(f"{source[:-1]}[{source[-1]}]")


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed every
    file present at its start; raise its error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch's rows under ``path/batch=<id>``, replacing
    what an earlier attempt of the same batch wrote."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
