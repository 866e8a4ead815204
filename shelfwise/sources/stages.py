"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder, or pass an output path")
    return d.rstrip("/")


def output_path(spark: SparkSession, job: str, out: str | None = None) -> str:
    """``out`` when given, else a new folder for this run of ``job``."""
    return out or f"{shared_dir(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def _folder(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def materialized(df: DataFrame, name: str = "stage", **options) -> DataFrame:
    """Compute ``df`` once, store it as a Parquet table in the shared
    checkpoint folder and return the stored table.

    This cuts lineage like a reliable checkpoint (it survives executor
    loss), and the stored table also carries file sizes for the planner and
    supports column pruning and filter pushdown when it is read again. The
    folder is deleted when the application ends, or earlier by
    :func:`release`. ``options`` are those of the Parquet writer."""
    spark = df.sparkSession
    path = output_path(spark, f"stages/{name}")
    df.write.options(**options).parquet(path)
    files, folder = _folder(spark, path)
    files.deleteOnExit(folder)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._stage_path = path
    return stored


def release(stored: DataFrame) -> None:
    """Delete the table that :func:`materialized` stored for ``stored``, once
    no later step reads it. Any other DataFrame is left alone."""
    path = getattr(stored, "_stage_path", None)
    if path:
        files, folder = _folder(stored.sparkSession, path)
        files.delete(folder, True)


def staged(name: str):
    """A ``stage`` for operators that read an intermediate several times:
    it is stored once under ``name`` with :func:`materialized`."""
    return lambda df: materialized(df, name)
