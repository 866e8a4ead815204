"""Book folders as corpora.

A folder listing has Spark's ``binaryFile`` schema: ``path``,
``modification_time``, ``length`` and ``content``. It can come from
``list_folder`` or from a stored listing table; either way
the corpus is derived with built-in expressions, one row per file, in
parallel across the listing's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import decode_lenient, fold_line_ends
from shelfwise.operators.partitioning import balance
from shelfwise.sources.files import FolderFiles


def list_folder(spark: SparkSession, path: str, suffix: str = "") -> DataFrame:
    """The files directly in ``path`` whose name ends in ``suffix``, with the
    columns of Spark's ``binaryFile``. Unlike there, empty files and names
    starting with ``_`` or ``.`` are read too."""
    spark.dataSource.register(FolderFiles)
    return spark.read.format("folder_files").option("suffix", suffix).load(path)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(doc, text) of the ``.txt`` files directly in a real folder, given as a
    plain path or with a scheme. Fails when the folder is missing or has no
    such file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no folder {folder}")
    whole = files.makeQualified(path).toString()
    corpus = corpus_from_listing(list_folder(spark, whole, ".txt"), whole)
    if corpus.select("doc").isEmpty():
        raise FileNotFoundError(f"no .txt file in {folder}")
    return corpus


def _folder_prefix(folder: str) -> str:
    return folder if folder.endswith("/") else folder + "/"


def file_name(path_col, folder: str):
    """The name after ``folder`` (``path`` minus the folder prefix)."""
    prefix = _folder_prefix(folder)
    return F.substring(path_col, len(prefix) + 1, 1 << 30)


def belongs_to_corpus(path_col, folder: str, suffix: str = ".txt"):
    """True for files directly in ``folder`` whose name ends in ``suffix``
    (case-sensitive). Subfolders are not read."""
    prefix = _folder_prefix(folder)
    name = file_name(path_col, folder)
    return path_col.startswith(prefix) & ~name.contains("/") & name.endswith(suffix)


def corpus_from_listing(listing: DataFrame, folder: str, suffix: str = ".txt") -> DataFrame:
    """(doc, text): one row per ``*.txt`` file directly in ``folder``.

    ``doc`` is the file name. The bytes are decoded as UTF-8 with invalid
    sequences dropped (a genuine U+FFFD stays, a byte-order mark stays as
    U+FEFF), then CRLF and lone CR become LF. Nothing is stripped here.
    """
    p = F.col("path")
    files = balance(listing.where(belongs_to_corpus(p, folder, suffix)), "path")
    return files.select(
        file_name(p, folder).alias("doc"),
        fold_line_ends(decode_lenient(F.coalesce(F.col("content"), F.lit(b"").cast("binary")))).alias("text"),
    )


def file_content(listing: DataFrame, folder: str, names: DataFrame, name_col: str = "name") -> DataFrame:
    """Rows of the listing whose path is ``folder + name`` for a name in
    ``names`` (any file, not only ``.txt``): (name, text), decoded as the
    corpus reader decodes."""
    prefix = _folder_prefix(folder)
    wanted = names.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    wanted = wanted.withColumn("path", F.concat(F.lit(prefix), F.col("name")))
    return listing.join(wanted, "path", "inner").select(
        "name", fold_line_ends(decode_lenient(F.coalesce(F.col("content"), F.lit(b"").cast("binary")))).alias("text")
    )
