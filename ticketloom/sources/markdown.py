"""Read Markdown documents from a knowledge base folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, make_valid_utf8, regexp_replace

from ticketloom.sources.files import HIDDEN_PATH_PATTERN, read_files

SUFFIX = ".md"


def select_documents(files_df: DataFrame) -> DataFrame:
    """Filter a listing with ``source`` and ``text`` columns to non-hidden, non-empty Markdown files.

    Line endings are normalized to LF. The text is otherwise unchanged; Markdown is not parsed.
    """
    source = col("source")
    documents = files_df.filter(
        source.endswith(SUFFIX)
        & ~source.rlike(HIDDEN_PATH_PATTERN)
        & (col("text") != "")
    )
    return documents.withColumn("text", regexp_replace("text", r"\r\n?", "\n"))


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each Markdown file under ``folder`` as one row with ``source``, ``text`` and ``n_chars``."""
    files_df = read_files(spark, folder, SUFFIX).select(
        col("name").alias("source"),
        make_valid_utf8(col("content").cast("string")).alias("text"),
    )
    return select_documents(files_df).withColumn("n_chars", length("text"))
