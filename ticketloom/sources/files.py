"""List and read whole files on the executors.

Spark's file sources skip empty files and names that start with an underscore, such as ``_index.md``, and
they hold the full listing on the driver. Upload and document folders are therefore traversed in Spark tasks.
"""

import posixpath
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ticketloom.concurrency import default_partition_count
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import resolve_hadoop_path

# Hadoop URI schemes mapped to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Folder levels that are listed and repartitioned one at a time. Deeper levels are listed recursively within a task.
SHALLOW_LISTING_LEVELS = 2
FILES_PER_BATCH = 64
HIDDEN_PATH_PATTERN = r"(\A|/)\."


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    scheme, rest = uri.split(":", 1)
    return fs.FileSystem.from_uri(f"{ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def qualify_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    return resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def read_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return the ``name`` and ``content`` of every file under ``folder`` whose name ends in ``suffix``.

    Names are relative to the folder. Files and folders whose names start with a dot are skipped. ``folder`` may
    also point to a single file.
    """
    root, files_df = list_files(spark, folder)

    def read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base_path = resolve_filesystem(root)

        def read_content(name: str) -> bytes:
            with filesystem.open_input_file(posixpath.join(base_path, name)) as file:
                return file.read()

        for batch in batches:
            for start in range(0, len(batch), FILES_PER_BATCH):
                sub_batch = batch.iloc[start : start + FILES_PER_BATCH]
                yield sub_batch.assign(content=sub_batch["name"].map(read_content))

    return files_df.where(col("name").endswith(suffix)).mapInPandas(
        read_batches, "name string, content binary"
    )


def list_files(
    spark: SparkSession, folder: str, with_hidden: bool = False
) -> tuple[str, DataFrame]:
    """Return the root URI and the relative ``name`` of every file under ``folder``, which may be a single file."""
    root = qualify_uri(spark, folder)
    root_entry = ("", True)
    filesystem, path = resolve_filesystem(root)
    if filesystem.get_file_info(path).is_file:
        root = posixpath.dirname(root)
        root_entry = (posixpath.basename(path), False)
    entries_df = create_local_df(
        spark, [root_entry], {"name": "string", "is_folder": "boolean"}
    )
    for level in range(SHALLOW_LISTING_LEVELS + 1):
        entries_df = _expand_folders(
            entries_df, root, recursive=level == SHALLOW_LISTING_LEVELS
        )
        entries_df = entries_df.where(
            lit(with_hidden) | ~col("name").rlike(HIDDEN_PATH_PATTERN)
        )
        entries_df = entries_df.repartition(default_partition_count(spark), "name")
    return root, entries_df.where(~col("is_folder")).select("name")


def _expand_folders(entries_df: DataFrame, root: str, recursive: bool) -> DataFrame:
    """Replace each folder in ``entries_df`` with its contents. A task holds one folder's listing at a time."""

    def expand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base_path = resolve_filesystem(root)
        for batch in batches:
            yield batch[~batch["is_folder"]]
            pending = batch["name"][batch["is_folder"]].tolist()
            while pending:
                rows = [
                    (posixpath.relpath(entry.path, base_path), not entry.is_file)
                    for entry in filesystem.get_file_info(
                        fs.FileSelector(posixpath.join(base_path, pending.pop()))
                    )
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                pending += [name for name, is_folder in rows if is_folder and recursive]
                yield pd.DataFrame(rows, columns=batch.columns)

    return entries_df.mapInPandas(expand_batches, entries_df.schema)
