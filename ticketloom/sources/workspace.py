"""Manage temporary directories and intermediate tables on shared cluster storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Paths of the intermediate tables written inside the innermost ``discarding_intermediates`` block.
_intermediate_paths: ContextVar[list[str] | None] = ContextVar("written", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_root()


@cache
def _get_local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="ticketloom-")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root. All paths of an application share a parent directory."""
    return f"{get_shared_root(spark)}/ticketloom-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def new_intermediate_path(spark: SparkSession, purpose: str) -> str:
    """Return a ``new_temp_path`` that the enclosing ``discarding_intermediates`` block, if any, will delete."""
    path = new_temp_path(spark, purpose)
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new temporary path for the job's output tables."""
    return out_dir or new_temp_path(spark, "output")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified Hadoop path that Spark resolves ``path`` to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def materialize(
    rows: DataFrame,
    purpose: str,
    reader: SparkSession | None = None,
    **options: int | str,
) -> DataFrame:
    """Write ``rows`` to an intermediate table on shared storage and read it back, by default in the same session.

    This truncates the lineage, so neither reuse nor executor loss triggers recomputation. ``options`` are passed
    to the Parquet writer.
    """
    path = new_intermediate_path(rows.sparkSession, purpose)
    rows.write.options(**options).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables created inside the block.

    Results must be written or consumed inside the block, because they may still depend on those tables.
    """
    tracked_paths: list[str] = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def leaves_no_intermediates(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its intermediate tables on exit.

    The job must take a session as its first argument and return a stored table that does not depend on them.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **options) -> DataFrame:
        with discarding_intermediates(spark):
            return job(spark, *args, **options)

    return wrapper


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute`` as an intermediate table and delete any others it created."""
    path = new_intermediate_path(spark, purpose)
    with discarding_intermediates(spark):
        rows = compute()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
