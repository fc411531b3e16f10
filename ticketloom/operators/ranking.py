"""Latest rows, top-N rows and running totals per group, without shuffling a whole group into one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, max_by, spark_partition_id, struct

from ticketloom.sources.workspace import materialize


def latest(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version_cols``. Pre-aggregates before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_rows = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("_newest")
    )
    return latest_rows.select(
        *(name if name in key_cols else f"_newest.{name}" for name in df.columns)
    )


def filter_new_or_updated(
    df: DataFrame,
    stored: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return rows with a new key or a higher version than in ``stored``. Both inputs must have one row per key."""
    stored_versions = stored.select(*key_cols, struct(*version_cols).alias("_stored"))
    is_newer = isnull("_stored") | (struct(*version_cols) > col("_stored"))
    return (
        df.join(stored_versions, list(key_cols), "left")
        .filter(is_newer)
        .select(*df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    For ``n`` up to 1,000, Spark limits each group to ``n`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    measures: Mapping[str, Column | str],
) -> DataFrame:
    """Add a per-group running total (``<name>``) and group total (``<name>_total``) for each entry in ``measures``.

    Groups are range-partitioned by sort order. Cumulative sums are computed per partition and then offset by the
    totals of the preceding partitions. Group keys must be non-null, and ``order_cols`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    partition_cols = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*partition_cols)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .select(
            *partition_cols,
            *(
                (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                    name
                )
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: col(name) + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    return partitioned.join(offsets, partition_cols).withColumns(totals).drop("_range")


def with_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    index_col: str,
) -> DataFrame:
    """Add a 0-based row index within each group. Scales to large groups."""
    numbered = with_running_totals(df, group_cols, order_cols, {index_col: lit(1)})
    return numbered.withColumn(index_col, (col(index_col) - 1).cast("int")).drop(
        f"{index_col}_total"
    )
