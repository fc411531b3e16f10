"""Profile the classifier's inputs: drift, quantiles, distinct counts, hash collisions and frequent texts."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from ticketloom.concurrency import default_partition_count
from ticketloom.functions.vectors import nonzero_features
from ticketloom.operators.features import TERM_BUCKETS, with_term_counts
from ticketloom.operators.ranking import with_running_totals
from ticketloom.sources.tables import create_local_df
from ticketloom.sources.workspace import materialize

# Limits the rank error of approximate quantiles to 1/10,000 of the rows.
QUANTILE_ACCURACY = 10_000
# Theta sketches with 2**14 entries are exact up to that many distinct values, with about 0.8% error beyond that.
SKETCH_SIZE_BITS = 14


def feature_drift(
    training: DataFrame,
    requests: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Measure per-feature drift between training data and requests, from 0 to 1; null if either input is empty.

    Uses total variation distance for categorical features and Kolmogorov-Smirnov distance for numeric features.
    """

    def to_feature_struct(name: str) -> Column:
        category, number = (
            (col(name), lit(0.0))
            if name in categorical_cols
            else (lit(""), col(name).cast("double"))
        )
        return struct(
            lit(name).alias("feature"), category.alias("choice"), number.alias("amount")
        )

    features = [*categorical_cols, *numeric_cols]
    values = inline(array(*map(to_feature_struct, features)))
    combined = training.select(values, lit(True).alias("trained")).union(
        requests.select(values, lit(False))
    )
    counts = combined.groupBy("feature", "choice", "amount").agg(
        count_if("trained").alias("train"), count_if(~col("trained")).alias("request")
    )
    counts = materialize(counts, "feature-counts")
    row_counts = (
        counts.filter(col("feature") == features[0])
        .agg(F.sum("train"), F.sum("request"))
        .first()
    )
    train_rows, request_rows = (count or 0 for count in row_counts)

    def abs_proportion_diff(train_col: str, request_col: str) -> Column:
        return F.abs(
            try_divide(train_col, lit(train_rows))
            - try_divide(request_col, lit(request_rows))
        )

    is_categorical = col("feature").isin(*categorical_cols)
    tv_distances = (
        counts.filter(is_categorical)
        .groupBy("feature")
        .agg((F.sum(abs_proportion_diff("train", "request")) / 2).alias("drift"))
    )
    cumulative = with_running_totals(
        counts.filter(~is_categorical),
        ["feature"],
        ["amount"],
        {"train_below": "train", "request_below": "request"},
    )
    ks_distances = cumulative.groupBy("feature").agg(
        F.max(abs_proportion_diff("train_below", "request_below")).alias("drift")
    )
    report = create_local_df(
        training.sparkSession,
        [(name, train_rows, request_rows) for name in features],
        {"feature": "string", "train_rows": "bigint", "request_rows": "bigint"},
    )
    capped_drift = when(col("drift") > 1, 1.0).otherwise(col("drift"))
    return report.join(tv_distances.union(ks_distances), "feature", "left").withColumn(
        "drift", capped_drift
    )


def quantile_cuts(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Compute approximate cut points for ``num_bins`` equal-frequency bins per column in a single pass."""
    probabilities = lit([cut / num_bins for cut in range(1, num_bins)])
    percentiles = (
        percentile_approx(col(name).cast("double"), probabilities, QUANTILE_ACCURACY)
        for name in columns
    )
    summary = (
        _coalesce_for_sketches(df)
        .agg(F.count("*"), *percentiles)
        .toDF("rows", *columns)
    )
    cuts = summary.unpivot("rows", list(columns), "feature", "cuts")
    exploded = cuts.select(
        "feature", "rows", posexplode("cuts").alias("cut_no", "cut_value")
    )
    return exploded.withColumn("cut_no", col("cut_no") + 1)


def distinct_counts(df: DataFrame, overall: str) -> DataFrame:
    """Compute exact ``occurrences`` and a ``distinct_estimate`` of non-null ``value`` per ``period`` and ``feature``.

    The per-period theta sketches are also merged into a rollup period named by ``overall``. A sketch retains the
    smallest hashes of its values, so row order and duplicates do not affect the estimate.
    """
    # Hash the values first because theta sketches ignore empty strings.
    hashed = when(isnotnull("value"), xxhash64("value"))
    grouped = _coalesce_for_sketches(df).groupBy("period", "feature")
    sketches = grouped.agg(
        F.count("value").alias("occurrences"),
        theta_sketch_agg(hashed, SKETCH_SIZE_BITS).alias("sketch"),
    )
    return (
        sketches.withColumn(
            "period", explode(array_distinct(array("period", lit(overall))))
        )
        .groupBy("period", "feature")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_SIZE_BITS)).alias(
                "distinct_estimate"
            ),
        )
    )


def bucket_collisions(
    df: DataFrame, terms: Column, num_buckets: int = TERM_BUCKETS
) -> DataFrame:
    """Return the distinct term count and most frequent term for each hash bucket, including empty buckets."""
    counts = (
        df.select(explode(terms).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("uses"))
    )
    bucket_stats = (
        with_term_counts(counts, array("token"), num_buckets)
        .groupBy(nonzero_features("term_counts")[0]["slot"].alias("bucket"))
        .agg(
            F.count("*").alias("distinct_tokens"),
            F.sum("uses").alias("occurrences"),
            min_by("token", struct(-col("uses"), "token")).alias("top_token"),
            (F.max("uses") / F.sum("uses")).alias("top_share"),
        )
    )
    all_buckets = df.sparkSession.range(num_buckets, numPartitions=1).select(
        col("id").cast("int").alias("bucket")
    )
    return all_buckets.join(bucket_stats, "bucket", "left").fillna(
        0, ["distinct_tokens", "occurrences"]
    )


def frequent_texts(df: DataFrame, text_col: str, min_support: float) -> DataFrame:
    """Find non-null texts with a relative frequency above ``min_support``, with a count ``estimate`` and the ``total``.

    Uses lossy counting: each batch emits only texts whose frequency in it exceeds ``0.4 * min_support``, so the long
    tail of rare texts is never shuffled. Estimates undercount by at most that fraction of all rows, and no text
    below half of ``min_support`` is reported.
    """
    texts = df.select(text_col).dropna()
    total = texts.count()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.RecordBatch.from_struct_array(pc.value_counts(batch[text_col]))
            frequent = counts.filter(
                pc.greater(counts["counts"], 0.4 * min_support * len(batch))
            )
            yield frequent.rename_columns([text_col, "estimate"])

    return (
        texts.mapInArrow(count_batches, f"{text_col} string, estimate bigint")
        .groupBy(text_col)
        .agg(F.sum("estimate").alias("estimate"))
        .filter(col("estimate") > 0.55 * min_support * total)
        .withColumn("total", lit(total).cast("bigint"))
    )


def _coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce partitions without a shuffle so the number of sketches to merge does not grow with the data."""
    return df.coalesce(2 * default_partition_count(df.sparkSession))
