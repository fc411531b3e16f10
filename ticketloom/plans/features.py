"""Build the classifier's features and profile their source columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    substring_index,
    to_date,
    transform,
    when,
)

from ticketloom.functions.text import tokens
from ticketloom.functions.vectors import nonzero_features
from ticketloom.operators.features import (
    CATEGORY_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURE,
    Vocabulary,
    frequency_sort_order,
    index_column,
    with_features,
    with_term_counts,
)
from ticketloom.operators.profiling import (
    bucket_collisions,
    distinct_counts,
    feature_drift,
    frequent_texts,
    quantile_cuts,
)
from ticketloom.operators.ranking import with_row_index
from ticketloom.operators.tickets import clean_tickets, is_training
from ticketloom.operators.training import NUMERIC_BINS
from ticketloom.plans.requests import request_completion
from ticketloom.plans.tickets import split_tickets
from ticketloom.sources.store import Table
from ticketloom.sources.tables import (
    read_feed,
    read_table,
    create_local_df,
    repartition_small_scan,
)
from ticketloom.sources.workspace import resolve_output_folder


def _load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_tickets(read_table(spark, data_dir, "raw_tickets"))


def _load_tokenized_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    tickets = clean_tickets(
        repartition_small_scan(read_table(spark, data_dir, "raw_tickets"))
    )
    return tickets.withColumn("tokens", tokens(col(TEXT_FEATURE)))


def priority_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each priority's class index, assigned by frequency in the training set.

    ``label_on_all`` is the index computed from all rows. ``misnamed`` flags priorities where the two differ: a
    decoder fitted on all rows would return the wrong name, and no metric would reveal the error.
    """
    counts = (
        _load_tickets(spark, data_dir)
        .groupBy(lit(LABEL).alias("column_name"), col(LABEL).alias("value"))
        .agg(count_if(is_training()).alias("train_rows"), count("*").alias("all_rows"))
    )
    counts = with_row_index(
        counts, ["column_name"], frequency_sort_order("train_rows"), "position"
    )
    counts = with_row_index(
        counts, ["column_name"], frequency_sort_order("all_rows"), "label_on_all"
    )
    has_train_rows = col("train_rows") > 0
    return counts.select(
        col("value").alias(LABEL),
        "train_rows",
        "all_rows",
        when(has_train_rows, col("position")).alias("label"),
        "label_on_all",
        (has_train_rows & (col("position") != col("label_on_all"))).alias("misnamed"),
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's five categorical features with a vocabulary fitted on the training set.

    Index 0 is a column's most frequent training value. Null and unseen values get the index after the last known one.
    """
    vocabulary = Vocabulary.fit(
        _load_tickets(spark, data_dir).filter(is_training()), CATEGORY_FEATURES
    )
    requests = vocabulary.apply(read_feed(spark, data_dir, "triage_requests"))
    return requests.select("request_id", *map(index_column, CATEGORY_FEATURES))


def description_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each ticket's description exactly as the classifier does.

    Empty tokens from leading or consecutive separators are included, because they are hashed like any other token.
    """
    return _load_tokenized_tickets(spark, data_dir).select(
        "row_id", "tokens", size("tokens").alias("token_count")
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's term counts per hash bucket.

    Buckets with a count of zero are omitted.
    """
    term_counts = with_term_counts(
        _load_tokenized_tickets(spark, data_dir), col("tokens")
    )
    entries = term_counts.select("row_id", inline(nonzero_features("term_counts")))
    return entries.select(
        "row_id",
        col("slot").alias("bucket"),
        col("weight").cast("int").alias("term_count"),
    )


def ticket_feature_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each ticket's feature vector to ``ticket_features`` for downstream use.

    A vector has 1,000 term counts, five category indices and three numeric features, stored in sparse form as
    ``slots`` and ``slot_values``. ``label`` is null for priorities unseen in training. The vocabulary is written to
    ``feature_indices``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tickets = _load_tickets(spark, data_dir)
    vocabulary = Vocabulary.fit(
        tickets.filter(is_training()), [LABEL, *CATEGORY_FEATURES]
    )
    Table(spark, f"{out_dir}/feature_indices").replace(vocabulary.table)
    label = col(index_column(LABEL))
    vectors = with_features(vocabulary.apply(tickets)).withColumn(
        "entries", nonzero_features("features")
    )
    return Table(spark, f"{out_dir}/ticket_features").replace(
        vectors.select(
            "row_id",
            "side",
            when(label < vocabulary.sizes[LABEL], label).alias("label"),
            col("entries.slot").alias("slots"),
            col("entries.weight").alias("slot_values"),
        )
    )


def term_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map hash buckets back to their terms and report hash collisions.

    Returns one row per bucket. A low ``top_share`` means that the feature mixes unrelated terms and more buckets are
    needed.
    """
    return bucket_collisions(_load_tickets(spark, data_dir), tokens(col(TEXT_FEATURE)))


def train_serve_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training set and live requests.

    ``drift`` ranges from 0 for identical distributions to 1 for disjoint ones. It is always high for resolution time,
    which is not known at request time.
    """
    train_df = _load_tickets(spark, data_dir).filter(is_training())
    return feature_drift(
        train_df,
        request_completion(spark, data_dir),
        CATEGORY_FEATURES,
        NUMERIC_FEATURES,
    )


def numeric_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 31 quantiles that divide each numeric feature's training values into 32 equal-frequency bins.

    These are the random forest's only split candidates for a numeric feature. Repeated quantiles indicate a value,
    such as 0, that spans several bins.
    """
    quantiles = quantile_cuts(
        _load_tickets(spark, data_dir).filter(is_training()),
        NUMERIC_FEATURES,
        NUMERIC_BINS,
    )
    return quantiles.select(
        "feature", "cut_no", col("rows").alias("train_rows"), "cut_value"
    )


def feature_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of the string columns and description tokens.

    Returns one row per feature and export month, plus an ``all`` row per feature. Use the counts to plan the number
    of category bins, hash buckets and model calls.
    """

    def to_struct(feature: str, value: Column) -> Column:
        return struct(lit(feature).alias("feature"), value.alias("value"))

    columns = "number", TEXT_FEATURE, *CATEGORY_FEATURES
    fields = array(*(to_struct(name, col(name)) for name in columns))
    # Null placeholders are not counted, but ensure output rows for a month with no tokens or a table with no months.
    terms = transform(
        array_append(tokens(col(TEXT_FEATURE)), None),
        lambda token: to_struct("token", token),
    )
    month = substring_index(to_date("exported_at").cast("string"), "-", 2)
    values = (
        _load_tickets(spark, data_dir)
        .withColumn("period", month)
        .select("period", inline(concat(fields, terms)))
    )
    placeholders = create_local_df(
        spark,
        [("all", name, None) for name in (*columns, "token")],
        dict(values.dtypes),
    )
    return distinct_counts(values.union(placeholders), overall="all").withColumnRenamed(
        "period", "export_period"
    )


def frequent_issues_approx(
    spark: SparkSession, data_dir: str, support: float = 0.001
) -> DataFrame:
    """Find descriptions whose share of all non-empty descriptions exceeds ``support``.

    Counts may be underestimated by up to ``support / 2`` of the total, and descriptions with a share as low as
    ``support / 2`` may also be returned.
    """
    tickets = read_table(spark, data_dir, "raw_tickets").filter(col(TEXT_FEATURE) != "")
    return frequent_texts(tickets, TEXT_FEATURE, support).toDF(
        TEXT_FEATURE, "tickets_estimate", "total_tickets"
    )
