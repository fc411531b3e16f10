"""Feature engineering for the classifier: hashed term counts, category indices and numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    struct,
)

from ticketloom.concurrency import run_concurrently
from ticketloom.functions.text import tokens
from ticketloom.operators.joins import is_broadcastable, salted_join
from ticketloom.operators.ranking import with_row_index
from ticketloom.sources.workspace import materialize

LABEL = "priority"
TEXT_FEATURE = "short_description"
# The non-text features, in feature vector order.
CATEGORY_FEATURES = ("contact_type", "category", "impact", "urgency", "regulatory_risk")
NUMERIC_FEATURES = ("resolution_time_hours", "affected_customers", "financial_impact")
# The numeric features that are available when a ticket is opened.
INTAKE_NUMBERS = ("affected_customers", "financial_impact")
TERM_BUCKETS = 1000


def index_column(name: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{name}_idx"


def with_term_counts(
    df: DataFrame, terms: Column, num_buckets: int = TERM_BUCKETS
) -> DataFrame:
    """Add ``term_counts``, a sparse MLlib vector of hashed term frequencies for the ``terms`` array."""
    hashing_tf = HashingTF(
        numFeatures=num_buckets, inputCol="_terms", outputCol="term_counts"
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def with_features(
    indexed_df: DataFrame, numeric_features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Assemble ``features`` from term counts, the existing category indices and numeric features, in that order.

    Features are not scaled and no rows are dropped: null text yields no terms, and a null numeric value becomes NaN.
    """
    term_counts_df = with_term_counts(
        indexed_df, coalesce(tokens(col(TEXT_FEATURE)), array())
    )
    input_cols = [
        "term_counts",
        *map(index_column, CATEGORY_FEATURES),
        *numeric_features,
    ]
    assembler = VectorAssembler(
        inputCols=input_cols, outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(term_counts_df).drop("term_counts")


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per group, ``column_name`` and non-null ``value`` for several string columns in a single pass."""
    values_df = df.unpivot(
        list(group_cols), list(columns), "column_name", "value"
    ).filter(isnotnull("value"))
    return values_df.groupBy(*group_cols, "column_name", "value").agg(
        count("*").alias("rows")
    )


def frequency_sort_order(count_col: str = "rows") -> list[Column]:
    """Return the sort order for assigning indices: descending frequency, with ties broken in code point order."""
    return [desc(count_col), asc("value")]


@dataclass(frozen=True)
class Vocabulary:
    """A value-to-index mapping for categorical columns, fitted on training data.

    The mapping is a DataFrame of ``column_name``, ``value``, ``rows`` and ``position``, so unlike ``StringIndexer``
    it scales to any cardinality. ``large`` lists the columns whose mappings are too large to broadcast.
    """

    table: DataFrame
    sizes: dict[str, int]
    large: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Assign zero-based indices to each column's distinct values."""
        return cls._numbered(value_counts(train_df, columns), columns)

    @classmethod
    def fit_parts(
        cls, df: DataFrame, columns: Sequence[str], filters: Sequence[Column]
    ) -> tuple["Vocabulary", list["Vocabulary"]]:
        """Fit an overall vocabulary and one vocabulary per filter in a single pass over the data."""
        if len(filters) == 1:
            vocabulary = cls.fit(df.filter(filters[0]), columns)
            return vocabulary, [vocabulary]
        flags = {f"_in_{i}": condition for i, condition in enumerate(filters)}
        counts_df = materialize(
            value_counts(df.withColumns(flags), columns, list(flags)), "value-counts"
        )

        def build_vocabulary(table: DataFrame) -> "Vocabulary":
            return cls._numbered(
                table.groupBy("column_name", "value").agg(F.sum("rows").alias("rows")),
                columns,
            )

        tables = counts_df, *map(counts_df.where, flags)
        overall, *per_filter = run_concurrently(
            df.sparkSession, *(partial(build_vocabulary, table) for table in tables)
        )
        return overall, per_filter

    @classmethod
    def _numbered(cls, counts_df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        table = materialize(
            with_row_index(
                counts_df, ["column_name"], frequency_sort_order(), "position"
            ),
            "vocabulary",
        )
        column_stats = (
            table.groupBy("column_name")
            .agg(count("*"), is_broadcastable(table))
            .collect()
        )
        sizes = dict.fromkeys(columns, 0) | {
            name: size for name, size, _ in column_stats
        }
        return cls(
            table,
            sizes,
            [name for name, _, can_broadcast in column_stats if not can_broadcast],
        )

    def values(self, name: str) -> DataFrame:
        """Return ``value``, ``rows`` and ``position`` for one column."""
        return self.table.filter(col("column_name") == name).drop("column_name")

    def apply(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add an index column for each of ``columns`` (default: all). Null or unseen values get the next free index."""
        sizes = {name: self.sizes[name] for name in columns or self.sizes}
        indexed_df = df
        for name in sizes:
            lookup_df = self.values(name).select(
                col("value").alias(name), col("position").alias(index_column(name))
            )
            if name in self.large:
                indexed_df = salted_join(
                    indexed_df, lookup_df, [name], struct(*df.columns)
                )
            else:
                indexed_df = indexed_df.join(broadcast(lookup_df), name, "left")
        return indexed_df.fillna(
            {index_column(name): size for name, size in sizes.items()}
        )
