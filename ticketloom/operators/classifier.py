"""The priority classifier: a random forest over term counts, category indices and numeric features."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get, lit, when

from ticketloom.operators.features import (
    CATEGORY_FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    TERM_BUCKETS,
    TEXT_FEATURE,
    Vocabulary,
    index_column,
    with_features,
)
from ticketloom.operators.forest.growing import train_forest
from ticketloom.operators.forest.scoring import BatchScorer, read_saved_nodes
from ticketloom.operators.metrics import confusion_counts, overall_metrics
from ticketloom.operators.training import (
    NUMERIC_BINS,
    TrainingSet,
    class_index,
    is_scorable,
    prepared_sets,
)
from ticketloom.sources.commits import CommitLog

# MLlib's trainer uses about 4 KB per row, so these limits cap each partition at about 200 MB.
# Larger training sets use the sparse trainer.
DENSE_PARTITIONS, MAX_DENSE_ROWS = 8, 400_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. With ``balanced``, every class has the same total weight.

    With ``max_train_rows``, trees are trained on a hash-based sample of about that many rows. Indices are still
    fitted on all rows.
    """

    num_trees: int = 50
    max_depth: int = 6
    features_per_node: str = "sqrt"
    seed: int = 42
    numeric_features: Sequence[str] = NUMERIC_FEATURES
    balanced: bool = False
    max_train_rows: int | None = None


def training_sets(
    tickets: DataFrame,
    filters: Sequence[Column],
    settings: ForestSettings = ForestSettings(),
    row_key: str = "row_id",
) -> AbstractContextManager[list[TrainingSet]]:
    """Prepare one training set per filter, for use with ``PriorityModel.fit`` inside a ``with`` block.

    Each fit may use different settings, as long as ``numeric_features`` and ``max_train_rows`` match ``settings``.
    """
    return prepared_sets(
        tickets,
        filters,
        MAX_DENSE_ROWS,
        row_key,
        settings.numeric_features,
        settings.max_train_rows,
    )


@dataclass(frozen=True)
class PriorityModel:
    """A fitted random forest with its class names, in index order, and its category vocabulary.

    The same class list encodes labels and decodes predictions, which keeps the two consistent. A model fitted on
    an empty training set has no classes and no forest, and predicts null.
    """

    forest: RandomForestClassificationModel | None
    classes: list[str]
    vocabulary: Vocabulary
    train_rows: int
    settings: ForestSettings

    @classmethod
    def fit(
        cls,
        tickets: DataFrame | TrainingSet,
        settings: ForestSettings = ForestSettings(),
        row_key: str = "row_id",
    ) -> "PriorityModel":
        """Fit the vocabulary and forest on cleaned tickets, or only the forest on a set from ``training_sets``.

        MLlib's bootstrap sampling depends on partitioning and row order. Rows are therefore partitioned and sorted
        by ``row_key`` alone, which makes the model reproducible on any cluster and after executor loss. Above
        ``MAX_DENSE_ROWS``, ``train_forest`` fits the same kind of forest, also deterministically but with different
        random sampling.
        """
        if not isinstance(tickets, TrainingSet):
            with training_sets(tickets, [lit(True)], settings, row_key) as (
                training_set,
            ):
                return cls.fit(training_set, settings)
        if (list(tickets.numbers), tickets.max_rows) != (
            list(settings.numeric_features),
            settings.max_train_rows,
        ):
            raise ValueError(
                "the training set was prepared for other numeric features or another number of rows"
            )
        vocabulary = tickets.vocabulary
        classes = list(tickets.class_rows)
        train_rows = tickets.rows
        if not train_rows:
            return cls(None, classes, vocabulary, train_rows, settings)

        class_counts = tickets.class_rows.values()
        class_weights = [
            train_rows / (len(classes) * count) if settings.balanced else 1.0
            for count in class_counts
        ]
        if tickets.bins:
            forest_params = (
                settings.num_trees,
                settings.max_depth,
                settings.features_per_node,
            )
            forest = train_forest(
                tickets.blocks,
                tickets.bins,
                class_weights,
                *forest_params,
                settings.seed,
            )
            return cls(forest, classes, vocabulary, train_rows, settings)

        label = class_index(classes)
        row_key = tickets.row_key
        indexed_df = vocabulary.apply(
            tickets.tickets.filter(tickets.is_used()), CATEGORY_FEATURES
        )
        # MLlib rejects features with more categories than rows. If every value is unique, the index for unseen values
        # is left out of the metadata; the trees still route it to one branch.
        arities = {
            index_column(name): min(vocabulary.sizes[name] + 1, train_rows)
            for name in CATEGORY_FEATURES
        }
        categorical_cols = (
            _as_categorical(col(name), name, arity) for name, arity in arities.items()
        )
        sorted_df = indexed_df.repartition(
            DENSE_PARTITIONS, row_key
        ).sortWithinPartitions(row_key)
        sorted_df = sorted_df.select(
            LABEL, TEXT_FEATURE, *settings.numeric_features, *categorical_cols
        )
        train_df = with_features(sorted_df, settings.numeric_features).select(
            "features",
            _as_categorical(label, "label", len(classes)),
            lit(class_weights)[label].alias("weight"),
        )
        estimator = RandomForestClassifier(
            numTrees=settings.num_trees,
            maxDepth=settings.max_depth,
            featureSubsetStrategy=settings.features_per_node,
            seed=settings.seed,
            maxBins=max(NUMERIC_BINS, *arities.values()),
            weightCol="weight",
        )
        try:
            return cls(
                estimator.fit(train_df.persist()),
                classes,
                vocabulary,
                train_rows,
                settings,
            )
        finally:
            train_df.unpersist()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriorityModel":
        """Load the latest model saved at ``path``. Raises ``FileNotFoundError`` if there is none."""
        commit_log = CommitLog(spark, path)
        commit = commit_log.live()[-1]
        meta = commit_log.notes(commit)
        model_dir = commit_log.folder(commit)
        forest = None
        if meta["classes"]:
            forest = (
                RandomForestClassificationModel.read()
                .session(spark)
                .load(f"{model_dir}/forest")
            )
        vocabulary = Vocabulary(
            spark.read.parquet(f"{model_dir}/vocabulary"), meta["sizes"], meta["large"]
        )
        return cls(
            forest,
            meta["classes"],
            vocabulary,
            meta["train_rows"],
            ForestSettings(**meta["settings"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model atomically, so the previous version can be served until the write completes."""
        meta = {
            "classes": self.classes,
            "sizes": self.vocabulary.sizes,
            "large": self.vocabulary.large,
            "train_rows": self.train_rows,
            "settings": asdict(self.settings),
        }

        def write_artifacts(model_dir: str) -> None:
            self.vocabulary.table.write.parquet(f"{model_dir}/vocabulary")
            if self.forest:
                self.forest.write().session(spark).save(f"{model_dir}/forest")

        CommitLog(spark, path).publish(write_artifacts, meta, replaces="all")

    def score(self, tickets: DataFrame) -> DataFrame:
        """Add ``probability``, ``prediction`` and ``predicted_priority`` to tickets, which need no label.

        No row is dropped. The three are null where the text is null or a number is null or NaN.
        """
        if self.forest is None:
            scored_df = tickets
            probability = lit(None)
            prediction = lit(None)
        else:
            scored_df = self._with_probability(
                self.vocabulary.apply(tickets, CATEGORY_FEATURES)
            )
            probability = when(
                is_scorable(self.settings.numeric_features), col("probability")
            )
            prediction = array_position("probability", array_max("probability")) - 1
        return (
            scored_df.select(
                *tickets.columns, probability.cast("array<double>").alias("probability")
            )
            .withColumn("prediction", prediction.cast("int"))
            .withColumn(
                "predicted_priority",
                get(_string_array_literal(self.classes), col("prediction")),
            )
        )

    def with_label(self, tickets: DataFrame) -> DataFrame:
        """Add ``label``, the class index of the true priority, or null if that priority was not seen in training."""
        return tickets.withColumn("label", class_index(self.classes))

    def evaluate(self, tickets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute row counts, ``majority_share``, ``accuracy`` and ``f1_score`` per group of labeled tickets.

        Tickets whose priority was not seen in training count as ``skipped_rows``, and the rest as ``test_rows``.
        """
        confusion_df = confusion_counts(
            self.with_label(self.score(tickets)), group_cols
        )
        return overall_metrics(confusion_df, group_cols).select(
            *group_cols,
            lit(self.train_rows).cast("bigint").alias("train_rows"),
            col("judged").alias("test_rows"),
            (col("scored") - col("judged")).alias("skipped_rows"),
            "majority_share",
            "accuracy",
            "f1_score",
        )

    def importances(self) -> list[tuple[str, int, float]]:
        """Return each input column's name, number of vector slots and impurity-based feature importance."""
        columns = [*CATEGORY_FEATURES, *self.settings.numeric_features]
        scores = (
            self.forest.featureImportances.toArray()
            if self.forest
            else [0.0] * (TERM_BUCKETS + len(columns))
        )
        text = TEXT_FEATURE, TERM_BUCKETS, float(sum(scores[:TERM_BUCKETS]))
        return [
            text,
            *(
                (name, 1, float(score))
                for name, score in zip(columns, scores[TERM_BUCKETS:], strict=True)
            ),
        ]

    def _with_probability(self, indexed_df: DataFrame) -> DataFrame:
        """Add class probabilities, using the batch scorer for models trained on more than ``MAX_DENSE_ROWS`` rows.

        Loading the trees for batch scoring takes a few Spark jobs, which is only worthwhile for large datasets.
        """
        numeric_features = self.settings.numeric_features
        if self.train_rows > MAX_DENSE_ROWS:
            columns = [*map(index_column, CATEGORY_FEATURES), *numeric_features]
            return indexed_df.withColumn(
                "probability", self._scorer.probability(TEXT_FEATURE, columns)
            )
        scored_df = self.forest.transform(with_features(indexed_df, numeric_features))
        return scored_df.withColumn("probability", vector_to_array(col("probability")))

    @cached_property
    def _scorer(self) -> BatchScorer:
        return BatchScorer(
            read_saved_nodes(self.vocabulary.table.sparkSession, self.forest),
            TERM_BUCKETS,
        )


def _string_array_literal(values: list[str]) -> Column:
    return lit(values).cast("array<string>")


def _as_categorical(index: Column, name: str, values: int) -> Column:
    """Mark an index column as categorical, so trees split on sets of values rather than on a threshold."""
    return index.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": values}}
    )
