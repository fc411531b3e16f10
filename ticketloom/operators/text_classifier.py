"""Predict a categorical field from a single text column."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_set, lit

from ticketloom.functions.text import null_to_empty, words
from ticketloom.operators.features import with_term_counts

WORD_BUCKETS = 2**14
SMOOTHING = 0.1


@dataclass(frozen=True)
class TextClassifier:
    """Multinomial naive Bayes over hashed term counts. Fitting takes one pre-aggregated pass, with no iterations."""

    bayes: NaiveBayesModel | None
    text: str
    classes: list[str]

    @classmethod
    def fit(
        cls, df: DataFrame, text_col: str, label_col: str, allowed_labels: Sequence[str]
    ) -> "TextClassifier":
        """Fit the classifier on rows whose ``label_col`` value is in ``allowed_labels``."""
        train_df = df.filter(col(label_col).isin(*allowed_labels))
        classes = sorted(train_df.agg(collect_set(label_col)).first()[0])
        if not classes:
            return cls(None, text_col, classes)
        label_index = (array_position(lit(classes), col(label_col)) - 1).cast("double")
        features_df = _with_word_counts(train_df, text_col).select(
            "term_counts", label_index.alias("label")
        )
        return cls(
            NaiveBayes(featuresCol="term_counts", smoothing=SMOOTHING).fit(features_df),
            text_col,
            classes,
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the most probable class as ``output_col``, or null if there was no training data."""
        if self.bayes is None:
            return df.withColumn(output_col, lit(None).cast("string"))
        scored_df = self.bayes.transform(_with_word_counts(df, self.text))
        return scored_df.select(
            *df.columns,
            lit(self.classes)[col("prediction").cast("int")].alias(output_col)
        )


def _with_word_counts(df: DataFrame, text_col: str) -> DataFrame:
    return with_term_counts(df, words(null_to_empty(text_col)), WORD_BUCKETS)
