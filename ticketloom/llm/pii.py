"""PII detection: match candidate spans by regex, score them with boosted trees and apply calibrated thresholds."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    expr,
    lit,
    map_from_arrays,
    pmod,
    try_element_at,
    when,
    xxhash64,
)

from ticketloom.llm.arrays import sigmoid
from ticketloom.llm.boosting import (
    fit_boosted_trees,
    margin_sql,
    predict_margins,
    fit_platt_scaling,
)
from ticketloom.llm.documents import fold, deduplicate_by_id, texts
from ticketloom.llm.pii_candidates import (
    FEATURES,
    KINDS,
    CANONICAL_KINDS,
    STRICT_KINDS,
    candidates,
)
from ticketloom.llm.pii_examples import generate_synthetic_examples
from ticketloom.sources.workspace import materialize


@dataclass(frozen=True)
class PiiModel:
    """A boosted-tree classifier over format and context features, with Platt scaling and a threshold per span kind."""

    trees: list
    slope: float
    intercept: float
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        annotated_docs: DataFrame,
        max_candidates: int = 50_000,
        false_negative_cost: float = 2.0,
    ) -> "PiiModel":
        """Train on ``doc_id, text, spans``, where ``spans`` lists the ``kind, start, end`` of all PII in the text.

        A candidate is labeled positive if it covers more than half of an annotated span of its kind. At most
        ``max_candidates`` are sampled by hash. Candidates from a quarter of the documents are held out to calibrate
        the scores and select minimum-cost thresholds, where one false negative costs as much as
        ``false_negative_cost`` false positives.
        """
        canonical_kind = coalesce(
            try_element_at(_literal_map(CANONICAL_KINDS), col("kind")), "kind"
        )
        matches_annotation = expr(
            """exists(spans, gold -> gold.kind = sought
            AND 2 * (least(gold.end, `end`) - greatest(gold.start, start)) > gold.end - gold.start)"""
        )
        candidates_df = candidates(texts(annotated_docs)).join(
            deduplicate_by_id(annotated_docs).select("doc_id", "spans"), "doc_id"
        )
        candidates_df = candidates_df.withColumn("sought", canonical_kind).select(
            xxhash64("doc_id", "kind", "start").alias("draw"),
            (fold(4) == 0).cast("int").alias("is_held_out"),
            coalesce(matches_annotation, lit(False)).cast("int").alias("label"),
            *FEATURES,
        )
        candidates_df = materialize(candidates_df, "pii-candidates")
        sample_df = candidates_df.filter(
            pmod("draw", lit(candidates_df.count() + 1)) < max_candidates
        ).orderBy("draw")
        samples = np.array(sample_df.take(max_candidates), np.int64).reshape(
            -1, 3 + len(FEATURES)
        )
        is_held_out, labels, features = (
            samples[:, 1] == 1,
            samples[:, 2],
            samples[:, 3:],
        )

        trees = fit_boosted_trees(features[~is_held_out], labels[~is_held_out])
        labels, features = labels[is_held_out], features[is_held_out]
        margins = predict_margins(trees, features)
        slope, intercept = fit_platt_scaling(margins, labels)
        scores = sigmoid(slope * margins + intercept)
        feature_masks = dict(zip(FEATURES, features.T == 1))
        kind_masks = {kind: feature_masks[f"is_{kind}"] for kind in KINDS}
        thresholds = {
            kind: _min_cost_threshold(
                scores[kind_masks[kind]], labels[kind_masks[kind]], false_negative_cost
            )
            for kind in KINDS
        }
        return cls(trees, slope, intercept, thresholds)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, kind, start, end, probability`` and the ``certain`` and ``likely`` flags per candidate."""
        logit = (
            self.slope * expr(margin_sql(self.trees, list(FEATURES))) + self.intercept
        )
        probability = (1 / (1 + exp(-logit))).alias("probability")
        is_certain = col("kind").isin(STRICT_KINDS) & (col("well_formed") == 1)
        return (
            candidates(texts(docs))
            .select(
                "doc_id",
                "kind",
                "start",
                "end",
                probability,
                is_certain.alias("certain"),
            )
            .withColumn(
                "likely",
                col("probability") >= _literal_map(self.thresholds)[col("kind")],
            )
        )


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id, kind, start, end, probability`` for each PII span. Use ``spans.redact`` to remove them.

    Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always reported,
    even if they overlap. The model adds obfuscated email addresses, IPv6 addresses, mistyped card numbers, local phone
    numbers, national ids, IBANs, birth dates and street addresses, unless another reported span contains them. For
    identical ranges, the span with the higher probability is kept. If ``model`` is omitted, one is trained on the
    output of ``generate_synthetic_examples``.

    Documents are processed with SQL expressions only. Null and empty texts have no spans, long texts are not
    truncated, and empty input returns no rows. Rows with a null id are dropped, repeated ids are deduplicated, and
    other columns are ignored.
    """
    scored_df = (
        model or PiiModel.fit(generate_synthetic_examples(docs.sparkSession))
    ).score(docs)
    is_selected = col("certain") | (col("likely") & ~col("kind").isin(STRICT_KINDS))
    span_window = Window.partitionBy("doc_id").orderBy(
        "start", *map(desc, ("end", "certain", "probability")), "kind"
    )
    max_previous_end = F.max(when(is_selected, col("end"))).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        scored_df.withColumn("covered", coalesce(max_previous_end, lit(0)))
        .filter(col("certain") | (is_selected & (col("end") > col("covered"))))
        .select("doc_id", "kind", "start", "end", "probability")
    )


def _min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the calibrated break-even probability."""
    thresholds = sorted(
        np.linspace(0.05, 0.95, 19),
        key=lambda threshold: abs(threshold - 1 / (1 + false_negative_cost)),
    )
    return float(
        min(
            thresholds,
            key=lambda threshold: np.where(
                scores >= threshold, 1 - labels, false_negative_cost * labels
            ).sum(),
        )
    )


def _literal_map(mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
