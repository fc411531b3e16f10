"""A toxicity classifier trained with counterfactual logit pairing, so identity terms alone are not scored as toxic."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from ticketloom.concurrency import default_partition_count
from ticketloom.llm.arrays import sigmoid
from ticketloom.llm.counterfactuals import (
    IDENTITY_TERMS,
    IdentitySwapper,
    SparseRows,
    fit_paired_logistic,
)
from ticketloom.llm.documents import map_batches, texts
from ticketloom.llm.words import TokenizedTexts
from ticketloom.sources.workspace import materialize

PREFIX_LETTERS = (3, 4, 5, 6, 7)
SUFFIX_LETTERS = (5,)
# A feature is considered if it is at least this many times as frequent in one class as in the other.
MIN_LIFT = 2.0
# Approximate maximum log-likelihood ratio expected by chance among a million features.
CHANCE_EVIDENCE = 30.0
RIDGE = 0.01
TYPICAL_WORDS, EXTRA_WORDS = 200, 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model over word, prefix and suffix features.

    A feature's value is the square root of its count divided by the fourth root of the text's relative length. This
    preserves the signal of an insult in a long text while down-weighting words that appear in long texts by chance.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        pairing: float = 1.0,
        identity_terms: Sequence[str] = IDENTITY_TERMS,
        max_train_docs: int = 16_000,
        max_features: int = 4_000,
    ) -> "ToxicityModel":
        """Train on the documents labelled 1 or 0 in ``labels`` (``doc_id, toxic``).

        Training uses at most ``max_train_docs`` documents, sampled by hash with up to half from each class, and the
        ``max_features`` most discriminative features. In every sentence containing an identity term, the term is
        swapped for the others in its ``identity_terms`` entry, and ``pairing`` weights the squared score difference.

        Null labels are ignored. Texts are deduplicated, and conflicting labels resolve to toxic. With no labels,
        every text gets the same low score.
        """
        train_df = materialize(
            _training_rows(docs, labels, max_train_docs), "toxicity-sample"
        )
        features, llr = _select_top_features(train_df, max_features)
        examples, targets = _collect_examples(train_df, features)
        swap_deltas = _compute_swap_deltas(
            train_df, features, IdentitySwapper(identity_terms), pairing
        )
        # Features with a low log-likelihood ratio are the most likely to overfit, so they get the largest penalty.
        weights, bias = fit_paired_logistic(
            examples, targets, swap_deltas, (CHANCE_EVIDENCE / llr) ** 2, RIDGE
        )
        return cls(features[weights != 0], weights[weights != 0], bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` with scores from 0 to 1, computed from the text alone and without a shuffle.

        Null and empty texts score the same as a text with no model features. Long texts are not truncated, and empty
        input returns no rows. Rows with a null id are dropped, ids are deduplicated, and extra columns are ignored.
        """
        features = self.features
        weights = self.weights
        bias = self.bias

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, columns, values = _build_feature_matrix(
                    batch["text"].to_pylist(), features
                )
                logits = bias + np.bincount(rows, weights[columns] * values, len(batch))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "score": sigmoid(logits).round(9)}
                )

        return map_batches(texts(docs), score_batches, "doc_id bigint, score double")


def _word_feature_hashes(words: TokenizedTexts) -> np.ndarray:
    """Return one sorted row of feature hashes per distinct word. Rows for short words contain duplicate hashes."""
    hashes = [
        words.whole(),
        *map(words.prefixes, PREFIX_LETTERS),
        *map(words.suffixes, SUFFIX_LETTERS),
    ]
    return np.sort(np.column_stack(hashes).view(np.int64), axis=1)


def _count_features(
    words: TokenizedTexts, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, id and count of each feature present. Entries of -1 in ``feature_ids`` are ignored."""
    feature_ids = np.where(
        np.diff(feature_ids, axis=1, prepend=-1) == 0, -1, feature_ids
    )
    has_features = (feature_ids >= 0).any(axis=1)[words.tokens]
    text_indices = np.repeat(np.arange(len(words.per_text)), words.per_text)[
        has_features
    ]
    token_features = feature_ids[words.tokens[has_features]]
    pairs, counts = np.unique(
        ((text_indices[:, None] << 32) + token_features)[token_features >= 0],
        return_counts=True,
    )
    return pairs >> 32, pairs % 2**32, counts


def _build_feature_matrix(batch: list[str], features: np.ndarray) -> SparseRows:
    """Build a sparse matrix of ``features`` values with one row per text, in input order."""
    hashes = _word_feature_hashes(words := TokenizedTexts(batch))
    feature_ids = (
        pc.index_in(hashes.ravel(), pa.array(features, pa.int64()))
        .fill_null(-1)
        .to_numpy()
    )
    rows, columns, counts = _count_features(words, feature_ids.reshape(hashes.shape))
    return SparseRows(
        rows,
        columns,
        np.sqrt(counts)
        * (TYPICAL_WORDS / (words.per_text[rows] + EXTRA_WORDS)) ** 0.25,
    )


def _training_rows(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    class_sizes = Counter(dict(valid_labels.groupBy("toxic").count().collect()))
    bucket = pmod(
        xxhash64("doc_id"),
        when(col("toxic") == 1, class_sizes[1] + 1).otherwise(class_sizes[0] + 1),
    )
    sample_df = (
        valid_labels.filter(bucket < limit // 2)
        .orderBy(xxhash64("doc_id"), "toxic")
        .limit(limit)
    )
    train_df = (
        texts(docs)
        .join(broadcast(sample_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return train_df.repartition(
        min(default_partition_count(docs.sparkSession), limit // 1000 + 1)
    )


def _select_top_features(df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by log-likelihood ratio (LLR) between classes, and their LLRs, in descending order."""

    def count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = _word_feature_hashes(
                words := TokenizedTexts(batch["text"].to_pylist())
            )
            features, feature_ids = np.unique(hashes, return_inverse=True)
            text_indices, feature_ids, counts = _count_features(
                words, feature_ids.reshape(hashes.shape)
            )
            # Use sublinear term frequency so that repeats within a text have diminishing weight.
            tf, is_toxic = np.sqrt(counts), batch["toxic"].to_numpy()[text_indices]
            toxic, clean = (
                np.bincount(feature_ids, tf * mask, len(features))
                for mask in (is_toxic, 1 - is_toxic)
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": toxic.astype(float),
                    "clean": clean.astype(float),
                }
            )

    counts_df = map_batches(
        df, count_by_class, "feature bigint, toxic double, clean double"
    )
    counts_df = counts_df.groupBy("feature").agg(
        *(F.round(F.sum(name), 3).alias(name) for name in ("toxic", "clean"))
    )
    counts_df = materialize(counts_df, "feature-tallies")
    toxic_sum, clean_sum = (
        round(total or 0) + 1
        for total in counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic = col("toxic")
    clean = col("clean")
    toxic_prior = toxic_sum / (toxic_sum + clean_sum)
    terms = ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    llr = 2 * sum(
        coalesce(count * log(count / ((toxic + clean) * prior)), lit(0))
        for count, prior in terms
    )
    lift = (toxic + toxic_prior) / toxic_sum / ((clean + 1 - toxic_prior) / clean_sum)
    candidates = counts_df.filter(greatest(lift, 1 / lift) >= MIN_LIFT).select(
        "feature", llr.alias("evidence")
    )
    top_features = (
        candidates.orderBy(desc("evidence"), "feature").limit(limit).toArrow()
    )
    return top_features["feature"].to_numpy(), top_features["evidence"].to_numpy()


def _collect_examples(
    df: DataFrame, features: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, values = _build_feature_lists(batch["text"].to_pylist(), features)
            yield pa.record_batch(
                {"columns": columns, "values": values, "toxic": batch["toxic"]}
            )

    table = map_batches(
        df, extract_features, "columns array<bigint>, values array<double>, toxic int"
    ).toArrow()
    return (
        SparseRows(
            *_flatten_with_row_indices(table["columns"]),
            _flatten_with_row_indices(table["values"])[1],
        ),
        table["toxic"].to_numpy(),
    )


def _compute_swap_deltas(
    df: DataFrame, features: np.ndarray, swapper: IdentitySwapper, pairing: float
) -> SparseRows:
    """Compute the distinct feature deltas caused by identity term swaps. Their number is bounded by the term list."""

    def count_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for text in (text for batch in batches for text in batch["text"].to_pylist()):
            if sentences := [
                sentence for pair in swapper.pairs(text) for sentence in pair
            ]:
                id_sets = list(
                    map(set, _build_feature_lists(sentences, features)[0].to_pylist())
                )
                counts.update(
                    (frozenset(old - new), frozenset(new - old))
                    for old, new in zip(id_sets[::2], id_sets[1::2])
                )
        removed, added = (
            pa.array([sorted(delta[i]) for delta in counts], pa.list_(pa.int64()))
            for i in (0, 1)
        )
        yield pa.record_batch(
            {
                "lost": removed,
                "gained": added,
                "pairs": pa.array(counts.values(), pa.int64()),
            }
        )

    deltas_df = map_batches(
        df, count_deltas, "lost array<bigint>, gained array<bigint>, pairs bigint"
    )
    table = (
        deltas_df.groupBy("lost", "gained").agg(F.sum("pairs").alias("pairs")).toArrow()
    )
    (removed_rows, removed), (added_rows, added) = _flatten_with_row_indices(
        table["lost"]
    ), _flatten_with_row_indices(table["gained"])
    scale = np.sqrt(pairing * table["pairs"].to_numpy())
    return SparseRows(
        *map(
            np.concatenate,
            [
                (removed_rows, added_rows),
                (removed, added),
                (scale[removed_rows], -scale[added_rows]),
            ],
        )
    )


def _build_feature_lists(batch: list[str], features: np.ndarray) -> list[pa.ListArray]:
    """Return two list arrays with each text's feature column indices and the corresponding values."""
    rows, *arrays = _build_feature_matrix(batch, features)
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(batch) + 1)), array
        )
        for array in arrays
    ]


def _flatten_with_row_indices(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
