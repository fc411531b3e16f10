"""Find candidate text spans by regex and redact them. Runs entirely in the JVM.

Offsets are zero-based code point positions, and end offsets are exclusive.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from ticketloom.llm.documents import texts

CONTEXT_CHARS = 40
# The first control character delimits matches. Existing occurrences in the text are replaced with the second.
FENCE, FENCE_STAND_IN = "\x01", "\x02"


class SpanPattern(NamedTuple):
    """A regex for one kind of span, evaluated only on texts that match the cheaper prefilter ``hint``.

    Patterns use possessive quantifiers and match only from the start of a run of their characters, so they take
    linear time and no extra stack space on runs of any length.
    """

    kind: str
    pattern: str
    hint: str


def find_candidate_spans(df: DataFrame, patterns: Sequence[SpanPattern]) -> DataFrame:
    """Return ``doc_id, kind, start, end, value, before, after`` for each pattern's leftmost non-overlapping matches.

    ``df`` is the output of ``texts``. Spans from different patterns may overlap. Only the matches and a short context
    are shuffled, partitioned by document, to compute their offsets with a running sum.
    """
    hint_cols = {
        hint: f"hint_{i}"
        for i, hint in enumerate(dict.fromkeys(spec.hint for spec in patterns))
    }
    text = replace("text", lit(FENCE), lit(FENCE_STAND_IN))
    hints_df = df.select(
        "doc_id",
        "text",
        *(col("text").rlike(hint).alias(name) for hint, name in hint_cols.items()),
    )
    # Splitting on the delimiter yields alternating segments: gap, match, gap, ..., gap.
    segments = [
        when(
            col(hint_cols[hint]),
            split(regexp_replace(text, pattern, f"{FENCE}$0{FENCE}"), FENCE),
        )
        for _, pattern, hint in patterns
    ]
    segments_by_kind = map_from_arrays(
        lit([spec.kind for spec in patterns]), array(*segments)
    )
    matches = (
        hints_df.select(
            "doc_id", explode_outer(segments_by_kind).alias("kind", "pieces")
        )
        .filter(array_size("pieces") > 1)
        .withColumn(
            "at", explode_outer(sequence(lit(1), array_size("pieces") - 2, lit(2)))
        )
        .selectExpr(
            "doc_id",
            "kind",
            "at",
            "pieces[at] AS value",
            "length(pieces[at - 1]) + length(pieces[at]) AS advance",
            f"right(pieces[at - 1], {CONTEXT_CHARS}) AS before",
            f"left(pieces[at + 1], {CONTEXT_CHARS}) AS after",
        )
        .repartition("doc_id")
        .withColumn(
            "end",
            F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("at")),
        )
    )
    return matches.selectExpr(
        "doc_id",
        "kind",
        "`end` - length(value) AS start",
        "`end`",
        "value",
        "before",
        "after",
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id, text`` with each span replaced by a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first span. Null texts become empty strings.
    """
    window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    prev_max_end = coalesce(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    merged_span_start = when(
        col("start") >= col("covered"), struct("start", "covered", "kind")
    )
    redactions = (
        spans.select("doc_id", "kind", "start", "end", prev_max_end.alias("covered"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_list(merged_span_start)).alias("cuts"),
            F.max("end").alias("last_end"),
        )
    )
    gap = "substr(text, cut.covered + 1, cut.start - cut.covered)"
    parts = expr(f"transform(cuts, cut -> {gap} || '[' || upper(cut.kind) || ']')")
    redacted = concat(array_join(parts, ""), substr("text", col("last_end") + 1))
    return (
        texts(docs)
        .join(redactions, "doc_id", "left")
        .select("doc_id", coalesce(redacted, "text").alias("text"))
    )
