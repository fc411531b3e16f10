"""Format chosen and rejected conversations as one prompt and two completions with loss masks. Runs in the JVM."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from ticketloom.operators.joins import lookup_join, salted_join
from ticketloom.sources.workspace import materialize

SIDES = ("chosen", "rejected")
UNKNOWN_ROLE = "unknown"
PAGE_KEYS = ("pair_id", "page")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def escaped(self, text: Column) -> Column:
        """Escape turn markers in the text by inserting a space, so they cannot be parsed as turn boundaries."""
        for marker in (self.opening, self.closing):
            if len(marker) > 1:
                text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def rendered(self, message: Column) -> Column:
        """Render a ``role, text`` struct as a string. Returns null for a null message."""
        suffix = lit(self.closing + self.after_turn)
        return concat(
            lit(self.opening),
            message["role"],
            lit(self.after_role),
            message["text"],
            suffix,
        )

    def is_trained(self, message: Column) -> Column:
        """Return whether a ``role, text`` struct that follows the prompt contributes to the loss."""
        return message["role"] == self.trained_role


def format_preferences(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), page_turns: int = 1024
) -> DataFrame:
    """Format preference pairs, given as ``pair_id, side, turn, role, text`` where side is chosen or rejected.

    The prompt consists of all turns before the first turn number at which the sides diverge, and is rendered once.
    Returns ``pair_id, page, prompt, chosen, rejected, prompt_turns, chosen_mask, rejected_mask, trainable``. A mask
    lists the ``start, end`` code point ranges of prompt plus completion that contribute to the loss: the text and
    closing marker of each assistant turn after the prompt. A pair is trainable if both sides have such a turn.

    Each pair produces one row with page 0. Pairs that exceed ``page_turns`` turns continue on further pages, so an
    arbitrarily long conversation is never collected in one task. The texts of a single-page pair are shuffled once.
    Larger pairs are first aggregated by turn, which also removes any number of duplicate rows.

    Identical conversations are entirely prompt, and a pair with only one side has no prompt; neither is trainable.
    Null texts become empty, null roles become ``unknown``, and long texts are not truncated. Rows missing a pair id,
    side or turn number are dropped. Duplicates on those three keys resolve to the maximum ``role, text``. Empty input
    returns no rows, and extra columns are ignored.
    """
    turns_df = (
        turns.select("pair_id", "side", col("turn").cast("long"), "role", "text")
        .filter(isnotnull("pair_id") & isnotnull("turn") & col("side").isin(*SIDES))
        .withColumn("page", expr(f"turn DIV {page_turns}"))
    )
    is_large = (count("*") > len(SIDES) * page_turns) | (F.min("page") < F.max("page"))
    large_pairs = materialize(
        turns_df.groupBy("pair_id").agg(is_large.alias("large")).filter("large"),
        "large-pairs",
    )
    if large_pairs.isEmpty():
        return _render_pages(_with_single_page_boundaries(turns_df, template), template)
    turns_df = lookup_join(turns_df, large_pairs, ["pair_id"], "turn")
    small_df = _with_single_page_boundaries(turns_df.filter("large IS NULL"), template)
    large_df = _with_multi_page_boundaries(turns_df.filter("large"), template)
    return _render_pages(small_df, template).union(_render_pages(large_df, template))


def _align_turns(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Pivot to one row per pair and turn, with a message column for each side."""
    role = coalesce("role", lit(UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    message = struct(
        template.escaped(role).alias("role"), template.escaped(text).alias("text")
    )
    side_aggs = (
        F.max(when(col("side") == side, message)).alias(side) for side in SIDES
    )
    return df.groupBy(*PAGE_KEYS, "turn").agg(*side_aggs)


def _turn_boundary_aggs(template: ChatTemplate) -> dict[str, Column]:
    """Build aggregates over a pair's aligned turns: the first divergent turn and each side's last trained turn."""
    divergence = F.min(when(~col("chosen").eqNullSafe(col("rejected")), col("turn")))
    last_replies = {
        f"last_{side}": F.max(when(template.is_trained(col(side)), col("turn")))
        for side in SIDES
    }
    return {"fork": divergence} | last_replies


def _with_single_page_boundaries(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Align the turns of single-page pairs and add turn boundary columns. All later steps reuse this partitioning."""
    aligned = _align_turns(df.repartition(*PAGE_KEYS), template)
    window = Window.partitionBy(*PAGE_KEYS)
    return aligned.withColumns(
        {name: agg.over(window) for name, agg in _turn_boundary_aggs(template).items()}
    )


def _with_multi_page_boundaries(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Align the turns of pairs of any size and add turn boundary columns."""
    aligned = _align_turns(df, template)
    boundary_aggs = (
        agg.alias(name) for name, agg in _turn_boundary_aggs(template).items()
    )
    boundaries = materialize(
        aligned.groupBy("pair_id").agg(*boundary_aggs, count("*").alias("size")),
        "forks",
    )
    return salted_join(aligned, boundaries, ["pair_id"], "turn", size="size")


def _render_pages(aligned: DataFrame, template: ChatTemplate) -> DataFrame:
    window = Window.partitionBy(*PAGE_KEYS).orderBy("turn")
    end_offsets = {
        f"{side}_end": F.sum(length(template.rendered(col(side)))).over(window)
        for side in SIDES
    }
    in_prompt = isnull("fork") | (col("turn") < col("fork"))
    trainable = expr("coalesce(last_chosen >= fork AND last_rejected >= fork, false)")

    def concat_turns(side: str, condition: Column) -> Column:
        parts = collect_list(
            when(condition, struct("turn", template.rendered(col(side)).alias("text")))
        )
        return array_join(sort_array(parts)["text"], "")

    def build_loss_mask(side: str) -> Column:
        end = col(f"{side}_end") - len(template.after_turn)
        span = struct(
            (end - len(template.closing) - length(col(side)["text"])).alias("start"),
            end.alias("end"),
        )
        return sort_array(
            collect_list(when(~in_prompt & template.is_trained(col(side)), span))
        )

    return (
        aligned.withColumns(end_offsets)
        .groupBy(*PAGE_KEYS)
        .agg(
            concat_turns("chosen", in_prompt).alias("prompt"),
            *(concat_turns(side, ~in_prompt).alias(side) for side in SIDES),
            count_if(in_prompt).alias("prompt_turns"),
            *(build_loss_mask(side).alias(f"{side}_mask") for side in SIDES),
            bool_and(trainable).alias("trainable"),
        )
    )
