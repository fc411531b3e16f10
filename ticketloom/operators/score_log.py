"""Analyse logged predictions. The mapping from class index to priority varies by run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    get,
    isnan,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from ticketloom.operators.joins import lookup_join
from ticketloom.operators.ranking import latest, with_running_totals
from ticketloom.sources.workspace import materialize

CONFIDENCE_BANDS = 10
# Possible outcomes for a ticket scored by two runs, as (run A is correct, run B is correct).
OUTCOMES = {
    "both_right": (True, True),
    "only_a_right": (True, False),
    "only_b_right": (False, True),
    "both_wrong": (False, False),
}


def is_valid_number(index_col: str) -> Column:
    """Check that a logged class index is neither null nor NaN."""
    return isnotnull(index_col) & ~isnan(index_col)


def has_label_and_prediction() -> Column:
    """Check that a score has both a label and a prediction."""
    return is_valid_number("label") & is_valid_number("prediction")


def is_correct() -> Column:
    """Check that a score's prediction equals its label."""
    return col("prediction") == col("label")


def class_name(index_col: str) -> Column:
    """Look up a logged index in ``class_names``. Returns null if the index is not an integer or is out of bounds."""
    class_index = col(index_col).try_cast("int")
    return when(class_index == col(index_col), get("class_names", class_index))


def with_class_names(
    scores: DataFrame, runs: DataFrame, salt_col: Column | str
) -> DataFrame:
    """Add the ``class_names`` of each score's run, or null if the run is unknown."""
    return lookup_join(
        scores, runs.select("run_id", "class_names"), ["run_id"], salt_col
    )


def decode_confusion_labels(confusion: DataFrame, runs: DataFrame) -> DataFrame:
    """Map the class indices in per-run confusion counts to names, dropping cells that cannot be decoded."""
    joined = with_class_names(confusion, runs, struct("label", "prediction"))
    decoded_cols = (
        class_name(index_col).alias(index_col) for index_col in ("label", "prediction")
    )
    return joined.select("run_id", *decoded_cols, "rows").dropna()


def confusion_matrix(confusion: DataFrame) -> DataFrame:
    """Aggregate decoded confusion counts into a dense square matrix, with zero ``rows`` for missing pairs."""
    cells = confusion.select("label", "prediction", "rows")
    classes = cells.select(explode(array("label", "prediction")).alias("name")).agg(
        collect_set("name").alias("names")
    )
    zero_cells = classes.withColumn("label", explode("names")).select(
        "label", explode("names"), lit(0)
    )
    matrix = (
        cells.union(zero_cells)
        .groupBy("label", "prediction")
        .agg(F.sum("rows").alias("rows"))
    )
    return matrix.withColumn(
        "share_of_actual",
        try_divide("rows", F.sum("rows").over(Window.partitionBy("label"))),
    )


def segment_accuracy(scores: DataFrame, segment_cols: list[str]) -> DataFrame:
    """Compute the accuracy of judged scores per run, segment column and value, alongside the overall run accuracy."""
    counts = (
        scores.unpivot(
            ["run_id", is_correct().alias("right")],
            segment_cols,
            "segment_column",
            "segment_value",
        )
        .groupBy("run_id", "segment_column", "segment_value")
        .agg(count("*").alias("judged"), count_if("right").alias("correct"))
    )
    counts = materialize(counts, "segment-counts")
    run_accuracy = counts.groupBy("run_id").agg(
        (F.sum("correct") / F.sum("judged")).alias("run_accuracy")
    )
    return lookup_join(
        counts.withColumn("accuracy", col("correct") / col("judged")),
        run_accuracy,
        ["run_id"],
        "segment_value",
    )


def compare_run_pairs(scores: DataFrame) -> DataFrame:
    """Compare the accuracy of each pair of runs on their shared tickets, using each run's latest score per ticket.

    Tickets are first counted by outcome pattern, which has at most one entry per run. Only the distinct
    patterns are exploded into run pairs, which avoids a self-join on the scores.
    """
    outcomes = scores.select(
        "run_id", "number", "scored_at", "score_id", is_correct().alias("right")
    )
    patterns = (
        latest(outcomes, ["run_id", "number"], ["scored_at", "score_id"])
        .groupBy("number")
        .agg(sort_array(collect_list(struct("run_id", "right"))).alias("pattern"))
        .filter(size("pattern") > 1)
        .groupBy("pattern")
        .agg(count("*").alias("tickets"))
    )
    pairs = patterns.select("*", posexplode("pattern").alias("at", "a")).select(
        "tickets",
        "a",
        explode(F.slice("pattern", col("at") + 2, size("pattern"))).alias("b"),
    )

    def count_tickets(a_correct: bool, b_correct: bool) -> Column:
        matches = (col("a.right") == a_correct) & (col("b.right") == b_correct)
        return F.sum(when(matches, col("tickets")).otherwise(0))

    return (
        pairs.groupBy(col("a.run_id").alias("run_a"), col("b.run_id").alias("run_b"))
        .agg(
            F.sum("tickets").alias("tickets"),
            *(count_tickets(*outcome).alias(name) for name, outcome in OUTCOMES.items())
        )
        .withColumn(
            "accuracy_gain",
            (col("only_b_right") - col("only_a_right")) / col("tickets"),
        )
    )


def calibration(scores: DataFrame) -> DataFrame:
    """Compute mean confidence and accuracy per run and confidence band for judged scores with valid probabilities."""
    is_valid = (array_size("probability") > 0) & forall(
        "probability", lambda p: p.isNotNull() & p.between(0, 1)
    )
    confidence = array_max("probability")
    band = least(floor(confidence * CONFIDENCE_BANDS), lit(CONFIDENCE_BANDS - 1)).cast(
        "int"
    )
    return (
        scores.filter(is_valid)
        .groupBy("run_id", band.alias("band"))
        .agg(
            count("*").alias("scores"),
            avg(confidence).alias("mean_confidence"),
            avg(is_correct().cast("int")).alias("accuracy"),
        )
        .withColumn(
            "share_of_run",
            col("scores") / F.sum("scores").over(Window.partitionBy("run_id")),
        )
    )


def threshold_curve(scores: DataFrame, runs: DataFrame, priority: str) -> DataFrame:
    """Compute each run's precision-recall curve for ``priority`` alerts, with one threshold per distinct probability."""
    class_index = (array_position("class_names", priority) - 1).cast("int")
    threshold_counts = (
        with_class_names(scores.filter(is_valid_number("label")), runs, "score_id")
        .select(
            "run_id",
            get("probability", class_index).alias("threshold"),
            (col("label") == class_index).alias("hit"),
        )
        .filter(col("threshold").between(0, 1))
        .groupBy("run_id", "threshold")
        .agg(count("*").alias("scores"), count_if("hit").alias("hits"))
    )
    return with_running_totals(
        threshold_counts,
        ["run_id"],
        [desc("threshold")],
        {"flagged": "scores", "caught": "hits"},
    ).select(
        "run_id",
        "threshold",
        "flagged",
        "caught",
        (col("caught") / col("flagged")).alias("alert_precision"),
        try_divide("caught", "caught_total").alias("alert_recall"),
    )
