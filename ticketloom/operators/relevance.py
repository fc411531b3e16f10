"""Evaluate retrieval against relevance judgements from service desk staff."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ticketloom.operators.joins import lookup_join
from ticketloom.operators.ranking import latest

JUDGEMENT_KEY = ["request_id", "source"]
HIT_RATE_TYPES = {
    **dict.fromkeys(("requests", "first_hits", "hits", "unjudged"), "bigint"),
    **dict.fromkeys(("hit_rate", "mean_reciprocal_rank"), "double"),
}


def verdicts(judgements: DataFrame) -> DataFrame:
    """Return the latest non-null ``relevant`` value for each ``request_id`` and ``source`` pair."""
    valid_judgements = judgements.dropna(subset=["source", "relevant"])
    return latest(
        valid_judgements, JUDGEMENT_KEY, ["judged_at", "judgement_id"]
    ).select(*JUDGEMENT_KEY, "relevant")


def filter_answerable_requests(
    requests: DataFrame, judgements: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the requests for which at least one of the documents is judged relevant."""
    relevant_pairs = lookup_join(
        judgements.filter("relevant"),
        documents.select("source"),
        ["source"],
        "request_id",
        "inner",
    )
    return requests.join(
        relevant_pairs.select("request_id").distinct(), "request_id", "semi"
    )


def compute_hit_rates(
    requests: DataFrame, hits: DataFrame, judgements: DataFrame
) -> DataFrame:
    """Return one row of ``HIT_RATE_TYPES`` metrics. A request is a miss if no retrieved file is judged relevant."""
    ranks = (
        requests.select("request_id")
        .join(hits.join(judgements, JUDGEMENT_KEY), "request_id", "left")
        .groupBy("request_id")
        .agg(
            F.min(when(col("relevant"), col("hit_rank"))).alias("rank"),
            count("relevant").alias("verdicts"),
        )
    )
    return ranks.selectExpr(
        "count(*) AS requests",
        "count_if(rank = 1) AS first_hits",
        "count(rank) AS hits",
        "count_if(verdicts = 0) AS unjudged",
        "try_divide(count(rank), count(*)) AS hit_rate",
        "avg(coalesce(1 / rank, 0)) AS mean_reciprocal_rank",
    )
