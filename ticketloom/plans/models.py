"""Train, tune and evaluate the priority classifier and the text-only category and topic models."""

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    floor,
    isnotnull,
    lit,
    try_divide,
    when,
)

from ticketloom.concurrency import run_concurrently
from ticketloom.functions.form import FORM_CHOICES
from ticketloom.functions.parsing import truncate_to_month
from ticketloom.functions.text import is_blank, text_key
from ticketloom.operators.classifier import ForestSettings, PriorityModel, training_sets
from ticketloom.operators.clustering import kmeans
from ticketloom.operators.encoders import Encoder, HashedWords, embed
from ticketloom.operators.features import (
    CATEGORY_FEATURES,
    INTAKE_NUMBERS,
    LABEL,
    NUMERIC_FEATURES,
    TEXT_FEATURE,
)
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.metrics import class_counts, confusion_counts
from ticketloom.operators.requests import complete_requests
from ticketloom.operators.text_classifier import TextClassifier
from ticketloom.operators.tickets import (
    clean_tickets,
    get_latest_versions,
    has_ticket_number,
    is_training,
    side,
    with_split,
)
from ticketloom.operators.training import TrainingSet
from ticketloom.plans.tickets import split_tickets
from ticketloom.schemas import PRIORITIES, UNKNOWN
from ticketloom.sources.layout import MODEL_FOLDER
from ticketloom.sources.store import Table
from ticketloom.sources.tables import (
    read_feed,
    read_table,
    create_local_df,
    repartition_small_scan,
)
from ticketloom.sources.workspace import materialize, resolve_output_folder

MODEL_COLUMNS = ("row_id", LABEL, TEXT_FEATURE, *CATEGORY_FEATURES, *NUMERIC_FEATURES)
SCORE_TYPES = {"majority_share": "double", "accuracy": "double", "f1_score": "double"}
# Hyperparameter search uses the training buckets at or above this one as the validation set.
FIRST_VALIDATION_BUCKET = 64
# Materialized tickets are expensive to process per byte. Small files spread the load evenly across any number of cores.
TICKETS_PER_FILE = 2**17


def model_inputs(
    tickets: DataFrame, columns: Sequence[str] = (*MODEL_COLUMNS, "bucket")
) -> DataFrame:
    """Materialize ``columns`` and ``side`` of the split tickets, so cleaning runs once for both training and testing."""
    materialized = _stored(tickets.select(*columns, is_training().alias("trains")))
    return materialized.select(*columns, side(col("trains")).alias("side"))


def prepare_training_inputs(raw_tickets: DataFrame) -> DataFrame:
    """Clean and materialize only the training split of a raw ticket scan, for jobs that need no test set."""
    return _stored(
        split_tickets(raw_tickets).filter(is_training()).select(*MODEL_COLUMNS)
    )


def _stored(tickets: DataFrame) -> DataFrame:
    return materialize(tickets, "model-inputs", maxRecordsPerFile=TICKETS_PER_FILE)


def _load_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs(split_tickets(read_table(spark, data_dir, "raw_tickets")))


def priority_model_train(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the priority classifier on the training set, save it and evaluate it on the test set.

    Returns one row. ``majority_share`` is the majority-class baseline for ``accuracy``. Test rows whose priority was
    not seen in training are counted in ``skipped_rows``.
    """
    tickets = _load_model_inputs(spark, data_dir)
    model = PriorityModel.fit(tickets.filter(is_training()), settings)
    model.save(spark, f"{resolve_output_folder(spark, out_dir)}/{MODEL_FOLDER}")
    return model.evaluate(tickets.filter(~is_training())).select(
        lit(len(model.classes)).alias("classes"), "*"
    )


def holdout_priority_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities and prediction for each test ticket, for error analysis.

    ``probability`` is in class index order. Tickets whose priority was not seen in training are excluded.
    """
    tickets = _load_model_inputs(spark, data_dir)
    model = PriorityModel.fit(tickets.filter(is_training()))
    test_df = model.with_label(tickets.filter(~is_training())).dropna(subset=["label"])
    return model.score(test_df).select(
        "row_id", LABEL, "label", "probability", "prediction", "predicted_priority"
    )


def saved_model_request_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the classifier, then score all requests as a model server would.

    Requests need not be valid. ``scored`` is false only when the text or a numeric feature is missing. ``confidence``
    is the probability of the predicted priority.
    """
    model_path = f"{resolve_output_folder(spark, out_dir)}/{MODEL_FOLDER}"
    PriorityModel.fit(_load_model_inputs(spark, data_dir).filter(is_training())).save(
        spark, model_path
    )
    requests = complete_requests(read_feed(spark, data_dir, "triage_requests")).drop(
        LABEL
    )
    scores = PriorityModel.load(spark, model_path).score(requests)
    return scores.select(
        "request_id",
        isnotnull("prediction").alias("scored"),
        "predicted_priority",
        array_max("probability").alias("confidence"),
    )


def forest_param_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_counts: tuple[int, ...] = (20, 50),
    depths: tuple[int, ...] = (6, 10),
) -> DataFrame:
    """Run a grid search over tree count and depth, and save the random forest with the best F1.

    Trials use a train/validation split of the training set, reserving the test set for final evaluation.
    Returns one row per trial, also written to ``forest_trials``. Ties are broken in favour of the smaller forest.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    train_df = _load_model_inputs(spark, data_dir).filter(is_training())
    is_validation = col("bucket") >= FIRST_VALIDATION_BUCKET

    def run_trial(
        train_set: TrainingSet, num_trees: int, max_depth: int
    ) -> tuple[PriorityModel, Row]:
        model = PriorityModel.fit(train_set, ForestSettings(num_trees, max_depth))
        return (
            model,
            model.evaluate(train_df.filter(is_validation)).drop("skipped_rows").first(),
        )

    grid = sorted(product(tree_counts, depths))
    with training_sets(train_df, [~is_validation]) as (train_set,):
        trials = dict(
            zip(
                grid,
                run_concurrently(
                    spark, *(partial(run_trial, train_set, *params) for params in grid)
                ),
            )
        )
    best_params = max(grid, key=lambda params: trials[params][1].f1_score or 0)
    trials[best_params][0].save(spark, f"{out_dir}/{MODEL_FOLDER}")
    schema = {
        "num_trees": "int",
        "max_depth": "int",
        "fit_rows": "bigint",
        "validation_rows": "bigint",
    }
    rows = [
        (*params, *metrics, params == best_params)
        for params, (_, metrics) in trials.items()
    ]
    report = create_local_df(spark, rows, schema | SCORE_TYPES | {"chosen": "boolean"})
    return Table(spark, f"{out_dir}/forest_trials").replace(report)


def priority_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation to measure how much the metrics depend on the split.

    Each fold is a range of split buckets, so all versions of a ticket stay in the same fold.
    """
    tickets = _load_model_inputs(spark, data_dir)
    fold_filters = [floor(col("bucket") * folds / 100) == fold for fold in range(folds)]

    def evaluate_fold(fold: int, train_set: TrainingSet) -> tuple:
        metrics = PriorityModel.fit(train_set).evaluate(
            tickets.filter(fold_filters[fold])
        )
        return fold, *metrics.drop("skipped_rows").first()

    with training_sets(tickets, [~in_fold for in_fold in fold_filters]) as train_sets:
        rows = run_concurrently(
            spark, *(partial(evaluate_fold, *args) for args in enumerate(train_sets))
        )
    return create_local_df(
        spark,
        rows,
        {"fold": "int", "train_rows": "bigint", "test_rows": "bigint"} | SCORE_TYPES,
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine input columns by random forest feature importance.

    The 1,000 hashed text features are aggregated under ``short_description``. Importances sum to 1 unless no tree splits.
    """
    model = PriorityModel.fit(
        prepare_training_inputs(read_table(spark, data_dir, "raw_tickets"))
    )
    ranked = sorted(model.importances(), key=lambda entry: (-entry[2], entry[0]))
    schema = {
        "feature": "string",
        "slots": "int",
        "importance": "double",
        "importance_rank": "int",
    }
    return create_local_df(
        spark, [(*entry, rank) for rank, entry in enumerate(ranked, 1)], schema
    )


def resolution_time_leak_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure target leakage from resolution time, and save a classifier trained without that feature.

    Resolution time is known only after a ticket is closed. ``as_trained`` uses the actual value, ``as_served`` is the
    same model with the value set to 0 as in a new request, and ``without_time`` is trained without it.
    """
    tickets = _load_model_inputs(spark, data_dir)
    train_df = tickets.filter(is_training())
    test_df = tickets.filter(~is_training())
    leak_free_settings = ForestSettings(numeric_features=INTAKE_NUMBERS)
    baseline_model, leak_free_model = run_concurrently(
        spark,
        partial(PriorityModel.fit, train_df),
        partial(PriorityModel.fit, train_df, leak_free_settings),
    )
    leak_free_model.save(
        spark, f"{resolve_output_folder(spark, out_dir)}/{MODEL_FOLDER}"
    )

    def evaluate_variant(name: str, model: PriorityModel, df: DataFrame) -> DataFrame:
        return model.evaluate(df).select(
            lit(name).alias("variant"), "test_rows", *SCORE_TYPES
        )

    return (
        evaluate_variant("as_trained", baseline_model, test_df)
        .union(
            evaluate_variant(
                "as_served",
                baseline_model,
                test_df.withColumn("resolution_time_hours", lit(0.0)),
            )
        )
        .union(evaluate_variant("without_time", leak_free_model, test_df))
    )


def priority_time_backtest(
    spark: SparkSession, data_dir: str, test_from: str = "2024-10-01"
) -> DataFrame:
    """Train on tickets created before ``test_from`` and evaluate on the rest, by creation month.

    A random split hides model decay; declining metrics here indicate how often to retrain. Uses only the latest
    version of each ticket, and excludes tickets without a valid creation timestamp.
    """
    cleaned = clean_tickets(
        repartition_small_scan(read_table(spark, data_dir, "raw_tickets")).filter(
            has_ticket_number()
        )
    )
    latest_versions = get_latest_versions(
        cleaned.select(*MODEL_COLUMNS, "number", "exported_at", "sys_created_on")
    )
    tickets = materialize(latest_versions, "model-inputs")
    is_test = col("sys_created_on") >= lit(test_from).cast("timestamp_ntz")
    test_df = tickets.filter(is_test).withColumn(
        "created_month", truncate_to_month("sys_created_on")
    )
    monthly_metrics = PriorityModel.fit(tickets.filter(~is_test)).evaluate(
        test_df, ["created_month"]
    )
    return monthly_metrics.filter(col("test_rows") > 0).drop("skipped_rows")


def priority_balanced_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier with balanced class weights, to improve recall on Critical tickets.

    Rows with a missing or invalid priority are excluded. Returns one row per priority, with its recall on the test set.
    """
    labeled = read_table(spark, data_dir, "raw_tickets").filter(
        col(LABEL).isin(*PRIORITIES)
    )
    tickets = model_inputs(split_tickets(labeled))
    model = PriorityModel.fit(
        tickets.filter(is_training()), ForestSettings(balanced=True)
    )
    model.save(spark, f"{resolve_output_folder(spark, out_dir)}/{MODEL_FOLDER}")
    scores = (
        model.score(tickets.filter(~is_training()))
        .select(LABEL, "predicted_priority")
        .toDF("label", "prediction")
    )
    test_counts = class_counts(confusion_counts(scores)).withColumnsRenamed(
        {"class": LABEL, "actual_rows": "test_rows"}
    )
    train_counts = (
        tickets.filter(is_training()).groupBy(LABEL).agg(count("*").alias("train_rows"))
    )
    report = create_local_df(spark, zip(PRIORITIES), {LABEL: "string"}).join(
        train_counts, LABEL, "left"
    )
    return (
        report.join(test_counts, LABEL, "left")
        .fillna(0)
        .withColumn("recall", try_divide("correct_rows", "test_rows"))
    )


def category_from_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category from the description for tickets whose category is missing or not a valid form choice.

    These rows have ``role`` set to ``fill``. Test rows with a valid category have ``role`` set to ``test`` and can be
    used to measure prediction accuracy.
    """
    tickets = with_split(
        repartition_small_scan(read_table(spark, data_dir, "raw_tickets"))
    ).fillna(UNKNOWN, [TEXT_FEATURE])
    model = TextClassifier.fit(
        tickets.filter(is_training()),
        TEXT_FEATURE,
        "category",
        FORM_CHOICES["category"],
    )
    role = when(col("category").isin(*FORM_CHOICES["category"]), "test").otherwise(
        "fill"
    )
    scoring_df = tickets.withColumn("role", role).filter(
        ~is_training() | (col("role") == "fill")
    )
    return model.predict(scoring_df, "predicted_category").select(
        "row_id", "category", "role", "predicted_category"
    )


def ticket_topic_clusters(
    spark: SparkSession,
    data_dir: str,
    topics: int = 20,
    encoder: Encoder = HashedWords(),
) -> DataFrame:
    """Cluster ticket descriptions with k-means to find topics that need knowledge base articles.

    Returns one row per ticket whose description contains words. ``topic_id`` is the cluster's lowest ``row_id``, and
    ``distance`` is the squared distance to its centroid. Each distinct description is one point, weighted by its
    ticket count.
    """
    tickets = read_table(spark, data_dir, "raw_tickets").filter(~is_blank(TEXT_FEATURE))
    distinct_texts = tickets.groupBy(TEXT_FEATURE).agg(
        F.min("row_id").alias("point"), count("*").alias("weight")
    )
    join_key = text_key(TEXT_FEATURE).alias("text_key")
    embeddings = embed(distinct_texts, TEXT_FEATURE, encoder, "point")
    points = materialize(
        embeddings.select(
            lit("").alias("space"), "point", "weight", "vector", join_key
        ),
        "points",
    )
    assignments = materialize(
        kmeans(points, topics)[0].drop("space", "point", "weight"), "topics"
    )
    return lookup_join(
        tickets.select("row_id", join_key), assignments, ["text_key"], "row_id"
    ).select(
        "row_id",
        col("cluster_id").alias("topic_id"),
        col("cluster_size").alias("topic_size"),
        "distance",
    )
