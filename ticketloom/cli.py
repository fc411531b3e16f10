"""Train and index, serve requests, try a single request, or run one of the ready-made jobs."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from ticketloom import plans
from ticketloom.functions.form import FORM_CHOICES, FORM_FIELDS
from ticketloom.operators.chunking import Chunking
from ticketloom.operators.classifier import ForestSettings
from ticketloom.operators.features import INTAKE_NUMBERS, NUMERIC_FEATURES
from ticketloom.operators.requests import complete_requests, validate_requests
from ticketloom.operators.tickets import clean_tickets
from ticketloom.operators.triage import Triage
from ticketloom.plans.knowledge import listed_documents
from ticketloom.plans.tickets import ingest_csv_exports, ingest_workbooks
from ticketloom.plans.triage import RunSettings, run_support_pipeline
from ticketloom.schemas import TABLE_TYPES, conform_to_schema
from ticketloom.sources.markdown import read_documents
from ticketloom.sources.tables import create_local_df, repartition_small_scan
from ticketloom.sources.workbooks import read_workbook_folder
from ticketloom.sources.workspace import discarding_intermediates, materialize
from ticketloom.streaming.runtime import read_stream
from ticketloom.streaming.triage import RequestDesk

DEFAULTS = RunSettings()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("ticketloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("ticketloom").getOrCreate()
    with discarding_intermediates(spark):
        options.command(spark, options)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs by name: public functions in ``plans`` that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            if is_public and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                jobs[name] = function
    return jobs


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean, train, evaluate, index and answer, and record the run."""
    numeric_features = (
        INTAKE_NUMBERS if options.without_resolution_time else NUMERIC_FEATURES
    )
    settings = RunSettings(
        ForestSettings(
            options.trees,
            options.depth,
            numeric_features=numeric_features,
            balanced=options.balanced,
        ),
        Chunking(options.chunk_size, options.chunk_overlap),
        options.neighbours,
        options.encoder,
        options.model,
        options.channel or None,
        options.approximate,
    )
    if options.knowledge.rstrip("/").endswith(".parquet"):
        documents = listed_documents(spark.read.parquet(options.knowledge))
    else:
        documents = materialize(read_documents(spark, options.knowledge), "documents")
    run_record = run_support_pipeline(
        _load_tickets(spark, options), documents, options.out, settings
    )
    run_record.show(truncate=False, vertical=True)


def _load_tickets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.format == "csv":
        return ingest_csv_exports(spark, options.tickets, options.out)
    if options.format == "xlsx":
        tickets = ingest_workbooks(
            read_workbook_folder(spark, options.tickets), options.out
        )
        return tickets.withColumn("row_id", xxhash64("workbook_id", "sheet_row"))
    return clean_tickets(
        repartition_small_scan(
            conform_to_schema(
                spark.read.parquet(options.tickets), TABLE_TYPES["raw_tickets"]
            )
        )
    )


def _load_deployment[T](
    loader: Callable[..., T], spark: SparkSession, options: argparse.Namespace
) -> T:
    try:
        return loader(
            spark,
            options.out,
            options.encoder,
            options.model,
            options.neighbours,
            options.approximate,
        )
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(
            f"cannot start: {error}; the run command saves a model and an index"
        ) from error


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Triage the requests that arrive in a folder, with the model and index of the last run."""
    processor = _load_deployment(RequestDesk, spark, options)
    processor.start(
        read_stream(spark, options.requests, "triage_requests"), options.interval
    ).awaitTermination()
    processor.retry()


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the priority and the answer for one request."""
    values = 0, datetime.now(), *(getattr(options, field) for field in FORM_FIELDS)
    request = create_local_df(spark, [values], TABLE_TYPES["triage_requests"])
    if failed_fields := validate_requests(request).first().failed_fields:
        raise SystemExit(f"not a valid request: {failed_fields}")
    triaged = _load_deployment(Triage.open, spark, options).run(
        complete_requests(request), "request_id"
    )
    priority, answer, error = triaged.select(
        "predicted_priority", "answer", "error_message"
    ).first()
    print(f"Priority: {priority}\n\n{error or answer}")


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one ready-made job over a data folder, and show or save its result."""
    job = discover_jobs()[options.name]
    job_kwargs = {
        "out_dir": options.out,
        "encoder": options.encoder,
        "model": options.model,
    }
    job_kwargs = {
        name: value for name, value in job_kwargs.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{options.name} takes no {', '.join(sorted(unsupported))}")
    result = job(spark, options.data, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticketloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument(
            "--out",
            required=command is not _job,
            help="folder of the stored tables, model and index",
        )
        subparser.add_argument(
            "--encoder",
            type=pkgutil.resolve_name,
            metavar="MODULE:NAME",
            help="your ModelEncoder",
        )
        subparser.add_argument(
            "--model",
            type=pkgutil.resolve_name,
            metavar="MODULE:NAME",
            help="your LanguageModel",
        )
        subparser.set_defaults(command=command)
        if command is not _job:
            subparser.add_argument(
                "--neighbours",
                type=int,
                default=DEFAULTS.neighbours,
                help="chunks per context",
            )
            subparser.add_argument(
                "--approximate",
                action="store_true",
                help="search an inverted index, not all chunks",
            )
            subparser.set_defaults(encoder=DEFAULTS.encoder, model=DEFAULTS.model)
        return subparser

    run = add_command("run", _run)
    run.add_argument(
        "--tickets", required=True, help="file or folder of ticket exports"
    )
    run.add_argument(
        "--format",
        choices=("parquet", "xlsx", "csv"),
        default="parquet",
        help="format of the exports",
    )
    run.add_argument(
        "--knowledge",
        required=True,
        help="folder of Markdown files, or a .parquet listing of one",
    )
    run.add_argument(
        "--channel",
        default=DEFAULTS.channel,
        help="channel whose tickets are answered; '' for all",
    )
    run.add_argument("--trees", type=int, default=DEFAULTS.forest.num_trees)
    run.add_argument("--depth", type=int, default=DEFAULTS.forest.max_depth)
    run.add_argument(
        "--balanced", action="store_true", help="weigh all priorities equally"
    )
    run.add_argument(
        "--without-resolution-time",
        action="store_true",
        help="use only what a new ticket has",
    )
    run.add_argument("--chunk-size", type=int, default=DEFAULTS.chunking.size)
    run.add_argument("--chunk-overlap", type=int, default=DEFAULTS.chunking.overlap)

    serve = add_command("serve", _serve)
    serve.add_argument(
        "--requests",
        required=True,
        help="folder in which Parquet files of requests arrive",
    )
    serve.add_argument(
        "--interval",
        help="keep running and look for requests this often, such as '1 minute'",
    )

    ask = add_command("ask", _ask)
    ask.add_argument("short_description", metavar="TEXT", help="the issue")
    for field, choices in FORM_CHOICES.items():
        ask.add_argument(
            f"--{field.replace('_', '-')}", choices=choices, default=choices[0]
        )
    ask.add_argument("--affected-customers", type=int, default=1)
    ask.add_argument("--financial-impact", type=float, default=0.0)

    job = add_command("job", _job)
    job.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    job.add_argument("--data", required=True, help="folder of the input tables")
    job.add_argument("--save", help="new folder to write the result to as Parquet")
    return parser
