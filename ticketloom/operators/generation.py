"""Generate answers with a user-supplied language model, deduplicating prompts and caching the responses."""

import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from ticketloom.functions.answers import INSTRUCTIONS, prompt, prompt_key
from ticketloom.functions.text import null_to_empty
from ticketloom.operators.joins import lookup_join
from ticketloom.operators.waves import waves
from ticketloom.retries import RetryPolicy
from ticketloom.sources.store import KeyedTable
from ticketloom.sources.workspace import materialize

TEMPERATURE = 0
ANSWER_SCHEMA = "prompt_key binary, answer string, error_message string"


class Prompt(str):
    """Prompt text that also carries the ``issue`` and ``context`` it was rendered from."""

    def __new__(cls, text: str, issue: str = "", context: str = "") -> "Prompt":
        instance = super().__new__(cls, text)
        instance.issue, instance.context = issue, context
        return instance


@dataclass(frozen=True)
class LanguageModel:
    """A user-supplied language model. Its responses are cached under its ``name``.

    ``connect(temperature=0)`` is called once per task, so clients and credentials are created on the executors. It
    returns a function that maps a prompt to a response: plain text, or a message with ``content``. At most
    ``max_tasks`` tasks run concurrently, each with up to ``threads`` calls in flight. Answers are persisted after
    about ``prompts_per_task`` prompts per task.
    """

    name: str
    connect: Callable[..., Callable[[Prompt], object]]
    threads: int = 4
    max_tasks: int | None = None
    prompts_per_task: int = 1000
    retries: RetryPolicy = RetryPolicy()

    @classmethod
    def local(
        cls, name: str, generate_fn: Callable[[Prompt], object]
    ) -> "LanguageModel":
        """Wrap a plain function that returns immediately and needs no connection."""
        return cls(
            name,
            lambda temperature: generate_fn,
            threads=1,
            prompts_per_task=1_000_000,
            retries=RetryPolicy(attempts=1),
        )

    def ask(
        self, client: Callable[[Prompt], object], request: Prompt
    ) -> tuple[str | None, str | None]:
        """Call the model and return ``(answer, error_message)``. A failure never affects other prompts."""
        try:
            response = self.retries.call(client, request)
            text = (
                response["content"]
                if isinstance(response, dict)
                else getattr(response, "content", response)
            )
            if not isinstance(text, str):
                raise TypeError(f"the reply is {type(text).__name__}, not text")
            # Spark cannot store unpaired surrogates. Encoding here limits the failure to this prompt.
            return text.encode().decode(), None
        except Exception as error:
            return None, ascii(error)


class AnswerStore:
    """A persistent response cache for one model and one set of instructions, keyed by prompt.

    Reading answers never calls the model, and a restarted job only requests the missing ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        model: LanguageModel,
        instructions: str = INSTRUCTIONS,
    ):
        self.model = model
        self.instructions = instructions
        config_hash = hashlib.sha256(
            f"{model.name}\n{instructions}".encode()
        ).hexdigest()[:16]
        self.table = KeyedTable(
            spark,
            f"{base_path}/{config_hash}",
            ["prompt_key"],
            properties={"model": model.name},
        )

    def answer(self, df: DataFrame, row_key: Column | str) -> DataFrame:
        """Add ``answer`` and ``error_message`` to a materialized DataFrame with ``issue`` and ``context`` columns."""
        keyed_df = df.withColumn("prompt_key", prompt_key("issue", "context"))
        text_cols = (null_to_empty(name).alias(name) for name in ("issue", "context"))
        prompts_df = keyed_df.select("prompt_key", *text_cols).dropDuplicates(
            ["prompt_key"]
        )
        if self.table.exists():
            self._ask(
                prompts_df.join(
                    self.table.matching(keyed_df).where(isnotnull("answer")),
                    "prompt_key",
                    "anti",
                )
            )
            responses_df = materialize(self.table.matching(keyed_df), "replies")
        else:
            self._ask(prompts_df)
            responses_df = self.table.read()
        return lookup_join(keyed_df, responses_df, ["prompt_key"], row_key).drop(
            "prompt_key"
        )

    def _ask(self, pending_df: DataFrame) -> None:
        """Generate and upsert answers in batches, so that an interruption loses at most one batch."""
        model = self.model
        num_tasks = model.max_tasks or self.table.spark.sparkContext.defaultParallelism
        for batch_df in waves(
            pending_df,
            "prompt_key",
            num_tasks * model.prompts_per_task,
            at_least=not self.table.exists(),
        ):
            prompts_df = batch_df.repartition(num_tasks, "prompt_key")
            rendered_df = prompts_df.withColumn(
                "prompt", prompt("issue", "context", self.instructions)
            )
            self.table.upsert(
                rendered_df.mapInPandas(
                    partial(_generate_replies, model), ANSWER_SCHEMA
                )
            )


def _generate_replies(
    model: LanguageModel, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    call_model = partial(model.ask, model.connect(temperature=TEMPERATURE))
    with ThreadPoolExecutor(model.threads) as pool:
        for batch in batches:
            prompts = map(Prompt, batch["prompt"], batch["issue"], batch["context"])
            responses = list(
                pool.map(call_model, prompts)
                if model.threads > 1
                else map(call_model, prompts)
            )
            yield batch[["prompt_key"]].join(
                pd.DataFrame(responses, batch.index, ["answer", "error_message"])
            )
