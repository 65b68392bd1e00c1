"""The classification job: pending products go to a classifier, and its valid answers to the classified table.

Calls cost money and cannot be repeated with the same result, so raw responses are stored before anything reads them.
A run that was stopped is finished from those stored responses, and a classifier that raises ends the run only after all
finished calls are stored. If an executor is lost, the calls of its running tasks are made again, but each product still
gets only one row.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gondola.classification import answers, batches
from gondola.classification.answer_book import AnswerStore
from gondola.classification.classifiers import Classifier, Request
from gondola.classification.pending import (
    distinct_products,
    find_products_without_valid_answer,
)
from gondola.classification.retries import ask_until_settled
from gondola.classification.reuse import reuse_answers_by_normalized_text
from gondola.features.table import publish_answers
from gondola.operators.merge import upsert
from gondola.operators.ordering import iter_batches
from gondola.session import materialize
from gondola.sources import tables
from gondola.sources.lakehouse import (
    CLASSIFIED,
    FEATURES,
    MODEL_CALLS,
    REJECTS,
    SILVER,
    Lakehouse,
)
from gondola.sources.schemas import MODEL_CALL_COLUMNS
from gondola.streaming.runner import DEFAULT_BYTES_PER_BATCH, drain, stream_table

# Default number of sequential calls between commits, per concurrent call slot.
_MAX_SEQUENTIAL_CALLS = 256


class ClassifierError(RuntimeError):
    """The classifier raised an exception. Its earlier responses are stored, and the next run resumes from them."""


@dataclass(frozen=True)
class ClassificationJob:
    """Classifies the products in a lakehouse.

    Attributes:
        split_to_fit: Halve batches whose estimated output would exceed ``max_tokens``.
        salvage: Recover complete records from malformed responses.
        reuse_spellings: Reuse the answer of an item that differs only in case, accents or punctuation.
        max_attempts: Retry failed products within the run, and abandon them after this many responses.
            If unset, they stay pending for the next run.
        calls_in_flight: Maximum concurrent calls, by default one per core. Higher values use multiple threads per task.
        calls_per_commit: Number of batches per commit, which bounds the work lost if the application crashes.
            Defaults to a few hundred per concurrent call.
    """

    lakehouse: Lakehouse
    classifier: Classifier
    batch_size: int = batches.BATCH_SIZE
    max_tokens: int = batches.MAX_TOKENS
    instruction: str = batches.INSTRUCTION
    split_to_fit: bool = False
    salvage: bool = False
    reuse_spellings: bool = False
    max_attempts: int | None = None
    calls_in_flight: int | None = None
    calls_per_commit: int | None = None

    def __post_init__(self) -> None:
        for name in (
            "batch_size",
            "max_tokens",
            "max_attempts",
            "calls_in_flight",
            "calls_per_commit",
        ):
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be at least 1.")

    def run(self, spark: SparkSession) -> None:
        """Classify every pending silver product."""
        self.classify(self.lakehouse.read(spark, SILVER))

    def follow_silver(
        self, spark: SparkSession, max_bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH
    ) -> None:
        """Incrementally classify the products added to silver since the last streaming run, then stop.

        The stream delivers a product only once, so products whose earlier calls failed are retried first.
        """
        store = AnswerStore(spark, self.lakehouse, self.salvage)
        silver_table = self.lakehouse.table(SILVER)
        store.create_tables()
        if not store.read(REJECTS).isEmpty():
            self.classify(
                distinct_products(store.read(SILVER)).join(
                    store.unsettled(store.read(REJECTS)), "product"
                )
            )
        # A reset moves silver to a new location, which must be streamed from the start with a new checkpoint.
        location_hash = hashlib.sha256(
            tables.get_location(spark, silver_table).encode()
        ).hexdigest()
        checkpoint = f"{self.lakehouse.checkpoint(CLASSIFIED)}/{location_hash}"
        product_stream = stream_table(spark, silver_table, max_bytes_per_batch).select(
            "product"
        )
        drain(
            product_stream,
            lambda batch, _: self.classify(batch),
            "classify_arrivals",
            checkpoint,
        )

    def reclassify_invalid(self, spark: SparkSession) -> None:
        """Reclassify silver products that have only invalid classified rows and therefore never become pending.

        Valid new answers are published first and then upserted over the old rows. This order lets the next run resume
        an interrupted one from the stored responses.
        """
        store = AnswerStore(spark, self.lakehouse, self.salvage)
        store.create_tables()
        invalid_products = materialize(
            find_products_without_valid_answer(
                store.read(SILVER), store.read(CLASSIFIED)
            ).select("product")
        )

        def read_new_answers() -> DataFrame:
            return (
                answers.accepted_answers(store.unfiled_calls())
                .drop("call_id")
                .join(invalid_products.toDF("item"), "item")
            )

        self._store_calls(
            invalid_products.subtract(read_new_answers().select("item")),
            store.last_call_id(),
        )
        new_answers = materialize(read_new_answers())
        if not new_answers.isEmpty():
            publish_answers(new_answers, self.lakehouse.table(FEATURES))
            upsert(new_answers, self.lakehouse.table(CLASSIFIED), ["item"])
        store.file_stored_calls()

    def classify(self, products: DataFrame) -> None:
        """Classify the products that have no answer in the classified table or in a stored response."""
        store = AnswerStore(products.sparkSession, self.lakehouse, self.salvage)
        store.create_tables()
        store.file_stored_calls()
        if self.reuse_spellings:
            reused_answers = reuse_answers_by_normalized_text(
                store.unsettled(products), store.read(CLASSIFIED)
            )
            tables.append(reused_answers, self.lakehouse.table(CLASSIFIED))
        # Materialize because row numbering sorts, and a sort evaluates its input twice (first to sample range bounds).
        pending = materialize(store.unsettled(products))

        def run_attempt(remaining_products: DataFrame, _: int) -> DataFrame:
            last_call_id = store.last_call_id()
            self._store_calls(remaining_products, last_call_id)
            # An endpoint outage is unrelated to the product, so calls without a response do not count as attempts.
            return answers.call_results(
                store.calls_after(last_call_id).where(col("response").isNotNull())
            )

        if self.max_attempts:
            store.abandon(ask_until_settled(pending, run_attempt, self.max_attempts))
        else:
            self._store_calls(pending, store.last_call_id())
        store.file_stored_calls()

    def _store_calls(self, products: DataFrame, last_call_id: int | None) -> None:
        num_cores = products.sparkSession.sparkContext.defaultParallelism
        concurrency = self.calls_in_flight or num_cores
        calls_per_task = math.ceil(concurrency / num_cores)
        assignments = batches.assign_batches(products, self.batch_size)
        errors = products.sparkSession.sparkContext.accumulator(
            (), AddingAccumulatorParam(())
        )
        calls_per_commit = self.calls_per_commit or concurrency * _MAX_SEQUENTIAL_CALLS
        for chunk in iter_batches(
            assignments, "row_no", calls_per_commit * self.batch_size
        ):
            repartitioned = chunk.repartition(concurrency // calls_per_task, "batch_no")
            call_batches = batches.collect_batches(repartitioned).withColumn(
                "piece_no", lit(1)
            )
            if self.split_to_fit:
                call_batches = batches.split_to_fit(call_batches, self.max_tokens)
            # Reserve batch_size call IDs per batch, one for each possible sub-batch.
            call_id = (
                col("batch_no") * self.batch_size
                + col("piece_no")
                + (last_call_id or 0)
            )
            prompt = batches.prompt(batches.json_payload("products"), self.instruction)
            requests = call_batches.select(
                call_id.alias("call_id"), "products", prompt.alias("prompt")
            )
            calls = call_classifier(
                requests,
                self.classifier,
                self.max_tokens,
                lambda e: errors.add((e,)),
                calls_per_task,
            )
            tables.append(calls, self.lakehouse.table(MODEL_CALLS))
            if errors.value:
                raise ClassifierError(errors.value[0])


def call_classifier(
    requests: DataFrame,
    classifier: Classifier,
    max_tokens: int,
    on_error: Callable[[str], None],
    calls_per_task: int = 1,
) -> DataFrame:
    """Call the classifier once per row of ``call_id``, ``products`` and ``prompt``.

    Each task runs up to ``calls_per_task`` calls concurrently. If the classifier raises, the task starts no new calls,
    returns the completed ones and passes the first error to ``on_error``.
    Every action on the result repeats the calls, so write it once and read it back from storage.
    """
    schema = StructType.fromDDL(MODEL_CALL_COLUMNS)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        errors = []

        def process_request(request: dict) -> dict | None:
            called_at = datetime.now(UTC)
            try:
                completion = (
                    None
                    if errors
                    else classifier(
                        Request(request["prompt"], request["products"], max_tokens)
                    )
                )
            except Exception as error:
                errors.append(error)
                return None
            return completion and {
                **request,
                "called_at": called_at,
                **vars(completion),
            }

        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in record_batches:
                yield pa.RecordBatch.from_pylist(
                    list(filter(None, pool.map(process_request, batch.to_pylist()))),
                    arrow_schema,
                )
        if errors:
            on_error(repr(errors[0]))

    return requests.mapInArrow(process_partition, schema)
