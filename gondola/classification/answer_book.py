"""Storage for classification results: raw model calls, accepted answers, rejects and abandoned products."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gondola.classification import answers
from gondola.classification.pending import distinct_products
from gondola.classification.retries import GAVE_UP
from gondola.classification.salvage import with_salvage
from gondola.operators.joins import find_new_rows
from gondola.operators.merge import insert_if_absent
from gondola.session import materialize, repartition_small_scan
from gondola.sources import files, tables
from gondola.sources.lakehouse import (
    ABANDONED,
    CLASSIFIED,
    MODEL_CALLS,
    REJECTS,
    Lakehouse,
)
from gondola.sources.schemas import CLASSIFIED_COLUMNS, MODEL_CALL_COLUMNS


@dataclass(frozen=True)
class AnswerStore:
    """Manages a lakehouse's stored model calls and the answer and reject tables derived from them.

    If ``salvage`` is set, complete records recovered from malformed responses also count as answers.
    """

    spark: SparkSession
    lakehouse: Lakehouse
    salvage: bool = False

    def create_tables(self) -> None:
        """Create the classification tables if they do not exist."""
        for name, columns, comment in (
            (CLASSIFIED, CLASSIFIED_COLUMNS, "The accepted answer for each product"),
            (MODEL_CALLS, MODEL_CALL_COLUMNS, "Raw model responses"),
            (
                REJECTS,
                "call_id bigint, product string, reason string, response string",
                "Failed answers",
            ),
            (
                ABANDONED,
                "product string, attempts int",
                "Products that are no longer sent to the model",
            ),
        ):
            tables.create(
                self.spark, self.lakehouse.table(name), columns, comment=comment
            )

    def read(self, table_name: str) -> DataFrame:
        """Read the current contents of a lakehouse table."""
        return self.lakehouse.read(self.spark, table_name)

    def unsettled(self, products: DataFrame) -> DataFrame:
        """Return the distinct non-null products that are neither classified nor abandoned."""
        resolved_products = (
            self.read(ABANDONED)
            .select("product")
            .union(self.read(CLASSIFIED).select("item"))
        )
        return find_new_rows(
            resolved_products, distinct_products(products), ["product"]
        )

    def last_call_id(self) -> int | None:
        """Return the highest stored call id, or None if there are no calls."""
        return self.read(MODEL_CALLS).agg(F.max("call_id")).first()[0]

    def calls_after(self, call_id: int | None) -> DataFrame:
        """Return stored calls with an id greater than ``call_id``, or all calls if it is None."""
        calls = self.read(MODEL_CALLS)
        return self._readable(
            calls if call_id is None else calls.where(col("call_id") > call_id)
        )

    def unfiled_calls(self) -> DataFrame:
        """Return stored calls whose answers and rejects have not been written yet."""
        return self._calls_in(self._unfiled_files())

    def file_stored_calls(self) -> None:
        """Append new answers and rejects from all unprocessed calls, parsing each response once."""
        if unprocessed_files := self._unfiled_files():
            calls = materialize(answers.with_records(self._calls_in(unprocessed_files)))
            insert_if_absent(
                answers.accepted_answers(calls).drop("call_id"),
                self.lakehouse.table(CLASSIFIED),
                ["item"],
            )
            self.file_rejects(calls)
            files.add_note(
                self.spark,
                self.lakehouse.checkpoint(MODEL_CALLS),
                "\n".join(unprocessed_files),
            )

    def file_rejects(self, calls: DataFrame) -> None:
        """Record the products that the calls failed to classify, skipping rejects that are already stored."""
        insert_if_absent(
            answers.rejected_products(calls),
            self.lakehouse.table(REJECTS),
            ["call_id", "product"],
        )

    def abandon(self, outcomes: DataFrame) -> None:
        """Record abandoned products so that later runs do not incur model costs retrying them."""
        abandoned = outcomes.where(col("outcome") == GAVE_UP).select(
            "product", "attempts"
        )
        insert_if_absent(abandoned, self.lakehouse.table(ABANDONED), ["product"])

    def _unfiled_files(self) -> list[str]:
        """List unprocessed call files. Progress is tracked by file because calls may be stored out of id order."""
        checkpoint_entries = files.read_notes(
            self.spark, self.lakehouse.checkpoint(MODEL_CALLS)
        )
        return sorted(
            set(self.read(MODEL_CALLS).inputFiles()).difference(
                *map(str.splitlines, checkpoint_entries)
            )
        )

    def _calls_in(self, file_paths: list[str]) -> DataFrame:
        return self._readable(
            self.spark.read.schema(MODEL_CALL_COLUMNS).parquet(
                *map(unquote, file_paths)
            )
        )

    def _readable(self, calls: DataFrame) -> DataFrame:
        calls = repartition_small_scan(calls.select("call_id", "products", "response"))
        return with_salvage(calls) if self.salvage else calls
