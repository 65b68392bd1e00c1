"""The load control table and reports on its log and unlog requests.

Each request has a unique, increasing ``entry_id``, a ``call_type`` of log or unlog, a ``tablename`` and a ``message``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from gondola.operators.joins import lookup_join
from gondola.operators.merge import insert_if_absent
from gondola.operators.ordering import add_row_numbers
from gondola.sources import tables
from gondola.sources.landing import is_offer_file

LOG, UNLOG = "log", "unlog"


@dataclass(frozen=True)
class LoadControl:
    """A load control table. Oversized log requests go to ``<table>_refused``, and unlogs to ``<table>_unlogs``."""

    spark: SparkSession
    table: str
    max_name_length: int = 25
    max_message_length: int = 255

    def create(self) -> None:
        """Create the tables if they do not exist."""
        schema = (
            "entry_id BIGINT COMMENT 'The request that logged the load',"
            f" tablename VARCHAR({self.max_name_length}) COMMENT 'What was loaded: a table or a landed file',"
            f" message VARCHAR({self.max_message_length}) COMMENT 'What the loader reported'"
        )
        tables.create(
            self.spark, self.table, schema, comment="Loads that are currently logged"
        )
        tables.create(
            self.spark,
            self._refused,
            "entry_id bigint, tablename string, message string, reason string",
        )
        tables.create(self.spark, self._unlogs, "entry_id bigint, tablename string")

    def entries(self) -> DataFrame:
        """Return the currently logged loads."""
        return tables.read(self.spark, self.table)

    def refusals(self) -> DataFrame:
        """Return the requests rejected for exceeding a length limit, with the reason."""
        return tables.read(self.spark, self._refused)

    def apply(self, requests: DataFrame) -> None:
        """Apply requests idempotently, with the same result as processing them sequentially by ``entry_id``.

        An unlog deletes all earlier rows for its ``tablename``, so a row is retained if and only if no later unlog has
        the same name. This avoids sorting or iterating over the requests.
        """
        self.create()
        reason = when(length("tablename") > self.max_name_length, "name_too_long").when(
            length("message") > self.max_message_length, "message_too_long"
        )
        logs = requests.where(col("call_type") == LOG).select(
            "entry_id", "tablename", "message", reason.alias("reason")
        )
        insert_if_absent(
            logs.where(col("reason").isNotNull()), self._refused, ["entry_id"]
        )

        existing = self.entries()
        unlogs = requests.where(col("call_type") == UNLOG)
        accepted = (
            logs.where(col("reason").isNull())
            .drop("reason")
            .join(existing, "entry_id", "anti")
        )
        if unlogs.isEmpty():
            tables.append(self._surviving(accepted), self.table)
        else:
            insert_if_absent(
                _latest_entry_per_table(unlogs), self._unlogs, ["entry_id"]
            )
            tables.replace(self._surviving(existing.unionByName(accepted)), self.table)

    def relog(self, loads: DataFrame, first_entry_id: int) -> None:
        """Unlog each ``tablename`` in ``loads``, then log it with its ``message``. Ids start at ``first_entry_id``."""
        requests = add_row_numbers(loads, ["tablename"], "place").select(
            "*", posexplode(lit([UNLOG, LOG])).alias("step", "call_type")
        )
        self.apply(
            requests.withColumn(
                "entry_id", first_entry_id + 2 * (col("place") - 1) + col("step")
            )
        )

    def next_entry_id(self) -> int:
        """Return an id greater than that of every request applied so far."""
        self.create()
        ids = (
            tables.read(self.spark, name).select("entry_id")
            for name in (self.table, self._refused, self._unlogs)
        )
        return (
            reduce(DataFrame.union, ids).agg(zeroifnull(F.max("entry_id"))).first()[0]
            + 1
        )

    def log(self, tablename: str, message: str | None) -> None:
        """Log a single load."""
        self._apply_one(LOG, tablename, message)

    def unlog(self, tablename: str) -> None:
        """Delete all logged loads for ``tablename``."""
        self._apply_one(UNLOG, tablename, None)

    def _apply_one(self, call_type: str, tablename: str, message: str | None) -> None:
        request = self.next_entry_id(), call_type, tablename, message
        schema = "entry_id bigint, call_type string, tablename string, message string"
        self.apply(self.spark.createDataFrame([request], schema).coalesce(1))

    def _surviving(self, entries: DataFrame) -> DataFrame:
        unlogs = _latest_entry_per_table(
            tables.read(self.spark, self._unlogs)
        ).withColumnRenamed("entry_id", "unlog_id")
        joined = lookup_join(entries, unlogs, "tablename")
        return joined.where("unlog_id IS NULL OR entry_id > unlog_id").drop("unlog_id")

    @property
    def _refused(self) -> str:
        return tables.sibling_table_name(self.table, "refused")

    @property
    def _unlogs(self) -> str:
        return tables.sibling_table_name(self.table, "unlogs")


def _latest_entry_per_table(requests: DataFrame) -> DataFrame:
    return requests.groupBy("tablename").agg(F.max("entry_id").alias("entry_id"))


def latest_state(requests: DataFrame) -> DataFrame:
    """Return the request count per ``tablename``, with the id, logged status and message of its latest request."""
    is_log = col("call_type") == LOG
    request = struct(
        "entry_id",
        is_log.alias("is_logged"),
        when(is_log, col("message")).alias("message"),
    )
    return (
        requests.where(col("call_type").isin(LOG, UNLOG) & col("tablename").isNotNull())
        .groupBy("tablename")
        .agg(count("*").alias("calls"), F.max(request).alias("last"))
        .select(
            "tablename",
            "calls",
            col("last.entry_id").alias("last_entry_id"),
            "last.is_logged",
            "last.message",
        )
    )


def compare_with_landing(files: DataFrame, requests: DataFrame) -> DataFrame:
    """Reconcile landed and logged offer files, returning each status (ok, not_logged or missing) and log entry id."""
    logged = (
        latest_state(requests.where(is_offer_file(col("tablename"))))
        .where("is_logged")
        .select(
            col("tablename").alias("file_name"), col("last_entry_id").alias("entry_id")
        )
    )
    status = (
        when(col("entry_id").isNull(), "not_logged")
        .when(col("has_landed"), "ok")
        .otherwise("missing")
    )
    return (
        files.select("file_name", lit(True).alias("has_landed"))
        .join(logged, "file_name", "full")
        .select("file_name", status.alias("file_status"), "entry_id")
    )
