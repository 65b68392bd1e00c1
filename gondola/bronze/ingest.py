"""Exactly-once streaming ingestion of landed files into the append-only bronze table.

Each load is written to its own partition, named after its micro-batch. When a restarted stream replays a batch,
existing partitions are skipped. Records that are not offers are written to ``<bronze>_quarantine``.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    greatest,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gondola.bronze.records import OFFER_SCHEMA, corrupt_records, read_records
from gondola.bronze.schema_store import (
    schema_from_profile,
    get_or_create_profile,
    get_or_create_schema,
)
from gondola.control.load_control import LoadControl
from gondola.functions import strict_json
from gondola.operators.ordering import add_running_totals, iter_batches
from gondola.sources import files as storage
from gondola.sources import tables
from gondola.sources.landing import LandingZone
from gondola.streaming.runner import drain, validate_checkpoint

LOAD_ID = "load_id"
QUARANTINE_COLUMNS = (
    "file_name string, record_no bigint, reason string, raw_text string"
)

_PROVENANCE_COLUMNS = (
    "datasource string, processed_time timestamp, _rescued_data string"
)
_LEDGER_COLUMNS = (
    "file_name string, modified_at timestamp, processed_time timestamp, load_no bigint, offers bigint,"
    " offers_so_far bigint"
)
_LANDING_ORDER = ("modified_at", "file_name")
# A load is cached on the executors while its tables are written, so the default load size scales with the cluster.
_BYTES_PER_CORE = 128 << 20

_log = logging.getLogger(__name__)


def quarantine_table_name(bronze: str) -> str:
    """Return the name of the quarantine table for records that could not be loaded into ``bronze``."""
    return tables.sibling_table_name(bronze, "quarantine")


def ledger_table_name(bronze: str) -> str:
    """Return the name of the ledger table where ``ingest_backlog`` records per-file offer counts for ``bronze``."""
    return tables.sibling_table_name(bronze, "ledger")


def ingest_offers(
    spark: SparkSession,
    landing: LandingZone,
    bronze: str,
    schema_store: str,
    checkpoint: str,
    *,
    schema: StructType | None = OFFER_SCHEMA,
    max_bytes_per_batch: int | None = None,
    control_table: str | None = None,
    after_load: Callable[[str], None] | None = None,
) -> None:
    """Load the files that have landed since the last run, then stop.

    The first run saves ``schema`` to the schema store, inferring one if it is None; later runs use the stored schema.
    Each committed file gets one entry in ``control_table``, replacing any earlier entries for that file.
    ``after_load`` is called with each load id after the rows are written and before progress is checkpointed.
    """
    target = _Bronze.prepare(spark, landing, bronze, schema_store, checkpoint, schema)

    def load_batch(files: DataFrame, batch_id: int) -> None:
        load_id = _load_id(batch_id)
        with target.parsed(files) as records:
            target.add(records, load_id, control_table)
        if after_load:
            after_load(load_id)

    drain(
        landing.stream(spark, max_bytes_per_batch or _bytes_per_load(spark)),
        load_batch,
        "ingest_offers",
        checkpoint,
    )


def ingest_backlog(
    spark: SparkSession,
    landing: LandingZone,
    bronze: str,
    schema_store: str,
    checkpoint: str,
    *,
    schema: StructType | None = OFFER_SCHEMA,
    max_bytes_per_batch: int | None = None,
    control_table: str | None = None,
    files_per_load: int = 10_000_000,
) -> None:
    """Load files like ``ingest_offers``, but strictly oldest first and with a ledger row for each file.

    The stream delivers the whole backlog as one batch, because bundles may not be in landing order. The batch is
    committed in loads, each ending with the file that reaches ``max_bytes_per_batch`` or ``files_per_load``.
    """
    target = _Bronze.prepare(spark, landing, bronze, schema_store, checkpoint, schema)
    ledger = ledger_table_name(bronze)
    tables.create(
        spark, ledger, f"{_LEDGER_COLUMNS}, {LOAD_ID} string", partition_by=LOAD_ID
    )

    def load_batch(backlog: DataFrame, batch_id: int) -> None:
        # A replayed batch must be split into the same loads, even if the requested limits have changed.
        requested_limits = (
            f"{files_per_load} {max_bytes_per_batch or _bytes_per_load(spark)}"
        )
        limits = storage.read_or_create_text(
            spark, f"{checkpoint}/load_limits/{batch_id}", lambda: requested_limits
        )
        committed_load_ids = set(tables.partitions(spark, ledger))
        for part, files in enumerate(
            _split_into_loads(backlog, *map(int, limits.split()))
        ):
            if (load_id := _load_id(batch_id, part)) not in committed_load_ids:
                with target.parsed(files) as records:
                    target.add(records, load_id, control_table)
                    tables.add_partition(
                        _build_ledger_rows(records, ledger), ledger, LOAD_ID, load_id
                    )

    drain(landing.stream(spark), load_batch, "ingest_backlog", checkpoint)


def import_history(offers: DataFrame, bronze: str) -> None:
    """Bootstrap a bronze table from offers that were ingested elsewhere, preserving all their columns."""
    spark = offers.sparkSession
    metadata_df = spark.createDataFrame([], f"{_PROVENANCE_COLUMNS}, {LOAD_ID} string")
    tables.create(
        spark,
        bronze,
        offers.unionByName(metadata_df, allowMissingColumns=True).schema,
        partition_by=LOAD_ID,
    )
    tables.add_partition(offers, bronze, LOAD_ID, "history")


@dataclass(frozen=True)
class _Bronze:
    """Ingestion target: a bronze table, its quarantine table and the schema used to parse incoming files."""

    table: str
    schema: StructType
    from_loose_files: bool
    checkpoint: str

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        landing: LandingZone,
        table: str,
        schema_store: str,
        checkpoint: str,
        schema: StructType | None,
    ) -> "_Bronze":
        stored_schema = get_or_create_schema(
            spark,
            schema_store,
            lambda: schema
            or schema_from_profile(
                get_or_create_profile(landing.read(spark), schema_store)
            ),
        )
        tables.create(
            spark,
            table,
            f"{stored_schema.toDDL()}, {_PROVENANCE_COLUMNS}, {LOAD_ID} string",
            partition_by=LOAD_ID,
        )
        tables.create(
            spark,
            quarantine_table_name(table),
            f"{QUARANTINE_COLUMNS}, {LOAD_ID} string",
            partition_by=LOAD_ID,
        )
        validate_checkpoint(spark, table, checkpoint)
        return cls(table, stored_schema, not landing.bundled, checkpoint)

    @contextmanager
    def parsed(self, files: DataFrame) -> Iterator[DataFrame]:
        """Yield the parsed records, cached so that the files are parsed only once for all target tables."""
        # With unbundled files, a task may get one huge file, or a few dozen too small to fill a Parquet file.
        records = read_records(files, self.schema, rebalance=self.from_loose_files)
        rescued_data = strict_json.build_json_object(col("unmatched"))
        records = (
            records.withColumn("_rescued_data", rescued_data)
            .drop("unmatched")
            .persist()
        )
        try:
            yield records
        finally:
            records.unpersist()

    def add(self, records: DataFrame, load_id: str, control_table: str | None) -> None:
        offers = records.where(col("offer").isNotNull()).select(
            "offer.*",
            col("file_name").alias("datasource"),
            "processed_time",
            "_rescued_data",
        )
        tables.add_partition(
            corrupt_records(records).hint("rebalance"),
            quarantine_table_name(self.table),
            LOAD_ID,
            load_id,
        )
        tables.add_partition(offers, self.table, LOAD_ID, load_id)
        if control_table:
            self._log_files(
                records, load_id, LoadControl(records.sparkSession, control_table)
            )

    def _log_files(
        self, records: DataFrame, load_id: str, control: LoadControl
    ) -> None:
        # Persist the first entry id so that a replayed load issues identical requests, making it idempotent.
        path = f"{self.checkpoint}/first_entry_id/{load_id}"
        first_id = int(
            storage.read_or_create_text(
                control.spark, path, lambda: str(control.next_entry_id())
            )
        )
        log_entries = records.groupBy("file_name").agg(
            format_string("loaded %d", count("offer"))
        )
        control.relog(log_entries.toDF("tablename", "message"), first_id)
        if (
            rejected_count := control.refusals()
            .where(col("entry_id") >= first_id)
            .count()
        ):
            _log.warning(
                "The entries for %d files of load %s were refused by %s.",
                rejected_count,
                load_id,
                control.table,
            )


def _bytes_per_load(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _BYTES_PER_CORE


def _load_id(batch_id: int, part: int = 0) -> str:
    return f"b{batch_id:09d}p{part:06d}"


def _split_into_loads(
    files: DataFrame, max_files: int, max_bytes: int
) -> Iterable[DataFrame]:
    """Split files into loads by cumulative byte size. A minimum weight per file also caps the file count per load."""
    min_weight = max(max_bytes // max_files, 1)
    weight = greatest(octet_length("body"), lit(min_weight))
    load_size = min(min_weight * max_files, max_bytes)
    file_weights = files.select(*_LANDING_ORDER, weight.alias("weight"))
    if file_weights.agg(zeroifnull(F.sum("weight"))).first()[0] <= load_size:
        return [files]
    cumulative_weights = add_running_totals(
        file_weights, _LANDING_ORDER, {"reach": col("weight")}
    )
    offsets = cumulative_weights.select(
        "file_name", (col("reach") - col("weight") + 1).alias("place")
    )
    return iter_batches(
        files.join(offsets, "file_name").sort("place"), "place", load_size
    )


def _build_ledger_rows(records: DataFrame, ledger: str) -> DataFrame:
    """Build one ledger row per file in a load, continuing the ledger's sequence numbers and running totals."""
    prior_file_count, prior_offer_count = (
        tables.read(records.sparkSession, ledger)
        .agg(count("*"), F.sum("offers"))
        .first()
    )
    offer_counts = records.groupBy(*_LANDING_ORDER, "processed_time").agg(
        count("offer").alias("offers")
    )
    return add_running_totals(
        offer_counts,
        _LANDING_ORDER,
        {"load_no": lit(1), "offers_so_far": col("offers")},
    ).withColumns(
        {
            "load_no": col("load_no") + prior_file_count,
            "offers_so_far": col("offers_so_far") + (prior_offer_count or 0),
        }
    )
