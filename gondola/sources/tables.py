"""Helpers for creating and writing Parquet tables in the catalog.

Overwrites write to a new directory and then update the location in the catalog. A job that fails midway therefore
leaves the old data intact, and active readers keep the files they started with. This module never deletes data:
``list_superseded_dirs`` lists what a retention job may delete. Each table assumes a single writer at a time.

Spark's in-memory catalog does not outlive its process. For schemas registered with ``sync_definitions``, DDL
statements are therefore also persisted to files and replayed by the next process.
"""

import re
import uuid
from collections.abc import Mapping
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gondola.sources import files

_BASE_LOCATION_PROPERTY = "gondola.home"
_DEFINITIONS_SETTING = "spark.gondola.definitions"


def quoted(identifier: str) -> str:
    """Backtick-quote a single-part SQL identifier if needed."""
    return (
        identifier
        if re.fullmatch(r"[a-z_][a-z0-9_]*", identifier)
        else "`" + identifier.replace("`", "``") + "`"
    )


def sql_literal(text: str) -> str:
    """Return the text as an escaped SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sibling_table_name(table: str, suffix: str) -> str:
    """Return the name ``<table>_<suffix>`` in the same schema, preserving any quoting."""
    return f"{table[:-1]}_{suffix}`" if table.endswith("`") else f"{table}_{suffix}"


def sync_definitions(spark: SparkSession, schema: str, folder: str) -> None:
    """Replay the schema's DDL from ``folder`` and persist subsequent DDL statements there."""
    conf_key = f"{_DEFINITIONS_SETTING}.{schema}"
    if spark.conf.get(conf_key, None) is None:
        for statement in files.read_notes(spark, folder):
            spark.sql(statement)
        spark.conf.set(conf_key, folder)


def create(
    spark: SparkSession,
    table: str,
    columns: StructType | str,
    *,
    partition_by: str | None = None,
    comment: str = "",
) -> None:
    """Create the table if it does not exist. ``columns`` is a schema or a DDL column list."""
    if spark.catalog.tableExists(table):
        return
    if isinstance(columns, StructType):
        columns = columns.toNullable().toDDL()
    partition_clause = (
        f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
    )
    statement = f"CREATE TABLE {table} ({columns}) USING parquet {partition_clause} COMMENT {sql_literal(comment)}"
    spark.sql(statement)
    if definitions_dir := _get_definitions_dir(spark, table):
        files.add_note(
            spark,
            definitions_dir,
            f"{statement} LOCATION {sql_literal(get_location(spark, table))}",
        )


def define_view(spark: SparkSession, view: str, query: str) -> None:
    """Create a view, or update an existing view's query while preserving its properties."""
    _record_definition(
        spark,
        view,
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {query}",
    )


def is_view(spark: SparkSession, table: str) -> bool:
    """Return whether the name refers to a view."""
    return spark.catalog.getTable(table).tableType == "VIEW"


def rename(spark: SparkSession, table: str, new_name: str) -> None:
    """Rename a table within its schema."""
    _record_definition(
        spark,
        table,
        f"ALTER TABLE {table} RENAME TO {new_name.removeprefix('spark_catalog.')}",
    )


def read(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read the table. Streams write through their own sessions, so cached file listings may be stale."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def get_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table properties."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())


def set_properties(spark: SparkSession, table: str, values: Mapping[str, str]) -> None:
    """Set the given table properties, leaving the others unchanged."""
    pairs = ", ".join(
        f"{sql_literal(name)} = {sql_literal(value)}" for name, value in values.items()
    )
    _record_definition(
        spark,
        table,
        f"ALTER {'VIEW' if is_view(spark, table) else 'TABLE'} {table} SET TBLPROPERTIES ({pairs})",
    )


def get_or_set_property(
    spark: SparkSession, table: str, name: str, first_value: str
) -> str:
    """Return a table property, initialising it to ``first_value`` if it is unset."""
    value = get_properties(spark, table).get(name)
    if value is None:
        set_properties(spark, table, {name: first_value})
    return first_value if value is None else value


def partitions(spark: SparkSession, table: str) -> list[str]:
    """Return the partition values registered in the catalog."""
    return [
        row[0].partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
    ]


def conform_to_schema(rows: DataFrame, columns: StructType) -> DataFrame:
    """Cast to the target schema by column name, filling missing columns with nulls and rejecting extra columns."""
    extra_columns = _exclude_columns(rows.schema, columns)
    if extra_columns:
        raise ValueError(
            f"The table has no column for {', '.join(extra_columns.names)}."
        )
    missing_columns = _exclude_columns(columns, rows.schema)
    exprs = {
        name: lit(None) if name in missing_columns.names else col(quoted(name))
        for name in columns.names
    }
    return rows.select(
        [
            exprs[column.name].cast(column.dataType).alias(column.name)
            for column in columns
        ]
    )


def append(rows: DataFrame, table: str, *, evolve: bool = False) -> None:
    """Append rows to the table. ``evolve`` enables schema evolution; new columns read as null in existing rows."""
    spark = rows.sparkSession
    target_schema = spark.table(table).schema
    new_columns = _exclude_columns(rows.schema, target_schema)
    if evolve and new_columns:
        _record_definition(
            spark,
            table,
            f"ALTER TABLE {table} ADD COLUMNS ({new_columns.toNullable().toDDL()})",
        )
        target_schema = spark.table(table).schema
    conform_to_schema(rows, target_schema).write.insertInto(table)


def add_partition(rows: DataFrame, table: str, partition_by: str, value: str) -> None:
    """Write the rows as a new partition unless it already exists. Idempotent, so safe to retry after a crash.

    Streams list the table's directory instead of querying the catalog, so the partition is staged elsewhere and moved
    in atomically. If a crash left it moved but unregistered, it is registered without being rewritten.
    """
    spark = rows.sparkSession
    partition_spec = _partition_clause(partition_by, value)
    if spark.sql(f"SHOW PARTITIONS {table} {partition_spec}").collect():
        return
    table_dir = get_location(spark, table)
    partition_dir = f"{table_dir}/{partition_by}={value}"
    if not files.exists(spark, partition_dir):
        staging_dir = f"{table_dir}.drafts/{uuid.uuid4().hex}"
        conform_to_schema(
            rows, spark.table(table).drop(partition_by).schema
        ).write.parquet(staging_dir)
        files.publish(spark, staging_dir, partition_dir)
    _record_definition(spark, table, f"ALTER TABLE {table} ADD {partition_spec}")


def replace(rows: DataFrame, table: str) -> None:
    """Atomically overwrite an unpartitioned table. ``rows`` may be derived from the same table."""
    spark = rows.sparkSession
    version_dir = _new_version_dir(spark, table)
    conform_to_schema(rows, spark.table(table).schema).write.parquet(version_dir)
    _record_definition(
        spark, table, f"ALTER TABLE {table} SET LOCATION {sql_literal(version_dir)}"
    )


def empty(spark: SparkSession, table: str) -> None:
    """Truncate an unpartitioned table."""
    replace(spark.table(table).limit(0), table)


def replace_partitions(rows: DataFrame, table: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows``. The overwrite is atomic per partition.

    The partition column must hold numbers or dates. ``rows`` may be derived from the same table.
    """
    spark = rows.sparkSession
    version_dir = _new_version_dir(spark, table)
    rows = conform_to_schema(rows, spark.table(table).schema).hint(
        "rebalance", partition_by
    )
    rows.write.parquet(version_dir, partitionBy=partition_by)
    existing_partitions = set(partitions(spark, table))
    add_clauses = []
    for name in files.list_subdirs(spark, version_dir):
        value = name.partition("=")[2]
        partition_spec = _partition_clause(partition_by, value)
        location = sql_literal(f"{version_dir}/{name}")
        if value in existing_partitions:
            _record_definition(
                spark,
                table,
                f"ALTER TABLE {table} {partition_spec} SET LOCATION {location}",
            )
        else:
            add_clauses.append(f"{partition_spec} LOCATION {location}")
    if add_clauses:
        _record_definition(
            spark, table, f"ALTER TABLE {table} ADD {' '.join(add_clauses)}"
        )


def list_superseded_dirs(spark: SparkSession, table: str) -> list[str]:
    """List directories of overwritten data and failed overwrites. They may be deleted while no job uses the table."""
    base_dir = get_properties(spark, table).get(_BASE_LOCATION_PROPERTY)
    if base_dir is None:
        return []
    version_dirs = [
        f"{base_dir}.versions/{name}"
        for name in files.list_subdirs(spark, f"{base_dir}.versions")
    ]
    partition_by = next(
        (
            column.name
            for column in spark.catalog.listColumns(table)
            if column.isPartition
        ),
        None,
    )
    if partition_by is None:
        return sorted({base_dir, *version_dirs} - {get_location(spark, table)})
    partition_dirs = {
        f"{path}/{name}"
        for path in version_dirs
        for name in files.list_subdirs(spark, path)
    }
    active_dirs = {
        get_location(spark, f"{table} {_partition_clause(partition_by, value)}")
        for value in partitions(spark, table)
    }
    return sorted(partition_dirs - active_dirs)


def get_location(spark: SparkSession, table_or_partition: str) -> str:
    """Return the storage location. Skips the DESCRIBE column list, since a column may also be named Location."""
    describe_rows = spark.sql(f"DESCRIBE EXTENDED {table_or_partition}").collect()
    details = dropwhile(
        lambda row: not row.col_name.startswith("# Detailed"), describe_rows
    )
    return next(row.data_type for row in details if row.col_name == "Location")


def _record_definition(spark: SparkSession, table: str, statement: str) -> None:
    spark.sql(statement)
    if definitions_dir := _get_definitions_dir(spark, table):
        files.add_note(spark, definitions_dir, statement)


def _get_definitions_dir(spark: SparkSession, table: str) -> str | None:
    schema = ".".join(re.findall(r"(?:`[^`]*`)+|[^.`]+", table)[:-1])
    return spark.conf.get(f"{_DEFINITIONS_SETTING}.{schema}", None)


def _partition_clause(partition_by: str, value: str) -> str:
    return f"PARTITION ({quoted(partition_by)} = {sql_literal(value)})"


def _exclude_columns(columns: StructType, excluded: StructType) -> StructType:
    excluded_names = {name.lower() for name in excluded.names}
    return StructType(
        [column for column in columns if column.name.lower() not in excluded_names]
    )


def _new_version_dir(spark: SparkSession, table: str) -> str:
    """Return a unique version directory path next to the table's original location."""
    base_dir = get_properties(spark, table).get(_BASE_LOCATION_PROPERTY)
    if base_dir is None:
        base_dir = get_location(spark, table)
        set_properties(spark, table, {_BASE_LOCATION_PROPERTY: base_dir})
    return f"{base_dir}.versions/{uuid.uuid4().hex}"
