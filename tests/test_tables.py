from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from gondola.operators.change_log import ChangeLog
from gondola.operators.merge import insert_if_absent, upsert
from gondola.session import default_settings, get_shared_dir
from gondola.sources import files, tables
from gondola.sources.lakehouse import Lakehouse
from tests.support import make_dataframe, rows_of

TABLE_SCHEMA = "key string, value int, part int"


@pytest.fixture
def table(lakehouse):
    return lakehouse.table("things")


@pytest.mark.parametrize(
    "names", [("", "shop", "/data"), ("main", " ", "/data"), ("main", None, "/data")]
)
def test_lakehouse_rejects_empty_names(names):
    with pytest.raises(ValueError, match="must not be empty"):
        Lakehouse(*names)


def test_shared_dir_must_be_configured_on_cluster():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    shared_dir = get_shared_dir(
        SimpleNamespace(
            conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
        )
    )
    assert [shared_dir] == checkpoint_dirs == ["hdfs:///shared"]


def test_default_settings_preserve_session_config_and_revert_on_exit(spark):
    set_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.parquet.compression.codec"
    with default_settings(spark, {set_key: "Asia/Tokyo", unset_key: "zstd"}):
        assert (spark.conf.get(set_key), spark.conf.get(unset_key)) == (
            "America/Sao_Paulo",
            "zstd",
        )
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        "America/Sao_Paulo",
        None,
    )


def test_persisted_text_is_computed_once_and_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "deep" / "value")
    assert files.read_or_create_text(spark, path, lambda: "pão") == "pão"
    assert files.read_or_create_text(spark, path, lambda: 1 / 0) == "pão"
    with pytest.raises(FileExistsError):
        files.write_text(spark, path, "other")


def test_table_properties_round_trip_special_characters(spark, table):
    tables.create(spark, table, TABLE_SCHEMA)
    text = 'd\'água \\ "x" ${spark.app.name} {0}'
    tables.set_properties(spark, table, {"note": text})
    assert tables.get_or_set_property(spark, table, "note", "unused") == text


def test_append_matches_columns_by_name_and_evolves_schema_only_when_enabled(
    spark, table
):
    tables.create(spark, table, "key string, value int")
    tables.append(make_dataframe(spark, [(1, "a")], "VALUE int, key string"), table)
    extra_column_df = make_dataframe(spark, [("b", True)], "key string, extra boolean")
    with pytest.raises(ValueError, match="extra"):
        tables.append(extra_column_df, table)
    tables.append(extra_column_df, table, evolve=True)
    assert rows_of(tables.read(spark, table)) == [("a", 1, None), ("b", None, True)]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_insert_if_absent_preserves_existing_rows_and_inserts_null_key_once(
    spark, table, partition_by
):
    tables.create(spark, table, TABLE_SCHEMA, partition_by=partition_by)
    for rows in (
        [("a", 1, 0), (None, 1, None)],
        [("a", 2, 0), ("b", 2, 0), (None, 2, None)],
        [("b", 3, 0)],
        [],
    ):
        insert_if_absent(
            make_dataframe(spark, rows, TABLE_SCHEMA),
            table,
            ["key"],
            partition_by=partition_by,
        )
    assert rows_of(tables.read(spark, table)) == [
        (None, 1, None),
        ("a", 1, 0),
        ("b", 2, 0),
    ]


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_upsert_replaces_whole_rows_and_is_idempotent(spark, table, partition_by):
    tables.create(spark, table, TABLE_SCHEMA, partition_by=partition_by)
    changes = [("a", None, 0), ("d", 4, 2)]
    for rows in ([("a", 1, 0), ("b", 2, 0), ("c", 3, 1)], changes, changes, []):
        upsert(
            make_dataframe(spark, rows, TABLE_SCHEMA),
            table,
            ["key"],
            partition_by=partition_by,
        )
    assert rows_of(tables.read(spark, table)) == [
        ("a", None, 0),
        ("b", 2, 0),
        ("c", 3, 1),
        ("d", 4, 2),
    ]


def test_upsert_does_not_rewrite_untouched_partitions(spark, table):
    def get_untouched_file_path():
        return (
            tables.read(spark, table)
            .where("key = 'c'")
            .select("_metadata.file_path")
            .first()
        )

    tables.create(spark, table, TABLE_SCHEMA, partition_by="part")
    upsert(
        make_dataframe(spark, [("a", 1, 0), ("c", 3, 1)], TABLE_SCHEMA),
        table,
        ["key"],
        partition_by="part",
    )
    original_path = get_untouched_file_path()
    upsert(
        make_dataframe(spark, [("a", 2, 0)], TABLE_SCHEMA),
        table,
        ["key"],
        partition_by="part",
    )
    assert get_untouched_file_path() == original_path


@pytest.mark.parametrize("partition_by, superseded", [(None, 2), ("part", 1)])
def test_list_superseded_dirs_returns_only_unreferenced_dirs(
    spark, table, partition_by, superseded
):
    tables.create(
        spark, table, "key string, Location string, part int", partition_by=partition_by
    )
    assert tables.list_superseded_dirs(spark, table) == []
    for rows in ([("a", "x", 0), ("b", "x", 1), ("c", "x", None)], [("a", "y", 0)]):
        upsert(
            make_dataframe(spark, rows, "key string, Location string, part int"),
            table,
            ["key"],
            partition_by=partition_by,
        )
    directories = tables.list_superseded_dirs(spark, table)
    active_files = [
        urlparse(file).path for file in tables.read(spark, table).inputFiles()
    ]
    assert len(directories) == superseded
    assert not any(
        file.startswith(f"{urlparse(directory).path}/")
        for file in active_files
        for directory in directories
    )


def test_failed_replace_leaves_table_unchanged(spark, table):
    tables.create(spark, table, "id bigint")
    tables.append(spark.range(3), table)
    failing_df = spark.range(100).withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        tables.replace(failing_df, table)
    assert rows_of(tables.read(spark, table)) == [(0,), (1,), (2,)]


def test_change_log_applies_each_batch_once_and_compacts(spark, table):
    change_log = ChangeLog(
        spark,
        table,
        ["key"],
        {"value": "sum(value)"},
        keep_if="value > 0",
        compact_after=2,
    )
    change_log.create(TABLE_SCHEMA)
    assert rows_of(change_log.read()) == []
    batches = [
        [("a", 1, 0), (None, 1, 0)],
        [("a", 2, None), ("b", 5, 1)],
        [("b", -5, 2)],
        [(None, 1, 3)],
    ]
    for batch_id in (0, 1, 1, 2, 2, 3):
        change_log.change(
            make_dataframe(spark, batches[batch_id], TABLE_SCHEMA), batch_id
        )
    assert rows_of(change_log.read()) == [(None, 2, 3), ("a", 3, None)]
    assert change_log.in_use() == [6, 7]
