import pytest

from gondola.control import sql
from gondola.control.load_control import LoadControl
from gondola.sources import snapshot, tables
from gondola.sources.lakehouse import LOAD_CONTROL
from tests.support import assert_matches_sql, make_dataframe, rows_of


@pytest.fixture
def control(spark, lakehouse):
    return LoadControl(spark, lakehouse.table(LOAD_CONTROL))


def test_log_unlog_and_log_again(control):
    control.log("offers", "first")
    control.log("Offers", "d'água")
    control.log("x" * 26, "too long")
    control.unlog("offers")
    control.log("offers", None)
    assert rows_of(control.entries().drop("entry_id")) == [
        ("Offers", "d'água"),
        ("offers", None),
    ]
    assert rows_of(control.refusals().select("message", "reason")) == [
        ("too long", "name_too_long")
    ]


def test_deleted_entry_ids_are_not_reused(control):
    control.log("offers", "first")
    control.unlog("offers")
    assert control.next_entry_id() == 3


def test_logging_without_deletes_does_not_rewrite_table(spark, control):
    control.log("offers", "first")
    control.log("offers", "second")
    assert rows_of(control.entries()) == [
        (1, "offers", "first"),
        (2, "offers", "second"),
    ]
    assert tables.list_superseded_dirs(spark, control.table) == []


def test_applying_requests_in_batches_is_idempotent(spark, control, awkward):
    calls_df = snapshot.read(spark, awkward, snapshot.LOAD_CONTROL_CALLS)
    for batch_filter in (
        "entry_id < 200",
        "entry_id >= 200",
        "entry_id >= 200",
        "entry_id < 200",
    ):
        control.apply(calls_df.where(batch_filter))
    assert_matches_sql(control.entries(), awkward, sql.LOGGED_LOADS)
    too_long_df = calls_df.where(
        "call_type = 'log' AND (length(tablename) > 25 OR length(message) > 255)"
    )
    assert rows_of(control.refusals().select("entry_id")) == rows_of(
        too_long_df.select("entry_id")
    )


def test_table_has_column_comments_and_enforces_length_limits(spark, control):
    control.create()
    assert all(
        column.description for column in spark.catalog.listColumns(control.table)
    )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        tables.append(
            make_dataframe(spark, [("x" * 26,)], "tablename string"), control.table
        )
