import json
import os
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, concat, lit, map_keys, repeat, spark_partition_id
from pyspark.sql.types import StructType

from gondola.bronze import ingest, queries, records, schema_store
from gondola.control.load_control import LoadControl
from gondola.sources import tables
from gondola.sources.landing import LandingZone
from gondola.streaming.runner import MissingCheckpointError
from tests import plain
from tests.support import (
    assert_same_rows,
    utc_timestamp,
    fail_on_nth_call,
    make_dataframe,
    sort_rows,
    plain_json,
    rows_of,
    read_snapshot_rows,
    write_snapshot,
)


class IngestionHarness:
    """Test harness for ingesting files from an on-disk landing zone into a bronze table."""

    def __init__(self, spark, lakehouse, landing_dir):
        self.spark = spark
        self.lakehouse = lakehouse
        self.folder = landing_dir
        self.bronze = lakehouse.table("bronze")

    def land(self, name, *lines, modified=None):
        path = self.folder / name
        path.write_text(
            "\n".join(
                line if isinstance(line, str) else json.dumps(line) for line in lines
            )
        )
        if modified:
            os.utime(path, (modified, modified))

    def run(self, job=ingest.ingest_offers, checkpoint="bronze", **options):
        schema_dir = self.lakehouse.schema_store
        checkpoint_dir = self.lakehouse.checkpoint(checkpoint)
        job(
            self.spark,
            LandingZone(str(self.folder)),
            self.bronze,
            schema_dir,
            checkpoint_dir,
            **options,
        )

    def rows(self, *columns, table=None):
        return rows_of(tables.read(self.spark, table or self.bronze).select(*columns))


@pytest.fixture
def site(spark, lakehouse, tmp_path):
    return IngestionHarness(spark, lakehouse, tmp_path)


@pytest.fixture(scope="module")
def tricky(tmp_path_factory):
    # Synthetic files covering edge cases that lenient JSON parsers get wrong.
    lines = [
        '{"product": "first", "product": "last", "price": "x", "price": 1.10}',
        '{"product": "a", "product": null, "store": ""}',
        '{"price": NaN}',
        '{"a": [1, {"b": [2, 3], "c": "],"}, []], "d": {"e": {"f": 1, "g": 2}}, "h": "\\\\"}',
        '{"price": 1,}',
        '{"price": 01}',
        '{"price": 1} {"price": 2}',
        '{"price": 1}]',
        '{"product": "tab\there"}',
        '{"price": true, "store": 5, "department": ["x"], "scraped_at": 1714521600}',
        '{"price": 123456789012345678901234567890, "big": 9223372036854775808}',
        '{"pr\\u006fduct": "escaped \\ud83d\\udd25", "a.b`c": {"k": [1e2, null]}}',
        ' \t{"price": -1E-2, "scraped_at": "2024-05-01T00:00:00+05:30"}\r',
        '{"product": "a"}\r{"product": "b"}',
        '﻿{"product": "mark"}',
        "\xa0",
        "\f",
        '[{"product": "in an array"}]',
    ]
    rng = random.Random(8)
    bodies = [
        *lines,
        *(rng.choice(["\n", "\r\n"]).join(rng.sample(lines, 5)) for _ in range(20)),
    ]
    bodies += [f"[{lines[0]},\n{lines[8]}\n]\n", f"[\n{lines[0]},\n{lines[8]}\n"]
    rows = [
        (f"f{i}.json", utc_timestamp("2024-05-01"), body)
        for i, body in enumerate(bodies)
    ]
    return write_snapshot(tmp_path_factory.mktemp("tricky"), offer_files=rows)


def reference_records(sf_dir):
    for file in read_snapshot_rows(sf_dir, "offer_files"):
        if file["file_name"].endswith(".json"):
            for record_no, record in enumerate(
                plain.parse_file_records(file["body"]), 1
            ):
                yield file["file_name"], record_no, record


def cast_offer_fields(offer):
    return [
        plain.cast_field(name, offer.get(name)) for name in records.OFFER_SCHEMA.names
    ]


def get_mismatched_fields(offer):
    return {
        name: value
        for name, value in offer.items()
        if name not in records.OFFER_SCHEMA.names
        or (value is not None and plain.cast_field(name, value) is None)
    }


def test_offers_are_parsed_strictly(spark, tricky):
    expected = [
        (name, *cast_offer_fields(offer), bool(get_mismatched_fields(offer)))
        for name, _, offer in reference_records(tricky)
        if isinstance(offer, dict)
    ]
    assert_same_rows(rows_of(queries.ingest_offers_to_bronze(spark, tricky)), expected)


def test_rescued_values_round_trip(spark, tricky):
    expected = [
        (name, record_no, field, plain_json(json.dumps(value)))
        for name, record_no, offer in reference_records(tricky)
        if isinstance(offer, dict)
        for field, value in get_mismatched_fields(offer).items()
    ]
    rescued = rows_of(queries.rescue_unmatched_fields(spark, tricky).drop("reason"))
    assert [(*key, plain_json(value)) for *key, value in rescued] == sort_rows(expected)


def test_malformed_and_non_object_records_are_quarantined(spark, tricky):
    expected = [
        (name, record_no, "not_json" if record is plain.NOT_JSON else "not_object")
        for name, record_no, record in reference_records(tricky)
        if not isinstance(record, dict)
    ]
    assert rows_of(
        queries.quarantine_corrupt_records(spark, tricky).drop("raw_text")
    ) == sort_rows(expected)


def test_fuzzed_lines_match_strict_reference_parser(spark):
    # Synthetic lines: valid offers with random character insertions, substitutions and deletions.
    rng = random.Random(11)
    seeds = [
        '{"product": "\\u00e3 \\"1\\"", "price": -10.25, "store": null, "scraped_at": "2024-03-31T23:09:00-03:00"}',
        ' {"scraped_at":"2023-02-28T00:00:59.5Z","department":"","price":0,"price":7}\t',
        "{ }",
    ]
    lines = set()
    while len(lines) < 6000:
        line = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", *'{},:"\\ \t0123469.eZ-+'])
                + line[pos + rng.randrange(2) :]
            )
        lines.add(line)
    lines = sorted(filter(str.strip, lines))
    parsed_df = records.read_records(
        make_dataframe(spark, [("a.json", None, "\n".join(lines))], "offer_files")
    )
    rows = rows_of(
        parsed_df.select("record_no", "reason", map_keys("unmatched"), "offer.*")
    )
    for line, (_, reason, unmatched, *values) in zip(lines, rows, strict=True):
        offer = plain.parse_strict_json(line)
        if isinstance(offer, dict):
            assert (reason, set(unmatched or []), values) == (
                None,
                set(get_mismatched_fields(offer)),
                cast_offer_fields(offer),
            ), line
        else:
            assert reason == (
                "not_json" if offer is plain.NOT_JSON else "not_object"
            ), line


@pytest.mark.parametrize("layout", ["{}\r\n\n", "[{}]"], ids=["lines", "array"])
def test_large_file_is_parsed_in_parallel_and_preserves_record_numbers(spark, layout):
    values = [
        {"product": "x" * 150, "price": i} if i % 1000 else None for i in range(1, 8002)
    ]
    body = layout.format(
        ("," if layout == "[{}]" else "\n \n").join(map(json.dumps, values))
    )
    parsed_df = records.read_records(
        make_dataframe(spark, [("a.json", None, body)], "offer_files")
    )
    rows = rows_of(
        parsed_df.select("record_no", "offer.price", "reason", spark_partition_id())
    )
    assert [row[:3] for row in rows] == [
        (i, i, None) if value else (i, None, "not_object")
        for i, value in enumerate(values, 1)
    ]
    assert len({row[3] for row in rows}) == spark.sparkContext.defaultParallelism


def test_small_input_files_are_compacted_on_write(site):
    for i in range(400):
        site.land(f"{i}.json", {"price": i})
    site.run()
    assert site.rows("price") == list(zip(range(400)))
    assert (
        len(tables.read(site.spark, site.bronze).inputFiles())
        <= site.spark.sparkContext.defaultParallelism
    )


def test_landed_files_are_ingested_once_with_source_metadata(site):
    site.run()
    site.land(
        "loja 1+é%20-20240501-093000.json", {"product": "a", "extra": 1}, "made-up junk"
    )
    site.land("unfinished.json.tmp", {"product": "not yet"})
    site.land("empty.json")
    site.run()
    site.land(
        "years-late.json", {"product": "b"}, {"product": "b"}, modified=1_000_000_000
    )
    site.run()
    site.run()
    assert site.rows("product", "datasource", "processed_time", "_rescued_data") == [
        (
            "a",
            "loja 1+é%20-20240501-093000.json",
            utc_timestamp("2024-05-01T09:30:00"),
            '{"extra":1}',
        ),
        ("b", "years-late.json", None, None),
        ("b", "years-late.json", None, None),
    ]
    assert site.rows(
        "record_no", "raw_text", table=ingest.quarantine_table_name(site.bronze)
    ) == [(2, "made-up junk")]


@pytest.mark.parametrize(
    "crash_at_write",
    [1, 2, 3],
    ids=["before both writes", "between them", "in the next batch"],
)
def test_restart_after_crash_ingests_exactly_once(site, monkeypatch, crash_at_write):
    for i in range(3):
        site.land(f"{i}.json", {"product": str(i)}, "made-up junk")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            tables,
            "add_partition",
            fail_on_nth_call(tables.add_partition, crash_at_write),
        )
        site.run(max_bytes_per_batch=1)
    site.run(max_bytes_per_batch=1)
    assert site.rows("product") == [("0",), ("1",), ("2",)]
    assert (
        len(site.rows("file_name", table=ingest.quarantine_table_name(site.bronze)))
        == 3
    )


def test_orphaned_partition_files_do_not_create_duplicates(site):
    site.run()
    orphan_path = (
        f"{site.lakehouse.folder('tables')}/bronze/{ingest.LOAD_ID}=b000000000p000000"
    )
    make_dataframe(site.spark, [("a",)], "product string").write.parquet(orphan_path)
    site.land("a.json", {"product": "a"})
    site.run()
    assert site.rows("product", ingest.LOAD_ID) == [("a", "b000000000p000000")]


def test_missing_checkpoint_raises(site):
    site.land("a.json", {"product": "a"})
    site.run()
    with pytest.raises(MissingCheckpointError):
        site.run(checkpoint="another")


def test_later_runs_keep_the_stored_schema(site):
    site.land("a.json", {"product": "a", "stock": 1})
    site.run(schema=StructType.fromDDL("product string, stock bigint"))
    site.land("b.json", {"product": "b", "stock": 1.5, "price": 2})
    site.run()
    assert site.rows("product", "stock", "_rescued_data") == [
        ("a", 1, None),
        ("b", None, '{"price":2,"stock":1.5}'),
    ]


def test_inferred_schema_supports_all_json_types(site):
    offer = {
        "price": 1,
        "shelf": 3,
        "fresh": True,
        "tags": ["a"],
        "promo": {"leve": 3},
        "datasource": "own",
    }
    site.land(
        "a.json", offer, {"price": 2.5, "Price": 9, "shelf": "B1", "odd name": None}
    )
    site.run(schema=None)
    assert site.rows(
        "price", "shelf", "fresh", "tags", "promo", "datasource", "_rescued_data"
    ) == [
        (1.0, "3", True, ["a"], [("leve", "3")], "a.json", '{"datasource":"own"}'),
        (2.5, "B1", None, None, None, "a.json", '{"Price":9}'),
    ]


def test_inferred_column_non_null_counts_match_source(spark, sample):
    offers = [
        record for _, _, record in reference_records(sample) if isinstance(record, dict)
    ]
    mismatched = [
        get_mismatched_fields(offer).keys() & {*records.OFFER_SCHEMA.names, "Price"}
        for offer in offers
    ]
    expected_counts = Counter(
        name for offer in offers for name, value in offer.items() if value is not None
    )
    expected_counts -= Counter(name for names in mismatched for name in names)
    non_null_counts = {
        name: count
        for name, _, count in rows_of(
            queries.ingest_with_inferred_schema(spark, sample)
        )
    }
    assert non_null_counts["datasource"] == len(offers)
    assert non_null_counts["_rescued_data"] == sum(map(bool, mismatched))
    assert {name: non_null_counts[name] for name in expected_counts} == expected_counts


def test_stored_profile_is_reused(spark, tmp_path):
    def get_profile(body):
        files = make_dataframe(spark, [("a.json", None, body)], "offer_files")
        return rows_of(
            schema_store.get_or_create_profile(files, str(tmp_path)).select(
                "field_name", "data_type"
            )
        )

    assert get_profile('{"a": 1}') == get_profile('{"b": true}') == [("a", "long")]


def test_backlog_is_committed_oldest_first_across_a_crash(site, monkeypatch):
    mtime_by_file = {
        "e.json": 100,
        "c.json": 200,
        "d.json": 200,
        "b.json": 300,
        "a.json": 400,
    }
    for name, modified in mtime_by_file.items():
        site.land(
            name,
            *(["made-up junk"] if name == "d.json" else [{"product": name}] * 2),
            modified=modified,
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            tables, "add_partition", fail_on_nth_call(tables.add_partition, 5)
        )
        site.run(ingest.ingest_backlog, files_per_load=2)
    assert set(site.rows("product")) == {("e.json",), ("c.json",)}

    site.run(ingest.ingest_backlog, files_per_load=3)
    site.land("z.json", {"product": "z.json"}, modified=500)
    site.run(ingest.ingest_backlog)
    assert site.rows(
        "load_no",
        "file_name",
        "offers",
        "offers_so_far",
        table=ingest.ledger_table_name(site.bronze),
    ) == [
        (1, "e.json", 2, 2),
        (2, "c.json", 2, 4),
        (3, "d.json", 0, 4),
        (4, "b.json", 2, 6),
        (5, "a.json", 2, 8),
        (6, "z.json", 1, 9),
    ]
    assert len(site.rows("product")) == 9


def test_array_exceeding_variant_size_limit_loads_every_offer(spark):
    offer = json.dumps({"product": "x" * 10_500, "price": 1})
    body = concat(
        lit("["), repeat(lit(f"{offer},"), col("id").cast("int")), lit('{"price": 2}]')
    )
    files = spark.range(13_000, 13_001).selectExpr(
        "id", "'a.json' file_name", "timestamp(0) modified_at"
    )
    parsed_df = records.read_records(files.withColumn("body", body))
    assert 13_000 * len(offer) > 128 << 20
    assert rows_of(parsed_df.select("record_no", "offer.price")) == [
        (n, 1 + (n > 13_000)) for n in range(1, 13_002)
    ]


def test_fuzzed_arrays_match_strict_reference_parser(spark):
    # Synthetic file bodies: nested arrays with random character insertions, substitutions and deletions.
    rng, bodies = random.Random(12), set()
    seeds = [
        '[{"a": [1, {"b": "],\\""}], "c": {"d": 1, "e": {}}},\n [2, []], "x,{", null, {"f": 1, "g": 2}] ',
        "[ ]",
    ]
    while len(bodies) < 1500:
        body = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *'{}[],"\\ \n1'])
                + body[pos + rng.randrange(2) :]
            )
        bodies.add(body)
    parsed_df = records.read_records(
        make_dataframe(spark, [(body, None, body) for body in bodies], "offer_files")
    )
    expected = [
        (
            body,
            record_no,
            (
                None
                if isinstance(record, dict)
                else "not_json" if record is plain.NOT_JSON else "not_object"
            ),
        )
        for body in bodies
        for record_no, record in enumerate(plain.parse_file_records(body), 1)
    ]
    assert rows_of(
        parsed_df.dropna(subset="record_no").select("file_name", "record_no", "reason")
    ) == sort_rows(expected)


def test_values_that_a_variant_would_alter_are_rescued_losslessly(site):
    raw_fields = (
        '"huge": 0, "hu\\u0067e": 1e400, "long": '
        + "7" * 43
        + ', "half \\"": ["\\ud83d", {"a": 1, "b": 2}]'
    )
    site.land("a.json", f'[{{"product": "a", {raw_fields}}}]')
    site.run()
    assert [json.loads(rescued) for (rescued,) in site.rows("_rescued_data")] == [
        json.loads(f"{{{raw_fields}}}")
    ]


def test_schema_inference_handles_wide_records_and_special_field_names(site):
    extra_fields = {"preço": 1, "unit-price": 2, "a.b `c`": 3} | {
        f"extra_{i}": i for i in range(205)
    }
    site.land("a.json", {**extra_fields, "product": "a"}, extra_fields)
    site.run(schema=None)
    columns = "product", "_rescued_data", *map(tables.quoted, extra_fields)
    assert site.rows(*columns) == [
        (product, None, *extra_fields.values()) for product in (None, "a")
    ]


def test_backlog_is_batched_by_byte_size(site):
    for i, size in enumerate((3000, 3000, 100, 100)):
        site.land(f"{i}.json", {"product": "x" * size}, modified=100 + i)
    site.run(ingest.ingest_backlog, max_bytes_per_batch=5000)
    assert [
        load_id[-1] for _, load_id in site.rows("datasource", ingest.LOAD_ID)
    ] == list("0011")


def test_each_file_is_logged_once_after_loading_across_a_crash(site):
    control = LoadControl(site.spark, site.lakehouse.table("control"))
    site.land("a.json", {"product": "a"}, {"product": "a"})
    site.land(f"{'x' * 30}.json", {"product": "b"})
    with pytest.raises(StreamingQueryException, match="staged crash"):
        site.run(control_table=control.table, after_load=fail_on_nth_call(print, 1))
    site.run(control_table=control.table)
    assert site.rows("product") == [("a",), ("a",), ("b",)]
    assert rows_of(control.entries().drop("entry_id")) == [("a.json", "loaded 2")]
    assert rows_of(control.refusals().select("message", "reason")) == [
        ("loaded 1", "name_too_long")
    ]
