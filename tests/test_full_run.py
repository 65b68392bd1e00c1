import json
import subprocess
import sys
from pathlib import Path

import pytest

from gondola import cli
from gondola.bronze.ingest import import_history, ledger_table_name
from gondola.bronze.records import OFFER_SCHEMA
from gondola.classification.classifiers import keyword_classifier
from gondola.gold.sql import LATEST_PRICES
from gondola.monitoring.sql import CATALOGUE_GROWTH
from gondola.plans import queries
from gondola.plans.derived_tables import DERIVED_TABLES
from gondola.plans.full_run import OPTIONAL_JOBS, JOBS, raise_failures, run_jobs
from gondola.sources import files, snapshot, tables
from gondola.sources.lakehouse import BRONZE, CLASSIFIED, FEATURES, MODEL_CALLS, SILVER
from gondola.sources.landing import LandingZone
from gondola.sources.schemas import CATEGORIES
from tests import plain
from tests.support import (
    assert_matches_sql,
    sample_data_dir,
    sort_rows,
    rows_of,
    read_snapshot_rows,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "a1-20240501-093000.json").write_text(
        json.dumps([{"product": "Suco 1L"}, {"product": "Sabão 1kg"}])
    )
    return LandingZone(str(tmp_path))


def test_pipeline_publishes_existing_and_new_products(spark, sf_dir):
    classified = read_snapshot_rows(sf_dir, CLASSIFIED)
    landing_records = [
        record
        for file in read_snapshot_rows(sf_dir, "offer_files")
        if file["file_name"].endswith(".json")
        for record in plain.parse_file_records(file["body"])
        if isinstance(record, dict) and isinstance(record.get("product"), str)
    ]
    pending = plain.pending_products(
        [
            *landing_records,
            *read_snapshot_rows(sf_dir, BRONZE),
            *read_snapshot_rows(sf_dir, SILVER),
        ],
        classified,
    )
    item_id_pairs = [(row["item"], row["id"]) for row in classified if row["id"]]
    item_id_pairs += [(text, plain.md5(text)) for text in pending]
    item_by_id = {key: item for item, key in sorted(item_id_pairs, reverse=True)}
    existing_ids = {row["id"] for row in classified}

    rows = rows_of(queries.offers_to_features_end_to_end(spark, sf_dir))
    assert [row[:3] for row in rows] == sort_rows(
        (key, item, key not in existing_ids) for key, item in item_by_id.items()
    )
    assert all(category in CATEGORIES for _, _, is_new, category in rows if is_new)


def test_pipeline_is_idempotent(spark, lakehouse, landing):
    def run_and_capture_state():
        raise_failures(run_jobs(spark, lakehouse, landing, keyword_classifier))
        table_names = (BRONZE, SILVER, MODEL_CALLS, CLASSIFIED, FEATURES)
        return [
            (rows_of(df), set(df.inputFiles()))
            for df in (lakehouse.read(spark, name) for name in table_names)
        ]

    first_state = run_and_capture_state()
    assert [len(rows) for rows, _ in first_state] == [2, 2, 1, 2, 2]
    assert run_and_capture_state() == first_state


def test_failed_job_is_reported_and_next_run_recovers(spark, lakehouse, landing):
    reports = run_jobs(spark, lakehouse, landing, lambda request: 1 / 0)
    assert [report.job for report in reports if not report.error] == [
        "ingest",
        "silver",
        "features",
    ]
    with pytest.raises(ExceptionGroup, match="classify"):
        raise_failures(reports)
    raise_failures(
        run_jobs(
            spark, lakehouse, landing, keyword_classifier, only=["classify", "features"]
        )
    )
    assert tables.read(spark, lakehouse.table(FEATURES)).count() == 2


def test_optional_jobs_populate_their_tables(spark, awkward):
    lakehouse = snapshot.open_lakehouse(
        spark, awkward, read_only=(SILVER, CLASSIFIED, MODEL_CALLS)
    )
    import_history(snapshot.read(spark, awkward, BRONZE), lakehouse.table(BRONZE))
    raise_failures(run_jobs(spark, lakehouse, None, None, only=OPTIONAL_JOBS))
    assert all(
        spark.catalog.tableExists(lakehouse.table(name)) for name in DERIVED_TABLES
    )
    predictions_df = lakehouse.read(spark, "predicted_labels")
    assert predictions_df.columns == [
        "item",
        "marca",
        "produto_base",
        "categoria",
        "edible_score",
    ]
    pending = plain.pending_products(
        read_snapshot_rows(awkward, SILVER), read_snapshot_rows(awkward, CLASSIFIED)
    )
    assert rows_of(predictions_df.select("item")) == sort_rows(zip(pending))

    raise_failures(
        run_jobs(
            spark, lakehouse, None, None, only=["current_prices", "catalogue_growth"]
        )
    )
    assert_matches_sql(lakehouse.read(spark, "current_prices"), awkward, LATEST_PRICES)
    assert_matches_sql(
        lakehouse.read(spark, "catalogue_growth"), awkward, CATALOGUE_GROWTH
    )


def test_downstream_jobs_run_with_inferred_bronze_schema(spark, lakehouse):
    landing = snapshot.landing(sample_data_dir("sf0.001"))
    downstream_jobs = "daily_offers distinct_offers current_prices price_outliers price_history file_quality catalogue_growth"
    jobs = [*JOBS, *downstream_jobs.split()]
    raise_failures(
        run_jobs(
            spark, lakehouse, landing, keyword_classifier, only=jobs, infer_schema=True
        )
    )
    assert not lakehouse.read(spark, "current_prices").isEmpty()


@pytest.mark.parametrize(
    "moved_in",
    [False, True],
    ids=["before the load is moved in", "before it is registered"],
)
def test_downstream_jobs_count_a_crashed_load_exactly_once(
    spark, lakehouse, landing, monkeypatch, moved_in
):
    def crash_on_bronze(session, staging_path, path, publish=files.publish):
        is_bronze_load = f"{BRONZE}/load_id=" in path
        if moved_in or not is_bronze_load:
            publish(session, staging_path, path)
        if is_bronze_load:
            raise RuntimeError("staged crash")

    downstream_jobs = ["daily_category_offers", "pending_queue"]
    Path(landing.folder, "b.json").write_text(
        '{"product": "Suco 1L", "scraped_at": "2024-05-01T00:00:00Z"}'
    )
    for name in (CLASSIFIED, FEATURES):
        tables.create(spark, lakehouse.table(name), snapshot.TABLE_SCHEMAS[name])
    with monkeypatch.context() as patch:
        patch.setattr(files, "publish", crash_on_bronze)
        reports = run_jobs(
            spark, lakehouse, landing, None, only=["ingest", *downstream_jobs]
        )
    assert [report.job for report in reports if report.error] == ["ingest"]
    raise_failures(
        run_jobs(spark, lakehouse, landing, None, only=["ingest", *downstream_jobs])
    )
    offer_counts = [
        lakehouse.read(spark, name).groupBy().sum("offers").first()[0]
        for name in downstream_jobs
    ]
    assert offer_counts == [1, lakehouse.read(spark, BRONZE).count()] == [1, 3]


def test_second_process_resumes_from_state_under_lakehouse_root(
    spark, landing, tmp_path_factory
):
    root = tmp_path_factory.mktemp("lake")
    arguments = (
        f"--schema resumed --root {root} --landing {landing.folder} --offline".split()
    )
    arguments += ["--table", f"{BRONZE}=spark_catalog.resumed_raw.scraped"]
    script = "import sys; from gondola import cli, session; session.local_session(2, %r); sys.exit(cli.main())"
    spark_conf = {
        "spark.driver.extraJavaOptions": spark.conf.get("spark.driver.extraJavaOptions")
    }
    subprocess.run(
        [sys.executable, "-c", script % spark_conf, *arguments],
        check=True,
        cwd=Path(__file__).parents[1],
    )

    Path(landing.folder, "b.json").write_text(
        '{"product": "Suco 1L"}\n{"product": "Arroz 5kg"}'
    )
    assert cli.main(arguments) == 0
    expected_counts = {
        "resumed_raw.scraped": 4,
        f"resumed.{SILVER}": 3,
        f"resumed.{MODEL_CALLS}": 2,
        f"resumed.{FEATURES}": 3,
    }
    assert {
        table: tables.read(spark, table).count() for table in expected_counts
    } == expected_counts


def test_cli_runs_pipeline(spark, lakehouse, landing, capsys):
    location_args = [
        "--schema",
        lakehouse.schema,
        "--root",
        lakehouse.root,
        "--landing",
        landing.folder,
    ]
    assert cli.main([*location_args, "--offline"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    features_df = tables.read(spark, lakehouse.table(FEATURES)).select(
        "item", "categoria"
    )
    assert rows_of(features_df) == [
        ("Sabão 1kg", "Não Alimento"),
        ("Suco 1L", "Bebida"),
    ]


def test_cli_can_infer_schema_and_write_ledger(spark, lakehouse, landing):
    location_args = [
        "--schema",
        lakehouse.schema,
        "--root",
        lakehouse.root,
        "--landing",
        landing.folder,
    ]
    assert (
        cli.main(
            [*location_args, "--jobs", "ingest", "--infer-schema", "--oldest-first"]
        )
        == 0
    )
    assert lakehouse.read(spark, BRONZE).columns[:6] == [
        *OFFER_SCHEMA.names,
        "datasource",
    ]
    assert rows_of(
        tables.read(spark, ledger_table_name(lakehouse.table(BRONZE))).select(
            "load_no", "offers"
        )
    ) == [(1, 2)]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("--schema shop --landing in", "--offline"),
        ("--schema= --landing in --offline", "must not be empty"),
        ("--schema shop --offline", "needs a landing folder"),
        ("--schema shop --jobs silver gold", "no job called gold"),
    ],
    ids=["no model", "no schema", "no landing folder", "unknown job"],
)
def test_cli_rejects_missing_or_invalid_arguments(
    spark, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        cli.main([*arguments.split(), "--root", str(tmp_path)])
    assert complaint in capsys.readouterr().err.splitlines()[-1]
