"""Run the pipeline from landed files to the feature table, or any selection of jobs, with spark-submit."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gondola.classification import batches
from gondola.classification.classifiers import keyword_classifier
from gondola.classification.hosted import NAME_CONFIG_KEY, URL_CONFIG_KEY, HostedModel
from gondola.plans.full_run import (
    OPTIONAL_JOBS,
    JOBS,
    REPAIR_JOB,
    needs_classifier,
    run_jobs,
)
from gondola.sources.lakehouse import Lakehouse, Layer
from gondola.sources.landing import LandingZone


def main(argv: Sequence[str] | None = None) -> int:
    """Run the jobs and print a one-line report for each. Return exit status 1 if any job failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("gondola").getOrCreate()
    classifier = keyword_classifier if args.offline else HostedModel.from_session(spark)
    if classifier is None and needs_classifier(args.jobs):
        parser.error(f"set {URL_CONFIG_KEY} and {NAME_CONFIG_KEY}, or pass --offline")
    try:
        reports = run_jobs(
            spark,
            Lakehouse(args.catalog, args.schema, args.root, dict(args.table)),
            LandingZone(args.landing, args.bundled) if args.landing else None,
            classifier,
            only=args.jobs,
            infer_schema=args.infer_schema,
            oldest_first=args.oldest_first,
            log_loads=args.log_loads,
            max_bytes_per_load=args.max_bytes_per_load,
            reset_silver=args.reset_silver,
            batch_size=args.batch_size,
            max_tokens=args.max_tokens,
            max_attempts=args.max_attempts,
            calls_in_flight=args.calls_in_flight,
            calls_per_commit=args.calls_per_commit,
            reuse_spellings=args.reuse_spellings,
            split_to_fit=True,
            salvage=True,
        )
    except ValueError as error:
        parser.error(str(error))
    print(*reports, sep="\n")
    return int(any(report.error for report in reports))


def table_place(text: str) -> tuple[str, tuple[Layer, str]]:
    """Parse a ``NAME=CATALOG.SCHEMA.TABLE`` override into ``(default_name, (layer, table))``."""
    default_name, _, qualified_name = text.partition("=")
    catalog, schema, table = qualified_name.split(".")
    return default_name, (Layer(catalog, schema), table)


def _build_parser() -> argparse.ArgumentParser:
    epilog = f"The chain is {', '.join(JOBS)}. Further jobs: {', '.join((REPAIR_JOB, *OPTIONAL_JOBS))}."
    parser = argparse.ArgumentParser(prog="gondola", description=__doc__, epilog=epilog)
    parser.add_argument("--catalog", default="spark_catalog")
    parser.add_argument("--schema", required=True)
    parser.add_argument(
        "--root",
        required=True,
        help="shared folder for tables, checkpoints and the schema store",
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=table_place,
        metavar="NAME=CATALOG.SCHEMA.TABLE",
        help="keep a table, such as offers_bronze, elsewhere or under another name",
    )
    parser.add_argument("--landing", help="folder in which the JSON files land")
    parser.add_argument(
        "--bundled",
        action="store_true",
        help="the landing folder holds Parquet bundles of files",
    )
    parser.add_argument(
        "--jobs", nargs="+", default=JOBS, metavar="JOB", help="default: the chain"
    )
    parser.add_argument(
        "--infer-schema",
        action="store_true",
        help="on the first run, infer the columns of bronze",
    )
    parser.add_argument(
        "--oldest-first",
        action="store_true",
        help="load files in landing order and keep a ledger",
    )
    parser.add_argument(
        "--log-loads",
        action="store_true",
        help="note each loaded file in the load control table",
    )
    parser.add_argument(
        "--max-bytes-per-load",
        type=int,
        help="landed bytes per commit; default 128 MiB per core",
    )
    parser.add_argument(
        "--reset-silver", action="store_true", help="rebuild silver from all of bronze"
    )
    parser.add_argument(
        "--offline",
        action="store_true",
        help="classify by keywords instead of a hosted model",
    )
    parser.add_argument(
        "--reuse-spellings",
        action="store_true",
        help="do not ask about other spellings of an item",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        default=batches.BATCH_SIZE,
        help="products per model call",
    )
    parser.add_argument(
        "--max-tokens",
        type=int,
        default=batches.MAX_TOKENS,
        help="output limit of a model call",
    )
    parser.add_argument(
        "--max-attempts",
        type=int,
        help="give up on a product after this many failed answers",
    )
    parser.add_argument(
        "--calls-in-flight",
        type=int,
        help="most model calls at a time; default one per core",
    )
    parser.add_argument(
        "--calls-per-commit",
        type=int,
        help="model calls between two commits of their responses",
    )
    return parser
