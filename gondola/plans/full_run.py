"""Orchestration of the end-to-end pipeline, from landing files to the feature table, and optional downstream jobs."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from gondola.bronze.ingest import ingest_backlog, ingest_offers
from gondola.bronze.records import OFFER_SCHEMA
from gondola.classification.classifiers import Classifier
from gondola.classification.job import ClassificationJob
from gondola.features.table import publish_features, register_features
from gondola.plans.derived_tables import DERIVED_TABLES
from gondola.silver.merge import merge_into_silver
from gondola.sources.lakehouse import BRONZE, LOAD_CONTROL, Lakehouse
from gondola.sources.landing import LandingZone

JOBS = ("ingest", "silver", "classify", "features")
# These run only on request. "publish" merges into the feature table, whereas "features" overwrites it.
OPTIONAL_JOBS = ("publish", *DERIVED_TABLES)
# Also runs only on request. Resubmits products without a valid classification to the model.
REPAIR_JOB = "reclassify"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """The outcome and duration of a job run."""

    job: str
    seconds: float
    error: Exception | None = None

    def __str__(self) -> str:
        status = f"failed: {self.error}" if self.error else "succeeded"
        return f"{self.job} ({self.seconds:.1f} s) {status}"


def run_jobs(
    spark: SparkSession,
    lakehouse: Lakehouse,
    landing: LandingZone | None,
    classifier: Classifier | None,
    *,
    only: Collection[str] = JOBS,
    infer_schema: bool = False,
    oldest_first: bool = False,
    log_loads: bool = False,
    max_bytes_per_load: int | None = None,
    reset_silver: bool = False,
    **classification_options,
) -> list[JobReport]:
    """Run the jobs in order and return their reports. ``classification_options`` are passed to ``ClassificationJob``.

    With ``infer_schema``, the first run infers the bronze schema from the landing files. With ``oldest_first``, files
    are committed in arrival order and recorded in a ledger. With ``log_loads``, each gets an entry in the load control
    table. A load reads about ``max_bytes_per_load`` of landing files (default: 128 MiB per core).

    A failed job does not block downstream jobs: each processes whatever has been committed upstream so far, and the
    next run catches up. If no new files have arrived, a run changes no rows.
    """
    if unknown_jobs := set(only) - {*JOBS, REPAIR_JOB, *OPTIONAL_JOBS}:
        raise ValueError(f"There is no job called {', '.join(sorted(unknown_jobs))}.")
    if landing is None and "ingest" in only:
        raise ValueError("The ingest job needs a landing folder.")
    if classifier is None and needs_classifier(only):
        raise ValueError("Classifying needs a classifier.")
    lakehouse.create(spark)
    bronze_table = lakehouse.table(BRONZE)
    checkpoint = lakehouse.checkpoint(BRONZE)
    ingest = partial(
        ingest_backlog if oldest_first else ingest_offers,
        schema=None if infer_schema else OFFER_SCHEMA,
        max_bytes_per_batch=max_bytes_per_load,
        control_table=lakehouse.table(LOAD_CONTROL) if log_loads else None,
    )
    classification_job = ClassificationJob(
        lakehouse, classifier, **classification_options
    )
    jobs = {
        "ingest": lambda: ingest(
            spark, landing, bronze_table, lakehouse.schema_store, checkpoint
        ),
        "silver": lambda: merge_into_silver(spark, lakehouse, reset=reset_silver),
        "classify": lambda: classification_job.run(spark),
        REPAIR_JOB: lambda: classification_job.reclassify_invalid(spark),
        "features": lambda: register_features(spark, lakehouse),
        "publish": lambda: publish_features(spark, lakehouse),
        **{
            name: partial(refresh, spark, lakehouse, name)
            for name, refresh in DERIVED_TABLES.items()
        },
    }
    return [_run_job(name, job) for name, job in jobs.items() if name in only]


def needs_classifier(jobs: Collection[str]) -> bool:
    """Return whether any of the jobs calls the model."""
    return "classify" in jobs or REPAIR_JOB in jobs


def raise_failures(reports: list[JobReport]) -> None:
    """Raise the errors of any failed jobs as a single ``ExceptionGroup``."""
    if failed_reports := [report for report in reports if report.error]:
        job_names = ", ".join(report.job for report in failed_reports)
        raise ExceptionGroup(
            f"Failed: {job_names}", [report.error for report in failed_reports]
        )


def _run_job(name: str, job: Callable[[], None]) -> JobReport:
    start_time, error = time.monotonic(), None
    try:
        job()
    except Exception as exc:
        error = exc
    report = JobReport(name, time.monotonic() - start_time, error)
    _log.log(logging.ERROR if error else logging.INFO, "%s", report, exc_info=error)
    return report
