"""Load control job and reports that run against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from gondola.control import load_control
from gondola.sources import snapshot
from gondola.sources.lakehouse import LOAD_CONTROL, Lakehouse


def load_control_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all requests to a new load control table and return the remaining entries."""
    control = load_control.LoadControl(
        spark, Lakehouse.scratch(spark).table(LOAD_CONTROL)
    )
    control.apply(snapshot.read(spark, sf_dir, snapshot.LOAD_CONTROL_CALLS))
    return control.entries()


def load_control_latest_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each table or file is currently logged."""
    return load_control.latest_state(
        snapshot.read(spark, sf_dir, snapshot.LOAD_CONTROL_CALLS)
    )


def landing_vs_load_control(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile landed files against the load control log."""
    requests = snapshot.read(spark, sf_dir, snapshot.LOAD_CONTROL_CALLS)
    return load_control.compare_with_landing(
        snapshot.landing(sf_dir).read(spark), requests
    )
