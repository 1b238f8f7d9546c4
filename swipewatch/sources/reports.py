"""Run metrics and small reports written alongside a job's tables, for users and downstream tools."""

import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources import files
from swipewatch.sources.csv_files import write_csv
from swipewatch.sources.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)


def write_figures(
    spark: SparkSession, out_dir: str, job: str, metrics: Mapping[str, Any]
) -> None:
    """Log a run's metrics, including any ``warnings``, and save them as JSON under `out_dir`."""
    log.info("%s: %s", job, metrics)
    for warning in metrics.get("warnings", ()):
        log.warning("%s: %s", job, warning)
    files.write_json(spark, _metrics_path(out_dir, job), metrics)


def read_metrics(spark: SparkSession, out_dir: str, job: str) -> dict[str, Any]:
    """Return the metrics of the job's latest completed run, or an empty dict if there is none."""
    return files.read_json(spark, _metrics_path(out_dir, job)) or {}


def reset_metrics(spark: SparkSession, out_dir: str, job: str) -> None:
    """Clear the job's metrics to mark it as incomplete after its input has changed."""
    files.write_json(spark, _metrics_path(out_dir, job), {})


def claim_output_dir(
    spark: SparkSession, out_dir: str, job: str, run_config: Mapping[str, Any]
) -> None:
    """Record the run's input and options in `out_dir`, or raise if they differ from those already recorded."""
    previous_config = read_metrics(spark, out_dir, job)
    if not previous_config:
        write_figures(spark, out_dir, job, run_config)
    elif changed_keys := [
        name for name, value in run_config.items() if previous_config.get(name) != value
    ]:
        raise ValueError(
            f"{out_dir} holds a run that differs in {' and '.join(changed_keys)}; choose a new folder"
        )


def _metrics_path(out_dir: str, job: str) -> str:
    return f"{out_dir}/reports/{job}.json"


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write an aggregated report as a single CSV file, and return it checkpointed to avoid recomputation."""
    checkpointed = checkpoint_dataframe(report)
    write_csv(checkpointed.coalesce(1), path)
    return checkpointed
