"""Reporting of model evaluation metrics."""

import logging

from pyspark.sql import DataFrame

from tripleweave.storage.tables import save_table

log = logging.getLogger(__name__)


def report_quality_metrics(metrics: DataFrame, table: str, output: str | None) -> None:
    """Save a single row of metrics as ``table`` and log it."""
    saved_metrics = save_table(
        metrics, table, output, "A model and its baseline, measured on held-out data"
    )
    log.info("%s: %s", table, saved_metrics.first().asDict())
