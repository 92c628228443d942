"""Publish extraction results to the store."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from wardflow.operators.extraction import Extraction
from wardflow.session import run_concurrently
from wardflow.settings import VENTILATOR_VITALS
from wardflow.sources.tables import (
    SUMMARY,
    SUMMARY_SCHEMA,
    VITALS,
    VITALS_SCHEMA,
    read_csv,
)
from wardflow.storage.store import Draft, Store

QUARANTINE = "quarantined_records"

log = logging.getLogger(__name__)


def publish_extraction(
    extraction: Extraction, store: Store, with_csv: bool = False
) -> DataFrame:
    """Publish the vitals, summary and quarantine tables in one release and return the stored vitals.

    An empty extraction is not published, so it can never overwrite valid data.
    """
    if not extraction.measurement_count:
        _log_skipped(extraction.quarantine)
        log.error("No data extracted")
        return extraction.vitals

    def write_table(name: str, df: DataFrame) -> DataFrame:
        stored_df = draft.write(name, df)
        if with_csv:
            draft.write(f"{name}_csv", stored_df.drop(*VENTILATOR_VITALS), "csv")
        return stored_df

    with store.release() as draft:
        write_tasks = (
            partial(write_table, VITALS, extraction.vitals),
            partial(write_table, SUMMARY, extraction.summary),
            partial(report_skipped, draft, extraction.quarantine),
        )
        return run_concurrently(store.spark, write_tasks)[0]


def import_extraction(store: Store, vitals_csv: str, summary_csv: str) -> None:
    """Import externally extracted vitals and summary CSV files as input for a refresh."""
    with store.release() as draft:
        draft.write(VITALS, read_csv(store.spark, vitals_csv, VITALS_SCHEMA))
        draft.write(SUMMARY, read_csv(store.spark, summary_csv, SUMMARY_SCHEMA))


def report_skipped(draft: Draft, quarantine: DataFrame) -> None:
    """Write skipped records to the quarantine table and log their counts by reason."""
    _log_skipped(draft.write(QUARANTINE, quarantine))


def _log_skipped(quarantine: DataFrame) -> None:
    counts = sorted(quarantine.groupBy("reason").count().collect())
    if counts:
        log.warning(
            "Skipped unreadable records: %s",
            ", ".join(f"{count} {reason}" for reason, count in counts),
        )
