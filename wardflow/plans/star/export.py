"""Export the star schema for a reporting tool."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit

from wardflow.operators.measures import build_mean_measures, build_measure_catalogue
from wardflow.operators.star import RELATIONSHIPS, StarSchema, build_orphan_report
from wardflow.session import run_concurrently
from wardflow.settings import Settings
from wardflow.storage.scratch import observe_metrics
from wardflow.storage.store import Draft, Release, Store

# Each table's type and grain. The hourly pre-aggregate is exported with the star schema but is not part of it.
MODEL_TABLES = {
    "fact_vitals": (
        "Fact",
        "One row per stored reading: a minute of one of a patient's records",
    ),
    "dim_patient": ("Dimension", "One row per patient"),
    "dim_time": ("Dimension", "One row per hour of stay"),
    "dim_quality": ("Dimension", "One row per quality mark"),
    "agg_hourly_vitals": (None, "One row per patient and hour of stay"),
}
# Sentinel for a null foreign key; it is lower than every dimension key.
NO_KEY = -1
# The fact table dominates the size of a CSV export. The fastest gzip level already removes most of that size.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class InconsistentStarError(ValueError):
    """Raised when star schema tables are inconsistent with each other."""


def export_star(
    star: StarSchema,
    store: Store,
    settings: Settings,
    file_format: str = "csv",
    **fact_aggs: Column,
) -> dict[str, Any]:
    """Publish the five tables, the measure catalogue and the model document in one release; return the row counts.

    Output goes to the store's ``export_folder``, and the counts come from the written files. Nothing is published
    if any fact row is orphaned. ``fact_aggs`` are extra aggregates to return, computed in the same pass as the count.
    The fact table's CSV files are gzip-compressed unless ``settings.compress_facts`` is disabled.
    """
    added_measures = build_mean_measures(
        "fact_vitals",
        (name for name in settings.added_vitals if name in star.fact_vitals.columns),
    )
    fact_options = GZIP if file_format == "csv" and settings.compress_facts else {}
    with store.release() as release:
        draft = release.new_export()
        writes = {
            name: partial(draft.write, name, df, file_format)
            for name, df in star.tables().items()
        }
        writes["fact_vitals"] = partial(
            write_facts, star, draft, file_format, **fact_options
        )
        run_concurrently(store.spark, writes.values())
        row_counts, fact_metrics = _collect_export_metrics(draft, fact_aggs)
        draft.write_document(
            "dax_measures", build_measure_catalogue(settings) | added_measures
        )
        draft.write_document("data_model", build_model_document(star, row_counts))
    return row_counts | fact_metrics


def read_star(release: Release) -> StarSchema:
    return StarSchema(**{name: release.read(name) for name in MODEL_TABLES})


def write_facts(
    star: StarSchema, draft: Draft, file_format: str = "parquet", **options: Any
) -> DataFrame:
    """Write the fact table and raise if a foreign key has no dimension row. ``options`` go to Spark's writer."""
    with checked_facts(star.fact_vitals, star.tables()) as facts:
        return draft.write("fact_vitals", facts, file_format, **options)


@contextmanager
def checked_facts(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield the fact table for the caller to write once. On exit, raise if a foreign key has no dimension row."""
    observed_facts, key_ranges = observe_metrics(
        facts, **{name: _key_range(key) for name, key in RELATIONSHIPS.items()}
    )
    yield observed_facts
    checks = [
        partial(
            _check_foreign_keys, facts, name, dimensions[name], *key_ranges.get[name]
        )
        for name in RELATIONSHIPS
    ]
    run_concurrently(facts.sparkSession, checks)


def build_model_document(
    star: StarSchema, row_counts: Mapping[str, int]
) -> dict[str, Any]:
    """Describe each table's type, row count, grain, columns and relationships for report authors."""
    relationships = [
        {"to": name, "key": key, "cardinality": "many-to-one"}
        for name, key in RELATIONSHIPS.items()
    ]
    tables = {
        name: {
            "type": table_type,
            "rows": row_counts[name],
            "grain": grain,
            "columns": dict(star.tables()[name].dtypes),
            "relationships": relationships if table_type == "Fact" else [],
        }
        for name, (table_type, grain) in MODEL_TABLES.items()
    }
    return {"model_name": "Ward vitals", "tables": tables}


def _collect_export_metrics(
    draft: Draft, fact_aggs: Mapping[str, Column]
) -> tuple[dict[str, int], dict[str, Any]]:
    """Return the exported row counts and fact aggregates, scanning the fact files only once."""
    if not fact_aggs:
        return draft.row_counts(MODEL_TABLES), {}
    aggregate_facts = (
        draft.read("fact_vitals").agg(count("*"), *fact_aggs.values()).first
    )
    count_other_tables = partial(
        draft.row_counts, [name for name in MODEL_TABLES if name != "fact_vitals"]
    )
    (fact_count, *agg_values), row_counts = run_concurrently(
        draft.spark, [aggregate_facts, count_other_tables]
    )
    return {"fact_vitals": fact_count, **row_counts}, dict(
        zip(fact_aggs, agg_values, strict=True)
    )


def _key_range(key: str) -> Column:
    value = coalesce(key, lit(NO_KEY))
    return array(F.min(value), F.max(value))


def _check_foreign_keys(
    facts: DataFrame,
    name: str,
    dimension: DataFrame,
    first: int | None,
    last: int | None,
) -> None:
    """Raise if any foreign key is missing from the dimension. The fact keys range from ``first`` to ``last``.

    Surrogate keys are normally contiguous. If they cover that range, no orphans exist and the fact scan is skipped.
    """
    key = RELATIONSHIPS[name]
    if (
        first is None
        or dimension.filter(col(key).between(first, last)).count() == last - first + 1
    ):
        return
    orphan_count = (
        build_orphan_report(facts, {name: dimension.select(key)}).first().orphan_rows
    )
    if orphan_count:
        raise InconsistentStarError(f"{orphan_count} facts have no row in {name}")
