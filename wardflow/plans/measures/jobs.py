"""Jobs that compute the eight reporting measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from wardflow.operators.measures import (
    MEASURE_COLUMNS,
    all_grouping_sets,
    compute_measures_from_readings,
    compute_measures_from_star,
)
from wardflow.operators.star import (
    build_quality_dimension,
    build_time_dimension_from_readings,
)
from wardflow.plans.star.export import read_star
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.tables import read_readings
from wardflow.storage.store import Store

TIME_SLICERS = ("shift", "day_of_stay", "period")
SELF_SERVICE_SLICERS = ("risk_category", "shift", "period", "quality_flag")


def measures_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the measures over all readings."""
    return compute_measures_from_readings(
        read_readings(spark, data_dir), [()], settings
    )


def measures_by_stay_time(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the measures by shift, day of stay and period to locate deterioration. Includes empty slices."""
    readings = read_readings(spark, data_dir)
    grouping_sets = [(slicer,) for slicer in TIME_SLICERS]
    return compute_measures_from_readings(
        readings,
        grouping_sets,
        settings,
        members=build_time_dimension_from_readings(readings),
    ).select(
        coalesce(
            *(when(col(slicer).isNotNull(), slicer) for slicer in TIME_SLICERS)
        ).alias("slicer"),
        coalesce(*(col(slicer).cast("string") for slicer in TIME_SLICERS)).alias(
            "slice_value"
        ),
        *MEASURE_COLUMNS,
    )


def measures_by_patient_group(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the measures by risk category and invasive ventilation."""
    return compute_measures_from_readings(
        read_readings(spark, data_dir), [("risk_category", "invasive")], settings
    )


def measures_valid_only(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the measures over all readings with those over readings that are valid for analysis."""
    grouping_sets = all_grouping_sets(["is_valid_for_analysis"])
    measures = compute_measures_from_readings(
        read_readings(spark, data_dir),
        grouping_sets,
        settings,
        build_quality_dimension(spark),
    )
    is_valid = col("is_valid_for_analysis")
    scope = when(is_valid.isNull(), "all").when(is_valid, "valid")
    return measures.select(scope.alias("scope"), *MEASURE_COLUMNS).filter(
        col("scope").isNotNull()
    )


def measures_slicer_combinations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute the measures for every combination of self-service slicers, labelling unfiltered ones ``All``."""
    measures = compute_measures_from_readings(
        read_readings(spark, data_dir),
        all_grouping_sets(SELF_SERVICE_SLICERS),
        settings,
    )
    return measures.fillna("All", SELF_SERVICE_SLICERS)


def measures_by_ventilation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare invasive ventilation with non-invasive support by period of stay.

    If ``data_dir`` is the output store of a refresh, query the exported star schema as a reporting tool would.
    """
    release = Store(spark, data_dir).current()
    grouping_sets = [("invasive", "period")]
    if "data_model" in release:
        return compute_measures_from_star(read_star(release), grouping_sets, settings)
    return compute_measures_from_readings(
        read_readings(spark, data_dir), grouping_sets, settings
    )
