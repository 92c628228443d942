"""Outcome comparisons, correlations and sketches, all built from aggregates that are mergeable across tasks."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    rint,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    try_divide,
    when,
    xxhash64,
)

from wardflow.functions import clinical, clock
from wardflow.functions.inference import (
    effect_size_label,
    pearson_corr,
    pooled_std,
    two_sided_p_value,
)
from wardflow.functions.literals import create_literal_df
from wardflow.functions.numeric import floor_div, sample_std
from wardflow.operators.ordering import top_n_with_row_number
from wardflow.settings import KEY_VITALS, SHORT_NAMES, Settings

# Patient-level metrics in the correlation heat map, in display order.
CORRELATION_METRICS = (
    "spo2_mean",
    "spo2_std",
    "respiratory_rate_mean",
    "heart_rate_mean",
    "hypoxemia_rate",
    "monitoring_hours",
)
TOP_CORRELATIONS = 5
# Correlations closer to zero than this are floating-point noise.
NEGLIGIBLE_CORRELATION = 1e-9

QUANTILE_BANDS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Log2 of the number of hashes in a theta sketch: exact up to 16,384 patients, with 0.8% standard error above that.
SKETCH_SIZE_LOG2 = 14


def compare_outcomes(
    patients: DataFrame, value_col: str, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Compare ``value_col`` between survivors and non-survivors using Student's t-test and Cohen's d.

    The test counts patients with a non-null value (``_n``); the effect size weights by all patients of an outcome.
    """
    group_filters = {
        outcome.lower(): col("outcome") == outcome for outcome in clinical.OUTCOMES
    }
    agg_exprs = (
        expr.alias(f"{group}_{name}")
        for group, is_member in group_filters.items()
        for name, expr in (
            ("patients", count_if(is_member)),
            ("n", F.count(group)),
            ("mean", avg(group)),
            ("sd", sample_std(group)),
        )
    )
    values = patients.withColumns(
        {
            group: when(is_member, col(value_col))
            for group, is_member in group_filters.items()
        }
    )

    def compute_pooled_std(count_suffix: str) -> Column:
        return pooled_std(
            col(f"survived_{count_suffix}"),
            col("survived_sd"),
            col(f"died_{count_suffix}"),
            col("died_sd"),
        )

    difference = col("survived_mean") - col("died_mean")
    t = col("t_statistic")
    cohens_d = col("cohens_d")
    n_survived = col("survived_n").cast("double")
    n_died = col("died_n").cast("double")
    standard_error = compute_pooled_std("n") * sqrt(
        try_divide(n_survived + n_died, n_survived * n_died)
    )
    return (
        values.groupBy(*by)
        .agg(*agg_exprs)
        .withColumns(
            {
                "difference": difference,
                "t_statistic": try_divide(difference, standard_error),
            }
        )
        .withColumn("p_value", two_sided_p_value(t, n_survived + n_died - 2))
        .withColumn("cohens_d", try_divide(difference, compute_pooled_std("patients")))
        .withColumns(
            {
                "effect": effect_size_label(cohens_d),
                "significant": col("p_value") < settings.significance_level,
            }
        )
    )


def saturation_by_outcome(patients: DataFrame, settings: Settings) -> DataFrame:
    """Compare mean SpO2 by outcome (the primary analysis). The result is empty unless both outcomes occur."""
    return compare_outcomes(patients, "spo2_mean", settings).filter(
        "survived_patients > 0 AND died_patients > 0"
    )


def compare_outcomes_by_period(
    readings: DataFrame, outcomes: DataFrame, settings: Settings
) -> DataFrame:
    """Run a t-test on per-patient means for each period of stay and key vital."""
    means = readings.groupBy(
        "subject_id", clock.period(clock.hour_of_stay()).alias("period")
    ).agg(*(avg(vital).alias(vital) for vital in KEY_VITALS))
    values = means.join(outcomes, "subject_id").unpivot(
        ["period", "outcome"], list(KEY_VITALS), "vital", "mean"
    )
    all_groups = create_literal_df(
        readings.sparkSession,
        product(clock.STAY_PERIODS, KEY_VITALS),
        "period string, vital string",
    )
    values = values.dropna().unionByName(all_groups, allowMissingColumns=True)
    return compare_outcomes(values, "mean", settings, by=["period", "vital"]).select(
        "period",
        "vital",
        "survived_n",
        "died_n",
        "difference",
        "t_statistic",
        "p_value",
        "cohens_d",
    )


def estimate_time_to_hypoxemia(readings: DataFrame, settings: Settings) -> DataFrame:
    """Estimate Kaplan-Meier curves of hypoxemia-free survival, stratified by ``invasive``.

    The event is the first measured SpO2 below the threshold; other patients are censored at their last measurement.
    ``free_share`` is the estimate at the end of ``hour``, with Greenwood's standard error. Windows process one row per hour.
    """
    minute = when(col("spo2") > 0, col("minutes"))
    patients = readings.groupBy("subject_id").agg(
        bool_or(clinical.is_invasive(readings)).alias("invasive"),
        F.min(when(clinical.is_hypoxemic(settings), minute)).alias("onset"),
        F.max(minute).alias("last_seen"),
    )
    hourly = (
        patients.filter(col("last_seen").isNotNull())
        .groupBy(
            "invasive", floor_div(coalesce("onset", "last_seen"), 60).alias("hour")
        )
        .agg(
            F.count("onset").alias("onsets"),
            count_if(col("onset").isNull()).alias("censored"),
        )
    )
    window = Window.partitionBy("invasive")
    at_risk = col("at_risk")
    onsets = col("onsets")
    hourly = hourly.withColumn(
        "at_risk", F.sum(onsets + col("censored")).over(window.orderBy(desc("hour")))
    )
    survival = F.product(1 - onsets / at_risk).over(window.orderBy("hour"))
    relative_variance = F.sum(try_divide(onsets / at_risk, at_risk - onsets)).over(
        window.orderBy("hour")
    )
    standard_error = survival * sqrt(coalesce(relative_variance, lit(0.0)))
    return hourly.select(
        "invasive",
        "hour",
        at_risk,
        onsets,
        "censored",
        survival.alias("free_share"),
        standard_error.alias("standard_error"),
    )


def compute_correlations(
    df: DataFrame, variables: Sequence[str] = CORRELATION_METRICS
) -> DataFrame:
    """Compute the upper triangle of the correlation matrix, excluding rows with any missing variable.

    ``first`` and ``second`` are indices into ``variables``. The result is empty if no input row is complete.
    """
    values = df.dropna(subset=list(variables)).select(array(*variables).alias("values"))
    pairs = values.select("values", posexplode("values").alias("first", "x"))
    pairs = pairs.select(
        "first", "x", posexplode("values").alias("second", "y")
    ).filter("first <= second")
    correlation = pearson_corr("x", "y")
    names = lit(list(variables))
    return pairs.groupBy("first", "second").agg(
        get(names, "first").alias("variable_1"),
        get(names, "second").alias("variable_2"),
        F.count("*").alias("patients"),
        when(col("first") == col("second"), rint(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def correlation_matrix(
    triangle: DataFrame, variables: Sequence[str] = CORRELATION_METRICS
) -> DataFrame:
    """Pivot the output of ``compute_correlations`` into a symmetric matrix with one row and column per variable."""
    symmetric_df = triangle.withColumn(
        "variable", explode(array("variable_1", "variable_2"))
    )
    other = when(col("variable") == col("variable_1"), col("variable_2")).otherwise(
        col("variable_1")
    )
    columns = (
        F.max(when(other == name, col("correlation"))).alias(name) for name in variables
    )
    return symmetric_df.groupBy("variable", "patients").agg(*columns)


def strongest_correlations(
    triangle: DataFrame, count: int = TOP_CORRELATIONS
) -> DataFrame:
    """Return the top ``count`` pairs from ``compute_correlations`` by absolute correlation, nulls last."""
    order = F.abs("correlation").desc_nulls_last(), "first", "second"
    top_pairs = top_n_with_row_number(
        triangle.filter("first < second"), order, count, "place"
    )
    return top_pairs.select(
        "place",
        "variable_1",
        "variable_2",
        F.round("correlation", 3).alias("correlation"),
    )


def compute_vital_correlations(readings: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the key vitals per subject, using readings where all were measured."""

    def build_corr_expr(first: str, second: str) -> Column:
        correlation = pearson_corr(first, second)
        rounded = when(F.abs(correlation) < NEGLIGIBLE_CORRELATION, 0.0).otherwise(
            correlation
        )
        return rounded.alias(f"{SHORT_NAMES[first]}_{SHORT_NAMES[second]}")

    measured_df = readings.filter(" AND ".join(f"{vital} > 0" for vital in KEY_VITALS))
    coefficients = (build_corr_expr(*pair) for pair in combinations(KEY_VITALS, 2))
    return measured_df.groupBy("subject_id").agg(
        F.count("*").alias("readings"), *coefficients
    )


def estimate_patient_counts(readings: DataFrame, settings: Settings) -> DataFrame:
    """Estimate monitored and hypoxemic patients per hour of stay. Theta sketches ignore duplicates and row order."""

    def estimate_distinct(subjects: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(subjects, SKETCH_SIZE_LOG2))

    # Hash the ID first because the sketch skips empty strings.
    subject_hash = xxhash64("subject_id")
    return readings.groupBy(clock.hour_of_stay().alias("hour")).agg(
        F.count("*").alias("readings"),
        estimate_distinct(subject_hash).alias("patients"),
        estimate_distinct(when(clinical.is_hypoxemic(settings), subject_hash)).alias(
            "hypoxemic_patients"
        ),
    )


def estimate_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the measured key vitals for each period of stay."""

    def build_quantile_expr(vital: str) -> Column:
        values = clinical.measured_value(vital)
        quantiles = percentile_approx(
            values, list(QUANTILE_BANDS.values()), QUANTILE_ACCURACY
        )
        return struct(
            lit(vital).alias("vital"),
            F.count(values).alias("readings"),
            quantiles.alias("bands"),
        )

    by_period = readings.groupBy(clock.period(clock.hour_of_stay()).alias("period"))
    sketches = by_period.agg(
        array(*map(build_quantile_expr, KEY_VITALS)).alias("sketches")
    ).select("period", inline("sketches"))
    quantile_cols = (
        get("bands", index).alias(name) for index, name in enumerate(QUANTILE_BANDS)
    )
    return sketches.filter("readings > 0").select(
        "vital", "period", "readings", *quantile_cols
    )
