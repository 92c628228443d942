"""Early warning model that predicts hypoxemia a few minutes ahead from a recording's recent vitals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    rint,
    sequence,
    when,
)

from wardflow.functions import clinical
from wardflow.functions.numeric import floor_div
from wardflow.models.logistic import (
    CrossValidationResult,
    LogisticModel,
    cross_validate,
    assign_subject_fold,
)
from wardflow.models.scaling import FEATURE_SCALES
from wardflow.operators.slices import OrderedGroups
from wardflow.settings import KEY_VITALS, Settings
from wardflow.sources.tables import READING_KEY, RECORD_KEY
from wardflow.storage.scratch import checkpointed, stage_to_parquet

MODEL_NAME = "hypoxemia_warning_model"
HORIZON_MINUTES = 15
LOOKBACK_MINUTES = 9
MINUTES_PER_BLOCK = 8192

FEATURES = ("spo2_now", *(f"{vital}_recent" for vital in KEY_VITALS))
# Features are quantised to a quarter of their spread, roughly the resolution of a monitor. Minutes with identical
# features are then aggregated into one weighted example, so training uses every minute at a bounded cost.
STEPS_PER_SPREAD = 4
NUM_FOLDS = 2
PENALTY = 1.0


def build_at_risk_features(
    readings: DataFrame, settings: Settings, minutes_per_block: int = MINUTES_PER_BLOCK
) -> DataFrame:
    """Return lookback features and the forward-looking ``hypoxemia_ahead`` label for each minute with normal SpO2.

    Each record is partitioned into time blocks for windowing, padded with overlapping rows from adjacent blocks.
    """
    minute, block = col("minutes"), col("block")
    first_block, last_block = (
        floor_div(minute + offset, minutes_per_block)
        for offset in (-HORIZON_MINUTES, LOOKBACK_MINUTES)
    )
    blocks = explode(sequence(greatest(first_block, lit(0)), last_block))
    block_readings = readings.select(*READING_KEY, *KEY_VITALS, blocks.alias("block"))
    block_readings = OrderedGroups(
        block_readings, [*RECORD_KEY, "block"], ["minutes"]
    ).distinct()

    block_window = Window.partitionBy(*RECORD_KEY, "block").orderBy("minutes")
    lookback_window = block_window.rangeBetween(-LOOKBACK_MINUTES, 0)
    rolling_means = (
        FEATURE_SCALES[vital].of(
            avg(clinical.measured_value(vital)).over(lookback_window)
        )
        for vital in KEY_VITALS
    )
    features = zip(
        FEATURES, (FEATURE_SCALES["spo2"].of(col("spo2")), *rolling_means), strict=True
    )
    next_event = expr("lead(event_minute) IGNORE NULLS").over(block_window)
    return (
        block_readings.withColumn(
            "event_minute",
            when(clinical.measured_value("spo2") < settings.hypoxemia_below, minute),
        )
        .withColumns(
            {
                name: rint(value * STEPS_PER_SPREAD) / STEPS_PER_SPREAD
                for name, value in features
            }
        )
        .withColumn(
            "hypoxemia_ahead",
            when(next_event - minute <= HORIZON_MINUTES, 1).otherwise(0),
        )
        .filter(
            (block == floor_div(minute, minutes_per_block))
            & ~clinical.is_hypoxemic(settings)
        )
        .select(*READING_KEY, *FEATURES, "hypoxemia_ahead")
    )


def train_warning_model(
    readings: DataFrame, settings: Settings
) -> tuple[DataFrame, CrossValidationResult]:
    """Return the out-of-fold ``risk`` for each minute with normal SpO2, along with the cross-validation result."""
    features_df = stage_to_parquet(
        build_at_risk_features(readings, settings)
    ).withColumn("fold", assign_subject_fold(NUM_FOLDS))
    grouped = features_df.groupBy(
        "fold", col("hypoxemia_ahead").alias("label"), *FEATURES
    )
    result = cross_validate(
        checkpointed(grouped.agg(count("*").alias("weight"))),
        FEATURES,
        NUM_FOLDS,
        PENALTY,
    )
    return (
        features_df.select(
            *READING_KEY, "hypoxemia_ahead", "fold", result.held_out_risk.alias("risk")
        ),
        result,
    )


def score_readings(
    model: LogisticModel, readings: DataFrame, settings: Settings
) -> DataFrame:
    """Use a saved model to predict the ``risk`` of upcoming hypoxemia for each minute with normal SpO2."""
    return build_at_risk_features(readings, settings).select(
        *READING_KEY, model.probability().alias("risk")
    )
