"""Models of ICU mortality based on age and mean vital signs."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from wardflow.functions.clinical import DIED, OUTCOMES
from wardflow.functions.literals import create_literal_df
from wardflow.models.logistic import (
    CrossValidationResult,
    LogisticModel,
    cross_validate,
    assign_subject_fold,
)
from wardflow.models.scaling import FEATURE_SCALES, standardise_columns
from wardflow.operators.summaries import MEAN_COLUMNS, compute_patient_means
from wardflow.storage.scratch import checkpointed

MODEL_NAME = "mortality_model"
PREDICTORS = ("age", *MEAN_COLUMNS)
NUM_FOLDS = 5
# Odds ratios use weak regularisation and are solved to full precision. The risk model uses stronger regularisation
# so that it generalises well on a small cohort.
ODDS_PENALTY, ODDS_TOLERANCE = 1.0, 1e-15
RISK_PENALTY = 5.0


def compute_odds_ratios(readings: DataFrame, register: DataFrame) -> DataFrame:
    """Compute the adjusted mortality odds ratio per standard deviation of each predictor.

    Patients with a missing predictor are excluded. The result is empty unless both outcomes are present.
    """
    patients = checkpointed(
        _with_labels(_build_predictors(readings, register)).dropna(
            subset=list(PREDICTORS)
        )
    )
    patient_count, death_count = patients.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    terms = {}
    if 0 < death_count < patient_count:
        training_df = patients.withColumns(standardise_columns(patients, PREDICTORS))
        model = LogisticModel.fit(training_df, PREDICTORS, ODDS_PENALTY, ODDS_TOLERANCE)
        terms = {"intercept": model.intercept, **model.coefficients}
    rows = [
        (term, math.exp(coefficient), patient_count)
        for term, coefficient in terms.items()
    ]
    return create_literal_df(
        readings.sparkSession, rows, "term string, odds_ratio double, patients bigint"
    )


def train_risk_model(
    readings: DataFrame, register: DataFrame
) -> tuple[DataFrame, CrossValidationResult]:
    """Train on patients with a known outcome and return their out-of-fold ``risk`` and the cross-validation result."""
    patients = _with_labels(_scale_predictors(_build_predictors(readings, register)))
    training_df = checkpointed(
        patients.withColumn("fold", assign_subject_fold(NUM_FOLDS))
    )
    result = cross_validate(training_df, PREDICTORS, NUM_FOLDS, RISK_PENALTY)
    scored = training_df.select(
        "subject_id",
        col("label").alias("died"),
        "fold",
        result.held_out_risk.alias("risk"),
    )
    return scored, result


def score_patients(
    model: LogisticModel, readings: DataFrame, register: DataFrame
) -> DataFrame:
    """Predict the mortality ``risk`` of every monitored subject using a saved risk model."""
    return _scale_predictors(_build_predictors(readings, register)).select(
        "subject_id", model.probability().alias("risk")
    )


def _build_predictors(readings: DataFrame, register: DataFrame) -> DataFrame:
    return compute_patient_means(readings).join(
        register.select("subject_id", "age", "outcome"), "subject_id", "left"
    )


def _scale_predictors(patients: DataFrame) -> DataFrame:
    return patients.withColumns(
        {
            name: FEATURE_SCALES[name.removesuffix("_mean")].of(col(name))
            for name in PREDICTORS
        }
    )


def _with_labels(patients: DataFrame) -> DataFrame:
    known_outcomes = patients.filter(col("outcome").isin(*OUTCOMES))
    return known_outcomes.withColumns(
        {"label": (col("outcome") == DIED).cast("int"), "weight": lit(1)}
    )
