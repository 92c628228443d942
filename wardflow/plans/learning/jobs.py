"""Jobs that train models on the vitals. Models are saved to the output store for use with ``LogisticModel.load``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardflow.models import early_warning, mortality, profiles
from wardflow.models.logistic import CrossValidationResult
from wardflow.settings import DEFAULTS, Settings
from wardflow.sources.tables import read_readings, read_table
from wardflow.storage.store import Store

log = logging.getLogger(__name__)


def outcome_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mortality odds ratios for age and each mean vital, adjusted for the other predictors."""
    return mortality.compute_odds_ratios(
        read_readings(spark, data_dir), read_table(spark, data_dir, "patients")
    )


def outcome_risk_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a mortality risk model, and return each patient's out-of-fold risk score."""
    predictions, cv_result = mortality.train_risk_model(
        read_readings(spark, data_dir), read_table(spark, data_dir, "patients")
    )
    _save_model(Store(spark, out_dir), mortality.MODEL_NAME, cv_result)
    return predictions


def hypoxemia_early_warning(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a model that predicts hypoxemia within 15 minutes, and return out-of-fold risk per minute."""
    predictions, cv_result = early_warning.train_warning_model(
        read_readings(spark, data_dir), settings
    )
    _save_model(Store(spark, out_dir), early_warning.MODEL_NAME, cv_result)
    return predictions


def patient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into three respiratory profiles, as an alternative to fixed risk thresholds."""
    return profiles.cluster_respiratory_profiles(read_readings(spark, data_dir))


def _save_model(store: Store, name: str, cv_result: CrossValidationResult) -> None:
    with store.release() as draft:
        draft.write_document(name, cv_result.document())
    log.info(
        "Saved %s with a held-out area under the ROC curve of %s",
        draft.location(name),
        cv_result.held_out_auc,
    )
