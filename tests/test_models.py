"""Validate models against a reference solution, a simple baseline on held-out patients, or their invariants."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    NAN,
    compute_roc_auc,
    assert_same_rows,
    reading,
    create_readings_df,
    collect_sorted_tuples,
    write_tables,
)
from wardflow.models import early_warning, mortality
from wardflow.models.logistic import LogisticModel
from wardflow.models.profiles import cluster_respiratory_profiles
from wardflow.operators.summaries import MEAN_COLUMNS
from wardflow.plans.learning import jobs
from wardflow.settings import DEFAULTS, KEY_VITALS
from wardflow.sources.tables import READING_KEY, read_readings, read_table, table_path
from wardflow.storage.store import Store


def compute_patient_means(data_dir: str) -> pd.DataFrame:
    vitals = pd.read_parquet(table_path(data_dir, "vital_readings")).set_index(
        "subject_id"
    )[list(KEY_VITALS)]
    patients = pd.read_parquet(table_path(data_dir, "patients")).set_index("subject_id")
    return (
        vitals.where(vitals > 0)
        .groupby("subject_id")
        .mean()
        .add_suffix("_mean")
        .join(patients)
    )


def compute_z_scores(values: pd.DataFrame) -> np.ndarray:
    return ((values - values.mean()) / values.std()).fillna(0).to_numpy()


@pytest.fixture(scope="module")
def made_up_ward(spark, tmp_path_factory) -> str:
    """Synthetic patients whose risk rises with age and respiratory rate; some lack a vital, age or known outcome."""
    rng, readings, patients = random.Random(4), [], []
    for n in range(700):
        age, rate = rng.gauss(65, 15), rng.gauss(19, 4)
        risk = 1 / (1 + math.exp(1.2 - (age - 65) / 25 - (rate - 19) / 5))
        outcome = ("Died" if rng.random() < risk else "Survived") + (
            "" if n % 50 else "?"
        )
        patients.append(
            {"subject_id": f"p{n}", "age": age if n % 15 else NAN, "outcome": outcome}
        )
        vitals = {
            "respiratory_rate": rate if n % 20 else None,
            "spo2": rng.gauss(96, 2),
            "heart_rate": 80.0,
        }
        readings += [
            reading(0, f"p{n}", **vitals),
            reading(1, f"p{n}", respiratory_rate=0.0, spo2=NAN),
        ]
    return write_tables(
        tmp_path_factory.mktemp("ward"), vital_readings=readings, patients=patients
    )


@pytest.mark.parametrize("tables", ["small_data", "awkward_data", "made_up_ward"])
def test_odds_ratios_match_newtons_method(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    patients = (
        compute_patient_means(data_dir)
        .dropna(subset=mortality.PREDICTORS)
        .query("outcome in ('Died', 'Survived')")
    )
    features = np.column_stack(
        [np.ones(len(patients)), compute_z_scores(patients[list(mortality.PREDICTORS)])]
    )
    died = (patients.outcome == "Died").to_numpy()
    penalty = np.diag([0.0, 1, 1, 1, 1])
    weights = np.zeros(5)
    for _ in range(50):
        risk = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (risk * (1 - risk)) @ features + penalty
        weights -= np.linalg.solve(
            hessian, features.T @ (risk - died) + penalty @ weights
        )

    result_df = jobs.outcome_odds_ratios(spark, data_dir)
    expected = dict(
        zip(("intercept", *mortality.PREDICTORS), np.exp(weights), strict=True)
    )
    assert dict(
        collect_sorted_tuples(result_df, "term", "odds_ratio")
    ) == pytest.approx(expected, rel=1e-7)
    assert result_df.first().patients == len(patients)


def test_mortality_model_beats_respiratory_rate_baseline_on_held_out_patients(
    spark, made_up_ward, tmp_path
):
    scored = jobs.outcome_risk_model(spark, made_up_ward, str(tmp_path)).toPandas()
    scored = scored.join(compute_patient_means(made_up_ward), "subject_id")
    held_out_auc = compute_roc_auc(scored.risk, scored.died)
    assert (
        len(scored) == 686
        and set(scored.fold) == set(range(5))
        and scored.risk.between(0, 1).all()
    )
    assert held_out_auc > compute_roc_auc(
        scored.respiratory_rate_mean.fillna(0), scored.died
    )
    assert scored.risk.mean() == pytest.approx(scored.died.mean(), abs=0.02)

    store = Store(spark, str(tmp_path))
    assert store.current().read_document(mortality.MODEL_NAME)[
        "held_out_auc"
    ] == pytest.approx(held_out_auc)
    new_readings = [
        reading(0, "calm", respiratory_rate=14.0),
        reading(0, "fast", respiratory_rate=30.0),
    ]
    model = LogisticModel.load(store, mortality.MODEL_NAME)
    patients_df = read_table(spark, made_up_ward, "patients")
    risks = dict(
        collect_sorted_tuples(
            mortality.score_patients(
                model, create_readings_df(spark, new_readings), patients_df
            )
        )
    )
    assert risks["fast"] > 2 * risks["calm"]


def test_out_of_fold_risk_has_no_label_leakage(spark, made_up_ward):
    readings_df = read_readings(spark, made_up_ward)
    patients_df = read_table(spark, made_up_ward, "patients")
    fold_df = (
        mortality.train_risk_model(readings_df, patients_df)[0]
        .where("fold = 0")
        .select("subject_id", "risk")
    )
    is_in_fold = col("subject_id").isin([row.subject_id for row in fold_df.collect()])
    relabelled_df = patients_df.withColumn(
        "outcome", when(is_in_fold, "Died").otherwise(col("outcome"))
    )
    assert_same_rows(
        mortality.train_risk_model(readings_df, relabelled_df)[0]
        .where("fold = 0")
        .select(fold_df.columns),
        fold_df,
    )


def test_early_warning_beats_current_spo2_baseline_on_held_out_patients(
    spark, small_data, tmp_path
):
    scored = (
        jobs.hypoxemia_early_warning(spark, small_data, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    scored = scored.merge(
        pd.read_parquet(table_path(small_data, "vital_readings")).drop_duplicates(
            list(READING_KEY)
        )
    )
    held_out_auc = compute_roc_auc(scored.risk, scored.hypoxemia_ahead)
    assert (
        scored.risk.between(0, 1).all()
        and (scored.groupby("subject_id").fold.nunique() == 1).all()
    )
    assert held_out_auc > compute_roc_auc(-scored.spo2, scored.hypoxemia_ahead)

    store = Store(spark, str(tmp_path))
    assert store.current().read_document(early_warning.MODEL_NAME)[
        "held_out_auc"
    ] == pytest.approx(held_out_auc)
    new_readings_df = create_readings_df(
        spark, [reading(0, "borderline", spo2=90.0), reading(0, "well", spo2=99.0)]
    )
    risks_df = early_warning.score_readings(
        LogisticModel.load(store, early_warning.MODEL_NAME), new_readings_df, DEFAULTS
    )
    assert [
        subject for _, subject in collect_sorted_tuples(risks_df, "risk", "subject_id")
    ] == ["well", "borderline"]


def test_early_warning_labels_use_fifteen_minute_horizon_across_blocks(
    spark, awkward_data
):
    readings_df = read_readings(spark, awkward_data)
    spo2 = {
        tuple(key): value or 0
        for *key, value in collect_sorted_tuples(readings_df, *READING_KEY, "spo2")
    }
    expected = [
        (
            *record,
            minute,
            any(
                0 < spo2.get((*record, minute + offset), 0) < 90
                for offset in range(1, 16)
            ),
        )
        for (*record, minute), value in spo2.items()
        if value >= 90
    ]
    small_blocks_df = early_warning.build_at_risk_features(
        readings_df, DEFAULTS, minutes_per_block=7
    )
    assert (
        collect_sorted_tuples(small_blocks_df, *READING_KEY, "hypoxemia_ahead")
        == expected
    )
    assert_same_rows(
        small_blocks_df, early_warning.build_at_risk_features(readings_df, DEFAULTS)
    )


def test_early_warning_features_do_not_leak_future_data(spark, awkward_data):
    readings_df = read_readings(spark, awkward_data)
    full_history_df = early_warning.build_at_risk_features(readings_df, DEFAULTS).where(
        "minutes <= 25"
    )
    past_only_df = early_warning.build_at_risk_features(
        readings_df.where("minutes <= 25"), DEFAULTS
    )
    assert_same_rows(
        full_history_df.drop("hypoxemia_ahead"), past_only_df.drop("hypoxemia_ahead")
    )


@pytest.mark.parametrize("tables", ["small_data", "awkward_data"])
def test_clusters_converge_and_beat_spo2_tertile_baseline(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    clusters = (
        jobs.patient_clusters(spark, data_dir)
        .toPandas()
        .sort_values(["spo2_mean", "subject_id"])
    )
    assert set(clusters.subject_id) == set(
        compute_patient_means(data_dir).dropna(subset=MEAN_COLUMNS).index
    )
    points = compute_z_scores(clusters[list(MEAN_COLUMNS)])
    labels = clusters.cluster_no.to_numpy() - 1
    distances = np.stack(
        [
            np.linalg.norm(points - points[labels == n].mean(axis=0), axis=1)
            for n in range(3)
        ],
        axis=1,
    )

    assert clusters.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert clusters.groupby("cluster_no").spo2_mean.mean().is_monotonic_increasing
    assert (clusters.distance**2).sum() <= sum(
        tertile.var(axis=0).sum() * len(tertile)
        for tertile in np.array_split(points, 3)
    )


def test_three_distinct_points_form_three_clusters(spark):
    rates = [14.0] * 20 + [22.0, 35.0]
    rows = [
        reading(0, f"p{n:02}", spo2=97.0, heart_rate=80.0, respiratory_rate=rate)
        for n, rate in enumerate(rates)
    ]
    clusters = cluster_respiratory_profiles(create_readings_df(spark, rows)).toPandas()
    assert sorted(clusters.cluster_no.value_counts()) == [1, 1, 20]
    assert clusters.distance.max() < 1e-9


def test_clustering_raises_when_not_converged(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("wardflow.models.profiles.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        jobs.patient_clusters(spark, awkward_data)
