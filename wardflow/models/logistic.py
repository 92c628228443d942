"""L2-regularised logistic regression, trained with MLlib and scored as a native column expression."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, exp, lit, pmod, when

from wardflow.session import run_concurrently
from wardflow.storage.store import Store

MAX_ITERATIONS = 200


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        features: Sequence[str],
        l2_penalty: float,
        tolerance: float = 1e-6,
    ) -> Self:
        """Fit a model by minimising the total log loss plus ``l2_penalty`` times half the sum of squared coefficients.

        ``training_df`` must contain the features, a binary ``label`` and a ``weight`` (the number of cases per row).
        If either class is absent, return an intercept-only model that predicts the smoothed base rate.
        """
        totals = training_df.agg(
            F.sum("weight"), F.sum(col("weight") * col("label"))
        ).first()
        cases, events = (total or 0 for total in totals)
        if events in (0, cases):
            return cls(
                math.log((events + 0.5) / (cases - events + 0.5)),
                dict.fromkeys(features, 0.0),
            )
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=l2_penalty / cases,
            standardization=False,
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(
            training_df.select(
                "label", "weight", array_to_vector(array(*features)).alias("features")
            )
        )
        return cls(
            model.intercept,
            dict(zip(features, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, store: Store, name: str) -> Self:
        """Load the model from a published ``CrossValidationResult.document``."""
        return cls(**store.current().read_document(name)["model"])

    def probability(self) -> Column:
        log_odds = sum(
            (col(name) * coef for name, coef in self.coefficients.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class CrossValidationResult:
    """The model trained on the full dataset, a column expression for each row's out-of-fold risk,
    and the ROC AUC of those predictions (None unless both classes are present).
    """

    model: LogisticModel
    held_out_risk: Column
    held_out_auc: float | None

    def document(self) -> dict:
        return {"model": vars(self.model), "held_out_auc": self.held_out_auc}


def assign_subject_fold(num_folds: int) -> Column:
    """Assign folds by a deterministic hash of ``subject_id``, keeping each subject's rows in one fold."""
    return pmod(F.hash("subject_id"), lit(num_folds))


def cross_validate(
    df: DataFrame, features: Sequence[str], num_folds: int, l2_penalty: float
) -> CrossValidationResult:
    """Fit one model per held-out ``fold`` and one on all rows. Checkpoint ``df`` first, as it is read repeatedly."""
    training_sets = [df, *(df.filter(col("fold") != fold) for fold in range(num_folds))]
    fit_tasks = [
        partial(LogisticModel.fit, training_df, features, l2_penalty)
        for training_df in training_sets
    ]
    full_model, *fold_models = run_concurrently(df.sparkSession, fit_tasks)
    risk = coalesce(
        *(
            when(col("fold") == fold, model.probability())
            for fold, model in enumerate(fold_models)
        )
    )
    return CrossValidationResult(
        full_model, risk, _compute_roc_auc(df.withColumn("risk", risk))
    )


def _compute_roc_auc(predictions: DataFrame) -> float | None:
    if predictions.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="weight", numBins=0
    ).evaluate(predictions)
