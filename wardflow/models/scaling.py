"""Feature scaling for model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, greatest, least, lit

from wardflow.functions.numeric import sample_std


@dataclass(frozen=True)
class FeatureScale:
    """Fixed clinical scaling parameters. They are not fitted, so they cannot leak held-out data into a model."""

    typical: float
    spread: float
    low: float
    high: float

    def of(self, value: Column) -> Column:
        """Impute nulls with ``typical`` and clamp artefacts, then centre on ``typical`` and scale by ``spread``."""
        clamped = least(
            greatest(coalesce(value, lit(self.typical)), lit(self.low)), lit(self.high)
        )
        return (clamped - self.typical) / self.spread


# Typical values for adult ICU patients.
FEATURE_SCALES = {
    "age": FeatureScale(typical=65, spread=15, low=0, high=110),
    "spo2": FeatureScale(typical=97, spread=2, low=70, high=100),
    "respiratory_rate": FeatureScale(typical=18, spread=4, low=5, high=50),
    "heart_rate": FeatureScale(typical=85, spread=15, low=30, high=200),
}


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return z-score expressions from each column's mean and sample standard deviation; constant columns yield 0."""
    stats = df.agg(*(array(avg(name), sample_std(name)) for name in columns)).first()
    return {
        name: (col(name) - mean) / std if std else lit(0.0)
        for name, (mean, std) in zip(columns, stats, strict=True)
    }
