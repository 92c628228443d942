"""Clinical rules over the standard vital columns. Threshold predicates return null for null readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, md5, try_divide, when

from wardflow.settings import VENTILATOR_VITALS, Settings, Vital

# Quality flags, ordered by dimension key starting at 1.
VALID, OUT_OF_RANGE, SUSPICIOUS = QUALITY_FLAGS = (
    "Valid",
    "Out_of_range",
    "Suspicious",
)
LOW_RISK = "Low"
MODERATE_RISK = "Moderate"
HIGH_RISK = "High"
INVASIVE = "INVASIVE_VENT"
SURVIVED, DIED = OUTCOMES = ("Survived", "Died")


def is_hypoxemic(settings: Settings) -> Column:
    return col("spo2") < settings.hypoxemia_below


def is_below_target(settings: Settings) -> Column:
    return col("spo2") < settings.spo2_target


def is_tachypneic(settings: Settings) -> Column:
    return col("respiratory_rate") > settings.tachypnea_above


def is_bradypneic(settings: Settings) -> Column:
    return col("respiratory_rate") < settings.bradypnea_below


def is_ventilated() -> Column:
    """Return whether the row has any ventilator signal. The result is never null."""
    return coalesce(*VENTILATOR_VITALS).isNotNull()


def measured_value(vital_name: str) -> Column:
    """Return the vital's value if positive, otherwise null, since a loose probe reports 0."""
    return when(col(vital_name) > 0, col(vital_name))


def is_implausible(vital: Vital, value: Column | None = None) -> Column:
    """Return whether ``value`` (default: the vital's column) is out of range. Unset limits are unbounded."""
    lower_bound = float("-inf") if vital.min_valid is None else vital.min_valid
    upper_bound = float("inf") if vital.max_valid is None else vital.max_valid
    return ~(col(vital.name) if value is None else value).between(
        lower_bound, upper_bound
    )


def event_flag(event: Column, is_monitored: Column) -> Column:
    """Return 1 for an event, 0 for no event or a missing reading, and null if the channel is not monitored."""
    return when(is_monitored, when(event, 1).otherwise(0))


def range_flag(settings: Settings) -> Column:
    """Return the quality flag for exported fact rows, based only on SpO2."""
    return when(is_implausible(settings.vital("spo2")), OUT_OF_RANGE).otherwise(VALID)


def quality_flag(settings: Settings) -> Column:
    """Return the dashboard quality flag. A suspicious respiratory rate takes precedence over the SpO2 check."""
    is_suspicious = col("respiratory_rate") > settings.suspicious_rate_above
    return when(is_suspicious, SUSPICIOUS).otherwise(range_flag(settings))


def quality_key(flag: Column) -> Column:
    """Map a quality flag to its dimension key. Unknown and null flags default to Valid."""
    return when(flag == OUT_OF_RANGE, 2).when(flag == SUSPICIOUS, 3).otherwise(1)


def hypoxemia_rate(event_count: Column, monitored_minutes: Column) -> Column:
    """Return hypoxemic readings per 100 monitored hours. Dividing integers once keeps rates exact at risk limits."""
    return try_divide(6000 * event_count, monitored_minutes)


def risk_category(rate: Column, settings: Settings) -> Column:
    low, moderate, high = settings.risk_limits
    return (
        when(rate <= low, LOW_RISK)
        .when(rate <= moderate, MODERATE_RISK)
        .when(rate <= high, HIGH_RISK)
    )


def is_invasive(readings_df: DataFrame) -> Column:
    """Return whether the row has a ventilator signal or an invasive ``ventilation_type``, if that column exists."""
    has_ventilation_type = "ventilation_type" in readings_df.columns
    return (
        is_ventilated() | col("ventilation_type").eqNullSafe(INVASIVE)
        if has_ventilation_type
        else is_ventilated()
    )


def ventilation_type(invasive: Column, reported_type: Column) -> Column:
    """Return the type of respiratory support.

    Monitor signals cannot distinguish a mask (NIV) from a high-flow cannula (HFNC). If ``reported_type`` is null,
    that split is a reporting placeholder: it is derived from a hash of the subject ID and has no clinical meaning.
    """
    placeholder = when(md5("subject_id") >= "8", "NIV").otherwise("HFNC")
    return when(invasive, INVASIVE).otherwise(coalesce(reported_type, placeholder))
