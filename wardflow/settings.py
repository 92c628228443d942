"""Clinical thresholds and channel names. Every job reads them from a ``Settings`` instance."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Vital:
    """A standard vital sign, with its monitor channels in priority order and its valid range."""

    name: str
    channels: tuple[str, ...]
    min_valid: float | None = None
    max_valid: float | None = None

    @property
    def has_range(self) -> bool:
        return self.min_valid is not None or self.max_valid is not None


# The standard vitals and their bedside monitor channel names. Range bounds are inclusive.
STANDARD_VITALS = (
    Vital("heart_rate", ("HR", "PULSE"), 30, 200),
    Vital("spo2", ("SpO2", "SAO2"), 70, 100),
    Vital("respiratory_rate", ("RESP", "RR"), 5, 50),
    Vital("mean_arterial_pressure", ("ABPm",)),
    Vital("systolic_bp", ("ABPs",)),
    Vital("diastolic_bp", ("ABPd",)),
    Vital("systolic_bp_noninvasive", ("NBPs",)),
    Vital("diastolic_bp_noninvasive", ("NBPd",)),
    Vital("peep", ("PEEP",)),
    Vital("tidal_volume", ("TIDAL VOL",)),
)

# The vitals that quality checks and cohort statistics cover, in the order they are reported.
KEY_VITALS = ("spo2", "respiratory_rate", "heart_rate")
SHORT_NAMES = {"spo2": "spo2", "respiratory_rate": "rr", "heart_rate": "hr"}

# Signals that only a mechanical ventilator emits.
VENTILATOR_VITALS = ("peep", "tidal_volume")


@dataclass(frozen=True)
class Settings:
    """Configurable study parameters. Derive variants with ``dataclasses.replace``."""

    vitals: tuple[Vital, ...] = STANDARD_VITALS

    # Hours to extract from the start of each record; None or 0 disables the limit.
    max_hours: float | None = 72
    # Number of subjects in a sample extraction.
    sample_size: int = 50

    hypoxemia_below: float = 90
    spo2_target: float = 92
    tachypnea_above: float = 24
    bradypnea_below: float = 12
    suspicious_rate_above: float = 45
    # Minimum duration of a tachypnea or bradypnea episode.
    sustained_minutes: int = 5
    # Window size, in readings, for the rolling standard deviation of SpO2.
    variability_window: int = 10
    # Maximum hypoxemia rates for Low, Moderate and High risk. The rate is not a percentage and can exceed
    # the last limit, which leaves the patient unclassified; set that limit to infinity to classify everyone.
    risk_limits: tuple[float, float, float] = (10, 30, 100)

    # Target percentage of non-null rows, and maximum percentage of out-of-range values.
    completeness_target: float = 95
    out_of_range_limit: float = 5
    outlier_deviations: float = 3
    significance_level: float = 0.05
    # Minimum monitoring gap to report, and the number of consecutive identical readings that flags a stuck sensor.
    reported_gap_minutes: int = 15
    stuck_minutes: int = 30

    # Streaming alerts: allowed message lateness, and the maximum gap between low readings in one episode.
    lateness_minutes: int = 60
    episode_gap_seconds: int = 90

    # Export the fact table as ``*.csv.gz``. Disable for reporting tools that only read uncompressed CSV.
    compress_facts: bool = True

    def vital(self, name: str) -> Vital:
        """Look up a vital by name. If it is not configured, return one with no channels and therefore no values."""
        return next(
            (vital for vital in self.vitals if vital.name == name), Vital(name, ())
        )

    @property
    def added_vitals(self) -> tuple[str, ...]:
        """Names of the configured non-standard vitals, included in the vitals table, quality gate and fact table."""
        standard_names = {vital.name for vital in STANDARD_VITALS}
        return tuple(
            vital.name for vital in self.vitals if vital.name not in standard_names
        )

    @property
    def last_minute(self) -> int | None:
        """The last minute of a record to extract, or None if there is no limit."""
        return int(self.max_hours * 60) if self.max_hours else None


DEFAULTS = Settings()
