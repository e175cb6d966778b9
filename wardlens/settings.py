"""Study configuration: dates, thresholds, labels and drug rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

DAY_CASE = "Day Case"
INPATIENT = "Inpatient"
PATIENT_CLASSES = (DAY_CASE, INPATIENT)

INPATIENT_MODE = "Inpatient"
OUTPATIENT_MODE = "Outpatient"

OTHER_LEVEL = "Other/missing"


@dataclass(frozen=True)
class DrugRules:
    """Rules for which prescribing entries count as medication. All matching is by case-sensitive substring."""

    # Non-drug entries in the prescribing system: test items, feeds, devices and deliveries.
    order_denylist: tuple[str, ...] = (
        "DUMMY DRUG",
        "METHOTREXATE LEVEL",
        "BREAST MILK",
        "VENTILATOR ERX",
        "DELIVERY",
        "TABLET CUTTER",
        "ANCILLARIES AND FRIDGE",
        "LSD PUMP RENTAL",
        "LANCETS",
        "TABLET CRUSHER",
    )
    # The subset of the order denylist that also appears in dose records.
    dose_denylist: tuple[str, ...] = ("DUMMY DRUG", "METHOTREXATE LEVEL")

    # Name substrings that mark an unclassified product as parenteral nutrition, per classification level.
    nutrition_class: str = "Parenteral nutrition"
    therapeutic_nutrition_markers: tuple[str, ...] = ("PN", "PARENTERAL")
    pharmaceutical_nutrition_markers: tuple[str, ...] = ("PN",)

    # Therapeutic classes whose orders are not medication.
    excluded_order_classes: tuple[str, ...] = (
        "Parenteral nutrition",
        "Ingredient",
        "Hypodermic equipment",
        "Miscellaneous aids & materials for diagnostic procedures",
    )

    antimicrobial_class: str = "Infection"


@dataclass(frozen=True)
class StudySettings:
    """Settings for a before-and-after study. The defaults describe the first COVID-19 lockdown in England.

    Attributes:
        cutoff: First day of the post-period.
        window_start: Start of the cohort admission window, at 00:00 on this date (inclusive).
        window_end: End of the cohort admission window, at 00:00 on this date (inclusive).
        go_live: Go-live date of the current patient record system.
        period_labels: Labels for the pre-period and the post-period.
        max_age_years: Older patients are excluded from the per-stay datasets and the cohort.
        short_stay_minutes: A shorter stay is treated as spurious if the patient has another on the same day.
        top_specialties: Number of top specialties that are not pooled.
        min_level_rows: A category with fewer rows is pooled as ``Other/missing``.
        rolling_width: Window size of the centred rolling mean, in rows. Must be odd.
        fill_series_gaps: Whether to zero-fill days without activity in the rolling series.
        count_empty_days: Whether a hospital day without doses counts as one row in the daily rates.
        significance: A p-value below this threshold is reported as significant.
    """

    cutoff: date = date(2020, 3, 23)
    window_start: date = date(2019, 4, 23)
    window_end: date = date(2020, 9, 6)
    go_live: date = date(2019, 4, 19)
    period_labels: tuple[str, str] = ("Pre-COVID-19", "COVID-19")
    max_age_years: float = 25.0
    short_stay_minutes: float = 60.0
    top_specialties: int = 20
    min_level_rows: int = 1000
    rolling_width: int = 7
    fill_series_gaps: bool = False
    count_empty_days: bool = True
    significance: float = 0.05
    drugs: DrugRules = DrugRules()

    def __post_init__(self) -> None:
        if self.window_start >= self.window_end:
            raise ValueError("window_start must come before window_end")
        if self.rolling_width < 1 or self.rolling_width % 2 == 0:
            raise ValueError("rolling_width must be odd and positive")
        if self.top_specialties < 1:
            raise ValueError("top_specialties must be at least 1")
        if len(set(self.period_labels)) != 2:
            raise ValueError("period_labels must be two different names")

    @property
    def first_monday(self) -> date:
        """The start of the first full week in the study window."""
        return self.window_start + timedelta(days=-self.window_start.weekday() % 7)

    @property
    def last_whole_day(self) -> date:
        """The last full day in the study window."""
        return self.window_end - timedelta(days=1)


DEFAULT_SETTINGS = StudySettings()
