"""The bank's bands for credit score, age, balance and life stage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    least,
    lit,
    map_from_arrays,
    when,
)

from holdfast.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Band:
    """A labelled range with inclusive bounds. If ``high`` is None, it has no upper bound."""

    label: str
    low: int
    high: int | None = None

    @property
    def range_text(self) -> str:
        """The range formatted for reports, such as ``740-799`` or ``>= 800``."""
        return f">= {self.low}" if self.high is None else f"{self.low}-{self.high}"

    def holds(self, value: ColumnOrName) -> Column:
        """Return whether the value is within the band, or null if the value is null."""
        value = as_column(value)
        return (
            value >= self.low
            if self.high is None
            else value.between(self.low, self.high)
        )


@dataclass(frozen=True)
class BandScheme:
    """Bands in reporting order. First match wins; null and unmatched values get ``fallback``."""

    bands: tuple[Band, ...]
    fallback: str

    @property
    def labels(self) -> list[str]:
        """All labels in reporting order, with the fallback last."""
        return [band.label for band in self.bands] + [self.fallback]

    def label(self, value: ColumnOrName) -> Column:
        """Return the label of the value's band."""
        return self._choose(value, self.labels)

    def position(self, value: ColumnOrName) -> Column:
        """Return the 1-based position of the value's band in reporting order."""
        return self._choose(value, range(1, len(self.labels) + 1))

    def sort_key(self, label: ColumnOrName) -> Column:
        """Return a key that sorts labels in reporting order rather than alphabetically."""
        return array_position(lit(self.labels), as_column(label))

    def _choose(self, value: ColumnOrName, results: Sequence[str | int]) -> Column:
        value = as_column(value)
        case_expr = when(self.bands[0].holds(value), results[0])
        for band, result in zip(self.bands[1:], results[1:]):
            case_expr = case_expr.when(band.holds(value), result)
        return case_expr.otherwise(results[-1])


@dataclass(frozen=True)
class SegmentRules:
    """Bands for the balance range and the life stage of a customer's account.

    Life stages are matched on age, except those in ``stages_by_balance``, which use the balance.
    """

    balance: BandScheme
    life_stage: BandScheme
    stages_by_balance: tuple[str, ...] = ()

    def account_labels(self, prefix: str = "") -> list[Column]:
        """Return the ``balance_range`` and ``balance_stage`` columns derived from the balance."""
        return [
            self.balance.label("balance").alias(f"{prefix}balance_range"),
            self._first_stage("balance").alias(f"{prefix}balance_stage"),
        ]

    def stage(self, prefix: str = "") -> Column:
        """Return the life stage label. Requires ``age`` and the ``account_labels`` columns."""
        stage_index = least(self._first_stage("age"), col(f"{prefix}balance_stage"))
        return lit(self.life_stage.labels)[stage_index]

    def _first_stage(self, col_name: str) -> Column:
        """Return the index of the first matching stage based on this column, or the fallback's."""
        matches = (
            when(band.holds(col_name), index)
            for index, band in enumerate(self.life_stage.bands)
            if (band.label in self.stages_by_balance) == (col_name == "balance")
        )
        return coalesce(*matches, lit(len(self.life_stage.bands)))


# Credit score segments, best first.
CREDIT_SCORE_BANDS = BandScheme(
    (
        Band("Excellent", 800),
        Band("Very good", 740, 799),
        Band("Good", 670, 739),
        Band("Fair", 580, 669),
    ),
    fallback="Poor",
)

# Age brackets. A boundary age that appears in two labels belongs to the younger bracket.
AGE_BANDS = BandScheme(
    (Band("18-30", 18, 30), Band("30-50", 31, 50), Band("50+", 51)), fallback="Unknown"
)

# Balance ranges of the legacy segment report. They leave gaps of one currency unit, and
# balances in a gap count as "Very High", as do negative and null balances.
BALANCE_BANDS = BandScheme(
    (
        Band("Very Low", 0, 50000),
        Band("Low", 50001, 100000),
        Band("Medium", 100001, 150000),
        Band("High", 150001, 200000),
    ),
    fallback="Very High",
)

# The same ranges without gaps. Negative and null balances are labelled "Unknown".
GAPLESS_BALANCE_BANDS = BandScheme(
    (
        Band("Very Low", 0, 50000),
        Band("Low", 50000, 100000),
        Band("Medium", 100000, 150000),
        Band("High", 150000, 200000),
        Band("Very High", 200000),
    ),
    fallback="Unknown",
)

# Life stages by age.
LIFE_STAGE_BANDS = BandScheme(
    (Band("Adult", 18, 40), Band("Middle aged", 41, 60)), fallback="Old"
)

# The legacy segment report matches "Adult" on age but "Middle aged" on *balance*. This behaviour
# is preserved so that its figures stay comparable with earlier reports.
LEGACY_RULES = SegmentRules(
    BALANCE_BANDS, LIFE_STAGE_BANDS, stages_by_balance=("Middle aged",)
)
CORRECTED_RULES = SegmentRules(GAPLESS_BALANCE_BANDS, LIFE_STAGE_BANDS)


def credit_segment(bands: BandScheme = CREDIT_SCORE_BANDS) -> Column:
    """Derive the ``credit_score_segment`` column from ``credit_score``."""
    return bands.label("credit_score").alias("credit_score_segment")


def credit_range_label(bands: BandScheme = CREDIT_SCORE_BANDS) -> Column:
    """Derive ``credit_score_range``, such as ``740-799 score``, from ``credit_score_segment``."""
    min_score = min(band.low for band in bands.bands)
    ranges = [band.range_text for band in bands.bands] + [f"< {min_score}"]
    range_map = map_from_arrays(
        lit(bands.labels), lit([f"{text} score" for text in ranges])
    )
    return range_map[col("credit_score_segment")].alias("credit_score_range")


def age_bracket(bands: BandScheme = AGE_BANDS) -> Column:
    """Derive the ``age_bracket`` column from ``age``."""
    return bands.label("age").alias("age_bracket")
