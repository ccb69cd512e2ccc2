"""The dates and thresholds that define the toll study."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from tollhouse.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class DateRange:
    """A date range, inclusive of both endpoints."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    def contains(self, date_column: ColumnOrName) -> Column:
        """Return a boolean column indicating whether the date falls within the range."""
        return as_column(date_column).between(self.first, self.last)

    def days(self) -> list[date]:
        return [
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        ]

    def months(self) -> list[str]:
        """Return the months that overlap the range, formatted as 'yyyy-MM'."""
        return sorted({f"{day:%Y-%m}" for day in self.days()})


@dataclass(frozen=True)
class Comparison:
    """Before and after windows for comparing demand. Dates between the windows are excluded."""

    before: DateRange
    after: DateRange


@dataclass(frozen=True)
class Study:
    """Configuration for a single toll study. Use ``dataclasses.replace`` to configure another."""

    toll_start: date = date(2025, 1, 5)
    # Trips outside this window are retained in silver but excluded from gold.
    window: DateRange = DateRange(date(2024, 11, 1), date(2025, 2, 28))
    # The month used for trip-level reports and layout benchmarks.
    focus_month: DateRange = DateRange(date(2025, 1, 1), date(2025, 1, 31))
    comparison: Comparison = Comparison(
        before=DateRange(date(2024, 11, 1), date(2024, 12, 31)),
        after=DateRange(date(2025, 1, 5), date(2025, 2, 28)),
    )
    comparison_without_holidays: Comparison = Comparison(
        before=DateRange(date(2024, 11, 1), date(2024, 12, 19)),
        after=DateRange(date(2025, 1, 6), date(2025, 2, 28)),
    )

    # A zone is classified as tolled if it meets the minimum pickup count and fee share within this window.
    zone_window: DateRange = DateRange(date(2025, 1, 6), date(2025, 2, 28))
    zone_min_pickups: int = 200
    zone_min_fee_share: float = 0.90
    toll_borough: str = "Manhattan"

    weather_station: str = "USW00094728"
    wet_day_mm: float = 5.0

    def __post_init__(self) -> None:
        if (
            not self.window.first
            <= self.zone_window.first
            <= self.zone_window.last
            <= self.window.last
        ):
            raise ValueError("the zone window must lie within the study's window")


STUDY = Study()
