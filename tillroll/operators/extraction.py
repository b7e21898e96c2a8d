"""The daily extraction window."""

from dataclasses import dataclass
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.functions import days


@dataclass(frozen=True)
class ExtractionWindow:
    """One UTC day, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def before(cls, as_of: datetime) -> "ExtractionWindow":
        """Return the last full UTC day before ``as_of``. Naive datetimes are treated as UTC."""
        as_of_utc = as_of.astimezone(UTC) if as_of.tzinfo else as_of
        midnight = datetime.combine(as_of_utc.date(), time.min)
        return cls(midnight - timedelta(days=1), midnight)

    def bounds(self) -> dict[str, str]:
        """Return ``window_start`` and ``window_end`` as ISO 8601 strings."""
        return {
            "window_start": self.start.isoformat(),
            "window_end": self.end.isoformat(),
        }

    def cut(self, df: DataFrame, time_column: str) -> DataFrame:
        """Filter to rows whose ``time_column`` (a ``timestamp_ntz``) falls within the window."""
        event_time = col(time_column)
        return df.filter(
            (event_time >= days.timestamp(self.start))
            & (event_time < days.timestamp(self.end))
        )
