"""Infer the coordinate, time and metric columns of a DataFrame from their names."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Accepted column names, in order of preference.
LATITUDE_NAMES = ("latitude", "lat")
LONGITUDE_NAMES = ("longitude", "lon")
TIME_NAMES = ("valid_time", "timestamp", "time", "datetime")


@dataclass(frozen=True)
class GridColumns:
    """Resolved column names. Without a ``time`` column, the data is raw and must be filtered by cycle and member."""

    metric: str
    latitude: str
    longitude: str
    time: str | None

    @property
    def is_raw(self) -> bool:
        return self.time is None


def has_column(frame: DataFrame, name: str) -> bool:
    """Return whether the column exists. The comparison is case-insensitive, as in Spark."""
    return name.lower() in map(str.lower, frame.columns)


def infer_columns(
    frame: DataFrame,
    metric: str,
    *,
    time: str | None = None,
    latitude: str | None = None,
    longitude: str | None = None,
) -> GridColumns:
    """Resolve the columns not named explicitly. Raises ``ValueError`` if a required column is missing or duplicated."""
    name_counts = Counter(map(str.lower, frame.columns))
    candidates = {
        "metric": (metric,),
        "latitude": (latitude,) if latitude else LATITUDE_NAMES,
        "longitude": (longitude,) if longitude else LONGITUDE_NAMES,
        "time": (time,) if time else (*TIME_NAMES, "validitydate"),
    }
    resolved = {
        role: next((name for name in names if name.lower() in name_counts), None)
        for role, names in candidates.items()
    }
    if missing := [
        " or ".join(candidates[role]) for role, name in resolved.items() if name is None
    ]:
        raise ValueError(f"Missing columns: {'; '.join(missing)}.")
    if duplicates := [
        name for name in resolved.values() if name_counts[name.lower()] > 1
    ]:
        raise ValueError(f"Repeated columns: {', '.join(duplicates)}.")
    if time is None and resolved["time"] == "validitydate":
        resolved["time"] = None
    return GridColumns(**resolved)
