"""Named regions with their bounding boxes, aliases and source tiles."""

from collections.abc import Iterable
from typing import NamedTuple


class BoundingBox(NamedTuple):
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


# The contiguous United States, Europe, and western Europe.
REGION_BOUNDS = {
    "us48": BoundingBox(24, 50, -125, -66),
    "europe": BoundingBox(34, 72, -25, 60),
    "euro": BoundingBox(34, 72, -25, 45),
}

# Maps each accepted name to its canonical region name.
ALIASES = {
    "us48": "us48",
    "conus": "us48",
    "europe": "europe",
    "euro": "euro",
    "western_europe": "euro",
}

# The stored tile that holds each region's rows.
TILES = {"us48": "us48", "europe": "europe", "euro": "europe"}

STORED_REGIONS = ("us48", "europe")
UNTILED_REGION = "forecast"
LAND = "land"
DEFAULT_OUTPUT_NAME = "weather"

RegionNames = str | Iterable[str] | None


def resolve_regions(names: RegionNames) -> tuple[str, ...]:
    """Resolve ``names`` to distinct canonical regions in input order, ignoring case and surrounding whitespace."""
    normalized = [str(name).strip().lower() for name in _to_list(names)]
    if unknown := [name for name in normalized if name not in ALIASES]:
        raise ValueError(
            f"Unknown regions {unknown}; choose from {', '.join(ALIASES)}."
        )
    return tuple(dict.fromkeys(ALIASES[name] for name in normalized))


def validate_load_regions(names: RegionNames) -> tuple[str, ...]:
    """Validate the regions to load. They become part of storage paths, so aliases and other spellings are rejected."""
    regions = tuple(dict.fromkeys(_to_list(names)))
    if not regions or not set(regions) <= set(STORED_REGIONS):
        raise ValueError(
            f"Unknown regions {list(regions)}; a load takes {' or '.join(STORED_REGIONS)}."
        )
    return regions


def output_name(regions: Iterable[str]) -> str:
    """Return the output folder name for a map of the resolved ``regions``."""
    return "-".join(regions) or DEFAULT_OUTPUT_NAME


def _to_list(names: RegionNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names or ())
