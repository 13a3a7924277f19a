"""Filter rows to a region's bounding box, and assign rows to stored tiles."""

import logging
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from isopleth.functions.coordinates import in_bbox, wrap_longitude
from isopleth.operators.columns import has_column
from isopleth.regions import (
    STORED_REGIONS,
    TILES,
    UNTILED_REGION,
    REGION_BOUNDS,
    RegionNames,
    resolve_regions,
)

logger = logging.getLogger(__name__)


def report_problem(message: str, strict: bool) -> None:
    """Report a data quality issue: raise ``ValueError`` if ``strict``, otherwise log a warning."""
    if strict:
        raise ValueError(message)
    logger.warning(message)


def crop_wrapped(frame: DataFrame, region: str) -> DataFrame:
    """Filter to one region's bounding box after wrapping longitudes of any magnitude; adds ``wrapped_longitude``."""
    bbox = REGION_BOUNDS[resolve_regions(region)[0]]
    wrapped = frame.withColumn("wrapped_longitude", wrap_longitude("longitude"))
    return wrapped.filter(
        col("latitude").between(bbox.south, bbox.north)
        & col("wrapped_longitude").between(bbox.west, bbox.east)
    )


def in_any_window(
    regions: RegionNames, latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Build one predicate for all bounding boxes, so overlaps do not duplicate rows. Always true with no regions."""
    predicates = [
        in_bbox(REGION_BOUNDS[region], latitude, longitude)
        for region in resolve_regions(regions)
    ]
    return reduce(or_, predicates) if predicates else lit(True)


def crop(
    frame: DataFrame,
    regions: RegionNames,
    latitude: str = "latitude",
    longitude: str = "longitude",
    strict: bool = False,
) -> DataFrame:
    """Filter to rows in any region's bounding box, reporting an empty result. With no regions, return all rows."""
    regions = resolve_regions(regions)
    cropped = frame.filter(in_any_window(regions, latitude, longitude))
    if regions and cropped.isEmpty():
        report_problem(f"No row lies in {', '.join(regions)}.", strict)
    return cropped


def tag_tiles(frame: DataFrame, regions: RegionNames = None) -> DataFrame:
    """Add a ``tile`` column, and filter to the tiles needed by ``regions`` plus any untiled rows.

    With regions, a stored-region label assigned at load time is used as is, and any other row gets the tile of the
    first requested region whose bounding box contains it. With no regions, each label is its own tile.
    """
    regions = resolve_regions(regions)
    label = (col("region") if has_column(frame, "region") else lit(None)).cast("string")
    if not regions:
        return frame.withColumn("tile", coalesce(label, lit(UNTILED_REGION)))
    bbox_tiles = [
        when(in_bbox(REGION_BOUNDS[region]), TILES[region]) for region in regions
    ]
    tile = coalesce(
        when(label.isin(*STORED_REGIONS), label), *bbox_tiles, lit(UNTILED_REGION)
    )
    excluded_tiles = [
        stored
        for stored in STORED_REGIONS
        if stored not in {TILES[region] for region in regions}
    ]
    filtered = (
        frame.filter(label.isNull() | ~label.isin(excluded_tiles))
        if excluded_tiles
        else frame
    )
    return filtered.withColumn("tile", tile)
