"""Value scales, equal-width bins and colours packed as red + 2^8 green + 2^16 blue + 2^24 alpha."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    conv,
    floor,
    forall,
    regexp_replace,
    rpad,
    shiftleft,
    shiftright,
    transform,
    when,
)

from isopleth.functions import ColumnOrName, column
from isopleth.functions.coordinates import clamp

_HEX_COLOR = r"^#[0-9a-fA-F]{6}(?:[0-9a-fA-F]{2})?\z"


def pack_palette(colors: ColumnOrName) -> Column:
    """Pack an array of two or more ``#RRGGBB`` or ``#RRGGBBAA`` colours into integers. Other arrays return null."""

    def pack_color(color: Column) -> Column:
        abgr_hex = regexp_replace(rpad(color, 9, "f"), "#(..)(..)(..)(..)", "$4$3$2$1")
        return conv(abgr_hex, 16, 10).cast("long")

    is_valid = (array_size(colors) >= 2) & forall(
        colors, lambda color: color.rlike(_HEX_COLOR)
    )
    return when(is_valid, transform(colors, pack_color))


def bin_value(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_bins: Column
) -> Column:
    """Assign ``value`` to one of ``num_bins`` equal-width bins over low..high, clamping out-of-range values."""
    position = (
        num_bins
        * (column(value).cast("double") - column(low))
        / (column(high) - column(low))
    )
    return floor(clamp(position, 0, num_bins - 1)).cast("int")


def scale_alpha(rgba: ColumnOrName, coverage: ColumnOrName) -> Column:
    """Scale a colour's alpha by a coverage of 0..255. Return 0 (transparent) for a null colour or no coverage."""
    rgba, coverage = column(rgba), column(coverage)
    alpha = floor((shiftright(rgba, 24) * coverage + 127) / 255)
    return when(
        rgba.isNotNull() & (coverage > 0),
        rgba.bitwiseAND(0xFFFFFF) + shiftleft(alpha, 24),
    ).otherwise(0)
