"""Temperature unit parsing and conversion."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    when,
)

from isopleth.functions import ColumnOrName, column, map_lookup
from isopleth.functions.readings import trim_whitespace

FAHRENHEIT, CELSIUS, KELVIN = "°F", "°C", "K"

# For each temperature unit: accepted aliases, degree size in kelvin, and the freezing point of water.
_UNIT_ALIASES = {
    "f": FAHRENHEIT,
    "fahrenheit": FAHRENHEIT,
    "c": CELSIUS,
    "celsius": CELSIUS,
    "k": KELVIN,
    "kelvin": KELVIN,
}
_KELVIN_PER_DEGREE = {FAHRENHEIT: 5 / 9, CELSIUS: 1.0, KELVIN: 1.0}
_FREEZING_POINTS = {FAHRENHEIT: 32.0, CELSIUS: 0.0, KELVIN: 273.15}


def unit_label(label: ColumnOrName) -> Column:
    """Trim a unit label, returning null if it is blank."""
    return nullif(trim_whitespace(label), lit(""))


def temperature_unit(label: ColumnOrName) -> Column:
    """Normalise a unit label to ``°F``, ``°C`` or ``K``. Unrecognised labels return null."""
    return map_lookup(
        _UNIT_ALIASES, lower(trim_whitespace(ltrim(trim_whitespace(label), lit("°º"))))
    )


def unit_from_metric(metric: ColumnOrName) -> Column:
    """Infer the unit from a column name such as ``temperature_f``, defaulting to an empty string."""
    suffix = regexp_extract(lower(metric), r"(?s)^temp.*_([fck])\z", 1)
    return coalesce(map_lookup(_UNIT_ALIASES, suffix), lit(""))


def convert(
    value: ColumnOrName,
    source_unit: Column,
    target_unit: Column,
    difference: Column | bool = False,
) -> Column:
    """Convert ``value`` between units normalised by ``temperature_unit``. Return null if either unit is null.

    If ``difference`` is true, the value is a temperature difference and is scaled without applying an offset.
    """
    scale = map_lookup(_KELVIN_PER_DEGREE, source_unit) / map_lookup(
        _KELVIN_PER_DEGREE, target_unit
    )
    offset = (
        map_lookup(_FREEZING_POINTS, target_unit)
        - map_lookup(_FREEZING_POINTS, source_unit) * scale
    )
    return column(value) * scale + when(lit(difference), 0.0).otherwise(offset)
