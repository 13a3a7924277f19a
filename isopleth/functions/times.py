"""Column expressions for forecast timestamps, timestamp parsing, display labels and download run dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    from_utc_timestamp,
    isnotnull,
    left,
    lit,
    make_timestamp,
    octet_length,
    pmod,
    regexp_replace,
    substring,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from isopleth.functions import ColumnOrName, column
from isopleth.functions.readings import trim_whitespace

# Downloads are scheduled in New York time. Seasonal forecasts are released on day 6 of the month at 12:00 UTC.
SCHEDULE_ZONE = "America/New_York"
RELEASE_DAY = 6
RELEASE_HOUR = 12

_OFFSET = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?"
_ISO = rf"^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]{_TIME_PATTERN}{_OFFSET}?)?\z"
_MONTH_FIRST = r"^([0-9]{2})/([0-9]{2})/((?!0000)[0-9]{4}) ([0-9]{2}:[0-9]{2})\z"
_SECONDS_PER_DAY = 86_400


def forecast_time(date: ColumnOrName, time: ColumnOrName | None = None) -> Column:
    """Build a UTC timestamp from an integer YYYYMMDD ``date`` and HHMM ``time``, or null if either is invalid.

    A null or omitted time defaults to midnight, since monthly forecasts are stored without one.
    """
    date = column(date)
    hhmm = lit(0) if time is None else coalesce(time, lit(0))
    year = (date / 10_000).cast("int")
    month = (date / 100).cast("int") % 100
    day = date % 100

    # Date arithmetic never fails and is much cheaper than make_timestamp. Invalid days roll over into another month.
    parsed = date_add(
        add_months(expr("DATE '1999-12-01'"), (year - 2000) * 12 + month), day - 1
    )
    valid_date = (
        date.between(1000_01_01, 9999_12_31)
        & (date % 10_000).between(1_01, 12_31)
        & (F.day(parsed) == day)
    )
    valid_hhmm = hhmm.between(0, 23_59) & (hhmm % 100 < 60)
    epoch_minutes = (
        unix_date(parsed).cast("long") * 1440 + floor(hhmm / 100) * 60 + hhmm % 100
    )
    return when(valid_date & valid_hhmm, timestamp_seconds(epoch_minutes * 60))


def as_code(value: ColumnOrName) -> Column:
    """Cast a YYYYMMDD or HHMM value of any type to int. Non-integers become -1, which is never a valid date or time."""
    double_value = column(value).try_cast("double")
    int_value = double_value.try_cast("int")
    return when(int_value == double_value, int_value).when(isnotnull(value), -1)


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp, or ``MM/DD/YYYY HH:MM``, defaulting to UTC. Other formats return null."""
    text = trim_whitespace(text)
    sign = when(octet_length(text) > len("YYYY-MM-DD HH:MM"), substring(text, -6, 1))
    minutes = substring(text, -5, 2).try_cast("long") * 60 + substring(
        text, -2, 2
    ).try_cast("long")
    offset_minutes = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    suffix_length = (
        when(text.endswith("Z"), 1).when(sign.isin("+", "-"), 6).otherwise(0)
    )
    month_first = when(
        text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2 $4")
    )
    local_time = when(
        text.rlike(_ISO), left(text, octet_length(text) - suffix_length)
    ).otherwise(month_first)
    # Casting to a zoned timestamp would require a time zone lookup per row and reject offsets above 18 hours.
    micros = timestamp_diff(
        "MICROSECOND",
        expr("TIMESTAMP_NTZ '1970-01-01'"),
        local_time.try_cast("timestamp_ntz"),
    )
    return timestamp_micros(micros - offset_minutes * 60_000_000)


def short_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC label such as ``03 Mar · 00:30Z``."""
    return _format_label(timestamp, "dd MMM")


def long_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC label such as ``Tue 03 Mar 2026 · 12Z``."""
    return _format_label(timestamp, "EEE dd MMM yyyy")


def compact_date(date: ColumnOrName) -> Column:
    """Format a date as a YYYYMMDD string."""
    return translate(column(date).cast("string"), "-", "")


def run_date(
    override: ColumnOrName, scheduled_at: ColumnOrName, is_monthly: Column
) -> Column:
    """Resolve the forecast date of a download run.

    A YYYYMMDD ``override`` takes precedence. A malformed override returns null, because falling back to the schedule
    would fetch a date that was not requested. Monthly runs use the first day of the month.
    """
    override = column(override)
    parsed = when(
        override.rlike(r"^(?!0000)[0-9]{8}\z")
        & (~is_monthly | override.endswith("01")),
        regexp_replace(override, "(....)(..)(..)", "$1-$2-$3").try_cast("date"),
    )
    scheduled = _utc_date(from_utc_timestamp(scheduled_at, SCHEDULE_ZONE))
    return (
        when(override.isNotNull(), parsed)
        .when(is_monthly, trunc(scheduled, "month"))
        .otherwise(scheduled)
    )


def release_time(date: ColumnOrName) -> Column:
    """Return the release timestamp of the seasonal forecast for the month containing ``date``."""
    release_fields = (RELEASE_DAY, RELEASE_HOUR, 0, 0, "UTC")
    return make_timestamp(F.year(date), F.month(date), *map(lit, release_fields))


def _utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def _format_label(timestamp: ColumnOrName, date_pattern: str) -> Column:
    """Format a UTC label, omitting trailing time components that are zero."""
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
        micros,
    )
    time_label = regexp_replace(
        format_string("%02d:%02d:%02d.%06d", *parts), r"(:00)*\.000000$", ""
    )
    return concat(
        date_format(_utc_date(timestamp), date_pattern),
        lit(" · "),
        time_label,
        lit("Z"),
    )
