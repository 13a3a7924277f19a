"""Build small GRIB2 forecast files for tests. All content is synthetic."""

import struct
from collections.abc import Sequence
from datetime import datetime

from isopleth.datasets import HOURLY_PREFIX_FORMAT, SEASONAL_PREFIX


def hourly_key(date: int | str = 20260301, cycle: int = 0, kind: str = "pf") -> str:
    return f"{HOURLY_PREFIX_FORMAT % kind}/date={date}/cycle={cycle:02d}/steps=024-048-072/forecast.grib2"


def seasonal_key(date: int | str = 20260301, lead: int = 1) -> str:
    return f"{SEASONAL_PREFIX}/date={date}/fcmonth={lead:02d}/forecast.grib"


def encode_message(
    packed_values: Sequence[Sequence[int | None]] = ((0, 1), (2, 3)),
    *,
    latitude: float = 41,
    longitude: float = 260,
    step: float = 1,
    northward: bool = False,
    cycle: datetime = datetime(2026, 3, 1),
    hours: int = 24,
    member: int | None = 1,
    base: float = 280,
    binary_scale: int = 0,
    decimal_scale: int = 0,
    bits: int = 12,
) -> bytes:
    """Encode one GRIB2 message from the grid rows in ``packed_values``; None marks a missing point."""
    values = [value for row in packed_values for value in row]
    non_null_values = [value for value in values if value is not None]
    grid = {
        7: _encode_unsigned(len(values), 4),
        31: _encode_unsigned(len(packed_values[0]), 4)
        + _encode_unsigned(len(packed_values), 4),
        47: _encode_signed(round(latitude * 1e6), 4)
        + _encode_unsigned(round(longitude * 1e6), 4),
        64: _encode_unsigned(round(step * 1e6), 4) * 2,
        72: bytes([64 * northward]),
    }
    product = {
        8: _encode_unsigned(member is not None, 2),
        19: _encode_unsigned(hours, 4),
    }
    scale_factors = _encode_signed(binary_scale, 2) + _encode_signed(decimal_scale, 2)
    bitmap = (
        b"\xff"
        if non_null_values == values
        else b"\0" + _pack_bits([value is not None for value in values], 1)
    )
    body = b"".join(
        [
            _encode_section(
                1, {13: struct.pack(">H4B", *cycle.timetuple()[:5]), 21: b"\0"}
            ),
            _encode_section(3, grid),
            _encode_section(
                4,
                product | ({34: b"\0"} if member is None else {36: bytes([member, 0])}),
            ),
            _encode_section(
                5,
                {
                    6: _encode_unsigned(len(non_null_values), 4),
                    12: struct.pack(">f", base) + scale_factors + bytes([bits, 0]),
                },
            ),
            _encode_section(6, {6: bitmap}),
            _encode_section(7, {6: _pack_bits(non_null_values, bits)}),
        ]
    )
    return b"GRIB\0\0\0\2" + _encode_unsigned(len(body) + 20, 8) + body + b"7777"


def _encode_section(section_no: int, fields: dict[int, bytes]) -> bytes:
    octets = bytes(4) + bytes([section_no])
    for first_octet, content in sorted(fields.items()):
        octets = octets.ljust(first_octet - 1, b"\0") + content
    return _encode_unsigned(len(octets), 4) + octets[4:]


def _encode_unsigned(value: int, num_bytes: int) -> bytes:
    return int(value).to_bytes(num_bytes, "big")


def _encode_signed(value: int, num_bytes: int) -> bytes:
    return _encode_unsigned(
        abs(value) + (value < 0) * 2 ** (8 * num_bytes - 1), num_bytes
    )


def _pack_bits(values: Sequence[int], bits: int) -> bytes:
    bit_string = "".join(format(value, f"0{bits}b") for value in values) if bits else ""
    return bytes(
        int(bit_string[start : start + 8].ljust(8, "0"), 2)
        for start in range(0, len(bit_string), 8)
    )
