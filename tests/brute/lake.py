"""Reference implementation of GRIB decoding and loading, one object and one grid point at a time."""

import hashlib
import re
import struct
from datetime import datetime, timedelta

from tests.support import table

HOURLY = "met/source=opendata/model=ens1/resolution=0p25/stream=enfo/type=pf/param=2t/"
CONTROL = HOURLY.replace("type=pf", "type=cf")
SEASONAL = "met/source=archive/system=51/product=seasonal-monthly-mean/param=2t/"
REGION_BOUNDS = {
    "us48": (24, 50, -125, -66),
    "europe": (34, 72, -25, 60),
    "euro": (34, 72, -25, 45),
}
COLUMNS = """datadate validitydate fcmonth steprange message latitude longitude value units perturbationnumber
    region source_uri db_path datatime validitytime""".split()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def add_region_partition(uri: str, region: str) -> str:
    match = re.search("/param=[^/]+/", uri)
    return f"{uri[: match.end()]}region={region}/{uri[match.end() :]}" if match else uri


def parse_lead_month(path: str | None) -> int | None:
    lead_months = [
        int(part[8:])
        for part in (path or "").split("/")
        if re.fullmatch("fcmonth=[0-9]+", part)
    ]
    return lead_months[0] if lead_months and lead_months[0] < 2**31 else None


def in_region_bounds(region: str, latitude: float, longitude: float) -> bool:
    south, north, west, east = REGION_BOUNDS[region]
    return (
        south <= latitude <= north
        and west <= (longitude - 360 if longitude >= 180 else longitude) <= east
    )


def is_file(key: str, prefix: str = "") -> bool:
    return key.startswith(prefix) and key.lower().endswith((".grib", ".grib2"))


def is_loadable(key: str, content: bytes | None, prefix: str) -> bool:
    has_valid_key = is_file(key, prefix) and "date" in key[len(prefix) :].split("/")[0]
    return (
        has_valid_key
        and (prefix != SEASONAL or parse_lead_month(key) is not None)
        and decode(content or b"") is not None
    )


def get_rejection_reason(key: str, content: bytes, prefix: str) -> str:
    """Return the rejection reason for a file that is not loadable."""
    if "date" not in key[len(prefix) :].split("/")[0]:
        return "no date folder right below the dataset prefix"
    if prefix == SEASONAL and parse_lead_month(key) is None:
        return "no lead month in the key"
    if not content:
        return "the file is empty"
    offset = 0
    while decode(content[offset:], 1) is not None:
        offset += int.from_bytes(content[offset + 8 : offset + 16])
    remaining = content[offset:]
    length = int.from_bytes(
        remaining[4:7] if remaining[7:8] == b"\1" else remaining[8:16]
    )
    if not remaining.startswith(b"GRIB"):
        return f"no message starts at byte {offset}"
    if not 16 < length <= len(remaining):
        return f"the message at byte {offset} is cut short"
    if not remaining[:length].endswith(b"7777"):
        return f"the message at byte {offset} lacks its end marker"
    return f"unsupported edition {remaining[7]}"


def objects(
    data_dir: str, predicate=lambda write: True
) -> dict[tuple[str, str], bytes]:
    writes = sorted(
        filter(predicate, table(data_dir, "lake_writes")),
        key=lambda w: (w["written_at"], w["write_id"]),
    )
    latest_content = {
        (write["bucket"], write["object_key"]): write["content"] for write in writes
    }
    return {
        object_id: content
        for object_id, content in latest_content.items()
        if content is not None
    }


def decode(content: bytes, max_messages: int | None = None) -> list[dict] | None:
    rows, message_index = [], 0
    while content and message_index != max_messages:
        length = int.from_bytes(content[8:16])
        message = content[:length]
        content = content[length:]
        if (
            len(message) != length
            or message[:4] != b"GRIB"
            or message[-4:] != b"7777"
            or message[7] != 2
        ):
            return None
        sections, remaining = {}, message[16:-4]
        while len(remaining) >= 5 and 5 <= (
            size := int.from_bytes(remaining[:4])
        ) <= len(remaining):
            sections[remaining[4]], remaining = (
                b"." + remaining[:size],
                remaining[size:],
            )
        if remaining or list(sections) != [1, 3, 4, 5, 6, 7]:
            return None
        rows += _decode_points(message_index, sections)
        message_index += 1
    return rows if message_index else None


def make_stored_row(**fields) -> dict:
    return {name: fields.get(name) for name in COLUMNS}


def load(
    lake_objects: dict,
    existing_rows: list[dict],
    ledger: dict,
    prefix: str,
    regions: list[str],
) -> tuple[list[dict], dict]:
    new_rows_by_path, ledger = {}, dict(ledger)
    for (bucket, key), content in lake_objects.items():
        for region in regions if is_loadable(key, content, prefix) else ():
            uri = f"s3://{bucket}/{key}"
            path = add_region_partition(uri, region)
            if ledger.get(path) != sha256(content):
                ledger[path] = sha256(content)
                metadata = {"region": region, "source_uri": uri, "db_path": path}
                if prefix == SEASONAL:
                    metadata |= {
                        "fcmonth": parse_lead_month(key),
                        "datatime": None,
                        "validitytime": None,
                    }
                new_rows_by_path[path] = [
                    make_stored_row(**point | metadata)
                    for point in decode_region_points(content, region)
                ]
    return [
        row for row in existing_rows if row["db_path"] not in new_rows_by_path
    ] + sum(new_rows_by_path.values(), []), ledger


def decode_region_points(content: bytes, region: str) -> list[dict]:
    return [
        point
        for point in decode(content) or ()
        if in_region_bounds(region, point["latitude"], point["longitude"])
    ]


def _decode_points(message_index: int, sections: dict[int, bytes]) -> list[dict]:
    def read_int(
        section: int, first_octet: int, last_octet: int, signed: bool = False
    ) -> int:
        bit_string = _to_bit_string(sections[section][first_octet : last_octet + 1])
        return (
            int(bit_string[1:], 2) * (-1) ** int(bit_string[0])
            if signed
            else int(bit_string, 2)
        )

    cycle = datetime(read_int(1, 13, 14), *sections[1][15:19])
    valid_time = cycle + timedelta(hours=read_int(4, 19, 22))
    message_fields = {
        "message": message_index,
        "datadate": int(f"{cycle:%Y%m%d}"),
        "datatime": int(f"{cycle:%H%M}"),
        "validitydate": int(f"{valid_time:%Y%m%d}"),
        "validitytime": int(f"{valid_time:%H%M}"),
        "steprange": str(read_int(4, 19, 22)),
        "perturbationnumber": sections[4][36] if read_int(4, 8, 9) else None,
        "units": "K",
    }
    (reference_value,), bit_width, data, bitmap = (
        struct.unpack(">f", sections[5][12:16]),
        sections[5][20],
        sections[7][6:],
        sections[6],
    )
    data_bits = _to_bit_string(data)
    bitmap_bits = _to_bit_string(bitmap[7:])
    bit_offset = 0
    points = []
    for index in range(read_int(3, 31, 34) * read_int(3, 35, 38)):
        row, column = divmod(index, read_int(3, 31, 34))
        value = None
        if bitmap[6] == 255 or bitmap_bits[index] == "1":
            packed = int("0" + data_bits[bit_offset : bit_offset + bit_width], 2)
            bit_offset = bit_offset + bit_width
            value = (
                reference_value + packed * 2.0 ** read_int(5, 16, 17, True)
            ) / 10.0 ** read_int(5, 18, 19, True)
        lat_microdeg = read_int(3, 47, 50, True) + row * read_int(3, 68, 71) * (
            1 if sections[3][72] else -1
        )
        lon_microdeg = (
            read_int(3, 51, 54) + column * read_int(3, 64, 67)
        ) % 360_000_000
        cell = {
            "latitude": lat_microdeg / 1e6,
            "longitude": lon_microdeg / 1e6,
            "value": value if value == value else None,
        }
        points.append(message_fields | cell)
    return points


def _to_bit_string(octets: bytes) -> str:
    return "".join(f"{octet:08b}" for octet in octets)
