"""A complete set of small input tables covering edge cases.

All data is synthetic, including the error pages and the deliberately corrupted files.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from isopleth.datasets import FORECAST_COLUMNS, HOURLY, SEASONAL
from isopleth.sources.tables import SCHEMAS, to_ddl
from tests.brute.lake import add_region_partition, sha256
from tests.grib_files import hourly_key, encode_message, seasonal_key

NAN, INF = math.nan, math.inf
ERROR_PAGE = b"<html>made-up error page</html>"
START = datetime(2026, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
TABLE_SCHEMAS = SCHEMAS | {
    "hourly_forecasts": to_ddl(FORECAST_COLUMNS),
    "seasonal_forecasts": to_ddl(dict(list(FORECAST_COLUMNS.items())[:13])),
    "hourly_ledger": "db_path string, checksum string",
    "seasonal_ledger": "source_uri string, checksum string",
}


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (column.split()[0], _ARROW_TYPES[column.split()[1]])
        for column in TABLE_SCHEMAS[name].split(", ")
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    rng = random.Random(seed)
    tables = (
        _make_lake_tables()
        | _make_forecast_tables(rng)
        | _make_grid_tables(rng)
        | _make_geography_tables(rng)
    )
    for name, rows in (tables | _make_line_and_city_tables()).items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def make_box(west: float, south: float, east: float, north: float) -> list:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def make_ring(*vertices) -> list:
    return [list(vertex) for vertex in (*vertices, vertices[0])]


def make_polygon(*rings) -> dict:
    return {"type": "Polygon", "coordinates": list(rings)}


def make_linestring(*vertices) -> dict:
    return {"type": "LineString", "coordinates": [list(vertex) for vertex in vertices]}


def make_point(x: float, y: float) -> dict:
    return {"type": "Point", "coordinates": [x, y]}


def feature(
    geometry: dict | None,
    kind: str | None = None,
    name: str | None = None,
    code: str | None = None,
) -> dict:
    return {
        "geometry": geometry,
        "properties": {"name": name, "kind": kind, "ADM0_A3": code},
        "type": "Feature",
    }


def make_feature_collection(*features) -> str:
    return json.dumps({"type": "FeatureCollection", "features": list(features)})


def _make_line_and_city_tables() -> dict[str, list[tuple]]:
    us_line = make_linestring((-130, 35.3), (-60, 36.1))
    europe_line = make_linestring((5, 50), (6, 51), (6, 51), (7, 50))
    shapes = [
        ("border", us_line),
        ("province", europe_line),
        ("province", europe_line),
        ("province", make_linestring((-104, 35), (-103, 35))),
    ]
    shapes += [
        ("river", europe_line),
        (None, us_line),
        ("border", make_point(1, 1)),
        ("border", make_linestring()),
    ]
    lines = [
        (line_id, layer, json.dumps(shape))
        for line_id, (layer, shape) in enumerate(shapes)
    ]
    return {
        "boundary_lines": [
            *lines,
            (20, "border", None),
            (21, "border", json.dumps(us_line)[:-4]),
        ],
        "map_cities": list(
            enumerate(
                [*(f"Town {n}" for n in range(9)), "Town 1", "town 1", "Atlantis", None]
            )
        ),
    }


def _make_lake_tables() -> dict[str, list[tuple]]:
    us = (
        encode_message()
        + encode_message(((4, None), (None, 7)), member=2)
        + encode_message(hours=48, member=None, bits=0)
    )
    europe = encode_message(
        ((1, 2, 3), (4, 5, 6)),
        latitude=34,
        longitude=359,
        base=2700,
        decimal_scale=1,
        binary_scale=-2,
    )
    both_regions = encode_message(
        [range(6)] * 2,
        latitude=20,
        longitude=235,
        step=25,
        northward=True,
        cycle=datetime(2026, 3, 2, 12),
    )
    objects = [
        ("a", hourly_key(), 5, us),
        ("a", hourly_key(), 1, europe),
        ("a", hourly_key(cycle=12), 2, us),
        ("a", hourly_key(cycle=12), 2, europe),
        ("a", hourly_key(20260302), 1, us),
        ("a", hourly_key(20260302), 2, None),
        ("a", hourly_key(20260302, 12), 1, both_regions),
        ("a", hourly_key(20260303), 1, us),
        ("a", hourly_key(20260303), 2, us[:-9]),
        ("a", hourly_key(20260303, 12), 1, b""),
        ("a", hourly_key(20260304), 1, encode_message(latitude=-10)),
        ("a", hourly_key(20260304, 12), 1, us + b"GRIB7777"),
        ("a", hourly_key(99999999), 1, encode_message(base=NAN)),
        ("a", hourly_key(kind="cf"), 1, europe),
        ("a", hourly_key(kind="cf") + ".idx", 1, europe),
        ("a", hourly_key(cycle=12, kind="cf"), 1, ERROR_PAGE),
        ("a", f"{HOURLY.prefix}/backup/date=1/copy.grib", 1, us),
        ("a", f"{HOURLY.prefix}/updated/cycle=/param=x/_my file%20[1]:*.GRIB", 1, us),
        ("My Bucket", hourly_key(), 1, us),
        ("a", seasonal_key(), 1, us),
        ("a", seasonal_key(lead=2), 1, both_regions),
        ("a", seasonal_key(lead=3), 1, us[:40]),
        ("a", seasonal_key(lead=4), 1, None),
        ("a", seasonal_key(lead=99999999999), 1, us),
        ("a", f"{SEASONAL.prefix}/date=20260301/oldfcmonth=02/forecast.grib", 1, us),
    ]
    objects += [
        ("b", key, 1, key.encode())
        for key in ("x", "x/y", "x/", "/x//y", "../up", ".hid/é ß", "x.a/y", "x.a")
    ]
    writes = [
        (n, bucket, key, START + timedelta(hours=hours), body)
        for n, (bucket, key, hours, body) in enumerate(objects)
    ]

    staged = {
        f"a/{hourly_key(20260301, cycle, kind)}": us[:50]
        for cycle, kind in product((0, 12), ("pf", "cf"))
    }
    staged |= {
        f"a/{hourly_key(20260302)}": us,
        f"a/{hourly_key(20260302, 12)}": ERROR_PAGE,
        "stray": b"GRI",
    }
    staged |= {
        f"a/{seasonal_key(lead=lead)}": body
        for lead, body in ((1, both_regions), (3, us), (4, b""), (5, us[:-1]))
    }
    staged |= {f"a/{seasonal_key(lead=6)}.part": us}

    overrides = [
        None,
        "20260301",
        "20260302",
        "20260230",
        "20260301\n",
        " 20260301",
        "２０２６０３０１",
        "",
        "00000301",
    ]
    scheduled_times = [
        None,
        START + timedelta(hours=4, minutes=59),
        datetime(2026, 3, 9, 4, tzinfo=UTC),
    ]
    start_times = [
        datetime(2026, 2, 27, 12, tzinfo=UTC) + timedelta(microseconds=n)
        for n in (-1, 0, 7 * 86400 * 10**6)
    ]
    runs = product(
        ["hourly", "seasonal", "Hourly"], ["a"], scheduled_times, overrides, start_times
    )

    def to_uri(key: str) -> str:
        return f"s3://a/{key}"

    return {
        "lake_writes": writes,
        "staged_files": [(path, START, body) for path, body in staged.items()],
        "ingest_runs": [(run_id, *run) for run_id, run in enumerate(runs)],
        "hourly_ledger": [
            (add_region_partition(to_uri(hourly_key()), "us48"), sha256(us)),
            (add_region_partition(to_uri(hourly_key(cycle=12)), "europe"), sha256(us)),
            (add_region_partition(to_uri(hourly_key(20260303)), "us48"), sha256(us)),
            ("gone", "0"),
        ],
        "seasonal_ledger": [
            (to_uri(seasonal_key()), sha256(us)),
            (to_uri(seasonal_key(lead=2)), "0"),
            ("plain", "1"),
        ],
    }


def _make_forecast_tables(rng: random.Random) -> dict[str, list[tuple]]:
    points = [
        (40.0, 260.0),
        (41.0, -100.0),
        (24.0, 235.0),
        (45.0, 5.0),
        (50.0, 9.0),
        (48.0, 359.0),
        (60.0, 55.0),
    ]
    points += [
        (float(lat), float(lon))
        for lat, lon in product((32, 35, 37, 47, 52), (-105, -95, -92, 8, 12, 20))
    ]
    edge_case_points = [
        (None, 5.0),
        (45.0, None),
        (NAN, 5.0),
        (45.0, INF),
        (45.0, 370.0),
        (45.0, -350.0),
        (0.0, 180.0),
    ]

    def make_rows(batch_count: int, keys: list[str | None]) -> list[tuple]:
        rows = []
        for _ in range(batch_count):
            cycle_date = rng.choice([None, 20260301, 20260302, 20260303])
            cycle_time = rng.choice([None, 0, 1200])
            valid_date = rng.choice([None, 20260230, 999, *range(20260313, 20260319)])
            valid_time = rng.choice([None, 0, 0, 30, 1260, 2400, -1])
            member = rng.choice([None, 0, 1, 2])
            uri = (key := rng.choice(keys)) and f"s3://a/{key}"
            path = rng.choice(
                [
                    None,
                    uri and add_region_partition(uri, "us48"),
                    uri and add_region_partition(uri, "europe"),
                    "x/fcmonth=7",
                ]
            )
            for latitude, longitude in rng.sample(points, 16) + rng.sample(
                edge_case_points, 1
            ):
                value = rng.choice(
                    [None, NAN, INF, 0.0, *(rng.uniform(250, 300) for _ in range(16))]
                )
                units = rng.choice(
                    ["K"] * 6 + [None, "", " K\t", "° c", "Fahrenheit", "m/s"]
                )
                point_region = (
                    "europe"
                    if longitude is not None and not 180 < longitude % 360 < 300
                    else "us48"
                )
                region = rng.choice(
                    [point_region] * 20 + [None, None, "US48", "conus", "euro", "us48"]
                )
                lead = rng.choice([None, 5])
                step = rng.choice(["24", "72"])
                cell = (latitude, longitude, value, units)
                rows.append(
                    (
                        cycle_date,
                        valid_date,
                        lead,
                        step,
                        0,
                        *cell,
                        member,
                        region,
                        uri,
                        path,
                        cycle_time,
                        valid_time,
                    )
                )
        return rows + rng.sample(rows, 40)

    hourly_keys = [
        hourly_key(),
        hourly_key(cycle=12),
        hourly_key(20260302),
        hourly_key(20260303),
        hourly_key(20260304),
    ]
    seasonal_keys = [
        seasonal_key(),
        seasonal_key(lead=2),
        "oldfcmonth=3/FCMONTH=4/fcmonth=5x",
        "fcmonth=99999999999",
    ]
    return {
        "hourly_forecasts": make_rows(200, [*hourly_keys, None]),
        "seasonal_forecasts": make_rows(60, [*seasonal_keys, None]),
    }


def _make_grid_tables(rng: random.Random) -> dict[str, list[tuple]]:
    good_times = [
        "2026-03-01T03:00-05:00",
        " 03/01/2026 00:30\t",
        "2026-03-02",
        "2026-03-01 10:00:07.25Z",
    ]
    bad_times = [
        "tomorrow",
        None,
        "",
        "2026-02-30",
        "2026-03-01 24:00",
        "2026-03-01Z",
        "2026-3-1",
    ]
    bad_times += ["2026-03-01 00:00:60"]

    def make_grid(
        lats=(34, 35, 36),
        lons=(254, 255, -104),
        times=good_times[:3],
        readings=(),
        units=("K",),
    ) -> list[tuple]:
        cells = list(product(times, lats, lons))
        raw_values = [*readings, *(f"{rng.uniform(-20, 40):.2f}" for _ in cells)]
        return [
            (*cell, raw_value, rng.choice(units))
            for cell, raw_value in zip(cells, raw_values)
        ]

    valid_grids = [
        make_grid(
            readings=[" 1e1\n", "0", "-.5", "+3.", None, "", "-NaN", "Infinity"],
            units=["K", " K\t", None, ""],
        )[1:],
        make_grid(range(29, 46, 2), range(-112, -84), good_times, units=["º F"]),
        make_grid(
            (38, 39, 40, 48, 49), (-101, -100, 4, 5, 6), good_times[:1], units=[None]
        ),
        make_grid(
            range(30, 76, 3), range(-28, 66, 3), good_times[:2], units=["celsius"]
        ),
        make_grid((-3.0, -1.5, 0.0, 1.5), (-1, -0.0, 1), units=["K", "kelvin"]),
        make_grid(
            [45.099998, 45.200001, 45.299999],
            (5, 6),
            readings=["7"] * 18,
            units=["m/s"],
        ),
        make_grid(readings=["0"] * 27),
    ]
    invalid_grids = [
        make_grid(times=good_times + bad_times),
        make_grid(lats=(34, 35, None, NAN, 86)),
        make_grid(lons=(254, 255, 360, -181, INF, None)),
        make_grid(
            lons=(254, -106, 255), times=["2026-03-01", "2026-02-28T19:00-05:00"]
        ),
        make_grid(lats=(34, 34.4, 35.5)),
        make_grid(lats=(34,)),
        make_grid(lons=(178, 179.5)),
        make_grid(lats=(84, 85)),
        make_grid(lats=(0, 2**-12, 60), lons=(0, 2**-6, 10)),
        make_grid(lons=(0, 1e-300, 1)),
        make_grid(readings=["12,5", "7.5f", "0x10", "1_0", "٣", "1e", "1e39"]),
        make_grid(readings=["nan"] * 27),
        make_grid(readings=["3.5e38", "-1e999"]),
    ]
    grids = valid_grids * 8 + invalid_grids
    cells = [(grid_id, *row) for grid_id, rows in enumerate(grids) for row in rows]
    rng.shuffle(cells)

    region_lists = [
        None,
        [],
        ["us48"],
        [" CONUS\t", "us48"],
        ["europe"],
        ["Western_Europe"],
        ["euro", "conus", "europe"],
    ]
    palettes = [["#000000", "#FF8000", "#ffffff80"]] * 12 + [
        ["#010203"],
        ["#010203", None],
        ["red", "#000000"],
        None,
    ]
    overrides = [(None, None)] * 8 + [
        (0.0, None),
        (None, 7.0),
        (-5.0, 5.0),
        (5.0, 5.0),
        (NAN, 1.0),
        (0.0, INF),
    ]
    requests = [
        (
            grid_id,
            rng.choice(["temperature_f", "Temp_C", "wind_k", "temp"]),
            rng.choice(region_lists * 4 + [["mars"], ["us48", None]]),
            rng.choice([None, "viridis", "Anomaly"]),
            rng.choice(palettes),
            *rng.choice(overrides),
            rng.choice([None, True, False]),
            rng.choice([45, 90, 150] * 5 + [0]),
            rng.choice([30, 65]),
        )
        for grid_id in range(1, len(grids) + 2)
    ]

    probes = []
    for probe_id in range(1500):
        grid_id, _, latitude, longitude, *_ = rng.choice(
            [cell for cell in cells[:4000] if cell[0] < 56]
        )
        x = 6378137 * math.radians(
            (longitude + 180) % 360 - 180 + rng.uniform(-0.9, 0.9)
        )
        y = 6378137 * math.asinh(
            math.tan(math.radians(latitude + rng.uniform(-0.9, 0.9)))
        )
        valid_time = rng.choice(
            [START + timedelta(hours=8)] * 5
            + [START + timedelta(minutes=30), START, None]
        )
        invalid_locations = [
            (None, valid_time, x, None),
            (grid_id, valid_time, NAN, y),
            (999, valid_time, x, y),
        ]
        location = rng.choice([(grid_id, valid_time, x, y)] * 20 + invalid_locations)
        probes.append(
            (probe_id, *location, rng.choice([None, "F", " °c", "kelvin", "knots"]))
        )
    return {"grid_cells": cells, "map_requests": requests, "point_probes": probes}


def _make_geography_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_multipolygon(*polygons) -> dict:
        return {
            "type": "MultiPolygon",
            "coordinates": [polygon["coordinates"] for polygon in polygons],
        }

    zigzag_vertices = [(16 + n / 50, 40 + (n % 2) / 1000) for n in range(51)]
    west_ring = make_ring((-110, 30), (-100, 30), (-100, 36), (-100, 42), (-110, 42))
    concave_ring = make_ring(
        (-100, 30),
        (-96, 30),
        (-95, 34),
        (-94, 30),
        (-90, 30),
        (-88, 42),
        (-100, 42),
        (-100, 36),
    )
    states = [
        ("01", "AA", make_polygon(west_ring, make_box(-109, 38, -107, 40))),
        (
            "002",
            None,
            make_multipolygon(
                make_polygon(concave_ring[::-1], make_box(-93, 39, -91, 41)),
                make_polygon(make_box(-87, 31, -86, 32)),
            ),
        ),
        ("56", "CC", make_polygon(make_box(-93, 39, -91, 41))),
        ("04", "DD", make_polygon(make_box(-102, 41, -97.5, 44))),
        ("05", "EE", None),
        *(
            (*codes, make_polygon(make_box(-120, 45, -118, 47)))
            for codes in (("02", "AK"), ("72", "PR"), ("1x", "X"))
        ),
    ]
    countries = [
        (
            "AAA",
            "Europe",
            make_polygon(
                make_ring((0, 40), (10, 40), (10, 50), (3, 53), (0, 50)),
                make_box(2, 42, 4, 44),
            ),
        ),
        (
            "BBB",
            "Europe",
            make_polygon(
                make_ring((10, 40), *zigzag_vertices, (70, 41), (65, 58), (10, 50))
            ),
        ),
        ("TUR", "Asia", make_polygon(make_ring((25, 30), (33, 31), (30, 45)))),
        (
            "CCC",
            "Europe",
            make_multipolygon(
                make_polygon(make_box(2.5, 42.5, 3, 43)),
                make_polygon(make_box(-2, 38, 0, 40)),
            ),
        ),
        ("DDD", "Europe", make_polygon(make_box(16.419, 40.0002, 16.421, 40.0004))),
        (
            "USA",
            "America",
            make_multipolygon(
                make_polygon(make_box(-110, 30, -88, 42)),
                make_polygon(make_box(-160, 60, -150, 65)),
            ),
        ),
        (
            "EEE",
            "America",
            make_multipolygon(
                make_polygon(make_box(-115, 20, -92, 30)),
                make_polygon(make_box(-80, 10, -79.9, 10.1)),
            ),
        ),
        ("FFF", None, make_polygon(make_box(-30, -90, 30, -70))),
    ]
    lakes = [
        make_polygon(
            make_box(-106, 33, -103, 37), make_box(-105.25, 34.75, -104.75, 35.25)
        ),
        make_polygon(make_box(-101, 31, -99, 33)),
        make_polygon(make_box(-111, 31, -108, 33.5)),
        make_polygon(make_box(-97, 31.5, -93, 33.5)),
        make_polygon(make_box(7, 46, 9, 48)),
        make_polygon(make_box(8, 47, 13, 49)),
    ]
    land = [
        make_polygon(make_box(-115, 20, -86, 45)),
        make_polygon(make_ring((-1, -5), (70, 35), (40, 90), (-1, 60))),
    ]
    shapes = [("state", fips, code, None, None, shape) for fips, code, shape in states]
    shapes += [("country", None, None, *country) for country in countries]
    shapes += [
        (layer, *[None] * 4, polygon)
        for layer, polygons in (("lake", lakes), ("land", land))
        for polygon in polygons
    ]

    def sample_coordinates() -> tuple[float, float]:
        return rng.randrange(-224, -170) / 2, rng.randrange(58, 90) / 2

    water_bodies = [
        *lakes,
        make_polygon(make_box(-109.5, 37.5, -106.5, 40.5)),
        make_polygon(
            make_box(-109.5, 37.5, -106.5, 40.5),
            make_box(-109.25, 37.75, -106.75, 40.25),
        ),
        make_polygon(make_box(-109, 38, -107, 40)),
        make_polygon(make_ring((-109, 39), (-108, 38), (-107, 39))),
        make_polygon(make_box(-94, 38, -90.5, 41.5)),
        make_polygon(make_box(-110, 30, -96, 31)),
        make_polygon(make_ring((-96, 30), (-95, 34), (-98, 33))),
        make_polygon(make_box(-101, 40, -98, 43)),
    ]
    for _ in range(150):
        (x, y), width, height = (
            sample_coordinates(),
            rng.randrange(1, 8) / 2,
            rng.randrange(1, 8) / 2,
        )
        shape = rng.choice(
            [
                make_box(x, y, x + width, y + height),
                make_ring((x, y), (x - width, y + 0.5), (x + 0.5, y + height)),
            ]
        )
        water_bodies.append(make_polygon(shape))
    bbox_edge_cases = [
        make_box(-130, 20, -60, 55),
        make_box(-65, 50, -60, 55),
        make_ring((-128, 49), (-125, 52), (-128, 52)),
    ]
    bbox_edge_cases += [
        make_ring((-128, 48), (-124, 52), (-128, 52)),
        make_box(-130, 30, -60, 31),
    ]
    squares = [
        make_box(x, y, x + 1, y + 1)
        for x, y in product(range(9), range(6))
        if rng.random() < 0.5
    ]
    districts = [
        make_polygon(ring[:: rng.choice([1, -1])]) for ring in squares + squares[:4] * 2
    ]
    districts += [make_polygon(make_box(20, 20, 20.1, 20.1))] * 2 + [
        make_polygon(make_ring((30, 0), (31, 0), (31, 0), (32, 1), (31, 0)))
    ]
    lines = [
        make_linestring((n, 0), (n + 0.5, 0.001 * n), (n + 1, 0)) for n in range(12)
    ] + [make_linestring((6, 0), (6, 5))]
    lines += [make_linestring((20, 0), (21, 0))] * 2 + [
        make_linestring((30, 0), (31, 1), (30, 89), (30, 0)),
        make_linestring((40, 0)),
    ]
    lines += [
        make_linestring((-115, 35), (-105, 35), (-105, 45), (-80, 45)),
        make_linestring((-110.05, 31), (-110.05, 33)),
    ]
    nested = {
        "type": "GeometryCollection",
        "geometries": [
            make_point(1, 2),
            make_polygon(),
            make_multipolygon(make_polygon(make_box(50, 5, 51, 6))),
        ],
    }
    edge_case_features = [
        feature(
            {
                "geometries": [nested, make_linestring((50, 1), (51, 2))],
                "type": "GeometryCollection",
            },
            name='"Ünï"\\\n',
        ),
        feature(
            {"type": "MultiPoint", "coordinates": [[-102, 39], [], [3, 4, 100]]},
            name="several",
        ),
        feature({"type": "MultiLineString", "coordinates": [[], [[60, 1], [61, 2]]]}),
        feature({"type": "Point", "coordinates": []}, name="nowhere"),
        feature({"type": "Circle", "radius": 3}),
        {"type": "Feature", "properties": None, "geometry": None},
    ]
    places = [
        feature(
            make_point(*sample_coordinates()),
            "place",
            rng.choice([None, f"Town {n % 60}"]),
        )
        for n in range(200)
    ]
    features = [
        *(
            feature(shape, "water", f"Water {number}")
            for number, shape in enumerate(water_bodies)
        ),
        *(
            feature(make_polygon(ring), code=code)
            for ring in bbox_edge_cases
            for code in ("USA", "usa", None)
        ),
        feature(
            make_polygon(make_box(-140, 10, -50, 60), make_box(-130, 20, -60, 55)),
            code="USA",
        ),
        *(feature(shape, "district") for shape in districts),
        *(feature(shape, "border") for shape in lines),
        *places,
    ]
    rng.shuffle(features)
    valid_json = make_feature_collection(*edge_case_features)
    bodies = [make_feature_collection(*features[start::5]) for start in range(5)] + [
        valid_json,
        f" {valid_json}\n",
        make_feature_collection(),
    ]
    bodies += [
        valid_json[:-30],
        valid_json + "x",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "",
        None,
        "{}",
        "null",
    ]
    bodies += ['{"features": {"a": 1}}', ERROR_PAGE.decode()]
    return {
        "boundary_shapes": [
            (
                shape_id,
                layer,
                f"Shape {shape_id}",
                *attributes,
                shape and json.dumps(shape),
            )
            for shape_id, (layer, *attributes, shape) in enumerate(shapes)
        ],
        "feature_files": [
            (file_id, f"sheet{file_id}.geojson", body)
            for file_id, body in enumerate(bodies)
        ],
    }
