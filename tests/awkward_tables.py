"""Small edge-case datasets for tests. All rows are synthetic, and many are deliberately malformed."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from curbpulse.schema import LINES_SCHEMA, SERIES_SCHEMA, TRIP_FIELD_TYPES, TRIPS_SCHEMA
from tests.support import write_parquet_file

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "hourly_raw": LINES_SCHEMA,
    "hourly_series": SERIES_SCHEMA,
    "hourly_files": "file_name string, csv_text string",
    "zones": "locationid bigint, borough string, zone_name string, service_zone string",
    "weather_obs": "observed_at timestamp_ntz, temp_c double, precip_mm double",
}

EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5, 2.75, 3e9]
# Start times near the history cutoff, a month boundary, and both New York DST transitions.
FILE_START_TIMES = {
    "trips_2025-01.parquet": datetime(2024, 12, 31, 21),
    "v2025-13 [2025-02] ü+%20.parquet": datetime(2025, 1, 31, 12),
    'trips "2025-03", 2025-04.parquet': datetime(2025, 3, 8, 20),
    "Trips/2025-08\n.parquet": datetime(2025, 8, 31, 10),
    "trips_2025-11.parquet": datetime(2025, 11, 1, 20),
    " no month ": datetime(2025, 3, 9),
    "": datetime(2025, 3, 9, 12),
}
EDGE_CASE_TIME_STRINGS = [
    None,
    "",
    "   ",
    "junk",
    "now",
    "\r",
    "\0",
    '"',
    "2025-03-09",
    "2025-02-30 00:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 02:00:60",
    "2025-03-09 02:00:00\n",
    "\t2025-03-09 02:00:00",
    "2025-03-09 02:00:00Z",
    "2025-03-09 02:00:00.5",
    "0000-01-01 00:00:00",
    "２０２５-０３-０９ ０２:００:００",
    'a "quoted", back\\slash',
    "1969-12-31 23:59:59",
    "2025-12-31 00:00:00",
    "2025-12-31 00:00:01",
]
CSV_TEXTS = [
    None,
    "",
    "\ufeff",
    "timestamp,taxi_demand",
    "\nonly\none,two\n",
    "\ufefftimestamp, passenger_count ,VendorID\r\n2025-03-09T02:00:00, 12.0 ,-3\r\n\r\n \r\n1,2,3,4\r\n,1.5,1e3\r",
    ",tpep_pickup_datetime,timestamp,vendorid,remark\n0,2025-01-01 00:00:00,junk,4,\n1,2025-02-30 00:00:00\n",
    "passenger_count,passenger_demand,taxi_demand\n1,2,1234567890123456\n+1,2,123456789012345\n１,2,-0\n7.00,2,\t3\n",
    "timestamp,passenger_count,remark\n2025-03-01,0.1\n2025-03-01T00:00,0.3\n2025-03-01 00:00:00.1234567,0.25,\n"
    f"junk,0.2\n2025-03-01 24:00,0.3\n2025-03-02,{'9' * 400}\n2025-03-03,77.5\n"
    + "".join(f"2025-04-{day:02} 02:30,0.{day}\n" for day in range(1, 31)),
]


def _maybe_edge_case(
    rng: random.Random, edge_cases: list, default, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _trips(rng: random.Random) -> list[dict]:
    trips = []
    for file_name, start in FILE_START_TIMES.items():
        for _ in range(150):
            pickup = start + timedelta(microseconds=rng.randrange(30 * 3600 * 10**6))
            trip = {
                field: _maybe_edge_case(
                    rng, EDGE_CASE_NUMBERS, round(rng.lognormvariate(1, 1), 2)
                )
                for field, dtype in TRIP_FIELD_TYPES.items()
                if dtype == "double"
            }
            edge_case_pickups = [
                None,
                start + timedelta(hours=2),
                start + timedelta(hours=3),
            ]
            trip |= {
                "source_file": file_name,
                "vendorid": _maybe_edge_case(rng, [None, None, 40_000], 2),
                "tpep_pickup_datetime": _maybe_edge_case(
                    rng, edge_case_pickups, pickup, 0.4
                ),
                "tpep_dropoff_datetime": _maybe_edge_case(
                    rng, [None, start], pickup + timedelta(minutes=17.3)
                ),
                "passenger_count": _maybe_edge_case(
                    rng, EDGE_CASE_NUMBERS, float(rng.randint(1, 4)), 0.4
                ),
                "store_and_fwd_flag": rng.choice(
                    [None, "", "N", "n", " N", "É", "\U0001f695", "Ｎ"]
                ),
                "pulocationid": rng.choice([None, 1, 1, 1, 2, 3, 4, 5, 6, 99]),
                "payment_type": rng.choice([None, 1, 2]),
                "airport_fee": None,
            }
            trips.append(trip)
    trips += [
        trip | {"source_file": rng.choice(list(FILE_START_TIMES))}
        for trip in rng.choices(trips[:40], k=120)
    ]
    trips += [
        {"source_file": "nulls_2025-05", "extra": extra}
        for extra in (None, math.nan, 0.0, -0.0)
    ]
    trips += [
        {
            "source_file": f"short_2025-06_{hours}",
            "tpep_pickup_datetime": datetime(2025, 6, 1, hour),
        }
        for hours in (1, 2, 3)
        for hour in range(hours)
    ]
    row_seqs = rng.sample(range(-(10**12), 10**12), len(trips))
    return [trip | {"row_seq": row_seq} for trip, row_seq in zip(trips, row_seqs)]


def _generate_lines(rng: random.Random) -> list[tuple]:
    lines = [
        (7, "junk", 1, 1),
        (8, None, None, None),
        (9, "2025-01-01 00:00:00", 5, None),
    ]
    for series_id in [1] * 400 + [2] * 60 + [-3] * 3:
        timestamp = datetime(2025, 3, 5) + timedelta(hours=rng.randrange(250))
        time_string = rng.choice(
            [str(timestamp), timestamp.isoformat(), f"  {timestamp} "]
        )
        measures = [
            _maybe_edge_case(rng, [None, -1, 0, 2**32, 10**17], rng.randint(80, 120))
            for _ in range(2)
        ]
        lines += [
            (
                series_id,
                _maybe_edge_case(rng, EDGE_CASE_TIME_STRINGS, time_string, 0.25),
                *measures,
            )
        ] * rng.choice([1, 1, 2])
    return [
        (line_seq, *line)
        for line_seq, line in zip(rng.sample(range(-9999, 9999), len(lines)), lines)
    ]


def _generate_series(rng: random.Random) -> list[tuple]:
    def sample_demand(step: int) -> int:
        return round(100 + 60 * math.sin(step * math.pi / 12) + rng.gauss(0, 8))

    def make_rows(
        series_id: int,
        start: datetime,
        steps,
        value_fn=sample_demand,
        minutes: int = 60,
    ) -> list[tuple]:
        return [
            (
                series_id,
                start + timedelta(minutes=minutes * step),
                value_fn(step),
                value_fn(step),
            )
            for step in steps
        ]

    march = datetime(2025, 3, 1)
    return [
        *make_rows(1, march, [*range(300), *range(330, 640)]),
        *make_rows(
            2,
            march,
            range(400),
            lambda step: _maybe_edge_case(
                rng, [None, 0, -1, 5000], sample_demand(step), 0.05
            ),
        ),
        *make_rows(3, datetime(1969, 12, 29, 0, 30, 0, 250), range(200)),
        *make_rows(4, datetime(2025, 10, 31), range(330), minutes=20),
        *make_rows(5, datetime(2024, 2, 27), range(150), lambda step: 7),
        *make_rows(6, datetime(2024, 12, 28), range(150), lambda step: 3 * step),
        *make_rows(7, march, range(150), lambda step: 10**9 + sample_demand(step)),
        *make_rows(8, march, range(60), lambda step: int(step == 30)),
        *make_rows(9, march, [0, 1, 5000, 5001, 9000]),
        *(
            row
            for size in (1, 2, 3, 4, 5, 24, 25)
            for row in make_rows(-size, march, range(size))
        ),
        (1, None, 3, 4),
        (10, None, 3, 4),
        (11, march, None, None),
    ]


def _generate_weather(rng: random.Random) -> list[tuple]:
    return [
        (
            _maybe_edge_case(
                rng, [None, start], start + timedelta(minutes=30 * rng.randrange(24))
            ),
            _maybe_edge_case(rng, EDGE_CASE_NUMBERS, rng.uniform(-5, 25)),
            _maybe_edge_case(rng, EDGE_CASE_NUMBERS, rng.choice([0.0, 0.0, 0.4, 3.0])),
        )
        for start in [*FILE_START_TIMES.values()] * 8
    ]


def _write_tables(folder: Path, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    """Write tables with nulls, infinities, ties, duplicates, unusual names, off-hour and pre-1970 times, and short series."""
    rng = random.Random(1)
    zones = [
        (1, "East", "Quay"),
        (2, "east", "Quay"),
        (3, None, None),
        (4, "", "Mill"),
        (5, "East", "Ford"),
    ]
    return _write_tables(
        folder,
        {
            "trips": _trips(rng),
            "hourly_raw": _generate_lines(rng),
            "hourly_series": _generate_series(rng),
            "hourly_files": [
                (f"file {index} (ü).csv", text) for index, text in enumerate(CSV_TEXTS)
            ],
            "zones": [*zones, (6, "West", "Park"), (7, "West", "Unvisited")],
            "weather_obs": _generate_weather(rng),
        },
    )


def write_null_tables(folder: Path) -> str:
    """Write tables in which every nullable column is null."""
    return _write_tables(
        folder,
        {
            "trips": [(1, "trips_2025-01.parquet"), (2, "trips_2025-01.parquet")],
            "hourly_raw": [(1, 1)],
            "hourly_series": [(1,)],
            "hourly_files": [("file.csv",)],
            "zones": [(1,)],
            "weather_obs": [(None,)],
        },
    )


def write_empty_tables(folder: Path) -> str:
    """Write every table with its schema and no rows."""
    return _write_tables(folder, {})
