"""Test data builders. All trips, readings, addresses and malformed documents here are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tollhouse import STUDY, Lakehouse
from tollhouse.sources.extract import SCHEMAS
from tollhouse.sources.services import Service

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

MIDTOWN = 161
HARBOUR = 12
UPTOWN = 41
AIRPORT = 132
NAMELESS = 200
ZONES = [
    (MIDTOWN, "Manhattan", "Midtown", "Yellow Zone"),
    (HARBOUR, "Manhattan", ' Harbour, "South" \\ Pier\nÉtage ', "Yellow Zone"),
    (UPTOWN, "Manhattan", "Midtown", ""),
    (AIRPORT, "Queens", "Airport", "N/A"),
    (NAMELESS, None, None, None),
    (264, "Unknown", "N/A", "N/A"),
]
ZONE_CSV = "LocationID,Borough,Zone,service_zone\n161,Manhattan,Midtown,Yellow Zone\n132,Queens,Airport,Airports\n"


def make_ride(pickup: datetime | str = "2025-01-15 08:00", **overrides: object) -> dict:
    """Build a valid ten-minute ride-hail trip from Midtown, with its month's source file and any applicable toll."""
    start = datetime.fromisoformat(str(pickup))
    return {
        "hvfhs_license_num": "HV0003",
        "request_datetime": start - timedelta(minutes=4),
        "pickup_datetime": start,
        "dropoff_datetime": start + timedelta(minutes=10),
        "pulocationid": MIDTOWN,
        "dolocationid": AIRPORT,
        "trip_miles": 2.5,
        "trip_time": 600,
        "base_passenger_fare": 20.0,
        "tips": 1.0,
        "driver_pay": 15.0,
        "cbd_congestion_fee": 1.5 if start.date() >= STUDY.toll_start else None,
        "source_file": f"fhvhv_tripdata_{start:%Y-%m}.parquet",
    } | overrides


def make_cab_trip(
    pickup: datetime | str = "2025-01-15 08:00", **overrides: object
) -> dict:
    """Build the yellow cab equivalent of ``make_ride``."""
    start = datetime.fromisoformat(str(pickup))
    return {
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(minutes=10),
        "passenger_count": 1,
        "pulocationid": MIDTOWN,
        "dolocationid": AIRPORT,
        "trip_distance": 2.5,
        "fare_amount": 14.0,
        "tip_amount": 2.0,
        "cbd_congestion_fee": 0.75 if start.date() >= STUDY.toll_start else None,
        "source_file": f"yellow_tripdata_{start:%Y-%m}.parquet",
    } | overrides


def make_rides(day: str, count: int, **overrides: object) -> list[dict]:
    """Build ``count`` distinct trips on one day, one minute apart."""
    return [
        make_ride(datetime.fromisoformat(day) + timedelta(minutes=minute), **overrides)
        for minute in range(count)
    ]


def make_weather_reading(
    day: date | str,
    datatype: str | None,
    value: object,
    station: str = STUDY.weather_station,
) -> dict:
    return {
        "date": f"{day}T00:00:00",
        "datatype": datatype,
        "station": f"GHCND:{station}",
        "value": value,
    }


def make_weather_document(
    fetched_at: str | None, results: object, indent: int | None = None
) -> str:
    header = {
        "station": f"GHCND:{STUDY.weather_station}",
        "start": "2024-11-01",
        "end": "2025-02-28",
    }
    return json.dumps(
        header | {"fetched_at": fetched_at, "results": results}, indent=indent
    )


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table with a flat schema, given as DDL or an input table name. Missing values become null."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[type_name]) for name, type_name in columns]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_parquet(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_text(directory: str, name: str, text: str) -> None:
    Path(directory).mkdir(parents=True, exist_ok=True)
    (Path(directory) / name).write_text(text, encoding="utf-8")


def write_extract(directory: Path, tables: Mapping[str, list]) -> str:
    """Write every table of an extract. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_parquet(
            directory / f"{name}.parquet", make_arrow_table(name, tables.get(name, []))
        )
    return str(directory)


def land_trips(
    lake: Lakehouse,
    service: Service,
    suffix: str,
    rows: list[dict],
    without: Iterable[str] = (),
) -> None:
    """Write a landing file in the operators' format: named with ``suffix`` (e.g. a month), with no lineage column."""
    table = make_arrow_table(service.extract_table, rows).drop_columns(
        ["source_file", *without]
    )
    write_parquet(
        Path(lake.landing.trips_folder.path) / f"{service.file_prefix}{suffix}.parquet",
        table,
    )


def edge_case_tables() -> dict[str, list]:
    """Generate the tables of a small edge-case extract from a fixed seed."""
    rng = random.Random(7)
    hvfhv = _edge_case_rides(rng)
    yellow = _edge_case_cab_trips(rng)
    return {
        "hvfhv_trips": hvfhv,
        "yellow_trips": yellow,
        "zone_lookup": ZONES,
        "weather_docs": [
            (f"doc_{i}.json", text) for i, text in enumerate(_edge_case_documents(rng))
        ],
        "weather_wide": _edge_case_records(rng),
        "entitlements": edge_case_entitlements(),
        "entitlement_changes": edge_case_changes(rng),
        **_edge_case_history(),
    }


def edge_case_entitlements() -> list[tuple]:
    return [
        ("owner@lake.example", "*", True),
        ("owner@lake.example", "HV0003", None),
        ("analyst@lake.example", "HV0005", False),
        ("analyst@lake.example", "HV0005", None),
        ("analyst@lake.example", None, False),
        ("Analyst@lake.example", "*", True),
        ("both@lake.example", "HV0003", False),
        ("both@lake.example", "YELLOW", False),
        ("both@lake.example", "no such code", True),
        ("nobody@lake.example ", "*", True),
        ("demo@lake.example", "hv0003", True),
        (None, "*", True),
    ]


def edge_case_changes(rng: random.Random, count: int = 120) -> list[tuple]:
    """Generate entitlement changes with tied timestamps and IDs that are not in timestamp order."""
    users = [
        None,
        "both@lake.example",
        "Analyst@lake.example",
        *[f"user{n}@lake.example" for n in range(25)],
    ]
    return [
        (
            change_id,
            parse_utc("2025-03-01") + timedelta(hours=rng.randrange(12)),
            rng.choice(["ensure", "ensure", "update", "update", "insert", "revoke"]),
            rng.choice(users),
            rng.choice(["*", "HV0003", "HV0005", None]),
            rng.choice([True, False, None]),
        )
        for change_id in range(count)
    ]


def _edge_case_trips(rng: random.Random, count: int) -> Iterable[tuple[datetime, dict]]:
    """Yield pickup times with zone and fee overrides such that only Midtown has enough charged pickups to be tolled."""
    # Study window boundaries, both DST transitions, and a date years out of range.
    boundary_times = [
        "2024-10-31 23:59:59",
        "2024-11-01",
        "2024-11-03 01:55",
        "2025-01-04 23:59:59.5",
        "2025-01-05",
    ]
    boundary_times += [
        "2025-01-06",
        "2025-02-28 23:59:59",
        "2025-03-01",
        "2025-03-09 02:02",
        "2009-01-01",
    ]
    pickups = [
        datetime(2024, 11, 1) + timedelta(seconds=rng.randrange(120 * 86400))
        for _ in range(count)
    ]
    zones = (
        [MIDTOWN] * 6
        + [AIRPORT] * 3
        + [HARBOUR, UPTOWN, UPTOWN, NAMELESS, 264, 999, None]
    )
    for pickup in [*map(datetime.fromisoformat, boundary_times), *pickups]:
        locations = {
            "pulocationid": rng.choice(zones),
            "dolocationid": rng.choice(zones),
        }
        is_tolled = {MIDTOWN, HARBOUR} & set(locations.values())
        yield pickup, (
            locations
            if is_tolled
            else locations | {"cbd_congestion_fee": rng.choice([0.0, None])}
        )


def _edge_case_rides(rng: random.Random) -> list[dict]:
    rows = []
    for pickup, zone_fields in _edge_case_trips(rng, 1500):
        miles = rng.randrange(1, 80) / 8
        seconds = rng.randrange(120, 3000)
        base_fields = {
            "hvfhs_license_num": rng.choice(
                ["HV0003"] * 8 + ["HV0005"] * 4 + ["hv0003", "YELLOW", "*", None]
            ),
            "request_datetime": pickup
            - timedelta(milliseconds=rng.randrange(-30_000, 900_000)),
            "trip_miles": miles,
            "trip_time": seconds,
            "base_passenger_fare": 5 + 3 * miles,
            "driver_pay": round(1 + 1.25 * miles + seconds / 120 + rng.random(), 2),
        }
        edge_cases = [
            *[{column: None} for column in make_ride() if column != "source_file"],
            *[{"trip_time": value} for value in (59, 60, 21600, 21601)],
            *[
                {"trip_miles": value}
                for value in (-0.5, 0.0, 0.0001, 200.0, 200.5, 1.25e7)
            ],
            {"dropoff_datetime": pickup},
            {"base_passenger_fare": -8.0, "driver_pay": -2.0},
            {"hvfhs_license_num": "HV0004"},
            {"source_file": "fhvhv_tripdata_2025-02.parquet"},
        ]
        rows.append(
            make_ride(
                pickup,
                **zone_fields
                | base_fields
                | (rng.choice(edge_cases) if rng.random() < 0.15 else {}),
            )
        )
    duplicate_overrides = [
        {},
        {"tips": None},
        {"tips": 0.5, "driver_pay": None},
        {"request_datetime": None, "tips": 0.0},
        {"trip_time": 10},
        {"source_file": "fhvhv_tripdata_2025-01_resend.parquet", "tips": 9.0},
        {"source_file": "../Short", "driver_pay": 99.0},
    ]
    return (
        rows
        + [row | rng.choice(duplicate_overrides) for row in rng.choices(rows, k=250)]
        + [rows[20]] * 600
    )


def _edge_case_cab_trips(rng: random.Random) -> list[dict]:
    rows = []
    for pickup, zone_fields in _edge_case_trips(rng, 500):
        edge_cases = [
            *[{column: None} for column in make_cab_trip() if column != "source_file"],
            *[
                {"tpep_dropoff_datetime": pickup + timedelta(seconds=n)}
                for n in (-5, 0, 59.9, 60, 21600.9, 21601)
            ],
            {"trip_distance": 0.0},
            {"fare_amount": -14.0, "cbd_congestion_fee": -0.75},
            {"source_file": "Yellow_tripdata_2024-12.parquet"},
        ]
        rows.append(
            make_cab_trip(
                pickup,
                **zone_fields | (rng.choice(edge_cases) if rng.random() < 0.2 else {}),
            )
        )
    return rows + [
        row | {"tip_amount": rng.choice([None, 0.0, 2.0])}
        for row in rng.choices(rows, k=60)
    ]


def _edge_case_documents(rng: random.Random) -> list[str]:
    values = {
        "PRCP": [0, 0, 0, 4.9, 5, 12.5, None],
        "SNOW": [0, 0, 0, 0, 8, None],
        "TMAX": [3.5],
        "prcp": [99],
    }

    def sample_readings(
        fraction: float, station: str = STUDY.weather_station
    ) -> list[dict]:
        keys = [(day, datatype) for day in STUDY.window.days() for datatype in values]
        return [
            make_weather_reading(day, datatype, rng.choice(values[datatype]), station)
            for day, datatype in keys
            if rng.random() < fraction
        ]

    malformed_results = [
        make_weather_reading("2025-02-30", "PRCP", 1),
        make_weather_reading("2025-01-07", None, 1),
        make_weather_reading("2025-01-08", "TMIN", "3.5"),
        make_weather_reading("2025-01-09", "TMIN", 1, station="GHCND:TWICE"),
        {},
        None,
        7,
    ]
    valid_json = make_weather_document("2025-03-09T00:00:00Z", sample_readings(0.2))
    return [
        make_weather_document("2025-03-01T00:00:00Z", sample_readings(0.8), indent=1),
        make_weather_document(
            "2025-03-02T00:00:00Z", sample_readings(0.2) + sample_readings(0.2)
        ),
        make_weather_document(None, sample_readings(0.3)),
        make_weather_document("2025-03-03T00:00:00Z", sample_readings(0.1)).replace(
            "USW", "\\u0055SW"
        ),
        make_weather_document(
            "2025-03-04T00:00:00Z", sample_readings(0.3, station="OTHER")
        ),
        make_weather_document("2025-03-05T00:00:00Z", malformed_results),
        *[
            make_weather_document("2025-03-06T00:00:00Z", results)
            for results in (
                [],
                None,
                "[1]",
                make_weather_reading("2025-01-10", "SNOW", 9),
            )
        ],
        *[
            valid_json[:-1],
            valid_json[:200],
            valid_json + "}",
            f"{valid_json}, {valid_json}",
            f"[{valid_json}]",
            "",
            "null",
            "{}",
            "{'results': []}",
        ],
    ]


def _edge_case_records(rng: random.Random) -> list[tuple]:
    stations = [
        STUDY.weather_station,
        STUDY.weather_station,
        "OTHER",
        " OTHER",
        "",
        None,
    ]
    days = [
        *map(str, STUDY.window.days()),
        "2022-12-31",
        "2025-02-30",
        "2025-1-5",
        " 2025-01-05",
        "",
        None,
    ] * 2
    raw_values = [
        "0",
        "0",
        "0.0",
        "7.5",
        " 12 ",
        "-3.25",
        "+4",
        "T",
        "NaN",
        "1,5",
        "1e3",
        ".5",
        "5.",
        "",
        "  ",
        None,
    ]
    records = [
        (rng.choice(stations), day, *rng.choices(raw_values, k=4)) for day in days
    ]
    return [*records, *records[:20], ("UNDATED", "soon", "1", "1", "1", "1")]


def _edge_case_history() -> dict[str, list]:
    """Build run history with a month reconciled for one service only, a file registered twice, and tied releases."""

    def make_manifest_row(
        dataset: str, month: str, row_count: int, registered_at: str
    ) -> tuple:
        return (
            dataset,
            f"{dataset}_tripdata_{month}.parquet",
            None,
            month,
            row_count,
            parse_utc(registered_at),
        )

    def make_reconciliation_row(
        run_id: str, dataset: str, month: str, quarantined: int, status: str
    ) -> tuple:
        return (
            run_id,
            month,
            dataset,
            1000,
            1000,
            1000 - quarantined,
            quarantined,
            status,
            parse_utc("2024-11-04"),
        )

    return {
        "file_manifest": [
            make_manifest_row("fhvhv", "2024-09", 1000, "2024-03-10 21:30"),
            make_manifest_row("fhvhv", "2024-10", 1, "2024-11-03 21:30:01"),
            make_manifest_row("yellow", "2024-10", 1, "2024-11-05 23:30"),
            make_manifest_row("yellow", "2024-10", 1, "2024-11-05 23:30"),
            make_manifest_row("green", "2024-08", 5, "2024-11-09 23:30:01"),
            ("fhvhv", "archive.zip", "../Short", "2024-07", 3, parse_utc("2021-06-01")),
        ],
        "reconciliation_log": [
            make_reconciliation_row("at_limit", "fhvhv", "2024-09", 20, "OK"),
            make_reconciliation_row("over_limit", "fhvhv", "2024-10", 21, "OK"),
            make_reconciliation_row("mismatch", "yellow", "2024-10", 0, "MISMATCH"),
            make_reconciliation_row("mismatch", "yellow", "2024-10", 0, "ok"),
            make_reconciliation_row("forgotten", "yellow", "2020-01", 0, "OK"),
        ],
        "release_log": [
            ("at_limit", '["2024-09"]', parse_utc("2024-03-12"), "passed"),
            ("at_limit", '["2024-09"]', parse_utc("2024-03-12"), "passed"),
            ("over_limit", '["2024-10"]', parse_utc("2024-11-05 23:30"), "forced"),
            ("unchecked", '["2024-08"]', parse_utc("2024-11-05 23:30"), ""),
        ],
    }
