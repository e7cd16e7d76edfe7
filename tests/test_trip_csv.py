"""Tests for trip CSV export and import using files on disk. The malformed lines are synthetic."""

import random
from datetime import datetime
from pathlib import Path

from meterline.schemas import TRIPS
from meterline.sources.csv_files import file_lines
from meterline.trips.csv_export import export_trips, exported_lines
from meterline.trips.csv_import import import_trips
from tests.odd_tables import GOOD_LINE
from tests.support import assert_same_rows, collect_column, make_df, trip

HEADER = ",".join(TRIPS.names)


def texts(folder):
    return [path.read_bytes().decode() for path in Path(folder).glob("*.csv")]


def test_export_uses_canonical_format_for_each_type(spark, tmp_path):
    row = trip(
        1,
        pickup_datetime=datetime(2023, 3, 12, 2, 30, 0, 120_000),
        dropoff_datetime=None,
        pickup_zone=' "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"\r',
        dropoff_zone="",
        trip_distance=12.0,
        tip_amount="-0.5",
        payment_type=" cash\\ ",
    )
    export = export_trips(make_df(spark, TRIPS, [row]).coalesce(1), str(tmp_path))
    quoted_zone = '" ""Caf\N{LATIN SMALL LETTER E WITH ACUTE}""\r"'
    expected_line = f'1,2023-03-12 02:30:00.120000,,{quoted_zone},"",1,12,20.00,-0.50,22.00, cash\\ '
    assert (
        texts(export.trips_path)
        == texts(export.sample_path)
        == [f"{HEADER}\n{expected_line}\n"]
    )


def test_strings_are_minimally_quoted_and_round_trip(spark, tmp_path):
    rng = random.Random(1)
    chars = [*"a ,\"'\\#\t\r\n\x00\x85", "\N{LINE SEPARATOR}", "\N{BYTE ORDER MARK}"]
    zones = ["".join(rng.choices(chars, k=rng.randint(1, 4))) for _ in range(2_000)]
    zones.append('long "' * 50_000)
    rows = [
        trip(n, pickup_zone=zone, payment_type=zone) for n, zone in enumerate(zones)
    ]
    trips = make_df(spark, TRIPS, rows)
    lines = exported_lines(spark, export_trips(trips, str(tmp_path / "csv")).trips_path)

    for line in collect_column(lines, "line_text"):
        zone = zones[int(line.partition(",")[0])]
        quoted_zone = '"' + zone.replace('"', '""') + '"'
        assert line.endswith(
            ",22.00," + (quoted_zone if set(zone) & set(',"\r\n') else zone)
        )
    assert_same_rows(import_trips(lines, str(tmp_path / "back")).trips, trips)


def test_export_writes_header_per_file_and_overwrites_on_rerun(spark, tmp_path):
    export_trips(make_df(spark, TRIPS, [trip(999)]), str(tmp_path))
    trips = make_df(spark, TRIPS, [trip(trip_id) for trip_id in range(25, 0, -1)])
    export = export_trips(trips, str(tmp_path), rows_per_file=2)

    files = [text.splitlines() for text in texts(export.trips_path)]
    assert all(lines[0] == HEADER and len(lines) <= 3 for lines in files)
    assert sum(len(lines) - 1 for lines in files) == 25
    (sample,) = texts(export.sample_path)
    ids = [line.partition(",")[0] for line in sample.splitlines()]
    assert ids == ["trip_id", *map(str, range(1, 11))]


def test_import_loads_or_rejects_every_data_line(spark, tmp_path):
    other_line = "8" + GOOD_LINE[1:]
    lines = [
        HEADER,
        other_line.replace("10.00", "ten").replace("11.00", "eleven"),
        other_line,
        "",
        GOOD_LINE,
        HEADER,
        "0" + GOOD_LINE,
        GOOD_LINE[1:],
        GOOD_LINE.replace("cash", '"cut off'),
    ]
    (tmp_path / "trips.csv").write_text("\r\n".join(lines))
    imported = import_trips(
        file_lines(spark, str(tmp_path / "trips.csv")), str(tmp_path / "out")
    )

    assert imported.trips.schema == TRIPS
    assert sorted(collect_column(imported.trips, "trip_id")) == [7, 8]
    assert_same_rows(
        imported.refused.select("line_no", "line_text", "reject_reason", "bad_column"),
        [
            (2, lines[1], "bad_value", "fare_amount"),
            (7, lines[6], "duplicate_key", None),
            (8, lines[7], "missing_key", None),
            (9, lines[8], "field_count", None),
        ],
    )
