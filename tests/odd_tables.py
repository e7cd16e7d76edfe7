"""Small input tables of edge cases. All rows, including the invalid ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import NOON, make_delivery, trip

MICROSECOND = timedelta(microseconds=1)

ZONES = [
    *["JFK"] * 8,
    *[
        None,
        "",
        " ",
        "jfk",
        "JFK ",
        "NULL",
        "a/b=c",
        'Old "Mill", North',
        "back\\slash",
        "#hash",
    ],
    *[
        "Caf\xe9",
        "Cafe\u0301",
        "\uff5e",
        "\U0001f695",
        "two\nlines",
        "cr\r\nlf",
        "x" * 2000,
    ],
]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2001, 1, 1),
    datetime(2023, 1, 1) - MICROSECOND,
    datetime(2023, 1, 1),
    datetime(2023, 2, 1, 8),
    datetime(2023, 3, 12, 1, 55),
    # New York DST transitions: this local time does not exist, and the November one is ambiguous.
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2023, 6, 15) - MICROSECOND,
    datetime(2023, 6, 15),
    datetime(2023, 7, 15) - MICROSECOND,
    datetime(2023, 7, 15),
    datetime(2024, 1, 1) - MICROSECOND,
    datetime(2024, 1, 1),
    datetime(2036, 2, 29, 6),
]
DURATIONS = [timedelta(minutes=m) for m in (-5, 0, 1, 12, 45, 180, 30_000)] + [
    MICROSECOND
]
DISTANCES = [
    None,
    0.0,
    -0.0,
    0.3,
    2.5,
    12.0,
    30.0,
    30.01,
    -1.0,
    float("nan"),
    float("inf"),
]
AMOUNTS = [
    None,
    "0",
    "-7",
    "-0.01",
    "4.99",
    "5",
    "20",
    "52",
    "52",
    "85",
    "100",
    "105",
    "105.01",
]
EXTREME_AMOUNTS = ["99999999.99", "-99999999.99"]
PAYMENTS = [None, "", "cash", "Cash", "credit_card", "dispute", "no_charge"]

NAMES = [None, "", " ", "0", "Ada", "ada", "Ada", "Ada", 'Di "D", Jr', "\U0001f600"]
AMOUNT_TEXTS = [
    *[
        "12.50",
        "-2.5",
        "+3",
        "007",
        ".5",
        "5.",
        "1E-2",
        " 7 ",
        "\xa07\n",
        "1_000",
        "-0.0",
    ],
    *["nan", "-nan", "INF", "-Infinity", "1e999", "\u0661\u0662", "\uff12.5"],
    *[
        None,
        "",
        " ",
        ".",
        "1e",
        "1,000",
        "$12.50",
        "$5.00",
        "N/A",
        "1__0",
        "1d",
        "0x1p3",
        "5\xb2",
    ],
]
NOTES = [
    None,
    "",
    "plain",
    "a,b",
    'say "hi"',
    "two\nlines",
    "ends in \\",
    "NULL",
    "n" * 20_000,
]
HEADERS = [
    *[["id", "name", "amount", "note"]] * 4,
    ["amount", "name"],
    ["id", "branch", "amount", "name", "amount", ""],
    ["id", "Name", "amount"],
    ["id", "name", " amount"],
    ["id", "note"],
]

GOOD_LINE = (
    "7,2023-03-12 02:30:00,2023-03-12 02:45:00.5,JFK,Harlem,1,2.5,10.00,1.00,11.00,cash"
)
# Same values as stored trip 2002, formatted differently.
REFORMATTED_LINE = (
    "2002,2023-05-01 12:00:00.000,2023-05-01 12:20:00,tie b,Harlem,01,4.50,20,2,22,cash"
)
# Alternative raw values for each trip CSV field, some valid for its type and some invalid.
FIELD_VARIANTS = [
    [
        "",
        '""',
        "007",
        "-3",
        "+7",
        " 7",
        "7.0",
        "9223372036854775807",
        "9223372036854775808",
    ],
    [
        "",
        "2023-02-30 00:00:00",
        "2023-01-01",
        "2023-01-01T00:00:00",
        "2024-02-29 23:59:59.999999",
    ],
    ["2023-01-01 24:00:00", "2023-01-01 00:00:60", "2023-01-01 00:00:00.1234567"],
    ["", '""', '"Old ""Mill"", North"', 'in"side', " JFK", "NULL"],
    ['"a,b"', '"Harlem"'],
    ["", "-0", "1.0", "two", "2147483647", "2147483648", "\u0663"],
    ["", "NaN", "nan", "-0", "1e3", ".5", "5.", "Infinity"],
    ["10.005", "-10.005", "10.0049", "99999999.994", "99999999.995", "$5"],
    ["", "1", '"1.00"', "1,00"],
    ["000000000011.000", "100000000"],
    ["", '"cash"', "cash,", "cash "],
]


def random_trip(rng, trip_id=None, **overrides):
    pickup = (
        rng.choice(TIMES)
        if rng.random() < 0.6
        else NOON + timedelta(rng.uniform(-200, 300))
    )
    dropoff = None if rng.random() < 0.1 else (pickup or NOON) + rng.choice(DURATIONS)
    random_values = {
        "pickup_datetime": pickup,
        "dropoff_datetime": dropoff,
        "pickup_zone": rng.choice(ZONES),
        "dropoff_zone": rng.choice(ZONES[5:12]),
        "passenger_count": rng.choice([None, -1, 0, 1, 1, 4, 5, 208]),
        "trip_distance": rng.choice(DISTANCES),
        "fare_amount": rng.choice(AMOUNTS),
        "tip_amount": rng.choice(AMOUNTS[:7]),
        "total_amount": rng.choice(AMOUNTS + EXTREME_AMOUNTS),
        "payment_type": rng.choice(PAYMENTS),
    }
    return trip(trip_id, **{**random_values, **overrides})


def _generate_trips(rng):
    ids = [
        -61,
        -60,
        *range(-2, 190),
        *rng.sample(range(191, 900), 200),
        2**40,
        2**62,
        2**62 + 1,
    ]
    rows = [random_trip(rng, trip_id) for trip_id in ids]
    duplicates = [
        {**rng.choice(rows[:4]), "trip_id": 1000 + index} for index in range(40)
    ]
    return [
        *rows,
        *duplicates,
        trip(2000, trip_distance=0.0, pickup_zone="no totals", total_amount=None),
        trip(2001, trip_distance=-0.0, pickup_zone="no totals", total_amount=None),
        trip(2002, pickup_zone="tie b"),
        trip(2003, pickup_zone="tie a"),
        trip(2004, pickup_zone="swapped", dropoff_zone=None),
        trip(2005, pickup_zone=None, dropoff_zone="swapped"),
    ]


def _generate_new_trips(rng):
    delays = [
        -MICROSECOND,
        timedelta(0),
        timedelta(hours=3),
        timedelta(1),
        timedelta(1, 0, 1),
    ]
    rows = [random_trip(rng) for _ in range(90)]
    for row in rows:
        received_at = (row["pickup_datetime"] or NOON) + rng.choice(delays)
        row["received_at"] = NOON if rng.random() < 0.4 else received_at
    return rows + [rows[0]] * 45


def _generate_feed(rng):
    rows = [
        random_trip(
            rng,
            rng.choice(
                [
                    None,
                    5,
                    5,
                    5,
                    2003,
                    rng.randrange(60),
                    *rng.sample(range(3000, 3060), 4),
                ]
            ),
            message_id=message_id,
            batch_id=message_id // 2,
            changed_at=rng.choice(TIMES[:4]),
        )
        for message_id in range(200)
    ]
    return rows + rng.sample(rows, 15)


def _generate_csv_lines(rng):
    lines = [
        "trip_id,pickup_datetime",
        "",
        " ",
        GOOD_LINE,
        GOOD_LINE,
        GOOD_LINE[:40],
        "," * 10,
    ]
    lines.append(REFORMATTED_LINE)
    for field_index, variants in enumerate(FIELD_VARIANTS):
        for variant in variants:
            fields = [
                str(rng.choice([7, rng.randrange(1100)])),
                *GOOD_LINE.split(",")[1:],
            ]
            fields[field_index] = variant
            lines.append(",".join(fields))
    rng.shuffle(lines)
    return [(3 - index % 3, index // 3 + 1, line) for index, line in enumerate(lines)]


def _generate_filters(rng):
    def choose_or_none(values):
        return rng.choice(values) if rng.random() < 0.4 else None

    totals = [Decimal(amount) for amount in AMOUNTS[1:] + EXTREME_AMOUNTS]
    filter_choices = [[*ZONES, "closed"], TIMES, TIMES, totals, totals]
    rows = [[None] * 5] + [
        [choose_or_none(values) for values in filter_choices] for _ in range(44)
    ]
    return [(filter_id, *row) for filter_id, row in enumerate(rows + rows[:3])]


def _generate_record(rng):
    field_choices = (["", None, "1", "2"], NAMES, AMOUNT_TEXTS, NOTES)
    return dict(zip(("id", "name", "amount", "note"), map(rng.choice, field_choices)))


def random_csv(rng, num_records):
    """Generate CSV text with a random header and line terminator, ragged rows and blank lines."""
    header = rng.choice(HEADERS)
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, quoting=quoting, lineterminator="\n")
    writer.writerow(header)
    for _ in range(num_records):
        fields = [
            _generate_record(rng).get(name.strip().lower(), "other") for name in header
        ]
        writer.writerow(
            rng.choice([*[fields] * 6, fields[:-1], [*fields, "", "surplus"], []])
        )
    text = rng.choice(["", "\ufeff", "\n"]) + buffer.getvalue().removesuffix(
        rng.choice(["", "\n"])
    )
    return text.replace("\n", rng.choice(["\n", "\r\n", "\r"]))


def _files(rng):
    csv_texts = [
        "",
        "\n\n",
        "\ufeff",
        "name,amount",
        'name,amount\nin"side,1\n" ",2\n \n,\n',
    ]
    csv_texts += [random_csv(rng, rng.choice([0, 3, 12])) for _ in range(35)]
    landing_times = [
        datetime(2024, 2, 15) + offset * MICROSECOND
        for offset in (-1, 0, 0, 10**12, -(10**12))
    ]
    return [
        make_delivery(
            file_id, text, f"inbox/{rng.randrange(12)}.csv", rng.choice(landing_times)
        )
        for file_id, text in enumerate(csv_texts)
    ]


def _generate_raw_records(rng):
    rows = [
        {
            "run_id": rng.choice([1, 1, 2, index]),
            "read_at": rng.choice(TIMES[1:]),
            **_generate_record(rng),
        }
        for index in range(300)
    ]
    return rows + rows[:20]


def build(seed=1):
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "trips": _generate_trips(rng),
        "new_trips": _generate_new_trips(rng),
        "trip_feed": _generate_feed(rng),
        "trip_csv_lines": _generate_csv_lines(rng),
        "trip_filters": _generate_filters(rng),
        "record_files": _files(rng),
        "raw_records": _generate_raw_records(rng),
    }
