"""A small dataset of data quality edge cases. All locations, values and malformed lines are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from isotherm.schema import CITY, COUNTRY, FEED_SCHEMA

NAN, INF = math.nan, math.inf
LINES_ARROW_SCHEMA = pa.schema(
    [("file_id", pa.int64()), ("line_no", pa.int64()), ("line", pa.string())]
)
SCHEMAS = {
    "city_temps": to_arrow_schema(CITY.schema),
    "country_temps": to_arrow_schema(COUNTRY.schema),
    "city_feed": to_arrow_schema(FEED_SCHEMA),
    "city_lines": LINES_ARROW_SCHEMA,
    "country_lines": LINES_ARROW_SCHEMA,
}

SITES = [
    ("Alder", "Norland", "48.76N", "11.20E"),
    ("Alder", "Norland", "48.760N", "011.2E"),
    ("Alder", "Sudland", "33.10S", "70.00W"),
    ("alder ", "norland ", "48.90N", "11.30E"),
    ("", "", "49.05N", "11.45E"),
    ("Bon, Saint", "O'Hara's Reach", "0.00S", "0.00W"),
    ("Bon, Saint", "O'Hara's Reach", "0.00N", "0.00E"),
    ("Zürich-am-Meer", "Süd", "5.00S", "5.00W"),
    ("Zürich-am-Meer", "Süd", "5.01S", "4.99W"),
    ("Берёзовка", "SÜD", "65.00N", "180.00E"),
    ("Dateline West", "Isles", "65.05N", "179.90W"),
    ("Dateline East", "Isles", "65.00N", "179.85E"),
    ("Pole A", "Isles", "90N", "10.00E"),
    ("Pole B", "Isles", "90.00N", "170.00W"),
    ("Deep South", "Isles", "90.00S", "180.00W"),
    ("Long-" * 120, "Norland", "50.00N", "15.00E"),
    ("\U0001f321 Town", "Norland", "50.00N", "15.00E"),
    ("Ａ Town", "Norland", "50.00N", "15.00E"),
    ("Lost", "Norland", None, None),
    ("Lost", "Norland", "", ""),
    ("Lost", "Norland", "10.00N", None),
    ("Lost", "Norland", None, "10.00N"),
    ("Lost", "Norland", "90.01N", "10.00E"),
    ("Lost", "Norland", "-4.00N", "1e1E"),
    ("Lost", "Norland", "4.00N\n", "12.00"),
    *((f"Crowd {i}", "Sudland", "20.00S", "60.00W") for i in range(8)),
]
COUNTRIES = ["Norland", "Sudland", "Süd", "", "O'Hara's Reach", " ISLES", "Nowhere"]

EDGE_CASE_LINES = [
    "",
    "   ",
    ",,,",
    "2001-02-29,1.5,0.1,{place}",
    "2000-2-9,+1.5e1,.5,{place}",
    "0987-06-05,7.,1,{place}",
    "2000-01-01?,1,1,{place}",
    "2000-01-01T00:00,1,1,{place}",
    " 2000-01-01,1,1,{place}",
    "2000-01,1,1,{place}",
    '"2000-03-01"," 2.5 ","",{place}',
    "1911-01-01,NaN,Infinity,{place}",
    "1912-01-01,-Infinity,,{place}",
    "2000-01-01, ,1,{place}",
    '2000-01-01,"7,5",1,{place}',
    "2000-01-01,1.5d,n/a,{place}",
    "2000-01-01,inf,0x1p3,{place}",
    "2000-01-01,1,1,{place},,extra," + "long; " * 2000,
    "2000-01-01,1,1,{place},",
    "2000-01-01,1,1,back\\slash",
    "#2000-01-01,1,1,\tNULL ",
    "2000-01-01,3",
    "2000-01-01",
]


def _generate_series(
    rng: random.Random, location: tuple, first_year: int, last_year: int
) -> list[tuple]:
    mean_temp = rng.uniform(-5, 25)
    amplitude = rng.uniform(-12, 12)
    rows = []
    flatline_months = 0
    gap_months = 0
    temp = mean_temp
    for month_index in range(first_year * 12, last_year * 12 + 12):
        year, month = divmod(month_index, 12)
        flatline_months = (
            rng.randint(2, 15) if rng.random() < 0.004 else max(flatline_months - 1, 0)
        )
        gap_months = (
            rng.choice([1, 2, 3, 4, 30])
            if rng.random() < 0.006
            else max(gap_months - 1, 0)
        )
        if not flatline_months:
            temp = round(
                mean_temp + amplitude * math.cos(month * math.pi / 6) + rng.gauss(0, 1),
                1,
            )
        if gap_months and rng.random() < 0.6:
            continue
        reported_temp = rng.choice([None, NAN, INF, -INF]) if gap_months else temp
        if rng.random() < 0.003:
            reported_temp = -99.9
        uncertainty = rng.choice([0.25, 0.3, 0.5, 1.1, 0.0, None, NAN, INF, -1.0])
        rows.append(
            (
                date(year, month + 1, rng.choice([1] * 20 + [28])),
                reported_temp,
                uncertainty,
                *location,
            )
        )
        if rng.random() < 0.03:
            dup_date = rng.choice([rows[-1][0], rows[-1][0], None])
            dup_temp = rng.choice([reported_temp, temp + 1, None])
            rows.append(
                (dup_date, dup_temp, rng.choice([uncertainty, 0.25]), *location)
            )
    return rows


def _generate_feed(rng: random.Random, archive: list[tuple]) -> list[tuple]:
    start = datetime(2021, 12, 31, 23, 30, tzinfo=UTC)
    messages = []
    existing_keys = [(row[0], row[3:]) for row in rng.sample(archive, 60)]
    for msg_id in range(700):
        sent_at = start + timedelta(
            days=rng.randrange(0, 720, 20), hours=rng.choice([0, 0, 1])
        )
        new_key = (
            sent_at.date() - timedelta(days=rng.choice([30, 90, 91])),
            rng.choice(SITES),
        )
        day, site = rng.choice([new_key, rng.choice(existing_keys)])
        kind = rng.choice(["new", "new", "new", "revised", "withdrawn"])
        temp = rng.choice([round(rng.uniform(-30, 50), 1)] * 12 + [None, NAN, INF])
        messages.append(
            (
                msg_id,
                sent_at,
                kind,
                day,
                None if kind == "withdrawn" else temp,
                0.5,
                *site,
            )
        )
    messages.append(
        (
            700,
            start,
            "withdrawn",
            date(1900, 1, 1),
            None,
            None,
            "Once",
            "Isles",
            "1.00N",
            "1.00E",
        )
    )
    messages.append((701, start, "new", None, 4.0, None, *SITES[0]))
    return messages + rng.choices(messages, k=60) + [messages[0]] * 300


def _generate_lines(
    rng: random.Random, readings: list[tuple], header: str
) -> list[tuple]:
    def to_csv_line(fields: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        return buffer.getvalue()

    def sample_well_formed_lines(count: int) -> list[str]:
        return [
            to_csv_line((row[0], 1.25, 0.5, *row[3:]))
            for row in rng.sample(readings, count)
        ]

    edge_cases = [
        line.format(place=to_csv_line(readings[0][3:])) for line in EDGE_CASE_LINES
    ]
    files = {
        3: [
            header,
            *map(to_csv_line, rng.sample(readings, 400)),
            *edge_cases,
            *edge_cases,
            header.upper(),
            "When,How warm",
        ],
        5: ["When,How warm", *sample_well_formed_lines(50), "when,HOW WARM", ""],
        8: [header],
        9: ["", header, *sample_well_formed_lines(5)],
    }
    return [
        (file_id, 2 + 3 * i, line)
        for file_id, lines in files.items()
        for i, line in enumerate(lines)
    ]


def write_dataset(
    output_dir: Path, tables: dict[str, list[tuple]], files: int = 3
) -> str:
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir()
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        for part in range(files):
            pq.write_table(
                pa.Table.from_pylist(rows[part::files], schema),
                output_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(output_dir)


def write_empty_dataset(output_dir: Path) -> str:
    return write_dataset(output_dir, {}, files=1)


def write_edge_case_dataset(output_dir: Path) -> str:
    rng = random.Random(7)
    cities = [
        row
        for site in SITES
        for row in _generate_series(
            rng, site, rng.choice([1895, 1940, 1972]), rng.choice([1995, 2020])
        )
    ]
    cities += _generate_series(rng, ("Early", "Isles", "12.00N", "100.00E"), 1695, 1710)
    flatline_site = ("Flat", "Norland", "47.00N", "9.00E")
    cities += [
        (date(1950 + n // 12, n % 12 + 1, 1), 10.1, 0.5, *flatline_site)
        for n in range(600)
    ]
    cities += [
        (date(1900, 1, 1), -0.0, None, "Once", "Isles", "1.00N", "1.00E"),
        (date(1999, 12, 31), None, None, "Only nulls", "Isles", "2.00N", "1.00E"),
        (None, 3.5, 0.1, "Only undated", "Isles", "3.00N", "1.00E"),
    ]
    # Simulate key skew: a third of all rows are duplicates of three readings for one site and month.
    cities += [
        (date(1980, 7, 1), 20.0 + n % 3, 0.5, *SITES[0])
        for n in range(len(cities) // 2)
    ]
    countries = [
        row
        for name in COUNTRIES
        for row in _generate_series(rng, (name,), rng.choice([1890, 1950]), 2020)
    ]
    countries += [
        (date(2000, 1, 1), None, None, "Only nulls"),
        (None, 1.0, None, "Only undated"),
    ]
    tables = {
        "city_temps": cities,
        "country_temps": countries,
        "city_feed": _generate_feed(rng, cities),
        "city_lines": _generate_lines(
            rng,
            cities,
            "dt,avg_temp,avg_temp_uncertainty,city,country,latitude,longitude",
        ),
        "country_lines": _generate_lines(rng, countries, "Monat,Wärme,Fehler,Gebiet"),
    }
    # In a headerless file the first record is treated as the header, so its duplicates are dropped too.
    headerless_lines = [
        "1950-01-01,1,1,Norland",
        "1950-02-01,2,1,Norland",
        "1950-01-01,1,1,NORLAND",
    ]
    tables["country_lines"] += [
        (11, line_no, line) for line_no, line in enumerate(headerless_lines)
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    return write_dataset(output_dir, tables)
