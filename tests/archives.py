"""Small archives for tests. Every row is made up, the deliberately corrupted ones included."""

import csv
import io
import random
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalflow.schemas import ARCHIVE_SCHEMAS, TRIP_HEADERS

FIRST_DAY, DAYS = datetime(2021, 9, 1), 150

STATIONS = [
    ("1", "Alpha", "51.50", "-0.10", "20", "2015-01-01"),
    ("2", "Beta", "51.52", "-0.00012", None, None),
    ("9", "Listed twice", "51.51", "-0.11", "9", None),
    ("9", "Listed twice", "51.510", "-0.11", "9", None),
    ("10", "Moved", "51.49", "-0.13", "9", None),
    ("10", "Moved", " +51.48 ", "-0.14", "9", None),
    ("11", "No position", None, "-0.15", "9", None),
    ("12", "Worded", "north", "0", "9", None),
    ("13", "Null Island", "0", "0.", "9", None),
    ("14", "Unused", "51.53", "-0.16", "9", None),
    (None, "No id", "51.54", "-0.17", "9", None),
]
HOLIDAYS = [
    (date(2021, 12, 18), "Fair"),
    (date(2021, 12, 25), "Christmas"),
    (date(2022, 1, 1), "New Year"),
]
USED_IDS = ["1", "1", "1", "2", "9", "10", "11", "12", "13"]
NAMES = [
    "Alpha, South",
    'The "Old" Market',
    " padded ",
    "Çaliscot",
    "ｚ",
    "🚲 Yard",
    "back\\",
    "#1",
]
MALFORMED_NAMES = [None, "two\nlines", "two\r\nlines", "two\rlines"]
EDGE_CASE_IDS = [None, "01", "1.0", "2 ", "0", "99"]
EDGE_CASE_DURATIONS = [
    None,
    "0",
    "-6",
    " 9 ",
    "12.7",
    "+5.",
    ".5",
    "1e3",
    "\t7",
    "x",
    str(2**31 - 1),
    str(2**31),
]
EDGE_CASE_TIMES = [
    None,
    "n/a",
    "31/11/2021 10:00",
    "10/13/2021 10:00",
    "01/01/2022 24:00",
    "1/1/2022 3:04",
    "01/01/2022 10:00:00",
    "01/01/2022 10:0 ",
    "2022-01-01 10:00",
    "٠١/٠١/٢٠٢٢ ١٠:٠٠",
    "01/01/1970 00:00",
    "31/10/2021 01:30",
    "27/03/2022 01:30",
]
EDGE_CASE_PAYLOADS = [
    None,
    "",
    '{"size": "12"',
    "[]",
    "{}",
    '{"size": "-1"}',
    '{"size": "99999999999999999999"}',
]


def to_arrow_table(schema: StructType | str, rows: Iterable[Sequence]) -> pa.Table:
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def write_archive(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Add one file with the given rows, or with none, to every table of an archive."""
    for name, schema in ARCHIVE_SCHEMAS.items():
        table = folder / f"{name}.parquet"
        table.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(schema, tables.get(name, ())),
            table / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Five months around the forecast cutoff with every kind of flaw, and hot keys in every column."""
    chance = random.Random(7)
    hires = _make_hires(chance, 1500)
    uploads = _make_uploads(
        [row[:-1] for row in _make_hires(chance, 200) if "lines" not in str(row)]
    )
    extracts = sorted({row[-1] for row in hires})
    announced = [upload[:2] for upload in uploads[1:]] + [
        (name, 1) for name in extracts[1:]
    ]
    return {
        "hires": hires,
        "hire_files": uploads,
        "upload_events": _make_events(chance, [*announced, ("hires/absent.csv", 1)]),
        "stations": STATIONS,
        "weather": _make_weather(chance),
        "bank_holidays": HOLIDAYS,
    }


def _make_hires(chance: random.Random, count: int) -> list[tuple]:
    def mostly(usual: object, odd: list) -> str | None:
        return chance.choice(odd) if chance.random() < 0.08 else str(usual)

    def often(hot: object, other: object) -> object:
        return hot if chance.random() < 1 / 3 else other

    def dock(time: datetime) -> tuple:
        text = mostly(f"{time:%d/%m/%Y %H:%M}", EDGE_CASE_TIMES)
        return (
            text,
            mostly(chance.choice(USED_IDS), EDGE_CASE_IDS),
            mostly(chance.choice(NAMES), MALFORMED_NAMES),
        )

    hires = []
    for number in range(count):
        start = FIRST_DAY + timedelta(
            days=number * DAYS // count, minutes=30 * chance.randrange(48)
        )
        minutes = chance.choice([0, 10, 30, 30, 60, 90, 3000, 12000])
        ride = (
            mostly(often(7, 99_500 + number), [None]),
            mostly(60 * minutes + number % 7, EDGE_CASE_DURATIONS),
            mostly(often("0", f"b{number % 40}"), [None]),
        )
        extract = often("hires/0 dépôt [a=1].csv", f"hires/{start:%Y/%m}.csv")
        hires.append(
            (*ride, *dock(start + timedelta(minutes=minutes)), *dock(start), extract)
        )
    resent = [
        (*row[:-1], "hires/late 100%.csv") for row in chance.sample(hires, count // 30)
    ]
    corrected = [
        (row[0], *other[1:])
        for row, other in zip(chance.sample(hires, count // 30), resent)
    ]
    stray_lines = [(*TRIP_HEADERS, hires[0][-1]), (*[None] * 9, hires[0][-1])]
    return hires + chance.sample(hires, count // 30) + resent + corrected + stray_lines


def _make_weather(chance: random.Random) -> list[tuple]:
    def reading(least: int, most: int) -> str | None:
        odd = chance.choice([None, "NaN", "1,5", " 2.25 ", "trace", "-0.1"])
        return odd if chance.random() < 0.1 else f"{chance.uniform(least, most):.1f}"

    days = [
        f"{FIRST_DAY + timedelta(day):%Y-%m-%d}" for day in range(DAYS + 20) if day % 23
    ]
    dates = [*days, *days[::17], None, "2021-9-24", "2021-09-31"]
    return [(day, reading(-8, 20), " 1", None, reading(0, 8), "calm") for day in dates]


def _make_uploads(records: list[tuple]) -> list[tuple]:
    def text(*lines: Sequence, end: str = "\n") -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=end).writerows(lines)
        return buffer.getvalue()

    header = list(TRIP_HEADERS)
    lower_case = [name.lower() for name in header]
    widened = [["x", *row, "1"] for row in records[90:110]]
    return [
        ("hires/plain.csv", 1, text(header, *records[:20])),
        ("hires/plain.csv", 2, text(header, *records[10:40], records[10]).rstrip("\n")),
        ("hires/plain.csv", 3, text(header[1:], *(row[1:] for row in records[:5]))),
        ("hires/emptied.csv", 4, text(header, *records[40:50])),
        ("hires/emptied.csv", 5, text(header)),
        (
            "hires/old/marked.csv",
            6,
            "\ufeff" + text([], header, *records[50:70], [], header, end="\r\n"),
        ),
        (
            "hires/reversed.csv",
            7,
            text(*(row[::-1] for row in [lower_case, *records[70:90]])),
        ),
        ("hires/wide.csv", 8, text(["", *header, "Duration"], *widened)),
        (
            "hires/ragged.csv",
            9,
            text(header, records[110][:4], [*records[111], "", ""], [" "], [""] * 9),
        ),
        ("hires/padded.csv", 10, text([f" {name}" for name in header], records[112])),
        ("hires/empty.csv", 11, ""),
        ("hires/blank.csv", 12, "\ufeff\r\n\n"),
        ("Hires/elsewhere.csv", 13, text(header, *records[120:130])),
    ]


def _make_events(chance: random.Random, uploads: list[tuple]) -> list[tuple]:
    kinds = ["OBJECT_FINALIZE"] * 2 * len(uploads) + ["OBJECT_DELETE", None] * len(
        uploads
    )
    events = []
    for message_id, ((name, version), kind) in enumerate(zip(uploads * 4, kinds)):
        published = FIRST_DAY + timedelta(
            days=chance.randrange(0, 2 * DAYS, 40), microseconds=1
        )
        bucket = chance.choice(["lake", "lake", None])
        attributes = {"bucket_id": bucket, "object_id": name, "event_type": kind}
        payload = chance.choice(
            [f'{{"size": "{message_id}", "contentType": "text/csv"}}'] * 4
            + EDGE_CASE_PAYLOADS
        )
        events.append((message_id, published, attributes, version, payload))
    return [
        *events[3:],
        *events[::5],
        (-1, FIRST_DAY, {"event_type": "OBJECT_FINALIZE"}, 1, None),
    ]
