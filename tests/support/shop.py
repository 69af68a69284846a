"""Test data builders. All events, including the corrupt ones, are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake import FEEDS, ORDERS, Feed
from cartlake.operators.frames import as_schema

NAN, INFINITY = float("nan"), float("inf")

_MESSAGE_SCHEMA = pa.schema(
    {
        "msg_offset": pa.int64(),
        "msg_partition": pa.int32(),
        "msg_timestamp": pa.timestamp("us", "UTC"),
        "msg_value": pa.binary(),
    }
)


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 timestamp. The tests treat naive datetimes as UTC."""
    return datetime.fromisoformat(iso_timestamp)


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = as_schema(schema)
    return spark.createDataFrame(_to_arrow_table(rows, to_arrow_schema(schema)), schema)


def make_bronze_rows(payloads: Iterable[Sequence]) -> list[tuple]:
    """Build bronze rows from payloads, assigning offsets in input order."""
    return [
        (*payload, 0, offset, at("2026-03-01"))
        for offset, payload in enumerate(payloads)
    ]


def message(feed: Feed, offset: int, received_at: str, payload: Sequence) -> tuple:
    value = json.dumps(dict(zip(feed.columns, payload, strict=True))).encode()
    return offset, 0, at(received_at), value


def write_messages(path: Path, messages: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(messages, _MESSAGE_SCHEMA), path)


def read_messages(data_dir: str, feed: Feed) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{feed.event_name}_messages.parquet"))
    return [tuple(row.values()) for row in table.to_pylist()]


def write_extract(
    output_dir: Path,
    bronze: Mapping[Feed, Iterable[Sequence]] | None = None,
    messages: Mapping[Feed, Iterable[Sequence]] | None = None,
) -> str:
    """Write an extract with the given rows and return its path. Omitted tables are empty."""
    for feed in FEEDS:
        pending_messages = (messages or {}).get(feed, [])
        write_messages(
            output_dir / f"{feed.event_name}_messages.parquet", pending_messages
        )
        history = _to_arrow_table(
            (bronze or {}).get(feed, []), to_arrow_schema(feed.bronze_schema)
        )
        pq.write_table(history, output_dir / f"bronze_{feed.name}.parquet")
    return str(output_dir)


def write_edge_case_extract(output_dir: Path, seed: int = 7) -> str:
    """Write a low-cardinality extract with many ties, duplicates and boundary values."""
    rng = random.Random(seed)
    bronze = {feed: _make_edge_case_history(feed, rng) for feed in FEEDS}
    return write_extract(
        output_dir,
        bronze,
        {feed: _make_edge_case_messages(feed, rng) for feed in FEEDS},
    )


def _to_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


# The last two names sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_NAMES = ["", " ", "～", "\U0001f600"]
_DUPLICATE_IDS = ["flood"] * 6 + _EDGE_CASE_NAMES
_TEXT_VALUES = {
    "user_id": ["guest"] * 10 + [f"u{n}" for n in range(16)] + _EDGE_CASE_NAMES,
    "product_id": ["hit"] * 12 + [f"p{n}" for n in range(24)] + _EDGE_CASE_NAMES,
    "warehouse_id": ["north", "north", "south", ""],
    "page_viewed": ["product_detail", "cart", "checkout", "order_confirmation"] * 3
    + ["Cart", ""],
}
_AMOUNTS = [1.0, 1.0, 1.0, 1.01, 1.005, 2.675, 0.004, 19.99, 19.99, 250.0, 21474836.47]
_DAYS = [
    "2026-01-31",
    "2026-02-07",
    "2026-02-22",
    "2026-02-23",
    "2026-03-07",
    "2026-03-22",
]
_BAD_TIMES = ["", "n/a", "31/01/2026 18:32", "2026-02-30T10:00:00", "10:00:00", "1234"]
_BAD_MESSAGES = [
    None,
    b"",
    b"null",
    b"{}",
    b"[{}]",
    b"plain text",
    b"\xff\xfe\x80",
    b'{"a": NaN}',
]


def _make_edge_case_time(rng: random.Random) -> datetime:
    """Return a timestamp near midnight, on a ten-minute boundary or one microsecond after it."""
    start = at(rng.choice(_DAYS)) + timedelta(hours=22)
    return start + timedelta(
        minutes=10 * rng.randrange(24), microseconds=rng.random() < 0.2
    )


def _make_edge_case_payload(
    feed: Feed, rng: random.Random, event_time: datetime, ids: int
) -> list:
    valid_measures = _AMOUNTS if feed is ORDERS else [1, 1, 2, 3, 5, 40, 2**31 - 1]
    invalid_measures = [0.0, -0.0, -1.5, NAN, INFINITY] if feed is ORDERS else [0, -7]
    invalid_categories = ["", "lost", feed.allowed[0].upper()]
    timestamps = [
        *[event_time.isoformat()] * 6,
        event_time.isoformat(" "),
        f"{event_time.isoformat()}Z",
        f"{(event_time + timedelta(hours=5.5)).isoformat()}+05:30",
        event_time.date().isoformat(),
        event_time.replace(year=1969).isoformat(),
        rng.choice(_BAD_TIMES),
    ]
    payload = [
        rng.choice(_DUPLICATE_IDS) if rng.random() < 0.3 else f"e{rng.randrange(ids)}",
        *[rng.choice(_TEXT_VALUES[name]) for name in feed.required],
        rng.choice(invalid_measures if rng.random() < 0.04 else valid_measures),
        rng.choice(invalid_categories if rng.random() < 0.04 else feed.allowed),
        rng.choice(timestamps),
    ]
    return [None if rng.random() < 0.02 else value for value in payload]


def _make_edge_case_history(feed: Feed, rng: random.Random) -> list[tuple]:
    rows, offset = [], 0
    for _ in range(900):
        offset += rng.choice([1] * 20 + [2, 70, 300])
        payload = _make_edge_case_payload(
            feed, rng, _make_edge_case_time(rng), ids=1500
        )
        row = (*payload, rng.choice([0, 0, 0, 0, 1]), offset, _make_edge_case_time(rng))
        rows += [row] * rng.choice([1] * 15 + [2, 3])
        if rng.random() < 0.03:
            rows.append((*row[:-1], row[-1] + timedelta(days=1)))
    rng.shuffle(rows)
    return rows


def _make_edge_case_messages(feed: Feed, rng: random.Random) -> list[tuple]:
    messages = []
    for index in range(600):
        event_time = _make_edge_case_time(rng)
        fields = dict(
            zip(
                feed.columns,
                _make_edge_case_payload(feed, rng, event_time, ids=2000),
                strict=True,
            )
        )
        if rng.random() < 0.1:
            name = rng.choice([feed.measure, feed.required[0], "app", feed.key.upper()])
            fields[name] = rng.choice([7, 3.0, 1.5, 2**40, "12", True, {"v": [1]}, []])
        value = json.dumps(fields, ensure_ascii=rng.random() < 0.5).encode()
        if rng.random() < 0.05:
            value = rng.choice([*_BAD_MESSAGES, value[: len(value) // 2]])
        received_at = event_time + timedelta(
            hours=rng.choice([0, 0, 0, 1, 24, -24, 25])
        )
        messages.append(
            (index * 40, rng.randrange(1, 4), received_at.replace(microsecond=0), value)
        )
    return messages
