"""Builders for small test datasets. All names, titles and malformed payloads are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editlake import schemas
from editlake.schemas import LONG, columns

# Daylight saving time starts in the test session's time zone a few hours after this timestamp.
START = datetime(2025, 3, 9, tzinfo=UTC)


def at(**since_start: float) -> datetime:
    return START + timedelta(**since_start)


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))


def table(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_input_file(
    folder: Path | str, rows: Iterable[dict], schema: StructType = schemas.TOPIC_RECORD
) -> None:
    """Write ``rows`` to a new Parquet file in a job's input folder."""
    folder = Path(folder)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema),
        folder / f"part-{len(list(folder.iterdir())):03}.parquet",
    )


def make_lineage(
    offset: int, sent: datetime = START, partition: int = 0, topic: str = "changes"
) -> dict:
    return {
        "kafka_topic": topic,
        "kafka_partition": partition,
        "kafka_offset": offset,
        "kafka_timestamp": sent,
    }


def record(offset: int, sent: datetime = START, **event) -> dict:
    """Build a topic record with ``event`` as its JSON payload."""
    return {**make_lineage(offset, sent), "value_bytes": json.dumps(event).encode()}


def make_bronze_df(spark: SparkSession, payloads: Sequence[str | None]) -> DataFrame:
    """Build a Bronze DataFrame with one row per payload, using its index as the offset."""
    return table(
        spark,
        (
            {**make_lineage(index), "raw_json": payload}
            for index, payload in enumerate(payloads)
        ),
        schemas.BRONZE,
    )


def silver_rows(spark: SparkSession, edits: Iterable[dict]) -> DataFrame:
    """Build a Silver DataFrame with one row per edit, using its index as the offset. Unspecified columns are null."""
    return table(
        spark,
        ({**make_lineage(index), **edit} for index, edit in enumerate(edits)),
        schemas.SILVER,
    )


def make_capture(
    capture_id: int,
    body: str | None,
    received_at: datetime = START,
    connection_id: int = 1,
) -> dict:
    return {
        "capture_id": capture_id,
        "connection_id": connection_id,
        "received_at": received_at,
        "body": body,
    }


class LowCardinalityData:
    """Generates low-cardinality tables in which ties, boundary timestamps, nulls and duplicates are common."""

    SERVERS = ["en.a.example"] * 5 + [
        "en.b.example",
        "de.a.example",
        "EN.A.EXAMPLE",
        "dotless",
        "",
        None,
    ]
    TITLES = ["Hot"] * 6 + [
        "hot",
        "Hot ",
        "Café",
        "Café",
        "～",
        "\U0001f332",
        "",
        None,
    ]
    EDITORS = ["Ann"] * 3 + ["ann", "Bo", "Cy", "Di", "～", "\U0001f332", "", None]
    TYPES = ["edit"] * 5 + ["new", "new", "log", "log", "categorize", "Edit", None]
    FLAGS = [True, False, False, None]
    SIZES = [0, 10, 10, 20, 20, None]
    BROKEN = [
        None,
        "",
        " \n",
        "null",
        "[1]",
        "plain words",
        '{"id": 1, "length": {"old": 3, "new":',
    ]

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self.topic_records = [self._record(position) for position in self._places(900)]
        self.feed_captures = [
            self._capture(capture_id) for capture_id in range(150)
        ] + self._short_connections()
        history_positions = self._places(900)
        self.silver_history = self._with_copies(
            [{**position, **self._edit()} for position in history_positions[:700]]
        )
        self.bronze_history = self._with_copies(
            [
                {**position, "raw_json": self._text()}
                for position in history_positions[600:]
            ]
        )

    def write(self, folder: Path) -> Path:
        tables = {
            "topic_records": (self.topic_records, schemas.TOPIC_RECORD),
            "feed_captures": (self.feed_captures, schemas.FEED_CAPTURE),
            "bronze_history": (self.bronze_history, schemas.BRONZE),
            "silver_history": (self.silver_history, schemas.SILVER),
            "article_partials": self._partials(
                schemas.GOLD_ARTICLES, article_title=self.TITLES
            ),
            "server_partials": self._partials(
                schemas.GOLD_SERVERS, wiki_language=[f"w{n}" for n in range(25)]
            ),
            "minute_partials": self._partials(
                schemas.GOLD_MINUTES, minute_start=self._minutes_around_midnight()
            ),
            "metric_partials": self._partials(
                schemas.GOLD_METRICS,
                namespace_id=[0, 1, None],
                change_type=self.TYPES,
                namespace_label=["0", "stale", None],
                minor_edits=[None] * 9 + [1],
                total_size_delta=[None, -5, 5],
            ),
        }
        for name, (rows, schema) in tables.items():
            for part in (rows[0::2], rows[1::2]):
                write_input_file(folder / f"{name}.parquet", part, schema)
        return folder

    def _time(self) -> datetime:
        boundary_time = at(
            days=self._pick([0, 0, 0, 1, 3, 9]),
            minutes=10 * self._random.randrange(-6, 18),
        )
        return boundary_time + timedelta(
            microseconds=self._pick([0, 0, 0, 1, -1, 30_000_000])
        )

    def _places(self, count: int) -> list[dict]:
        """Generate distinct Kafka positions with non-contiguous offsets on both sides of a multiple of 2**20."""
        offsets = range(2**20 - count // 6, 2**20 + count // 6)
        positions = [
            (offset, partition, topic)
            for offset in offsets
            for partition in (0, 1)
            for topic in ("a", "b")
        ]
        return [
            make_lineage(offset, self._time(), *rest)
            for offset, *rest in self._random.sample(positions, count)
        ]

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows
            + self._random.choices(rows, k=len(rows) // 5)
            + [rows[0]] * (len(rows) // 2)
        )

    def _event(self) -> dict:
        event_time = self._time()
        event = {
            "id": self._pick([self._random.randrange(150), None]),
            "type": self._pick(self.TYPES),
            "namespace": self._pick([0, 0, 0, 1, -1, "0", 1.5]),
            "title": self._pick(self.TITLES),
            "comment": self._pick(["", 'a "quote"\nand more']),
            "timestamp": self._pick(
                [int(event_time.timestamp())] * 6
                + [int(event_time.timestamp()) - 60, 0, 2**62, "soon"]
            ),
            "user": self._pick([*self.EDITORS, "Newcomer", "Latecomer"]),
            "bot": self._pick([False] * 6 + [True, True, "true", 1]),
            "minor": self._pick(self.FLAGS),
            "patrolled": self._pick(self.FLAGS),
            "length": self._pick(
                [{"old": self._pick([*self.SIZES, "9"]), "new": self._pick(self.SIZES)}]
                * 9
                + [7]
            ),
            "revision": {
                "old": self._random.randrange(9),
                "new": self._pick([7, 8, 9, None]),
            },
            "server_name": self._pick(self.SERVERS),
            "ingestion_timestamp": self._pick(
                [self._time().isoformat()] * 6 + ["2025-02-30T00:00:00+00:00", "?"]
            ),
            "log_type": self._pick(["move", "block", None]),
            "log_action": self._pick(["do", "undo"]),
            "log_params": self._pick([{"target": self._pick(self.TITLES)}] * 3 + [[]]),
        }
        if event["user"] == "Bo":
            event["bot"] = self._pick([True, True, True, False, None])
        return {
            name: value for name, value in event.items() if self._random.random() > 0.05
        }

    def _text(self) -> str | None:
        return (
            self._pick(self.BROKEN)
            if self._random.random() < 0.06
            else json.dumps(self._event())
        )

    def _record(self, position: dict) -> dict:
        key, value = self._pick(self.TITLES), self._text()
        return {
            **position,
            "key_bytes": None if key is None else key.encode(),
            "value_bytes": None if value is None else value.encode(),
        }

    def _capture(self, capture_id: int) -> dict:
        frames = [
            self._pick(
                [f"event: message\nid: {capture_id}\ndata: {self._text()}"] * 6
                + [":beat", "data", "data: {} x"]
            )
            for _ in range(self._random.randrange(8))
        ]
        body = "\n\n".join(frames).replace("\n", self._pick(["\n", "\r\n", "\r"]))
        return make_capture(
            capture_id,
            self._pick([body] * 9 + [None]),
            self._time(),
            connection_id=capture_id % 70,
        )

    def _short_connections(self) -> list[dict]:
        """Generate captures for connections whose intervals share a start time or are nested, adjacent or disjoint."""
        intervals = [
            (0, 50),
            (0, 5),
            (10, 20),
            (30, 30),
            (50, 60),
            (60.000001, 70),
            (90, 90),
            (90, 90),
        ]
        reads = [
            (conn_id, second)
            for conn_id, interval in enumerate(intervals, start=100)
            for second in interval
        ]
        return [
            make_capture(n, ":beat", at(days=12, seconds=second), conn_id)
            for n, (conn_id, second) in enumerate(reads, start=200)
        ]

    def _edit(self) -> dict:
        if self._random.random() < 0.03:
            return {}
        revision = self._random.randrange(2**18 - 150, 2**18 + 150)
        size_before, size_after = (
            (10, 20)
            if revision % 2
            else self._pick([(20, 10)] * 3 + [(self._pick(self.SIZES), None)])
        )
        return {
            "event_id": self._pick([str(self._random.randrange(150)), None]),
            "change_type": self._pick(self.TYPES),
            "namespace_id": self._pick([0, 0, 0, 1, None]),
            "article_title": self._pick(
                ["Hot"] * 8 + self.TITLES + [f"Rare {self._random.randrange(99)}"] * 4
            ),
            "edit_summary": self._pick(["", "words", None]),
            "event_timestamp": self._pick([int(self._time().timestamp()), None]),
            "editor_name": self._pick(
                self.EDITORS + [f"Guest {self._random.randrange(300)}"] * 3
            ),
            "is_minor_edit": self._pick(self.FLAGS),
            "is_patrolled": self._pick(self.FLAGS),
            "text_size_before": size_before,
            "text_size_after": size_after,
            "size_change": (
                None if None in (size_before, size_after) else size_after - size_before
            ),
            "revision_before": self._pick(
                [revision - 1] * 6 + [revision - 2, revision, revision + 1, None]
            ),
            "revision_after": self._pick([revision] * 9 + [None]),
            "server_name": self._pick(self.SERVERS),
        }

    def _minutes_around_midnight(self) -> list[datetime]:
        return [
            at(days=day, minutes=minute)
            for day in (0, 1, 4)
            for minute in range(-20, 20)
        ] + [at(hours=2.5)] * 9

    def _partials(
        self, schema: StructType, **choices: list
    ) -> tuple[list[dict], StructType]:
        rows = [
            {"batch_id": self._random.randrange(60)}
            | {name: self._pick(choices.get(name, [1, 2])) for name in schema.names}
            for _ in range(100)
        ]
        return self._with_copies(rows), columns(schema, batch_id=LONG)
