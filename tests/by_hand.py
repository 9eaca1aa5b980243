"""Plain Python reference implementations of frame and event parsing, used to verify the Spark expressions."""

import json
import re

from pyspark.sql.types import DataType, StructType

from editlake.schemas import EVENT, BOOLEAN, LONG, STRING


def parse_frames(body: str | None) -> list[tuple[str, str | None, str | None]]:
    """Return the event name, id and data of each SSE frame."""
    frames, fields = [], None
    for line in [*re.split("\r\n|\r|\n", body or ""), ""]:
        if line:
            fields = fields or {"event": [""], "id": [None], "data": []}
            name, _, value = line.partition(":")
            fields.setdefault(name, []).append(value.removeprefix(" "))
        elif fields:
            data = "\n".join(fields["data"]) if fields["data"] else None
            frames.append((fields["event"][-1] or "message", fields["id"][-1], data))
            fields = None
    return frames


def classify_frame(data: str | None) -> str:
    if not (data or "").strip():
        return "blank"
    try:
        value = json.loads(data)
    except ValueError:
        return "bad_json"
    if not isinstance(value, dict):
        return "non_object"
    return "accepted" if isinstance(value.get("title", ""), str) else "bad_title"


def expected_published_events(captures: list[dict]) -> dict[tuple[int, int], dict]:
    """Return each accepted event with its ingestion timestamp, keyed by capture id and frame number."""
    return {
        (capture["capture_id"], number): json.loads(data)
        | {"ingestion_timestamp": capture["received_at"].isoformat()}
        for capture in captures
        for number, (_, _, data) in enumerate(parse_frames(capture["body"]), start=1)
        if classify_frame(data) == "accepted"
    }


def parse_event(text: str | None) -> tuple:
    """Parse a record into the fields of the event schema, followed by its error type (None if valid)."""
    nulls = (None,) * len(EVENT)
    text = (text or "").strip(" \t\r\n")
    if not text:
        return *nulls, "empty"
    try:
        value, _ = json.JSONDecoder(object_pairs_hook=_JsonObject).raw_decode(text)
    except ValueError:
        value = None
    if not isinstance(value, dict):
        return *nulls, "malformed"
    type_mismatches = []
    return *_coerce_value(value, EVENT, type_mismatches), (
        "wrong_type" if type_mismatches else None
    )


class _JsonObject(dict):
    """A JSON object that returns the last value of a duplicate key on lookup but keeps all pairs when serialized."""

    def __init__(self, pairs: list[tuple]):
        super().__init__(pairs)
        self._pairs = pairs

    def items(self) -> list[tuple]:
        return self._pairs


def _coerce_value(value, data_type: DataType, type_mismatches: list):
    if value is None:
        return None
    if data_type == STRING:
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if data_type == BOOLEAN and isinstance(value, bool):
        return value
    if data_type == LONG and type(value) is int and -(2**63) <= value < 2**63:
        return value
    if isinstance(data_type, StructType) and isinstance(value, dict):
        return tuple(
            _coerce_value(value.get(field.name), field.dataType, type_mismatches)
            for field in data_type
        )
    type_mismatches.append(value)
    return None
