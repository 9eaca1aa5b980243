"""Chat formatting: convert a chat service's event log into training text with a loss mask.

Each event has a ``conv_id``, a sequence number ``seq`` within that conversation, the ``turn`` number of the message
it applies to, a ``kind``, and an optional ``role`` and ``text``:

- ``message`` creates the message with the given text.
- ``edit`` replaces the text without affecting other messages.
- ``regenerate`` replaces the text and discards all existing turns after that message.
- ``delta`` appends the text, as in a streamed response.
- ``delete`` removes the message until a later ``message``, ``edit`` or ``regenerate`` restores it.

Replay and rendering use only built-in DataFrame functions and together shuffle the text once. Long conversations are
split into parts of consecutive turns, so a conversation never has to fit in a single task or row.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editlake.llm.columns import text_or_empty

MESSAGE, EDIT, REGENERATE, DELTA, DELETE = KINDS = (
    "message",
    "edit",
    "regenerate",
    "delta",
    "delete",
)

_EVENT_ORDER = ("seq", "turn", "step", "text")


def replay_events(events: DataFrame, *, turns_per_part: int = 256) -> DataFrame:
    """Replay each conversation's events in ``seq`` order and return the final ``(conv_id, part, turn, role, text)``.

    Part ``n`` starts at turn ``n * turns_per_part``. Redelivered events are deduplicated. Ties on ``seq`` are broken
    by turn, then kind (in ``KINDS`` order), then text. Events with an unknown kind or a null ``seq`` or ``turn`` are
    ignored. Null text is treated as empty, and a null ``conv_id`` as a regular conversation. Each message takes its
    latest non-null role, defaulting to an empty string. Other columns are dropped.
    """
    kind_rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("step")
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    event_log = events.select(
        "conv_id",
        part,
        "seq",
        "turn",
        "kind",
        kind_rank,
        "role",
        text_or_empty().alias("text"),
    )
    branch_events = _final_branch(
        event_log.filter(F.col("step") > 0).dropna(subset=["seq", "turn"]),
        turns_per_part,
    )

    # Collect only the latest non-delta event for each message and the deltas that follow it.
    message_keys = ["conv_id", "part", "turn"]
    last_overwrite_seq = F.max(F.when(F.col("kind") != DELTA, F.col("seq"))).over(
        Window.partitionBy(*message_keys)
    )
    message_events = (
        branch_events.withColumn(
            "current", F.col("seq") >= F.coalesce(last_overwrite_seq, "seq")
        )
        .groupBy(*message_keys)
        .agg(
            F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "step", "role")))[
                "role"
            ].alias("role"),
            F.sort_array(
                F.collect_set(F.when(F.col("current"), F.struct(*_EVENT_ORDER)))
            ).alias("events"),
        )
    )
    delta_rank = KINDS.index(DELTA) + 1
    delete_rank = KINDS.index(DELETE) + 1
    last_overwrite_pos = F.array_max(
        F.transform(
            "events",
            lambda event, index: F.when(event["step"] != delta_rank, index + 1),
        )
    )
    latest_events = message_events.withColumn(
        "events",
        F.slice("events", F.coalesce(last_overwrite_pos, F.lit(1)), F.size("events")),
    )
    return latest_events.filter(F.col("events")[0]["step"] != delete_rank).select(
        *message_keys,
        text_or_empty("role").alias("role"),
        F.array_join("events.text", "").alias("text"),
    )


def _final_branch(events: DataFrame, turns_per_part: int) -> DataFrame:
    """Filter out events invalidated by a later regeneration of an earlier turn.

    Each part depends only on the latest regeneration in the preceding parts, which is added to it as a synthetic event.
    """
    is_regeneration = F.col("kind") == REGENERATE
    latest_regenerations = events.groupBy("conv_id", "part").agg(
        F.max(F.when(is_regeneration, F.col("seq"))).alias("seq")
    )
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    synthetic_events = latest_regenerations.withColumns(
        {
            "seq": F.max("seq").over(preceding_window),
            "turn": F.col("part") * turns_per_part - 1,
            "kind": F.lit(REGENERATE),
        }
    )
    all_events = events.unionByName(
        synthetic_events.dropna(subset="seq"), allowMissingColumns=True
    )

    # A running minimum in reverse order gives the earliest turn regenerated at or after each event.
    reverse_window = Window.partitionBy("conv_id", "part").orderBy(
        *map(F.desc, _EVENT_ORDER)
    )
    with_cutoff = all_events.withColumn(
        "rewound_to", F.min(F.when(is_regeneration, F.col("turn"))).over(reverse_window)
    )
    return with_cutoff.filter(
        F.col("step").isNotNull() & (F.col("turn") <= F.coalesce("rewound_to", "turn"))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Control tokens that delimit each role's text. Each must start with ``<`` or ``[`` and contain neither elsewhere.

    Control tokens inside a message are escaped by inserting a backslash after the first character; already escaped
    tokens get one more. This prevents turn injection, leaves all other text unchanged, and is reversible.
    """

    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("<s>", "</s>"),
        }
    )
    # Fallback for unlisted roles: the first two tokens enclose the role name, and the third ends the message.
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"
    # Whether the loss mask includes the closing token of a response, so that the model learns to stop.
    learn_to_stop: bool = False

    def render(self, messages: DataFrame) -> DataFrame:
        """Render the output of :func:`replay_events` as ``(conv_id, part, n_turns, formatted, loss_mask)``.

        Concatenating the parts in order gives the full conversation. ``loss_mask`` lists the ``[start, end)`` code
        point ranges of ``formatted`` that hold the text of ``learned_role``. A null role or text is treated as empty.
        """
        role = text_or_empty("role")
        delimiters = F.array(
            F.concat(F.lit(self.other[0]), self.escape(role), F.lit(self.other[1])),
            F.lit(self.other[2]),
        )
        for name, pair in self.roles.items():
            delimiters = F.when(role == name, F.lit(list(pair))).otherwise(delimiters)
        turns = messages.select(
            "conv_id",
            "part",
            "turn",
            (role == self.learned_role).alias("learned"),
            F.concat(delimiters[0], self.escape(text_or_empty()), delimiters[1]).alias(
                "written"
            ),
            F.length(delimiters[0]).alias("lead"),
            (F.lit(0) if self.learn_to_stop else F.length(delimiters[1])).alias(
                "trail"
            ),
        )

        turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", "written")
        length, end = F.length("written"), F.col("end")
        with_offsets = turns.withColumn(
            "end",
            F.sum(length).over(turn_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        loss_span = F.struct(
            (end - length + F.col("lead")).alias("start"),
            (end - F.col("trail")).alias("end"),
        )
        return with_offsets.groupBy("conv_id", "part").agg(
            F.count("*").alias("n_turns"),
            F.array_join(
                F.sort_array(F.collect_list(F.struct(end, "written")))["written"], ""
            ).alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("learned"), loss_span))).alias(
                "loss_mask"
            ),
        )

    def escape(self, text: Column) -> Column:
        """Escape all control tokens in ``text``."""
        return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{self._tails()}))", r"$1\\")

    def unescape(self, text: str) -> str:
        """Undo :meth:`escape`."""
        return re.sub(rf"([<\[])\\(?=\\*(?:{self._tails()}))", r"\1", text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation or part into one ``(role, text)`` pair per turn."""
        role_by_token = {
            start_token: name for name, (start_token, _) in self.roles.items()
        }
        _, *segments = re.split(
            f"({'|'.join(map(re.escape, self._controls()))})", formatted
        )
        turns, role = [], ""
        for token, content in zip(segments[::2], map(self.unescape, segments[1::2])):
            if token == self.other[0]:
                role = content
            elif token == self.other[1] or token in role_by_token:
                turns.append((role_by_token.get(token, role), content))
        return turns

    def _controls(self) -> list[str]:
        return [*(token for pair in self.roles.values() for token in pair), *self.other]

    def _tails(self) -> str:
        return "|".join(re.escape(token[1:]) for token in self._controls())
