"""Synthetic JSON edge cases and fuzz inputs, many of them deliberately malformed."""

import random

from editlake.schemas import EVENT

EDGE_CASES = [
    None,
    "",
    " \t\r\n",
    "{}",
    " { } ",
    "null",
    "5",
    '"text"',
    "[]",
    '[{"id":1},{"id":2}]',
    "hello",
    "empty",
    "malformed",
    "{'id':1}",
    '{"id":12',
    '{"id":1,}',
    '{"id":1,"length":{"old":1,"new":',
    '{"id":1,"length":{"old":1,},"title":"a"}',
    '{"id":1,"title":"a\\q}',
    '{"title":"line\nbreak"}',
    '{"id":1,"title":"M"} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    '{"id":1}]',
    '{"id":1},0]',
    '{}],"items":[{},{}',
    "{},{}]}",
    '{"title":"a\\q,"id":1}',
    '{"seal":"wax","title":"S"}',
    '{"title":{"a":1,"a":2},"title":"kept","ingestion_timestamp":"old"}',
    '{"ingestion_timestamp":{"a":1,"a":2}}',
    ' {"title":"é}～","meta":{"é":"}"}} \t',
    '{"ID":1,"Title":"D"}',
    '{"\\u0074itle":5}',
    '{"defect":"empty","title":"~mark"}',
    '{"id":{"a":"~1"},"title":"E","bot":1}',
    '{"title":{"a":1,"a":2}}',
    '{"title":"H","title":"I"}',
    '{"title":"H","title":null}',
    '{"title":7,"title":"[I]"}',
    '{"bot":true,"bot":"true"}',
    '{"bot":"true","bot":true}',
    '{"namespace":4,"namespace":"4"}',
    '{"length":{"old":1,"old":"1","new":2}}',
    '{"length":{"old":1},"length":7}',
    '{"namespace":9223372036854775807,"timestamp":9223372036854775808}',
    '{"meta":{"title":5,"ingestion_timestamp":"inner"}}',
    '{"ingestion_timestamp":"old"}',
    '{"ingestion_timestamp":1,"n":1.0,"big":123456789012345678901234567890123456789012,"ingestion_timestamp":{}}',
    '{"ingestion\\u005ftimestamp":"old","":"","a\\"b":["\\\\","~"]}',
    '{"comment":"'
    + 'a \\" b \\\\ ' * 20_000
    + '","minor":0,"ingestion_timestamp":null}',
]

_SCALARS = [
    "null",
    "true",
    "false",
    "0",
    "-7",
    "1.5",
    "4.0",
    '""',
    '"4"',
    '"true"',
    '"~"',
    '"{"',
    '"\\u00e9 \\" \\\\"',
]


def generate_fuzz_cases(count: int, seed: int) -> list[str]:
    """Generate JSON events with random value types and duplicate keys; a third are truncated or have a character replaced."""
    rng = random.Random(seed)

    def generate_value(depth: int) -> str:
        type_selector = rng.random() if depth else 1
        if type_selector < 0.25:
            return generate_object(
                ["old", "new", "x"], depth - 1, allow_duplicates=False
            )
        if type_selector < 0.3:
            return f"[{generate_value(depth - 1)}, {generate_value(depth - 1)}]"
        return rng.choice(_SCALARS)

    def generate_object(
        field_names: list[str], depth: int, allow_duplicates: bool
    ) -> str:
        keys = (
            rng.choices(field_names, k=rng.randrange(7))
            if allow_duplicates
            else rng.sample(field_names, rng.randrange(4))
        )
        return (
            "{"
            + rng.choice([",", " ,\t"]).join(
                f'"{key}":{generate_value(depth)}' for key in keys
            )
            + "}"
        )

    def maybe_corrupt(text: str) -> str:
        index = rng.randrange(len(text))
        return rng.choice(
            [text] * 4
            + [
                text[:index],
                text[:index] + rng.choice('"\\{}[],: x') + text[index + 1 :],
            ]
        )

    return [
        maybe_corrupt(generate_object([*EVENT.names, "meta"], 2, allow_duplicates=True))
        for _ in range(count)
    ]
