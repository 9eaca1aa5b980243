"""Parsing of server-sent events (SSE): ``name: value`` lines, grouped into frames separated by empty lines.

Only CRLF, LF and CR are line terminators. These helpers use only literal searches and single-character splits,
because one regex pass over the feed costs as much as parsing all of its JSON.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_frames(body: Column) -> Column:
    """Split ``body`` into ordered frames, each an array of lines. The last frame needs no trailing empty line."""
    normalized = F.when(
        body.contains("\r"), _replace(_replace(body, "\r\n", "\n"), "\r", "\n")
    ).otherwise(body)
    # The normalized text contains no CR, so CR is safe to use as the frame delimiter.
    raw_frames = F.split(_replace(normalized, "\n\n", "\r"), "\r")
    frames = F.transform(
        raw_frames, lambda raw_frame: F.array_remove(F.split(raw_frame, "\n"), "")
    )
    return F.filter(frames, lambda lines: F.size(lines) > 0)


def field_values(lines: Column, name: str) -> Column:
    """Return all values of field ``name``, stripping one leading space. A name with no colon has an empty value."""

    def extract_value(line: Column) -> Column:
        return F.substr(
            line,
            F.when(line.startswith(f"{name}: "), len(name) + 3).otherwise(
                len(name) + 2
            ),
        )

    return F.transform(
        F.filter(lines, lambda line: line.startswith(f"{name}:") | (line == name)),
        extract_value,
    )


def last_field_value(lines: Column, name: str) -> Column:
    """Return the last value of field ``name``, or null if the field is missing."""
    return F.try_element_at(field_values(lines, name), F.lit(-1))


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
