"""High-water marks of copy jobs as text: a number, a time, or a list of both kinds."""

from __future__ import annotations

import datetime as dt
import json

Mark = int | dt.datetime | list


def parse_mark(text: str | None) -> Mark | None:
    """The value that a stored mark stands for.

    Digits are a number, an ISO date or time is a time (in UTC if it names a
    zone), and a JSON list holds a mark for each column, null for none. Blank text
    is no mark; anything else is refused, since a job would start from nothing.
    """
    text = (text or "").strip()
    if not text or text.lower() == "null":
        return None
    if text.lstrip("+-").isdecimal():
        return int(text)
    try:
        time = dt.datetime.fromisoformat(text)
        return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time
    except ValueError:
        pass
    try:
        values = json.loads(text)
    except ValueError:
        values = None
    if not isinstance(values, list):
        raise ValueError(f"not a number, a time or a list of marks: {text!r}")
    return [None if v is None else parse_mark(str(v)) for v in values]


def id_and_time(mark: Mark | None) -> tuple[int | None, dt.datetime | None]:
    """A mark as the last id and the last time of change; one that it lacks is null."""
    values = mark if isinstance(mark, list) else [mark]
    ids, times = [v for v in values if isinstance(v, int)], [v for v in values if isinstance(v, dt.datetime)]
    return (ids[0] if ids else None), (times[0] if times else None)
