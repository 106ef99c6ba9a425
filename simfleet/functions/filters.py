"""Predicates built from simple filter descriptions and high-water marks.

A filter description maps columns to values: a list means "any of", the text
``"Null"`` means "is null", ``"not Null"`` means "is not null", anything else
means "equals". An AND group, an OR group and IN lists combine as
``AND(all) AND (OR(any)) AND IN(...)``. Mark predicates compare columns with
the last copied values, joined by OR (a row changed in any mark column) or by
AND (the older, stricter rule); a comparison with a missing mark is false.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_WORD = "Null"
NOT_NULL_WORD = "not Null"


def term(column: str, value: Any) -> Column:
    c = F.col(column)
    if isinstance(value, (list, tuple, set)):
        return c.isin(list(value))
    if value == NULL_WORD:
        return c.isNull()
    if value == NOT_NULL_WORD:
        return c.isNotNull()
    return c == F.lit(value)


def condition(all_of: Mapping[str, Any] | None = None, any_of: Mapping[str, Any] | None = None,
              in_lists: Mapping[str, Sequence] | None = None) -> Column:
    """``AND(all_of) AND OR(any_of) AND IN(in_lists)``; empty groups are true; null counts as false."""
    parts: list[Column] = []
    if all_of:
        parts.append(reduce(lambda a, b: a & b, [term(k, v) for k, v in all_of.items()]))
    if any_of:
        parts.append(reduce(lambda a, b: a | b, [F.coalesce(term(k, v), F.lit(False)) for k, v in any_of.items()]))
    if in_lists:
        parts.append(reduce(lambda a, b: a & b, [F.col(k).isin(list(v)) for k, v in in_lists.items()]))
    if not parts:
        return F.lit(True)
    return F.coalesce(reduce(lambda a, b: a & b, parts), F.lit(False))


def past_mark(marks: Sequence[tuple[Column, Column | None]], rule: str = "or") -> Column:
    """Rows past a multi-column mark: ``c1 > m1 OR c2 > m2`` (``rule='or'``) or with AND.

    A null mark part, or a null column value, makes that comparison false.
    """
    comps = [F.lit(False) if m is None else F.coalesce(c > m, F.lit(False)) for c, m in marks]
    op = (lambda a, b: a | b) if rule == "or" else (lambda a, b: a & b)
    return reduce(op, comps)
