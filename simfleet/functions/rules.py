"""Usage rules written as an alternating list of conditions and AND/OR words.

``[cond, "AND", cond, "OR", cond]`` combines from the right without operator
precedence: ``c1 AND (c2 OR c3)``. A condition is ``[field, operator, value]``
where ``value`` is a constant or ``{"field": name}``; a condition on a null
field is false. The rule may also be given as its JSON text. The result is one
Column predicate, so a rule runs inside Spark's generated code.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {
    "=": lambda a, b: a == b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "<>": lambda a, b: a != b,
    ">": lambda a, b: a > b, ">=": lambda a, b: a >= b, "<": lambda a, b: a < b, "<=": lambda a, b: a <= b,
}
_JOINERS = {"AND": lambda a, b: a & b, "OR": lambda a, b: a | b}


def _operand(value: Any, fields: Mapping[str, Column]) -> Column:
    if isinstance(value, Mapping) and "field" in value:
        return fields[value["field"]]
    if isinstance(value, str) and value in fields:
        return fields[value]
    return F.lit(value)


def condition_column(cond: Sequence[Any], fields: Mapping[str, Column]) -> Column:
    left, op, right = cond
    test = _OPS[op.strip()](_operand(left, fields), _operand(right, fields))
    return F.coalesce(test, F.lit(False))


def rule_column(rule: Sequence[Any] | str, fields: Mapping[str, Column]) -> Column:
    """Fold an alternating rule list from the right into one predicate."""
    items = json.loads(rule) if isinstance(rule, str) else list(rule)
    if not items or len(items) % 2 == 0:
        raise ValueError("a rule alternates conditions and AND/OR words, starting and ending with a condition")
    result = condition_column(items[-1], fields)
    for i in range(len(items) - 2, 0, -2):
        word = str(items[i]).strip().upper()
        if word not in _JOINERS:
            raise ValueError(f"unknown joining word {items[i]!r}")
        result = _JOINERS[word](condition_column(items[i - 1], fields), result)
    return result
