"""Config-driven reads: the columns, filter, derived text columns, distinct,
order and page of one table, described as plain values.

This is how list screens and exports are described: a table, the columns to
show, a filter description (see ``functions.filters``), optional
``"name - id"`` label columns and first-non-null columns, and a page.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.filters import condition


def select_table(df: DataFrame, columns: Sequence[str] | None = None, all_of: Mapping[str, Any] | None = None,
                 any_of: Mapping[str, Any] | None = None, in_lists: Mapping[str, Sequence] | None = None,
                 concat_columns: Mapping[str, Sequence[str]] | None = None,
                 coalesce_columns: Mapping[str, Sequence[str]] | None = None, distinct: bool = False,
                 order: Sequence[tuple[str, bool]] = (), offset: int = 0, limit: int | None = None) -> DataFrame:
    """Filter, project, derive, de-duplicate, order and page ``df`` as described.

    ``concat_columns`` maps a new column to columns joined by ``" - "`` (nulls
    as empty text); ``coalesce_columns`` maps a new column to the first
    non-null of its columns; ``order`` is ``(column, descending)`` pairs with
    nulls last ascending and first descending. A page needs an order that is
    unique (end it with a key) so pages do not overlap.
    """
    out = df.where(condition(all_of, any_of, in_lists))
    cols = [F.col(c) for c in (columns or df.columns)]
    for name, parts in (concat_columns or {}).items():
        cols.append(F.concat_ws(" - ", *[F.coalesce(F.col(p).cast("string"), F.lit("")) for p in parts]).alias(name))
    for name, parts in (coalesce_columns or {}).items():
        cols.append(F.coalesce(*[F.col(p) for p in parts]).alias(name))
    out = out.select(*cols)
    if distinct:
        out = out.distinct()
    if order:
        out = out.orderBy(*[F.col(c).desc_nulls_first() if desc else F.col(c).asc_nulls_last() for c, desc in order])
    if limit is not None:
        out = out.limit(offset + limit)
    if offset:
        out = out.offset(offset)
    return out
