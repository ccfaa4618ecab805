"""Small hand-built raw rows for edge-case tests.

Unlisted columns are NULL; ids are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from crmstar.operators.staging import BY_TABLE, stage
from crmstar.sources.schemas import raw_columns, raw_schema


def raw(spark, table: str, rows: list[dict]):
    cols = raw_columns(table)
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, raw_schema(table))


def staged(spark, table: str, rows: list[dict]):
    return stage(raw(spark, table, rows), BY_TABLE[table].name)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))
