"""Column defaults for inserted rows.

A row set that lacks a column gets the column's default; a column that is
present keeps its values, NULL included, as an explicit NULL in an insert
does.  Missing columns without a default become NULL of the declared type,
and the result has the table's columns in schema order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.calendar import as_timestamp, ts_lit
from farebox.sources.schemas import DEFAULTS, SCHEMAS


def apply_defaults(df: DataFrame, table: str, now: dt.datetime | str | None = None) -> DataFrame:
    """``df`` with every column of ``table``: absent columns take their
    default ("today" and "now" from ``now``), present columns are kept."""
    clock = as_timestamp(now)
    columns = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = DEFAULTS.get(table, {}).get(field.name)
        if default == "today":
            value = F.lit(clock.date())
        elif default == "now":
            value = ts_lit(clock)
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)
