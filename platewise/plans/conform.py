"""Shape a load's rows to a stored table: column order, types and defaults for omitted columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions.dates import ntz_literal
from platewise.schema import COLUMN_DEFAULTS, STAGING_TABLES, WAREHOUSE_TABLES


def _default(value: object, load_time: dt.datetime) -> Column:
    if value == "load_time":
        return ntz_literal(load_time)
    if value == "load_date":
        return F.lit(load_time.date())
    return F.lit(value)


def conform(df: DataFrame, table: str, load_time: dt.datetime) -> DataFrame:
    """Rows of ``df`` in the column order and types of ``table``.

    A column the load leaves out takes the table's default (or null when it has
    none); a column that is present keeps its values, nulls included. Extra columns
    are dropped.
    """
    schema = {**WAREHOUSE_TABLES, **STAGING_TABLES}[table]
    defaults = COLUMN_DEFAULTS.get(table, {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name)
        elif field.name in defaults:
            value = _default(defaults[field.name], load_time)
        else:
            value = F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)
