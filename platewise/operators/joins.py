"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (rows) that is shipped whole to every executor. The seed lists and
# the calendar are far below it; a product list that outgrows it is shuffled instead.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for a broadcast join only if it holds at most ``max_rows`` rows.

    ``known_rows`` skips the count when the size is fixed by construction. Otherwise
    the rows are counted each time, since a table may have grown; a larger side is
    returned unmarked and Spark plans a shuffle (sort-merge) join for it.
    """
    rows = df.count() if known_rows is None else known_rows
    return F.broadcast(df) if rows <= max_rows else df
