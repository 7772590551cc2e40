"""Row fingerprints that group identical feed rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.schema import FEED_NAMES


def row_hash(cols: list[str] | None = None) -> Column:
    """32-character lowercase hex MD5 of the listed columns.

    The columns are serialised as JSON with explicit nulls (not ``concat_ws``, which drops nulls), so a
    null, an empty string and any text all hash differently, and case and spaces matter.
    """
    names = cols or FEED_NAMES
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in names]), {"ignoreNullFields": "false"}))
