"""Allow and block rules for URLs, applied by a sort-merge range join.

The labels of a host are reversed, so that ``example.com`` becomes ``com.example.`` and all
of its subdomains follow it in sorted order: a rule covers an interval of keys, and the
intervals of nested hosts are nested. Pages and rules are cut at the same keys into ranges
and sorted; each range is swept once with a stack of the rules whose interval is open.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.support import shuffle_partitions

_LAST = "\U0010ffff"
SAMPLES_PER_RANGE = 50


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.translate(
        F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``; an empty host stays empty."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits a URL if the host is the rule's
    or a subdomain of it and the path starts with the rule's path. The longest rule (host and
    path together) wins, then the one with the longer host, then the smaller verdict; ``rule`` is
    host and path in a row. A URL without a rule gets ``default`` and a null rule. Rules with a
    null or empty host or a null verdict fit nothing; a null path counts as empty.
    """
    ranges = shuffle_partitions(pages.sparkSession)
    url = F.col(url_col)
    sites = pages.select(F.col(id_col).cast("long").alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    sites = sites.withColumn("key", reversed_host(F.col("host"))).withColumn("tie", F.xxhash64("page_id", "path"))

    # range ends from a sample; a host with very many pages spans several ranges
    share = min(1.0, SAMPLES_PER_RANGE * ranges / max(1, sites.count()))
    sample = sorted((r["key"], r["tie"]) for r in sites.select("key", "tie").sample(share, seed=7).collect())
    ends = sample[:: max(1, -(-len(sample) // ranges))][1:]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, ties: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(ends, k) for k in zip(keys, ties)], dtype="int32")

    lowest, highest = F.lit(-(2**63)), F.lit(2**63 - 1)
    spans = (
        rules.where("host <> '' and verdict is not null")
        .select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .distinct()
        .withColumn("key", reversed_host(F.col("host")))
        .withColumn("first", range_of("key", lowest))
        .withColumn("last", range_of(F.concat("key", F.lit(_LAST)), highest))
        .select(F.lit(None).cast("long").alias("page_id"), "host", "path", "key", "verdict", F.explode(F.sequence("first", "last")).alias("range"))
    )
    rows = sites.withColumn("range", range_of("key", "tie")).select("page_id", "host", "path", "key", F.lit(None).cast("string").alias("verdict"), "range")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, open_ = None, []  # open_: (key, {path: verdict}) of the hosts around the current key
        for batch in batches:
            out = []
            for page_id, host, path, key, verdict, at in zip(*(c.to_pylist() for c in batch.columns)):
                if at != here:
                    here, open_ = at, []
                while open_ and not key.startswith(open_[-1][0]):
                    open_.pop()
                if verdict is not None:  # a rule
                    if not open_ or open_[-1][0] != key:
                        open_.append((key, {}))
                    held = open_[-1][1]
                    held[path] = min(verdict, held.get(path, verdict))
                    continue
                fitting = ((start, _longest_prefix(path, held), held) for start, held in open_)
                found = [(len(start) + len(p), start, p, held[p]) for start, p, held in fitting if p is not None]
                if found:
                    _, start, rule_path, said = max(found)
                    out.append((page_id, host, path, ".".join(reversed(start[:-1].split("."))) + rule_path, said))
                else:
                    out.append((page_id, host, path, None, default))
            if out:
                columns = [pa.array(c, pa.string() if i else pa.int64()) for i, c in enumerate(zip(*out))]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "host", "path", "rule", "verdict"])

    return (
        rows.unionByName(spans)
        .repartition(ranges, "range")
        .sortWithinPartitions("range", "key", F.col("verdict").isNull())
        .mapInArrow(sweep, "page_id long, host string, path string, rule string, verdict string")
    )


def _longest_prefix(path: str, held: dict[str, str]) -> str | None:
    """The longest key of ``held`` that ``path`` starts with."""
    if len(held) < len(path):
        return max((p for p in held if path.startswith(p)), key=len, default=None)
    return next((path[:n] for n in range(len(path), -1, -1) if path[:n] in held), None)
