"""Near-duplicate embeddings by product quantisation.

Vectors lie in inverted lists around coarse centroids; what separates a vector from its
centroid is kept as one code for each subspace. A query visits the lists that can hold a
near vector, compares itself with the codes through distance tables, and computes the
exact cosine for what remains.

No near pair is lost on the way. Two unit vectors of different lists lie on either side of
the plane halfway between the centroids, so a list is visited if that plane is within the
search radius. A code's distance is off by at most the stored error of that code, so a
vector is dropped only if its distance less that error exceeds the radius. The index is
fitted on a bounded sample; a poor fit costs time, not results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected_components
from platewise.llm.support import group_roots
from platewise.session import materialize

SAMPLE_VECTORS = 20_000
SUBSPACES = 8
CODES = 256
BLOCK = 4096
_SLACK = 1e-6  # for rounding in single steps of the distance sums


@dataclass
class Index:
    centers: np.ndarray  # lists x dims
    codebooks: np.ndarray  # subspaces x codes x dims of a subspace


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centers = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = (points @ centers.T - (centers**2).sum(1) / 2).argmax(1)
        count = np.bincount(near, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, near, points)
        centers[count > 0] = sums[count > 0] / count[count > 0, None]
    return centers


def fit_index(sample: np.ndarray, lists: int) -> Index:
    """Centroids and codebooks for unit vectors whose length is a multiple of ``SUBSPACES``."""
    centers = _k_means(sample, lists)
    rest = sample - centers[(sample @ centers.T - (centers**2).sum(1) / 2).argmax(1)]
    parts = rest.reshape(len(rest), SUBSPACES, -1)
    books = [_k_means(parts[:, s], CODES) for s in range(SUBSPACES)]
    return Index(centers, np.stack(books))


def encode(index: Index, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Home list, codes and coding error of each unit vector."""
    home = (unit @ index.centers.T - (index.centers**2).sum(1) / 2).argmax(1)
    parts = (unit - index.centers[home]).reshape(len(unit), SUBSPACES, -1)
    codes = np.stack([(parts[:, s] @ b.T - (b**2).sum(1) / 2).argmax(1) for s, b in enumerate(index.codebooks)], axis=1)
    coded = np.stack([index.codebooks[s][codes[:, s]] for s in range(SUBSPACES)], axis=1)
    return home, codes.astype(np.uint8), np.sqrt(((parts - coded) ** 2).sum((1, 2)))


def lists_to_visit(index: Index, unit: np.ndarray, home: np.ndarray, radius: float) -> np.ndarray:
    """For each vector, the lists that can hold another one within ``radius`` (boolean, vectors x lists)."""
    apart = -2 * unit @ index.centers.T + (index.centers**2).sum(1)
    apart = apart - apart[np.arange(len(unit)), home][:, None]
    between = np.sqrt(((index.centers[:, None] - index.centers[None]) ** 2).sum(2))[home]
    return apart <= 2 * between * radius + _SLACK


def code_distances(index: Index, center: np.ndarray, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Squared distances between queries and the coded members of one list, by table lookup."""
    parts = (queries - center).reshape(len(queries), SUBSPACES, -1)
    out = np.zeros((len(queries), len(codes)))
    for s, book in enumerate(index.codebooks):
        table = ((parts[:, s, None, :] - book[None]) ** 2).sum(2)
        out += table[:, codes[:, s]]
    return out


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, lists: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors link if their labels are equal and not null and their cosine, in double
    precision, is at least ``min_cosine``. Vectors that are null, zero, or hold a null or
    non-finite component link with nothing. Vectors of different lengths compare as if the
    shorter one ended in zeros. Equal vectors are merged before the search and counted after
    it. Repeated rows link with each other; a row with a null id counts as a link of others but
    is never the smallest of a component.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"), "label")
    sound = "label is not null and v is not null and forall(v, x -> x is not null and abs(x) < double('Infinity') and not isnan(x))"
    sound += " and exists(v, x -> x <> 0)"
    dims = rows.where(sound).agg(F.max(F.size("v"))).first()[0] or 0
    width = -(-dims // SUBSPACES) * SUBSPACES
    rows = materialize(
        rows.withColumn("good", F.coalesce(F.expr(sound), F.lit(False))).withColumn(
            "v", F.when(F.col("good"), F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
        )
    )
    classes = rows.where("good").groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    classes = materialize(classes.withColumn("class", F.monotonically_increasing_id()))
    count = classes.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = classes.where(F.pmod(F.xxhash64("class"), F.lit(count)) < SAMPLE_VECTORS).select("v")
    fitted = np.array([r["v"] for r in sample.collect()] or [classes.first()["v"]], float)
    index = fit_index(fitted / np.linalg.norm(fitted, axis=1)[:, None], lists or max(1, min(1024, round(math.sqrt(count) / 16))))
    links = _links(classes, index, width, min_cosine)

    counted = links.groupBy("class").agg(F.sum("links").alias("links"))
    groups = connected_components(links.where("root <> class").select(F.col("class").alias("child"), F.col("root").alias("parent")))
    grouped = (
        classes.join(counted, "class", "left")
        .join(groups, F.col("class") == F.col("node"), "left")
        .select(
            "label",
            "v",
            "first",
            F.coalesce("component", "class").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    grouped = materialize(grouped)
    smallest = materialize(grouped.groupBy("component").agg(F.min("first").alias("component_id")))
    result = materialize(grouped.join(smallest, "component").select("label", "v", "n_links", "component_id"))
    return (
        rows.join(result, ["label", "v"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def _links(classes: DataFrame, index: Index, width: int, min_cosine: float) -> DataFrame:
    """(class, links, root): linked vectors of other classes, and the smallest class reached, for each block."""
    radius = math.sqrt(max(0.0, 2 - 2 * min_cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row in the home list, and one for each earlier list that the vector has to visit."""
        for batch in batches:
            v = np.asarray(batch.column(2).flatten()).reshape(-1, width)
            unit = v / np.linalg.norm(v, axis=1)[:, None]
            home, codes, error = encode(index, unit)
            visit = lists_to_visit(index, unit, home, radius)
            visit &= np.arange(len(index.centers)) <= home[:, None]
            row, at = np.nonzero(visit)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [
                    *taken.columns,
                    pa.array(at.astype(np.int32)),
                    pa.array(at == home[row]),
                    pa.array([c.tobytes() for c in codes[row]], pa.binary()),
                    pa.array(error[row]),
                ],
                ["class", "copies", "v", "label", "list", "member", "codes", "error"],
            )

    label = classes.schema["label"].dataType.simpleString()
    placed = materialize(
        classes.select("class", "copies", "v", "label").mapInArrow(
            place, f"class long, copies long, v array<double>, label {label}, list int, member boolean, codes binary, error double"
        )
    )
    # members and visitors of a large list are cut into blocks, and every two blocks meet
    sizes = materialize(
        placed.groupBy("label", "list").agg(
            F.ceil(F.count_if("member") / BLOCK).cast("int").alias("m"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("q")
        )
    )
    cut = placed.join(sizes, ["label", "list"])
    held = cut.where("member").select(
        "*", F.lit(True).alias("is_member"), F.expr("cast(pmod(xxhash64(class), m) as int)").alias("a"), F.explode(F.expr("sequence(0, q - 1)")).alias("b")
    )
    asking = cut.select(
        "*", F.lit(False).alias("is_member"), F.explode(F.expr("sequence(0, m - 1)")).alias("a"), F.expr("cast(pmod(xxhash64(class), q) as int)").alias("b")
    )

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        inside = rows["is_member"].to_numpy()
        m, q = rows[inside].sort_values("class"), rows[~inside].sort_values("class")
        if m.empty or q.empty:
            return pd.DataFrame({"class": [], "links": [], "root": []})
        mv, qv = np.stack(m["v"]), np.stack(q["v"])
        mv, qv = mv / np.linalg.norm(mv, axis=1)[:, None], qv / np.linalg.norm(qv, axis=1)[:, None]
        codes = np.frombuffer(b"".join(m["codes"]), np.uint8).reshape(-1, SUBSPACES)
        reach = (radius + m["error"].to_numpy() + _SLACK) ** 2
        mid, qid, home = m["class"].to_numpy(), q["class"].to_numpy(), q["member"].to_numpy()
        nodes = np.union1d(mid, qid)
        links, left, right = np.zeros(len(nodes), np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        copies_m, copies_q = m["copies"].to_numpy(), q["copies"].to_numpy()
        center = index.centers[int(rows["list"].iloc[0])]
        for i in range(0, len(qid), 256):
            part = slice(i, i + 256)
            near = code_distances(index, center, qv[part], codes) <= reach
            # two members of one list meet twice; the later one asks
            near &= ~home[part][:, None] | (qid[part][:, None] > mid[None])
            a, b = np.nonzero(near)
            exact = np.einsum("ij,ij->i", qv[part][a], mv[b]) >= min_cosine
            a, b = a[exact] + i, b[exact]
            x, y = np.searchsorted(nodes, qid[a]), np.searchsorted(nodes, mid[b])
            np.add.at(links, x, copies_m[b])
            np.add.at(links, y, copies_q[a])
            root = group_roots(len(nodes), np.concatenate([left, x]), np.concatenate([right, y]))
            left = np.flatnonzero(root != np.arange(len(nodes)))
            right = root[left]
        root = np.arange(len(nodes))
        root[left] = right
        linked = links > 0
        return pd.DataFrame({"class": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})

    return materialize(held.unionByName(asking).groupBy("label", "list", "a", "b").applyInPandas(meet, "class long, links long, root long"))
