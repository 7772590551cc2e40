"""Mixing of sources to target weights.

Weights form a tree, here domain, language and source. A token budget runs down the tree:
each node divides its share among its children by their weights. A child that has too few
tokens passes what it cannot use to its siblings; only what no sibling can take goes back
to the parent's siblings. Each leaf then takes the first tokens of a seeded order of its
documents, and starts over with another order when its documents are used up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from platewise.llm.support import unused_name
from platewise.session import materialize

#: A name that stands for every value without a weight of its own at its place in the tree.
OTHERS = "*"
SLICES = 4_096


def _children(tree: Mapping) -> dict[str, tuple[float, Mapping | None]]:
    return {name: node if isinstance(node, tuple) else (float(node), None) for name, node in tree.items()}


def leaf_paths(tree: Mapping, above: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out = []
    for name, (_, below) in _children(tree).items():
        out += leaf_paths(below, (*above, name)) if below else [(*above, name)]
    return out


def share_out(budget: float, tree: Mapping, room: Mapping[tuple[str, ...], float], above: tuple[str, ...] = ()) -> dict:
    """Tokens for every leaf path; ``room`` is what each leaf can give at most."""
    children = _children(tree)
    fits = {n: sum(v for p, v in room.items() if p[: len(above) + 1] == (*above, n)) for n in children}
    given, open_ = dict.fromkeys(children, 0.0), {n for n, (w, _) in children.items() if w > 0 and fits[n] > 0}
    left = budget
    while open_ and left > 1e-6:
        total = sum(children[n][0] for n in open_)
        short = {n for n in open_ if given[n] + left * children[n][0] / total >= fits[n]}
        if not short:
            for n in open_:
                given[n] += left * children[n][0] / total
            break
        # those that run short are settled first; the others divide what remains anew
        for n in short:
            left -= fits[n] - given[n]
            given[n] = fits[n]
        open_ -= short
    out = {}
    for name, (_, below) in children.items():
        if below:
            out |= share_out(given[name], below, room, (*above, name))
        else:
            out[(*above, name)] = given[name]
    return out


def _leaf(levels: list[Column], tree: Mapping) -> Column:
    """The number of a row's leaf in ``leaf_paths``; null where the tree has no place for it."""
    numbers = {path: i for i, path in enumerate(leaf_paths(tree))}

    def at(depth: int, node: Mapping, above: tuple[str, ...]) -> Column:
        value, choices = F.coalesce(levels[depth].cast("string"), F.lit("")), F.when(F.lit(False), F.lit(None).cast("int"))
        others = F.lit(None).cast("int")
        for name, (_, below) in _children(node).items():
            path = (*above, name)
            choice = at(depth + 1, below, path) if below else F.lit(numbers[path])
            if name == OTHERS:
                others = choice
            else:
                choices = choices.when(value == name, choice)
        return choices.otherwise(others)

    return at(0, tree, ())


def _of_leaf(leaf: Column, values: Mapping[int, int], default: int) -> Column:
    """The value of a row's leaf, or ``default``."""
    known = F.create_map(*(F.lit(x) for pair in values.items() for x in pair)).cast("map<int,bigint>")
    return F.coalesce(F.try_element_at(known, leaf), F.lit(default).cast("long"))


def mix(
    docs: DataFrame,
    weights: Mapping,
    levels: list[Column],
    tokens: Column,
    id_col: str = "doc_id",
    budget_share: float = 0.8,
    max_epochs: int = 1,
    seed: int = 17,
) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with ``epoch`` (from 0) added.

    ``weights`` maps names to weights, or to (weight, mapping) above the last of ``levels``;
    ``*`` stands for all values without a weight, nulls included. Rows without a place in the
    tree are left out. The budget is ``budget_share`` of the tokens of all rows with a place.
    A leaf gives each document at most ``max_epochs`` times. The prefix of a leaf ends with
    the last document that still fits wholly. Equal ids and texts of no tokens are taken like
    any other; an empty table gives an empty result.

    Only one total for each leaf of ``weights`` and slice ends reach the driver. Leaves are
    cut into slices by hash; just the slice in which a prefix ends is put in order.
    """
    leaf, size, draw, epoch = (unused_name(docs, n) for n in ("_leaf", "_size", "_draw", "epoch"))
    held = docs.withColumn(leaf, _leaf(levels, weights)).withColumn(size, tokens.cast("long")).where(F.col(leaf).isNotNull())
    # rows that share an id, or have none, still spread over the slices
    ids = [F.col(id_col), *([F.xxhash64("text")] if "text" in docs.columns else [])]
    # the totals of the leaves add up from those of the first epoch's slices, so sizes are measured once for both
    slices = materialize(_slice_totals(held, ids, leaf, size, seed))
    paths = leaf_paths(weights)
    totals = {paths[r[0]]: r[1] or 0 for r in slices.groupBy("leaf").agg(F.sum("tokens")).collect()}
    room = {path: totals.get(path, 0) * max_epochs for path in paths}
    targets = share_out(budget_share * sum(totals.values()), weights, room)

    out = None
    for e in range(max_epochs):
        # tokens that this epoch still has to give, for the leaves that reach it
        need = {i: min(targets[p] - e * totals.get(p, 0), totals.get(p, 0)) for i, p in enumerate(paths)}
        need = {i: round(n) for i, n in need.items() if n > 0.5}
        if not need and e:
            break
        if e:
            slices = _slice_totals(held, ids, leaf, size, seed + e)
        rows = _prefixes(held, slices, need, ids, leaf, size, draw, seed + e).withColumn(epoch, F.lit(e))
        out = rows if out is None else out.unionByName(rows)
    return out.drop(leaf, size)


def _order(ids: list[Column], seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *ids, F.hash(F.lit(seed), *ids))


def _slice(order: Column) -> Column:
    return F.pmod(F.shiftright(order, 40), F.lit(SLICES))


def _slice_totals(held: DataFrame, ids: list[Column], leaf: str, size: str, seed: int) -> DataFrame:
    """(leaf, slice, tokens) of one seeded order."""
    return held.groupBy(F.col(leaf).alias("leaf"), _slice(_order(ids, seed)).alias("slice")).agg(F.sum(size).alias("tokens"))


def _prefixes(
    held: DataFrame, slices: DataFrame, need: dict[int, int], ids: list[Column], leaf: str, size: str, draw: str, seed: int
) -> DataFrame:
    """Rows of each leaf in seeded order, as long as their sizes add up to at most ``need``."""
    held = held.withColumn(draw, _order(ids, seed))
    piece = _slice(F.col(draw))
    before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("slice")) - F.col("tokens")
    ends = (
        slices.withColumn("before", before)
        .withColumn("wanted", _of_leaf(F.col("leaf"), need, 0))
        .where("before <= wanted")
        .groupBy("leaf")
        .agg(F.max_by(F.struct("slice", "before", "tokens", "wanted"), "slice").alias("end"))
        .select("leaf", "end.*")
        .collect()
    )
    last = _of_leaf(F.col(leaf), {r["leaf"]: r["slice"] for r in ends}, -1)
    left = _of_leaf(F.col(leaf), {r["leaf"]: r["wanted"] - r["before"] for r in ends}, 0)
    whole = held.where(piece < last)
    partial = held.where(piece == last)
    taken = F.sum(size).over(Window.partitionBy(leaf).orderBy(draw, *ids).rowsBetween(Window.unboundedPreceding, 0))
    upto = unused_name(held, "_upto")
    partial = partial.withColumn(upto, taken).where(F.col(upto) <= left).drop(upto)
    return whole.unionByName(partial).drop(draw)


def word_count(text: Column) -> Column:
    """White-space-separated words of a text (null: 0), a cheap measure of its tokens."""
    spaced = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))
    return F.when(spaced == "", 0).otherwise(F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1)
