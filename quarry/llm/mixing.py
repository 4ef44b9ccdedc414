"""Mixing sources to target weights under a token budget.

Weights are given for the nodes of a tree, such as domain, language and source.
The budget is divided from the root down. A node that has fewer tokens than its
share gets all it has; what is missing goes to its siblings first, and to the
siblings of its ancestors only when the whole branch runs short. Each leaf then
takes a prefix of its documents in a seeded order, over several epochs if it has
to repeat itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry import session
from quarry.sources.tables import read_table

SEED = 17
#: The seeded order of a leaf is cut into this many ranges, of which only the one with the end of the prefix is sorted.
RANGES = 4096
#: Tables with a row for each leaf go to all tasks up to this many rows, so that a large leaf needs no shuffle.
LEAVES = 100_000

#: Nodes not named here weigh 1.
WEIGHTS = {("long",): 3.0, ("short",): 2.0, ("long", "en"): 4.0, ("short", "en"): 4.0}


def tokens(text: Column) -> Column:
    """Words of a text, counted by its white space."""
    return F.when(F.length(F.trim(text)) > 0, F.regexp_count(F.trim(text), F.lit(r"[\x20\x09-\x0D]+")) + 1).otherwise(0).cast("long")


def _weight(levels: list[str], weights: dict[tuple, float]) -> Column:
    """The weight of the node that the level columns name."""
    out = F.lit(1.0)
    for path, w in weights.items():
        if len(path) == len(levels):
            here = F.lit(True)
            for level, name in zip(levels, path):
                here = here & F.col(level).eqNullSafe(F.lit(name))
            out = F.when(here, F.lit(float(w))).otherwise(out)
    return out


def budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], budget: float, max_epochs: float) -> DataFrame:
    """Leaves (``levels`` and ``n_tokens``) with the tokens that each is to give, ``share``.

    At every level the nodes are filled in the order in which they run out: the
    first node that has enough for its part of what is left settles the rate for
    those after it. Nodes that weigh nothing give nothing.
    """
    out = leaves.withColumn("share", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        node, parent = levels[:depth], levels[: depth - 1]
        nodes = out.groupBy(*node).agg((F.sum("n_tokens") * max_epochs).alias("room"), F.first("share").alias("left"))
        nodes = nodes.withColumn("weight", _weight(node, weights)).withColumn("runs_out", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.col("runs_out").asc_nulls_last(), *node)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        heavier = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.when(F.col("weight") > 0, (F.col("left") - before) / heavier))
        # Past the first node that has enough, the formula only gives lower rates.
        enough = F.max(F.when(F.col("runs_out") >= F.col("rate"), F.col("rate"))).over(siblings)
        first = F.min(F.when(F.col("runs_out") >= F.col("rate"), F.col("runs_out"))).over(siblings)
        filled = F.when(F.col("weight") <= 0, 0.0).when(first.isNull() | (F.col("runs_out") < first), F.col("room")).otherwise(F.least("room", F.col("weight") * enough))
        given = nodes.select(*[F.col(c).alias(f"_{c}") for c in node], filled.alias("given"))
        same = F.lit(True)
        for c in node:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        out = out.join(given, same).withColumn("share", F.col("given")).select(*levels, "n_tokens", "share")
    return out


def _for_leaves(rows: DataFrame) -> DataFrame:
    """A table with a row for each leaf, ready to be joined to documents."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= LEAVES else rows


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    key: Column,
    text: Column,
    carry: list[str],
    weights: dict[tuple, float],
    part: float,
    max_epochs: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """The chosen documents: ``doc`` (the columns to carry along), the levels, ``n_tokens`` and ``copies``.

    ``part`` is the budget as a part of all tokens. A leaf that gives ``e`` epochs
    and a bit has every document ``e`` times and those of the prefix once more. The
    prefix ends with the document that reaches the leaf's share; rows that the
    seeded order can't tell apart enter together. Null keys, texts and level
    values are values like any other.
    """
    session.checkpoint_root(docs.sparkSession)
    names = [f"level_{i}" for i in range(len(levels))]
    text = F.coalesce(text, F.lit(""))
    place = F.xxhash64(F.lit(seed), key, text)
    rows = docs.select(*[c.alias(n) for n, c in zip(names, levels.values())], place.alias("place"), tokens(text).alias("n_tokens"))
    slim = rows.checkpoint()
    leaves = slim.groupBy(*names).agg(F.sum("n_tokens").alias("n_tokens"))
    total = leaves.agg(F.sum("n_tokens")).first()[0] or 0
    shares = budgets(leaves, names, weights, part * total, max_epochs)
    full = F.when(F.col("n_tokens") > 0, F.floor(F.col("share") / F.col("n_tokens") + 1e-9)).otherwise(0)
    shares = shares.withColumn("epochs", full.cast("int")).withColumn("more", F.greatest(F.col("share") - F.col("epochs") * F.col("n_tokens"), F.lit(0.0)))
    shares = shares.select(*[F.col(n).alias(f"_{n}") for n in names], "epochs", "more").checkpoint()
    same = F.lit(True)
    for n in names:
        same = same & F.col(n).eqNullSafe(F.col(f"_{n}"))

    # The end of a leaf's prefix: first the range of the seeded order, then the place in it.
    span = F.floor(F.col("place") / F.lit(float(2**64 / RANGES)))
    ranges = slim.groupBy(*names, span.alias("span")).agg(F.sum("n_tokens").alias("n"))
    so_far = Window.partitionBy(*names).orderBy("span")
    ends = ranges.withColumn("upto", F.sum("n").over(so_far)).join(shares, same)
    ends = ends.where((F.col("upto") >= F.col("more")) & (F.col("upto") - F.col("n") < F.col("more")))
    ends = ends.select(*[F.col(f"_{n}") for n in names], F.col("span").alias("_span"), (F.col("more") - F.col("upto") + F.col("n")).alias("rest"))
    last = slim.withColumn("span", span).join(_for_leaves(ends), same & (F.col("span") == F.col("_span")))
    inside = Window.partitionBy(*names).orderBy("place")
    last = last.withColumn("upto", F.sum("n_tokens").over(inside.rangeBetween(Window.unboundedPreceding, 0)))
    cuts = last.where(F.col("upto") >= F.col("rest")).groupBy(*names).agg(F.min("place").alias("cut"))
    cuts = cuts.select(*[F.col(n).alias(f"_{n}") for n in names], "cut")
    known = F.lit(True)
    for n in names:
        known = known & shares[f"_{n}"].eqNullSafe(cuts[f"_{n}"])
    plan = shares.join(cuts, known, "left").select(*[shares[f"_{n}"] for n in names], "epochs", "cut")

    chosen = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), *[c.alias(n) for n, c in zip(names, levels.values())], place.alias("place"), tokens(text).alias("n_tokens")
    ).join(_for_leaves(plan), same)
    copies = F.col("epochs") + F.coalesce((F.col("place") <= F.col("cut")).cast("int"), F.lit(0))
    return chosen.withColumn("copies", copies).where("copies > 0").select("doc", *[F.col(n).alias(c) for n, c in zip(names, levels)], "n_tokens", "copies")


def _levels() -> dict[str, Column]:
    """Length class, language and source: documents have no domain of their own."""
    return {"domain": F.when(F.length("text") >= 4000, "long").otherwise("short"), "language": F.col("lang"), "origin": F.col("source")}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix of half the corpus's tokens."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang", "source"])
    return mix(docs, _levels(), F.col("doc_id"), F.col("text"), ["doc_id"], WEIGHTS, part=0.5).select("doc.doc_id", "domain", "language", "origin", "n_tokens", "copies")


def mix_once(docs: DataFrame, part: float) -> DataFrame:
    """Documents of the mix, none more than once, with the columns they came with."""
    return mix(docs, _levels(), F.col("doc_id"), F.col("text"), docs.columns, WEIGHTS, part, max_epochs=1).select("doc.*")
