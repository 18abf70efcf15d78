"""Mixing sources to target weights by budgets that flow down a tree of sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.quality import WORD_BREAK
from panelmart.session import cut_lineage

#: Documents of a leaf are dealt to this many ranges of their shuffled order, so that
#: only the range in which its budget ends is put in exact order.
RANGES = 4096


def _weight(path: Column, weights: dict[tuple[str, ...], float]) -> Column:
    if not weights:
        return F.lit(1.0)
    known = F.create_map(*[x for key, w in weights.items() for x in (F.array(*map(F.lit, key)), F.lit(float(w)))])
    return F.coalesce(F.try_element_at(known, path), F.lit(1.0))


def share_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its ``nodes`` by ``weight``, up to each node's ``capacity``.

    What a full node can't take goes to its siblings by their weights, until
    the budget is spent or every sibling is full. A weight of 0 takes nothing.
    """
    fill = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    family = Window.partitionBy(*parent)
    ranked = family.orderBy("fill", "path")
    before = F.coalesce(F.sum("capacity").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
    full = (F.col("weight") > 0) & (before + F.col("fill") * left <= F.col("budget"))
    spent = F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    rate = F.coalesce(F.try_divide(F.col("budget") - spent, open_weight), F.lit(0.0))
    given = F.when(F.col("full"), F.col("capacity")).otherwise(F.least("capacity", F.col("weight") * rate))
    return nodes.withColumn("fill", fill).withColumn("full", full).withColumn("given", given).drop("fill", "full")


def leaf_budgets(
    leaves: DataFrame, depth: int, budget: Column, max_epochs: float, weights: dict[tuple[str, ...], float]
) -> DataFrame:
    """The tokens to take from each leaf.

    ``leaves`` has ``path`` (its names from the top, an array of ``depth``
    strings) and ``tokens``. A node can give ``max_epochs`` times the tokens
    below it. Budgets are shared level by level from the top, so a shortage is
    made up by siblings before it reaches the ancestors' siblings. ``weights``
    maps paths to their weight among siblings, 1 where absent.
    """
    total = leaves.agg(budget.cast("double").alias("budget"))
    level = total.withColumn("path", F.array().cast("array<string>"))
    for d in range(1, depth + 1):
        nodes = leaves.groupBy(F.slice("path", 1, d).alias("path")).agg(
            (F.sum("tokens") * float(max_epochs)).alias("capacity")
        )
        nodes = nodes.withColumn("parent", F.slice("path", 1, d - 1))
        nodes = nodes.withColumn("weight", _weight(F.col("path"), weights))
        budgets = level.select(F.col("path").alias("parent"), "budget")
        shared = share_budget(nodes.join(budgets, "parent"), ["parent"])
        level = cut_lineage(shared.select("path", F.col("given").alias("budget")))
    # the margin keeps a budget that is whole but for rounding from losing a token
    return level.select("path", F.floor(F.col("budget") + 1e-6).alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str | Column],
    weights: dict[tuple[str, ...], float] | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_rows: bool = False,
) -> DataFrame:
    """Choose documents so that tokens follow target weights over a tree of sources.

    ``levels`` names the tree from the top, for example domain, language and
    source. The budget is ``budget_share`` of all tokens; see ``leaf_budgets``
    for how it is shared. Each leaf is then read epoch by epoch, each epoch in
    an order drawn from ``seed``, until its budget is spent: whole epochs first
    and then a prefix of the next, whose last document is cut to fit.

    Returns one row per document used: the id, ``path``, ``n_tokens``, ``epochs``
    (whole uses) and ``last_tokens`` (tokens used in the cut epoch); with
    ``keep_rows`` also ``row``, a struct of the document's own columns. Tokens are
    runs of characters other than ASCII white space. Null texts have none and
    are never used; a null level is named by an empty string. Rows that repeat
    an id are separate documents.
    """
    names = F.array(*[F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in levels])
    tokens = F.size(F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), WORD_BREAK), lambda w: w != ""))
    own = [F.struct(*docs.columns).alias("row")] if keep_rows else []
    # documents without an id, or with one in common, are drawn by their texts
    look = F.xxhash64(F.col(text_col)).alias("look")
    counts = names.alias("path"), tokens.cast("bigint").alias("tokens"), look
    counted = docs.select(F.col(id_col).alias("id"), *counts, *own)
    counted = cut_lineage(counted).filter("tokens > 0")
    leaves = cut_lineage(counted.groupBy("path").agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, len(levels), F.sum("tokens") * budget_share, max_epochs, weights or {})
    plan = leaves.withColumnRenamed("tokens", "leaf_tokens").join(budgets, "path").select(
        "path",
        F.expr("budget div leaf_tokens").alias("epochs"),
        F.expr("budget % leaf_tokens").alias("rest"),
    )
    plan = cut_lineage(plan)

    drawn = counted.join(plan, "path").withColumn("draw", F.xxhash64(F.lit(seed), "epochs", "id", "look"))
    drawn = drawn.withColumn("range", F.shiftrightunsigned("draw", 52).cast("int"))
    sums = drawn.groupBy("path", "rest", "range").agg(F.sum("tokens").alias("tokens"))
    until = F.sum("tokens").over(Window.partitionBy("path").orderBy("range"))
    ends = sums.withColumn("until", until).filter("until > rest").groupBy("path").agg(
        F.min(F.struct("range", (F.col("until") - F.col("tokens")).alias("before"))).alias("end")
    )
    placed = drawn.join(cut_lineage(ends), "path")
    in_order = Window.partitionBy("path").orderBy("draw", "id", "tokens")
    upto = F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("end.before") + F.coalesce(upto, F.lit(0))
    edge = placed.filter("range = end.range").withColumn(
        "last_tokens", F.greatest(F.lit(0), F.least("tokens", F.col("rest") - start))
    )
    others = placed.filter("range != end.range").withColumn(
        "last_tokens", F.when(F.col("range") < F.col("end.range"), F.col("tokens")).otherwise(F.lit(0))
    )
    used = edge.unionByName(others).filter("epochs > 0 OR last_tokens > 0")
    return used.select(
        F.col("id").alias(id_col), "path", F.col("tokens").alias("n_tokens"), "epochs",
        F.col("last_tokens").cast("bigint"), *["row"] * keep_rows,
    )
