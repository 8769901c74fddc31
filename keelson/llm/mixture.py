"""Mix sources to target weights by hierarchical budgeting.

Sources are the leaves of a tree, such as domain, language and source. A token
budget is divided from the root down by weight. A leaf can supply its tokens for
at most a given number of epochs; what a branch cannot supply goes to its
siblings first, and only what they cannot take either returns to the level
above. Each leaf then repeats whole epochs and takes a prefix of one more, in an
order set by a seed and the epoch, until its budget is met.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keelson.sources.sinks import write_new_table

#: More leaves than this are refused: the tree is divided on the driver.
MAX_LEAVES = 200_000


def share_out(amount: float, weights: list[float], capacity: list[float]) -> list[float]:
    """Divide ``amount`` by weight where no part exceeds its capacity.

    What a full part leaves over is divided among the others by weight.
    """
    given = [0.0] * len(weights)
    open_parts = [i for i, w in enumerate(weights) if w > 0 and capacity[i] > 0]
    while open_parts and amount > 1e-9:
        total = sum(weights[i] for i in open_parts)
        full = [i for i in open_parts if given[i] + amount * weights[i] / total >= capacity[i]]
        if not full:
            for i in open_parts:
                given[i] += amount * weights[i] / total
            break
        for i in full:
            amount -= capacity[i] - given[i]
            given[i] = capacity[i]
        open_parts = [i for i in open_parts if i not in set(full)]
    return given


def leaf_budgets(tokens: Mapping[tuple, int], weights: Mapping[tuple, float], budget: float,
                 max_epochs: float) -> dict[tuple, float]:
    """Budget of each leaf of the tree.

    ``tokens`` maps the path of each leaf to its tokens. ``weights`` maps paths,
    of leaves or branches, to their weight among their siblings; others weigh 1.
    """
    capacity: dict[tuple, float] = {}
    children: dict[tuple, set[tuple]] = {}
    for path, count in tokens.items():
        for depth in range(len(path) + 1):
            capacity[path[:depth]] = capacity.get(path[:depth], 0) + (
                count * max_epochs if all(weights.get(path[:d], 1) > 0 for d in range(1, len(path) + 1)) else 0)
            if depth:
                children.setdefault(path[:depth - 1], set()).add(path[:depth])
    budgets = {(): min(budget, capacity.get((), 0))}
    waiting = [()]
    while waiting:
        parent = waiting.pop()
        own = sorted(children.get(parent, ()), key=repr)
        parts = share_out(budgets[parent], [weights.get(c, 1) for c in own], [capacity[c] for c in own])
        budgets.update(zip(own, parts))
        waiting += own
    return {path: budgets[path] for path in tokens}


def mix_to_weights(spark: SparkSession, docs: DataFrame, levels: Mapping[str, Column], tokens: Column,
                   weights: Mapping[tuple, float], share: float, max_epochs: float = 1.0, seed: int = 0,
                   id_col: str = "doc_id") -> DataFrame:
    """How often to use each document so that the sources meet their weights.

    ``levels`` names the levels of the tree from the top and gives the value of
    each; nulls are a branch of their own. ``share`` is the budget as a share of
    all tokens. Returns one row per input row: ``doc_id``, the levels,
    ``n_tokens`` and ``copies``, which is 0 for documents left out. A leaf's last
    epoch stops at the first document that would exceed its budget, so each leaf
    stays within its budget by less than one document. Rows without tokens count
    as used whenever the prefix reaches them. Rows that repeat an id are used
    alike.
    """
    names = list(levels)
    rows = write_new_table(spark, docs.select(
        F.col(id_col).cast("long").alias("doc_id"), *(c.cast("string").alias(n) for n, c in levels.items()),
        tokens.cast("long").alias("n_tokens")), "mixture-documents")
    totals = rows.groupBy(*names).agg(F.sum("n_tokens").alias("total")).limit(MAX_LEAVES + 1).collect()
    if len(totals) > MAX_LEAVES:
        raise ValueError(f"the tree has more than {MAX_LEAVES} leaves")
    sizes = {tuple(r[n] for n in names): r["total"] or 0 for r in totals}
    budgets = leaf_budgets(sizes, weights, share * sum(sizes.values()), max_epochs)
    plan = []
    for path, size in sizes.items():
        epochs = int(budgets[path] // size) if size else 0
        plan.append((*path, epochs, int(budgets[path] - epochs * size)))
    leaves = spark.createDataFrame(
        plan, ", ".join(f"`{n}` string" for n in names) + ", epochs int, rest long")

    def same_leaf(left: DataFrame, right: DataFrame) -> Column:
        found = F.lit(True)
        for n in names:
            found = found & left[n].eqNullSafe(right[n])
        return found

    marked = rows.join(leaves, same_leaf(rows, leaves)).select(
        *(rows[c] for c in rows.columns), "epochs", "rest",
        F.xxhash64(F.lit(seed), "epochs", "doc_id").alias("place"))

    # The prefix ends in one of many equal steps of the order; only the documents of
    # that step are ranked one by one.
    step = F.shiftright("place", 54)
    steps = marked.groupBy(*names, "rest", step.alias("step")).agg(F.sum("n_tokens").alias("held"))
    before = F.coalesce(F.sum("held").over(
        Window.partitionBy(*names).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last = write_new_table(spark, steps.withColumn("before", before).where(
        "before <= rest and before + held > rest").select(*names, "step", "before"), "mixture-steps")
    inside = marked.join(last, same_leaf(marked, last) & (step == last["step"])).select(
        *(marked[n] for n in names), "doc_id", "place", "n_tokens", "rest", "before")
    upto = F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*names, "before").orderBy("place", "doc_id"))
    ends = write_new_table(spark, inside.withColumn("upto", upto).where("upto > rest").groupBy(*names).agg(
        F.min(F.struct("place", "doc_id")).alias("end")), "mixture-ends")
    result = marked.join(ends, same_leaf(marked, ends), "left")
    taken = F.col("end").isNull() | (F.struct(marked["place"], marked["doc_id"]) < F.col("end"))
    return result.select(marked["doc_id"], *(marked[n] for n in names), marked["n_tokens"],
                         (marked["epochs"] + F.when((F.col("rest") > 0) & taken, 1).otherwise(0)).alias("copies"))
