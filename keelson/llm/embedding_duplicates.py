"""Near-duplicate vectors by tiles of quantised products.

Vectors are scaled to unit length and rounded to 8-bit whole numbers. The length
of the rounding error bounds how far a product of two rounded vectors can be
from their cosine, so most pairs are decided by the product of two tiles of
whole numbers. Only pairs whose bounds straddle the threshold are computed again
in double precision. A tile pair returns link counts and at most one link for
each vector, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.components import connected_components
from keelson.sources.sinks import write_new_table

TILE_VECTORS = 2048
_EXACT_AT_ONCE = 200_000


def _linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``."""
    (unit_a, whole_a, scale_a, error_a), (unit_b, whole_b, scale_b, error_b) = map(_quantised, (a, b))
    near = (whole_a @ whole_b.T).astype(np.float64) * scale_a[:, None] * scale_b
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, and rounding of the sums themselves
    bound = error_a[:, None] + (1 + error_a)[:, None] * error_b + 1e-9
    linked = near - bound >= threshold
    rows, columns = np.nonzero((near + bound >= threshold) & ~linked)
    for start in range(0, len(rows), _EXACT_AT_ONCE):
        i, j = rows[start:start + _EXACT_AT_ONCE], columns[start:start + _EXACT_AT_ONCE]
        linked[i, j] = np.einsum("ij,ij->i", unit_a[i], unit_b[j]) >= threshold
    return linked


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors, their whole-number form with its scale, and the length of the error."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow in the squares
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.sqrt(((unit - whole * scale[:, None]) ** 2).sum(axis=1))
    # Sums of up to 1,040 products of 8-bit numbers are exact in single precision.
    exact = np.float32 if vectors.shape[1] <= 1040 else np.float64
    return unit, whole.astype(exact), scale, error


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Links (row, column) that join all that a table of links joins."""
    rows_left, columns_left = linked.any(axis=1), linked.any(axis=0)
    found = []
    for start in np.flatnonzero(rows_left).tolist():
        queue = [start] if rows_left[start] else []
        rows_left[start] = False
        while queue:
            row = queue.pop()
            for column in np.flatnonzero(linked[row] & columns_left).tolist():
                columns_left[column] = False
                found.append((row, column))
                more = np.flatnonzero(linked[:, column] & rows_left).tolist()
                rows_left[more] = False
                found += [(r, column) for r in more]
                queue += more
    return found


def _tile_links(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Link counts ``(a, null, n)`` and joining links ``(a, b, null)`` of one tile pair."""
    def links(table: pa.Table) -> pa.Table:
        ids, tile = table["vec_id"].to_numpy(), table["tile"].to_numpy()
        values = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = values.astype(np.float64).reshape(len(ids), -1)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        a, b = ids[tile == low], ids[tile == high]
        if len(a) and len(b):
            linked = _linked(vectors[tile == low], vectors[tile == high], threshold)
        else:
            linked = np.zeros((len(a), len(b)), bool)
        if low == high:
            linked |= linked.T
            np.fill_diagonal(linked, False)
            counts = [(a, linked.sum(axis=1))]
        else:
            counts = [(a, linked.sum(axis=1)), (b, linked.sum(axis=0))]
        own = np.concatenate([i for i, _ in counts])
        n = np.concatenate([c for _, c in counts]).astype(np.int64)
        own, n = own[n > 0], n[n > 0]
        pairs = np.array(_forest(linked), np.int64).reshape(-1, 2)
        return pa.table({
            "a": np.concatenate([own, a[pairs[:, 0]]]).astype(np.int64),
            "b": pa.array([None] * len(own) + b[pairs[:, 1]].tolist(), pa.int64()),
            "n": pa.array(n.tolist() + [None] * len(pairs), pa.int64())})
    return links


def similar_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                    vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Group vectors of one label whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id, n_links, component_id, kept``.
    ``n_links`` counts the other vectors linked directly; the component is the
    smallest id reachable over links, which is the one kept. Vectors without a
    label, null or zero vectors, and vectors that hold nulls, NaN or infinity
    link with nothing; so do vectors of different lengths with one another. Rows
    that repeat an id are compared one by one and their links added up.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) \
        & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound) \
        .withColumn("size", F.size("embedding"))
    tiles = write_new_table(spark, usable.groupBy("label", "size").agg(F.greatest(
        F.ceil(F.count("*") / TILE_VECTORS), F.ceil(F.sqrt(F.count("*")) / 16)).cast("int").alias("tiles")),
        "vector-tiles")
    dealt = usable.join(tiles, ["label", "size"]) \
        .withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .withColumn("low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))
    found = write_new_table(
        spark, dealt.select("vec_id", "label", "size", "embedding", "tile", "low", "high")
        .groupBy("label", "size", "low", "high").applyInArrow(_tile_links(threshold), "a long, b long, n long"),
        "vector-links")
    counts = found.where("n is not null").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(spark, found.where("b is not null").select("a", "b"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left") \
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"))
