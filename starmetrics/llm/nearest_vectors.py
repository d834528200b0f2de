"""Exact top-k search by inner product over groups of vectors around pivots.

A Voronoi join: every vector belongs to its nearest pivot. From each group's
radii a query knows the most that any member can score, and what its k-th best
score is at least; it visits only the groups that can still matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# There are as many pivots as groups of GROUP_SHARE times the square root of all vectors, so that both grow alike.
GROUP_SHARE = 4
# Every task holds all pivots. Beyond this many only the groups grow; they are split into blocks then.
MOST_PIVOTS = 4_096
# Vectors and queries that meet in one task at most.
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000
_ROUNDING = 1e-6


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """vec_id and each component x as floor(scale * x); rows with a NULL, NaN or infinite component are left out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        vectors.where(F.col("embedding").isNotNull() & F.coalesce(whole, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("v"))
        .where("vec_id is not null")
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of numbers; a short vector has zeros at its end."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _slices(batches: Iterator[pa.RecordBatch], pivots: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts that can be compared with all pivots in little memory."""
    rows = max(1, 4_000_000 // pivots)
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where its whole numbers reach far enough."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if top < 2**53:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the k highest scores but the query's own, ties to the smaller id."""
    keep = np.flatnonzero(ids != own)
    if len(keep) > k:
        least = np.partition(scores[keep], len(keep) - k)[len(keep) - k]
        keep = keep[scores[keep] >= least]
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def top_matches(
    vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, most_pivots: int = MOST_PIVOTS, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The k vectors with the highest integer inner product for each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; ``is_query`` is a SQL condition on
    vec_id that picks the queries. Every other row is a candidate for a query.
    Ties go to the smaller vec_id; with fewer than k candidates all are returned.

    Rows whose vector is NULL or has a NULL or non-finite component, and rows
    without vec_id, take no part. A shorter vector counts as padded with zeros.
    Of several vectors under one vec_id the greatest counts, compared component
    by component. Groups are split into blocks of ``block_rows``, so one very
    common vector does not fill a task.
    """
    data = quantized(vectors, scale).groupBy("vec_id").agg(F.max("v").alias("v")).checkpoint()
    rows, width = data.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    pivots = min(most_pivots, math.isqrt(rows) // GROUP_SHARE + 1)
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").collect()
    centres = np.zeros((max(1, len(sample)), width))
    for i, row in enumerate(sample):
        centres[i, : len(row.v)] = row.v
    centres = np.unique(centres, axis=0)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, len(centres)):
            x = _matrix(batch.column("v"), width).astype(float)
            square = (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)
            cell = square.argmin(axis=1)
            far = np.sqrt(((x - centres[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), pa.array(cell, pa.int32()), pa.array(far)],
                ["vec_id", "v", "cell", "far"],
            )

    element = "vec_id long, v array<long>, cell int, far double"
    cells = data.mapInArrow(assign, element).checkpoint()
    # The (k + 1) nearest members of a cell bound the k-th score from below, the query itself put aside.
    nearest = Window.partitionBy("cell", "part").orderBy("far")
    near = cells.select("cell", "far", F.pmod(F.xxhash64("vec_id"), F.lit(64)).alias("part"))
    near = near.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    inner = near.groupBy("cell").agg(F.sort_array(F.collect_list("far")).alias("near"))
    summary = cells.groupBy("cell").agg(F.max("far").alias("radius"), F.count("*").alias("n")).join(inner, "cell").collect()
    cell_ids = np.array([r["cell"] for r in summary], np.int64)
    radius = np.array([r["radius"] for r in summary])
    reach = np.array([r["near"][k] if len(r["near"]) > k else np.inf for r in summary])
    blocks = np.array([-(-r["n"] // block_rows) for r in summary], np.int64)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, len(centres)):
            q = _matrix(batch.column("v"), width).astype(float)
            to_pivot, length = q @ centres[cell_ids].T, np.sqrt((q**2).sum(axis=1))[:, None]
            slack = _ROUNDING * (1 + np.abs(to_pivot) + length)
            reach_low = np.where(np.isinf(reach), -np.inf, to_pivot - length * np.where(np.isinf(reach), 0, reach) - slack)
            needed = to_pivot + length * radius + slack >= reach_low.max(axis=1, keepdims=True)
            row, cell = np.nonzero(needed)
            row, cell = np.repeat(row, blocks[cell]), np.repeat(cell, blocks[cell])
            block = np.concatenate([np.arange(blocks[c]) for r in needed for c in np.flatnonzero(r)] or [np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), batch.column("v").take(pa.array(row)), pa.array(cell_ids[cell], pa.int32()), pa.array(block, pa.int64())],
                ["query_id", "q", "cell", "block"],
            )

    def solve(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(members):
            ids, x = members["vec_id"].to_numpy(), _matrix(pa.array(members["v"]), width)
            for first in range(0, len(queries), 256):
                part = queries.iloc[first : first + 256]
                for own, score in zip(part["query_id"], _scores(_matrix(pa.array(part["q"]), width), x)):
                    out += [(own, ids[i], score[i]) for i in _best(score, ids, own, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    sizes = cells.groupBy("cell").agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    members = cells.join(F.broadcast(sizes), "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    queries = data.where(is_query).mapInArrow(visit, "query_id long, q array<long>, cell int, block long")
    # Many queries of one block are dealt out over several tasks, each with a copy of the block.
    crowd = queries.groupBy("cell", "block").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("crowd"))
    queries = queries.join(crowd, ["cell", "block"]).withColumn("share", F.pmod(F.xxhash64("query_id"), F.col("crowd")).cast("int"))
    members = members.join(crowd, ["cell", "block"]).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("crowd") - 1)))
    key = ["cell", "block", "share"]
    found = (
        queries.select(*key, "query_id", "q")
        .groupBy(*key)
        .cogroup(members.select(*key, "vec_id", "v").groupBy(*key))
        .applyInPandas(solve, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
