"""Exact top-k search by inner product with a table of pivot distances.

By the triangle inequality, the distance between two vectors is at least the
largest difference of their distances to any pivot. Distance and norms bound the
inner product from above. The most promising candidates are evaluated first; of
the others, only those whose bound reaches the k-th best score found there.

Vectors are dealt into blocks, whose distances to all pivots are taken inside
the task. Each block of queries meets each block of candidates once, and only the
best ``k`` of every query leave such a meeting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored

LARGEST = 1 << 23  # of a component's size: sums of 128 products stay exact
QUERY_BLOCKS = 4  # blocks of queries that meet a block of candidates at once


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (pivots * pivots).sum(axis=1) - 2 * x @ pivots.T, 0))


def best_matches(query: np.ndarray, own: int, to_pivots: np.ndarray, ids: np.ndarray, vectors: np.ndarray, norms: np.ndarray,
                 table: np.ndarray, k: int, step: int = 256) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the ``k`` best rows but ``own``, ties to smaller ids, and
    the number of rows evaluated. ``norms`` are squared."""
    least = np.zeros(len(ids))
    for distance, to_pivot in zip(table.T, to_pivots):
        np.maximum(least, np.abs(distance - to_pivot), out=least)
    size = float(query @ query)
    bound = (size + norms - np.maximum(least - 1e-3, 0) ** 2) / 2 + 1e-6 * (size + norms) + 1

    def kth(scores: np.ndarray) -> float:
        return np.partition(scores, -k)[-k] if len(scores) > k else -np.inf

    first = np.argpartition(-bound, step)[:step] if len(ids) > step else np.arange(len(ids))
    first = first[ids[first] != own]
    rows = np.flatnonzero((bound >= kth(vectors[first] @ query)) & (ids != own))
    scores = vectors[rows] @ query if 2 * len(rows) < len(ids) else (vectors @ query)[rows]
    top = np.flatnonzero(scores >= kth(scores))
    top = top[np.lexsort((ids[rows[top]], -scores[top]))[:k]]
    return ids[rows[top]], scores[top], len(rows)


def top_matches(vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0, n_pivots: int = 48, block: int = 8192,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows with the highest inner
    product for each row where ``is_query`` (a condition on ``vectors``) holds.

    Components are scaled and rounded down to whole numbers. A row never matches
    itself; ties go to smaller ids. Vectors that are null, or hold a null or
    non-finite component, take no part; shorter ones count as ended by zeros.
    Scaled components from 2^23 in size on raise an error, as sums would lose
    exactness. Ids must be unique.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q")) \
        .where("v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    def whole(batches):
        for batch in batches:
            lengths, x = np.asarray(batch["v"].value_lengths()), np.floor(scale * np.asarray(batch["v"].flatten()))
            if (np.abs(x) >= LARGEST).any():
                raise ValueError(f"a scaled component has a size of {LARGEST} or more")
            v = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), x.astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], v, batch["q"]], names=["vec_id", "v", "q"])

    usable = stored(usable.mapInArrow(whole, "vec_id long, v array<int>, q boolean"), "vectors")
    width, n_rows, n_queries = usable.agg(F.max(F.size("v")), F.count("*"), F.count_if("q")).first()
    width = max(width or 0, 1)

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks()
        lengths = np.asarray(column.value_lengths()).astype(np.int64)
        x = np.zeros((len(column), width))
        x[np.repeat(np.arange(len(x)), lengths), np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.asarray(column.flatten())
        return x

    # Pivots far from each other, from a bounded sample.
    sample = usable.orderBy(F.xxhash64("vec_id")).limit(1000).select("v").toArrow()
    sample = matrix(sample["v"]) if len(sample) else np.zeros((1, width))
    chosen, nearest = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(n_pivots, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(sample, sample[chosen[-1:]])[:, 0])
    pivots = sample[chosen]

    # Only single vectors are shuffled, each to the meetings of its block.
    n_blocks, n_query_blocks = -(-n_rows // block) or 1, -(-n_queries // (QUERY_BLOCKS * block)) or 1
    own_block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias("other")
    candidates = usable.select("vec_id", "v", F.lit(False).alias("q"), each(n_query_blocks)).withColumn("meeting", own_block(n_blocks) * n_query_blocks + F.col("other"))
    queries = usable.where("q").select("vec_id", "v", "q", each(n_blocks)).withColumn("meeting", F.col("other") * n_query_blocks + own_block(n_query_blocks))

    def search(table: pa.Table) -> pa.Table:
        x, ids, asks = matrix(table["v"]), table["vec_id"].to_numpy(), table["q"].to_numpy()
        q, own, x, ids = x[asks], ids[asks], x[~asks], ids[~asks]
        d, to_pivots, norms = np.asfortranarray(distances(x, pivots)), distances(q, pivots), (x * x).sum(axis=1)
        found = [best_matches(q[i], own[i], to_pivots[i], ids, x, norms, d, k)[:2] for i in range(len(own))]
        return pa.table({"query_id": np.repeat(own, [len(f) for f, _ in found]), "vec_id": np.concatenate([ids[:0], *(f for f, _ in found)]),
                         "score": np.concatenate([norms[:0], *(s for _, s in found)]).astype(np.int64)})

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return candidates.unionByName(queries).drop("other").groupBy("meeting").applyInArrow(search, "query_id long, vec_id long, score long") \
        .withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
