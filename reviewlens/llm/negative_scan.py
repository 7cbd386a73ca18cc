"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Vectors are kept in blocks, one array per dimension. An anchor reads a block's
dimensions in descending order of its own components' size. After each few of them,
the smallest and largest values of the dimensions still unread bound every row's
score; rows that can't enter any wanted score window any more leave the bitmap of
candidates. What remains at the end has exact scores.

Each block of anchors meets each block of rows, and only the best rows of every
window leave such a meeting. Scores found in one block narrow the windows first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.components import stored

LARGEST = 1 << 23  # of a scaled component's size: sums of 128 products stay exact
_WINDOW = "struct<positive_id: bigint, positive_score: bigint, least: double, most: double>"


def scan_block(columns: np.ndarray, limits: np.ndarray, query: np.ndarray, candidates: np.ndarray, least: np.ndarray, most: np.ndarray, k: int,
               step: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Rows and exact scores of those ``candidates`` (a bitmap) that may be among
    the ``k`` best of any score window [least, most]. ``columns`` holds one row
    for each dimension, ``limits`` its smallest and largest value."""
    order = np.argsort(-np.abs(query), kind="stable")
    edges = np.sort(query[order, None] * limits[order], axis=1)
    # What the dimensions from each one on add to a score, at least and at most.
    unread = np.concatenate([np.cumsum(edges[::-1], axis=0)[::-1], np.zeros((1, 2))])
    rows = np.flatnonzero(candidates)
    scores = np.zeros(len(rows))
    for i in range(0, len(order), step):
        read = order[i:i + step]
        # Whole columns are read faster until few rows remain.
        scores += query[read] @ columns[read[:, None], rows] if len(rows) * 8 < len(candidates) else (query[read] @ columns[read])[rows]
        rest = unread[min(i + step, len(order))]
        low, high = scores + rest[0], scores + rest[1]
        keep = np.zeros(len(rows), bool)
        for start, end in zip(least, most):
            sure = low[(low >= start) & (high <= end)]
            if len(sure) >= k:
                start = np.partition(sure, len(sure) - k)[len(sure) - k]
            keep |= (high >= start) & (low <= end)
        rows, scores = rows[keep], scores[keep]
    return rows, scores


def _pack(key, table):
    """One block: its rows' ids, labels and vectors, one dimension after the other."""
    width = len(table["v"][0])
    x = np.asarray(table["v"].combine_chunks().flatten()).reshape(-1, width)
    return pa.table({"block": [key[0].as_py()], "ids": [table["vec_id"].to_numpy().tobytes()], "labels": [table["label"].to_numpy().tobytes()],
                     "columns": [np.ascontiguousarray(x.T).tobytes()]})


def _best(blocks: DataFrame, anchors: DataFrame, n_blocks: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each window of each anchor (anchor_id, label, v,
    windows): anchor_id, positive_id, positive_score, vec_id, score, rank."""

    def scan(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids, labels = (np.frombuffer(batch[name][row].as_py(), np.int64) for name in ("ids", "labels"))
                columns = np.frombuffer(batch["columns"][row].as_py()).reshape(-1, len(ids))
                limits = np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1)
                found = []
                for anchor in batch["anchors"][row]:
                    query, own = np.asarray(anchor["v"].values), anchor["anchor_id"].as_py()
                    candidates = ((labels == anchor["label"].as_py()) == same_label) & (ids != own)
                    windows = anchor["windows"].as_py()
                    rows, scores = scan_block(columns, limits, query, candidates, [w["least"] for w in windows], [w["most"] for w in windows], k)
                    for w in windows:
                        inside = np.flatnonzero((scores >= w["least"]) & (scores <= w["most"]))
                        best = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
                        found += [(own, w["positive_id"], w["positive_score"], i, s) for i, s in zip(ids[rows[best]].tolist(), scores[best].astype(np.int64).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * 5)], names=names)

    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
    groups = anchors.groupBy(F.pmod(F.xxhash64("anchor_id"), F.lit(-(-anchors.count() // 256) or 1)).alias("group")) \
        .agg(F.collect_list(F.struct("anchor_id", "label", "v", "windows")).alias("anchors"))
    pairs = groups.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"), "anchors")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    # Few bytes, but much work: as many partitions as blocks, and no broadcast, which would leave all of it to the few tasks that hold the anchors.
    both = blocks.where(F.col("block") < n_blocks).repartition(n_blocks, "block").hint("merge").join(pairs.repartition(n_blocks, "block"), "block")
    return both.mapInArrow(scan, ", ".join(f"{name} long" for name in names)) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _narrowed(blocks: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The anchors' windows without scores below the ``k`` best of the first block."""
    found = _best(blocks, anchors, 1, k, same_label).where(F.col("rank") == k).groupBy("anchor_id") \
        .agg(F.map_from_entries(F.collect_list(F.struct("positive_id", F.col("score").cast("double")))).alias("known"))
    return anchors.join(found, "anchor_id", "left").withColumn("windows", F.transform("windows", lambda w: w.withField(
        "least", F.greatest(w["least"], F.element_at("known", w["positive_id"]))))).drop("known")


def hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 10, least: int = 30, most: int = 90,
                   scale: float = 256.0, block: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    An anchor is a row for which ``is_anchor`` holds; its positives are the
    ``n_positives`` other rows of its label with the highest inner product. For
    each positive, the ``n_negatives`` best rows of other labels follow whose
    score is ``least`` to ``most`` percent of the positive's. Ties go to smaller
    ids; fewer rows come back where there are fewer, none for a positive whose
    score is below 0.

    Components are scaled and rounded down to whole numbers; from 2^23 in size on
    they raise an error, as sums would lose exactness. Rows with a null id or
    label take no part, nor do vectors that are null or hold a null or non-finite
    component; shorter vectors count as ended by zeros. Ids must be unique.
    """
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                            F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")) \
        .where("vec_id is not null and label is not null and v is not null and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))") \
        .withColumn("v", F.transform("v", lambda x: F.floor(x * scale).cast("double")))
    usable = stored(usable, "labelled-vectors")
    width, largest, n_rows = usable.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs))), F.count("*")).first()
    if (largest or 0) >= LARGEST:
        raise ValueError(f"a scaled component has a size of {LARGEST} or more")
    usable = usable.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(max(width or 0, 1)) - F.size("v"))))
    n_blocks = -(-n_rows // block) or 1
    blocks = stored(usable.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias("block"))
                    .applyInArrow(_pack, "block long, ids binary, labels binary, columns binary"), "blocks")

    anchors = usable.where("anchor").select(F.col("vec_id").alias("anchor_id"), "label", "v")
    all_scores = F.struct(F.lit(0), F.lit(0), F.lit(float("-inf")), F.lit(float("inf"))).cast(_WINDOW)
    wide = anchors.withColumn("windows", F.array(all_scores))
    positives = _best(blocks, _narrowed(blocks, wide, n_positives, True), n_blocks, n_positives, True)
    part = lambda percent: F.col("score") * percent / 100
    windows = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score", F.ceil(part(least)), F.floor(part(most))).cast(_WINDOW)).alias("windows"))
    wanted = stored(anchors.join(windows, "anchor_id"), "anchors")
    return _best(blocks, _narrowed(blocks, wanted, n_negatives, False), n_blocks, n_negatives, False) \
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
