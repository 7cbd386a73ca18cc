"""Near-duplicate groups by an exact n-gram Jaccard join.

1. Every document becomes the set of its five-word shingles (64-bit hashes),
   a digest of that set, and 32 band keys of three min-hashes each.
2. Documents with equal sets form one class, so exact copies cost nothing more.
3. Classes that share a band key are drawn into one cluster. Two sets with a
   Jaccard similarity of 0.8 share no band with a probability of 1e-10.
4. Clusters are searched exactly: each is an inverted index over its shingles,
   and every set asks it for the sets that reach the required overlap
   (T-occurrence search by DivideSkip: short lists are merged, the longest
   ones are only probed for the candidates that the merge left).

Small clusters share a task; one with more than ``block`` shingles is cut into
blocks, and each pair of blocks is searched by a task of its own. Only a
spanning forest of the links leaves a task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import connected_components, stored
from reviewlens.llm.words import mix, ragged, shingle_sets, text_chunks

BANDS, ROWS = 32, 3
_random = np.random.Generator(np.random.PCG64(11))
_XORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def band_keys(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of band keys for each non-empty set."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    short = (values >> np.uint64(32)).astype(np.uint32)
    for i in range(BANDS * ROWS if len(starts) else 0):
        least = np.minimum.reduceat((short ^ _XORS[i]) * _FACTORS[i], starts)
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] + least + np.uint64(i + 1))
    return keys


def _sketches(batches):
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column(1)):
            values, at = shingle_sets(data, offsets)
            n = np.diff(at)
            full = n > 0
            digest = np.zeros((2, len(n)), np.uint64)
            if full.any():
                for i, seed in enumerate((0x5851F42D4C957F2D, 0x14057B7EF767814F)):
                    digest[i, full] = np.add.reduceat(mix(values ^ np.uint64(seed)), at[:-1][full])
            keys = band_keys(values, at)
            lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32), keys.ravel().view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(n)), pa.array(n), *(pa.array(x.view(np.int64)) for x in digest), lists],
                names=["doc_id", "n_shingles", "d1", "d2", "bands"])


def _sets(batches):
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            values, at = shingle_sets(data, offsets)
            raw = pa.Array.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer((at * 8).astype(np.int64)), pa.py_buffer(values)])
            part = batch.slice(row, len(at) - 1)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("cluster"), part.column("blocks"), raw.cast(pa.binary())],
                                             names=["doc_id", "cluster", "blocks", "shingles"])


class OverlapIndex:
    """Inverted index over shingle sets, for T-occurrence queries."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.sizes = np.diff(offsets)
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        order = np.argsort(values, kind="stable")  # owners ascend within each list
        values, self.owners = values[order], owner[order]
        new = np.ones(len(values), bool)
        new[1:] = values[1:] != values[:-1]
        self.starts = np.flatnonzero(new)
        self.keys = values[self.starts]
        self.lengths = np.diff(np.append(self.starts, len(values)))
        #: list number and owner as one ascending key, to probe many lists at once
        self.entries = np.repeat(np.arange(len(self.keys)), self.lengths) * len(self.sizes) + self.owners

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Sets whose Jaccard similarity to ``query`` is ``percent`` or more."""
        need = -(-percent * len(query) // 100)  # overlap that any such set reaches
        at = np.searchsorted(self.keys, query)
        at = at[(at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == query)]
        if len(at) < need:
            return np.zeros(0, np.int64)
        at = at[np.argsort(self.lengths[at], kind="stable")]
        long = min(need - 1, int(need / (np.log2(self.lengths[at[-1]]) + 1)))
        short, probed = at[:len(at) - long], at[len(at) - long:]
        overlap = np.bincount(self.owners[ragged(self.starts[short], self.lengths[short])], minlength=len(self.sizes))
        found = np.flatnonzero(overlap >= need - long)
        overlap = overlap[found]
        for i, number in enumerate(probed):
            if not len(found):
                break
            wanted = number * len(self.sizes) + found
            place = np.searchsorted(self.entries, wanted)
            overlap = overlap + (self.entries[np.minimum(place, len(self.entries) - 1)] == wanted)
            keep = overlap + (long - i - 1) >= need
            found, overlap = found[keep], overlap[keep]
        return found[100 * overlap >= percent * (len(query) + self.sizes[found] - overlap)]


def _linked(percent: int):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        left = table["lo"].to_numpy() == table["block"].to_numpy()
        within = (table["lo"].to_numpy() == table["hi"].to_numpy()).all()
        rows = np.flatnonzero(left)
        index = OverlapIndex(np.concatenate([sets[i] for i in rows] or [np.zeros(0, np.uint64)]),
                             np.concatenate([[0], np.cumsum([len(sets[i]) for i in rows])]).astype(np.int64))
        root = np.arange(len(ids))  # union-find over the rows of this task

        def top(i):
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i in range(len(ids)) if within else np.flatnonzero(~left):
            if len(rows):
                for j in rows[index.search(sets[i], percent)]:
                    a, b = top(i), top(j)
                    root[max(a, b)] = min(a, b)
        roots = np.array([top(i) for i in range(len(ids))], np.int64)
        moved = roots != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[roots[moved]]})
    return search


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 80, block: int = 1 << 21) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row of ``docs``.

    Two documents link if their sets of five-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; component_id is the smallest id
    reachable by links, the document's own included. ``percent`` below 80
    weakens the candidate search. Null and empty texts have no shingles and no
    links. Ids must be non-null and unique. Other columns of ``docs`` are not
    read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>"), "sketches")
    same = ["n_shingles", "d1", "d2"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")), "classes")

    keys = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi") \
        .select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    clusters = connected_components(keys.join(shared, "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))

    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    sizes = members.join(sketches.select("doc_id", "n_shingles"), "doc_id").groupBy("cluster") \
        .agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks"), F.sum("n_shingles").alias("n"))
    sizes = stored(sizes, "clusters")
    bins = int((sizes.agg(F.sum("n")).first()[0] or 0) * 8 // block) + 1
    sets = texts.join(members.join(sizes.select("cluster", "blocks"), "cluster"), "doc_id") \
        .mapInArrow(_sets, "doc_id long, cluster long, blocks int, shingles binary")
    # A cut cluster keeps its own number; the others share tasks under negative numbers.
    placed = sets.withColumn("block", F.when(F.col("blocks") > 1, F.pmod(F.xxhash64("doc_id"), "blocks")).otherwise(0).cast("int")) \
        .withColumn("task", F.when(F.col("blocks") > 1, F.struct(F.lit(1).alias("cut"), F.col("cluster").alias("id")))
                    .otherwise(F.struct(F.lit(0).alias("cut"), F.pmod(F.xxhash64("cluster"), F.lit(bins)).alias("id")))) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    links = placed.select("doc_id", "shingles", "block", F.col("task.cut").alias("cut"), F.col("task.id").alias("task"),
                          F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")) \
        .groupBy("cut", "task", "lo", "hi").applyInArrow(_linked(percent), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "first_id")

    heads = classes.join(groups, "first_id", "left") \
        .select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return sketches.drop("bands").join(heads, same, "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
