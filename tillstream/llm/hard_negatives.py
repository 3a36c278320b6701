"""Hard negatives for contrastive training, by the threshold algorithm on sorted lists of vector components.

For an anchor, rows of its own label with the highest scores are positives. Hard
negatives of a positive are the best rows of other labels whose score lies
within a window below the positive's. A score is the inner product of integer
vectors.

Rows are dealt into blocks, and each block meets each group of anchors in one
task. Within a block every dimension has a list of the rows sorted by that
component. A search reads the lists from the top or the bottom, as the anchor's
sign says, scores each row at first sight, and stops once no unseen row can
reach what is still wanted. The best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tables import Workspace, bound_batches

# Rows of one block, and anchors that one task searches it for.
BLOCK, ANCHORS = 4096, 1024

# List entries read at first; each further step reads twice as many.
FIRST_DEPTH = 64


def integer_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """Integer vectors as rows; a shorter vector goes on with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), dims), np.int64)
    rows[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


class SortedLists:
    """A block of rows with, for each dimension, the rows in the order of that component."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray):
        self.rows, self.ids = rows, ids
        self.order = np.ascontiguousarray(np.argsort(rows, axis=0, kind="stable").T.astype(np.int32))

    def search(
        self, anchor: np.ndarray, eligible: np.ndarray, windows: list[tuple[float, float]], count: int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """For each window (lowest, highest score) the ``count`` best eligible rows in it, ties by smaller id; and the scores."""
        n = len(self.rows)
        rising = np.flatnonzero(anchor > 0)
        falling = np.flatnonzero(anchor < 0) if anchor.any() else np.arange(len(anchor))
        seen = np.zeros(n, bool)
        scores = np.zeros(n, self.rows.dtype)
        found = [np.zeros(0, np.int64)] * len(windows)
        open_windows = set(range(len(windows)))
        depth = 0
        while depth < n and open_windows:
            upto = min(n, max(FIRST_DEPTH, 2 * depth))
            met = np.zeros(n, bool)
            met[self.order[rising, n - upto : n - depth]] = True
            met[self.order[falling, depth:upto]] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            scores[fresh] = self.rows.take(fresh, axis=0) @ anchor
            # No unseen row scores more than one with the last components read.
            ends = self.rows[self.order[rising, n - upto], rising] @ anchor[rising]
            threshold = ends + self.rows[self.order[falling, upto - 1], falling] @ anchor[falling]
            complete = seen.all()
            for w in list(open_windows):
                low, high = windows[w]
                inside = np.flatnonzero(seen & eligible & (scores >= low) & (scores <= high))
                best = found[w] = inside[np.lexsort((self.ids[inside], -scores[inside]))[:count]]
                if complete or threshold < low or (len(best) == count and threshold < scores[best[-1]]):
                    open_windows.discard(w)
            depth = upto
        return found, scores


def _best(rows: DataFrame, anchors: DataFrame, dims: int, count: int, same_label: bool) -> DataFrame:
    """For each anchor and each of its windows the ``count`` best rows of its label, or of other labels.

    ``anchors`` has (id, label, values, windows); a window is an array of the lowest and the
    highest score. Returns (anchor, high, id, score, rank).
    """
    blocks = -(-rows.count() // BLOCK) or 1
    groups = -(-anchors.count() // ANCHORS) or 1
    dealt, each = "int(pmod(xxhash64(id), {}))", "explode(sequence(0, {} - 1))"
    rows = rows.withColumn("block", F.expr(dealt.format(blocks))).withColumn("group", F.expr(each.format(groups)))
    anchors = anchors.withColumn("group", F.expr(dealt.format(groups))).withColumn("block", F.expr(each.format(blocks)))

    def search(block: pa.Table, wanted: pa.Table) -> pa.Table:
        values, queries = (integer_rows(x["values"].combine_chunks(), dims) for x in (block, wanted))
        most = float(np.abs(values).max(initial=0)) * float(np.abs(queries).max(initial=0)) * dims
        # Floating-point numbers hold smaller scores exactly, and multiply faster.
        exact = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
        values, queries = values.astype(exact), queries.astype(exact)
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        lists = SortedLists(values, ids)
        out = []
        for anchor, label, query, windows in zip(*(wanted[c].to_pylist() for c in ("id", "label")), queries, wanted["windows"].to_pylist(), strict=True):
            eligible = (labels == label) & (ids != anchor) if same_label else labels != label
            best, scores = lists.search(query, eligible, windows, count)
            for (_, high), found in zip(windows, best, strict=True):
                out += [(anchor, high, ids[x], int(scores[x])) for x in found]
        columns = zip(*out, strict=True) if out else [[]] * 4
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor", "high", "id", "score"])

    bound_batches(rows.sparkSession)
    cells = rows.groupBy("block", "group").cogroup(anchors.groupBy("block", "group"))
    found = cells.applyInArrow(search, "anchor long, high long, id long, score long")
    rank = F.expr("int(row_number() over (partition by anchor, high order by score desc, id))").alias("rank")
    return found.select("*", rank).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: int = 256,
) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``is_anchor`` is a condition on the columns of ``vectors``. A vector's components are multiplied
    by ``scale`` and rounded down; a score is the inner product of two such vectors, which has to
    fit in 64 bits. An anchor's positives are the ``positives`` best other rows of its label. For each of
    them, the ``negatives`` best rows of other labels are returned whose score is ``least`` to ``most``
    percent of the positive's. Equal scores are ordered by key, and ranks start at 1.

    Keys and labels are whole numbers. Rows with a null key or label, or a vector that is null or holds
    a null or non-finite component, take no part. A shorter vector counts as if it went on with
    zeros. Of rows that share a key only one takes part, the smallest by label and then by vector. An
    anchor without positives, and a positive without negatives, give no rows. Other columns are not read.
    """
    space = Workspace(vectors.sparkSession, "hard-negatives")
    parts = {"id": F.col(key).cast("long"), "label": F.col(label).cast("long"), "vector": F.col(vector), "is_anchor": is_anchor}
    usable = vectors.select(*[c.alias(name) for name, c in parts.items()]).where(
        "id is not null and label is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    once = usable.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r"))
    values = F.expr(f"transform(r.vector, x -> cast(floor({scale} * double(x)) as long))").alias("values")
    rows = space.save(once.select("id", "r.label", values, "r.is_anchor"), "rows")
    dims = rows.agg(F.max(F.size("values"))).first()[0] or 0
    anchors = space.save(rows.where("is_anchor").drop("is_anchor"), "anchors")
    rows = rows.drop("is_anchor")

    everything = F.array(F.array(F.lit(-(2**63)), F.lit(2**63 - 1))).alias("windows")
    best = _best(rows, anchors.select("*", everything), dims, positives, same_label=True)
    best = space.save(best.select("anchor", F.col("id").alias("positive"), F.col("score").alias("high")), "positives")
    # A score s is in the window if least * high <= 100 * s <= most * high.
    low, high = (F.expr(f"cast({e} as long)") for e in (f"ceil(high * {least} / 100.0)", f"floor(high * {most} / 100.0)"))
    windows = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_set(F.array(low, high)).alias("windows"))
    hard = space.save(_best(rows, anchors.join(windows, "id"), dims, negatives, same_label=False), "negatives")
    joined = best.withColumn("top", high).join(hard.select("anchor", F.col("high").alias("top"), "id", "score", "rank"), ["anchor", "top"])
    return joined.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("high").alias("positive_score"), F.col("score").alias("negative_score"),
    )
