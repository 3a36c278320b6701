"""Groups of embeddings that point almost the same way, by learned binary codes in several Hamming tables.

1. Equal vectors are one class; only one of them is searched for.
2. Iterative quantisation learns rotations that bring vectors close to the
   corners of a cube. The signs of a rotated vector are its binary code. The
   planes pass through the origin, so the share of differing bits grows with the
   angle between two vectors, wherever the vectors lie.
3. The code is cut into keys, one for each table. Vectors with the same key in
   any table are compared by their cosine, so a pair is missed only if every one
   of its keys differs.

A key that many vectors share is dealt into cells that meet pairwise. Pairs are
never emitted: a cell returns each vector's number of links, and the first vector
that it hangs together with there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.components import connected
from tillstream.llm.tables import Workspace, map_arrow, map_batches
from tillstream.sources.tables import read_table

# Vectors, at most, from which the rotations are learned; the ones with the smallest hashes.
SAMPLE = 20_000

# Tables, and bits of a key. At a cosine of 0.95 a bit differs with a chance of about 0.1, so 98 of 100 such pairs share a key.
TABLES, KEY_BITS = 16, 14

# Tables that one shuffle fills: each carries the vectors once.
TABLES_AT_ONCE = 4

# Vectors of one half of a cell.
CELL = 1024


def learn_rotations(sample: np.ndarray, bits: int, steps: int = 30) -> np.ndarray:
    """Planes (dimensions x ``bits``) whose signs are balanced codes of vectors like the sample."""
    dims = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, : min(dims, bits)]
    reduced = sample @ axes
    planes = []
    for seed in range(-(-bits // axes.shape[1])):
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.where(reduced @ rotation > 0, 1.0, -1.0).T @ reduced)
            rotation = (left @ right).T
        planes.append(axes @ rotation)
    return np.concatenate(planes, axis=1)[:, :bits]


def unit_rows(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors of length 1 as rows of doubles; a shorter vector goes on with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), dims))
    rows[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _links(cells: np.ndarray, across: np.ndarray, part: np.ndarray, table: np.ndarray, keys: np.ndarray, rows: np.ndarray, least: float):
    """Pairs of rows of a cell with a cosine of ``least`` or more, from the first table in which the two share a key.

    Rows are sorted by cell, so each is compared with the next one, the one after it, and so on while the cell lasts.
    In a cell ``across`` two parts of a key, only rows of different parts are.
    """
    ends = np.searchsorted(cells, cells, "right")
    at = np.arange(len(cells))
    left, right = [at[:0]], [at[:0]]
    step = 1
    while len(at := at[at + step < ends[at]]):
        a = at[~across[at] | (part[at] != part[at + step])]
        a = a[np.einsum("ij,ij->i", rows[a], rows[a + step]) >= least]
        equal = keys[a] == keys[a + step]
        a = a[equal.any(axis=1) & (equal.argmax(axis=1) == table[a])]
        left.append(a)
        right.append(a + step)
        step += 1
    return np.concatenate(left), np.concatenate(right)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that links (a, b) connect it with."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        for side in (a, b):
            np.minimum.at(root, root[side], low)
            np.minimum.at(root, side, low)
        root = root[root]
        if (root == before).all():
            break
    return root


def _compare(cells: DataFrame, kind: str, dims: int, least: float) -> DataFrame:
    """(id, links, root) of the vectors that link with others of their cell."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for last, batch in _marked(batches):
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            cell = held["cell"].to_numpy()
            # The last cell may go on in the next batch.
            upto = len(cell) if last else int(np.searchsorted(cell, cell[-1]))
            if not upto:
                continue
            ready, held = held.slice(0, upto).to_batches(), held.slice(upto)
            ready = pa.concat_batches(ready)
            ids, size = ready["id"], ready["size"].to_numpy()
            keys = ready["keys"].flatten().to_numpy().reshape(upto, -1)
            sides = [ready[c].to_numpy(zero_copy_only=False) for c in ("across", "part", "at")]
            a, b = _links(cell[:upto], *sides, keys, unit_rows(ready["vector"], dims), least)
            links = np.bincount(a, size[b], upto) + np.bincount(b, size[a], upto)
            some = np.flatnonzero(links)
            if len(some):
                root = _roots(upto, a, b)
                yield pa.RecordBatch.from_pydict(
                    {"id": ids.take(some), "links": links[some].astype(np.int64), "root": ids.take(root[some])}
                )

    return map_arrow(cells, search, f"id {kind}, links long, root {kind}")


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Each batch that has rows, and whether it is the last."""
    before = None
    for batch in batches:
        if batch.num_rows:
            if before is not None:
                yield False, before
            before = batch
    if before is not None:
        yield True, before


def similar_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95,
    tables: int = TABLES, key_bits: int = KEY_BITS, cell: int = CELL,
) -> DataFrame:
    """Return (key, n_links, component_id, kept) for every row.

    Two rows link when the cosine of their vectors, in double precision, is ``least`` or more.
    ``n_links`` counts the other rows that a row links with, and ``component_id`` is the smallest
    key that links reach, the row's own included; ``kept`` marks the rows whose own key that is.
    Near pairs that share no table key are missed (see ``TABLES``); equal vectors never are.

    Vectors that are null, empty, zero, or hold a null or non-finite component link with nothing.
    A shorter vector counts as if it went on with zeros. Rows with a null key take no part: they get
    no links, a null component and are kept. Rows that share a key share their links and group.
    Other columns are not read.
    """
    spark = vectors.sparkSession
    space = Workspace(spark, "embedding-groups")
    kind = vectors.schema[key].dataType.simpleString()
    every = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    fit = every.where(
        "id is not null and exists(vector, x -> x != 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))"
    )
    classes = space.save(fit.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("size")), "classes")
    dims = classes.agg(F.max(F.size("vector"))).first()[0]
    if dims is None:
        return every.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
    planes = spark.sparkContext.broadcast(learn_rotations(unit_rows(sample, dims), tables * key_bits))
    weights = 1 << np.arange(key_bits)

    def encode(batch: pa.RecordBatch) -> Iterator[dict]:
        bits = (unit_rows(batch["vector"], dims) @ planes.value > 0).reshape(batch.num_rows, tables, key_bits)
        keys = (bits @ weights).astype(np.int32).ravel()
        starts = np.arange(batch.num_rows + 1, dtype=np.int32) * tables
        yield {"id": batch["id"], "size": batch["size"], "vector": batch["vector"], "keys": pa.ListArray.from_arrays(starts, keys)}

    element = classes.schema["vector"].dataType.simpleString()
    coded = map_batches(
        classes, [F.col("id"), F.col("size"), F.col("vector")], f"id {kind}, size long, vector {element}, keys array<int>", encode
    )
    coded = space.save(coded, "codes")
    # Keys that too many vectors share for one cell are dealt into parts, and each two parts meet in a cell.
    crowded = coded.select(F.posexplode("keys").alias("at", "key")).groupBy("at", "key").count().where(F.col("count") > 2 * cell)
    crowded = space.save(crowded.select("at", "key", F.ceil(F.col("count") / cell).cast("int").alias("parts")), "crowded")
    found = []
    for first in range(0, tables, TABLES_AT_ONCE):
        some = F.posexplode(F.expr(f"slice(keys, {first + 1}, {TABLES_AT_ONCE})")).alias("at", "key")
        rows = coded.select("*", some).withColumn("at", F.col("at") + first)
        rows = rows.join(space.hint(crowded, "crowded"), ["at", "key"], "left").fillna(1, ["parts"])
        rows = rows.withColumn("part", F.expr("int(pmod(xxhash64(vector), parts))"))
        rows = rows.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        cell_id = F.xxhash64("at", "key", F.least("part", "other"), F.greatest("part", "other")).alias("cell")
        cells = rows.select("id", "size", "vector", "keys", "at", "part", (F.col("part") != F.col("other")).alias("across"), cell_id)
        compared = _compare(cells.repartition("cell").sortWithinPartitions("cell"), kind, dims, least)
        found.append(space.save(compared, f"links-{first}"))
    links = found[0]
    for more in found[1:]:
        links = links.union(more)
    groups = connected(links.select(F.col("id").alias("a"), F.col("root").alias("b")), space, "groups")
    totals = links.select("id", "links").union(classes.select("id", F.col("size") - 1)).groupBy("id").agg(F.sum("links").alias("links"))
    named = space.save(totals.join(groups.distinct(), F.col("id") == F.col("node"), "left").select("id", "links", "root"), "named")

    # Only rows whose vector occurs again have to look up the row that was searched for.
    again = space.save(classes.where("size > 1").select("vector", F.col("id").alias("searched")), "again")
    searched = every.join(space.hint(again, "again"), "vector", "left").select("id", F.coalesce("searched", "id").alias("searched"))
    out = searched.join(named.withColumnRenamed("id", "searched"), "searched", "left")
    component = F.coalesce("root", "searched")
    return out.select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` whose cosine is 0.95 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
