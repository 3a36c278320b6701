"""Groups of documents whose word n-gram sets overlap, by T-occurrence search over inverted lists.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold, and linked documents form a group. The steps:

1. Documents with equal sets are one class, found by a hash of the set.
2. A set is dealt into parts by the hashes of its n-grams and signs some of them,
   one more than two linked sets can differ in, so linked sets sign an equal part.
   Sets that share a signed part are brought together in clusters. A set signs its
   fullest parts, which a passage that many documents quote seldom fills alone.
   Clusters too large for one task are signed again by parts without the n-grams
   that are common in them.
3. Within a cluster, an inverted index lists the sets that hold each n-gram.
   A set has to occur on at least T of the query's lists. DivideSkip merges the
   short lists with a heap and looks up the few candidates in the long ones by
   binary search. Sets already found are not searched for again.

A cluster that is still too large for one task is cut into pieces that meet pairwise where
that can still join groups, so no link between groups is lost.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import textbytes as tb
from tillstream.llm.components import connected
from tillstream.llm.tables import Workspace, map_arrow, map_batches
from tillstream.sources.tables import read_table

# Most n-grams that the sets of one search task hold.
TASK_NGRAMS = 2_000_000

# Cost of a binary search step against that of a heap step, as DivideSkip balances them.
PROBE_COST = 0.0085

# Entries of the short lists that a heap merges; more are counted in an array, with the same outcome.
HEAP_ENTRIES = 2000


# Parts that a set is dealt into for each part that it signs: at first, and once common n-grams are known.
DEALT, DEALT_AGAIN = 1.35, 2.5

# Bits of the hash by which n-grams are counted to find the common ones.
COUNT_BITS = 21


def needed_overlap(a, b, percent: int):
    """Fewest common members of sets of sizes ``a`` and ``b`` whose similarity is at least ``percent`` %."""
    return -(-percent * (a + b) // (100 + percent))


def size_classes(percent: int) -> np.ndarray:
    """Smallest sizes of consecutive size classes; a linked set is in the same class or the next."""
    lows = [1]
    while lows[-1] < 1 << 40:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows)


def _counter(scrambled: np.ndarray) -> np.ndarray:
    """The counter of each n-gram, from its scrambled hash."""
    return (scrambled >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def part_signatures(
    values: np.ndarray, rows: np.ndarray, sizes: np.ndarray, percent: int, common: np.ndarray | None = None, turn: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the parts of each set, and the row of each; two linked sets share at least one.

    Sets of one size class can differ in ``apart`` members at most, and so in
    that many parts. A set signs its ``apart + 1`` strongest parts: those with
    the most members that are not ``common`` (a flag per counter), then the most
    members. One of them is equal in the linked set; of two linked sets, the one
    whose weakest signed part is stronger has such a part that the other signs
    too. Parts that a quoted passage alone can fill are thus mostly left out.

    A set signs once for its own size class and once for the next. With ``turn``
    0 or 1, it signs only for that of the two whose number is even or odd.
    """
    lows = size_classes(percent)
    out = []
    scrambled = tb.mix(values)
    for step in (0, 1):
        group = np.searchsorted(lows, np.maximum(sizes, 1), "right") - 1 + step
        apart = 2 * (lows[group + 1] - 1) * (100 - percent) // (100 + percent)
        due = (apart > 0) & (sizes > 0) & ((turn is None) | (group % 2 == turn))
        parts = np.where(due, np.ceil((DEALT if common is None else DEALT_AGAIN) * (apart + 1)).astype(np.int64), 0)
        base = np.cumsum(parts) - parts
        used = parts[rows] > 0
        row = rows[used]
        slot = base[row] + (values[used] % parts[row].astype(np.uint64)).astype(np.int64)
        total = np.zeros(parts.sum(), np.uint64)
        np.add.at(total, slot, scrambled[used])
        strength = np.minimum(np.bincount(slot, minlength=len(total)), 15)
        if common is not None:
            rare = slot[~common[_counter(scrambled[used])]]
            strength += 16 * np.minimum(np.bincount(rare, minlength=len(total)), 15)
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = np.arange(len(total)) - base[owner] + (group[owner] << 40)
        signature = tb.mix(total + tb.mix(number.astype(np.uint64)))
        # Sorted by row, then from the strongest part down; equally strong parts by their signature.
        order = np.argsort((owner << 40 | (255 - strength) << 32).astype(np.uint64) | (signature >> np.uint64(32)))
        signed = order[np.arange(len(total)) - base[owner] <= apart[owner]]
        out.append((signature[signed], owner[signed]))
    return np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out])


def _sets(texts: pa.Array, size: int) -> Iterator[tuple[tb.Slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: the members of each row's set, their rows, the sets' sizes and hashes."""
    for part in tb.slices(texts):
        words = tb.find_words(part)
        hashes = tb.span_hashes(part, words.starts, words.ends, fold=True)
        values, rows, _ = tb.shingles(hashes, words.bounds, size)
        values, rows = tb.distinct(values, rows)
        sizes = np.bincount(rows, minlength=part.rows)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        yield part, values, rows, sizes, tb.mix(tb.segment_sums(tb.mix(values), bounds) + sizes.astype(np.uint64)).view(np.int64)


class OverlapIndex:
    """Inverted lists of some sets, and the search for sets that share enough members with a query."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(x) for x in sets])
        _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        self.bounds = np.concatenate([[0], np.cumsum(self.sizes)])
        self.tokens = tokens
        self.wanted = np.ones(len(sets), bool)
        self._build(np.repeat(np.arange(len(sets)), self.sizes), tokens)

    def _build(self, owners: np.ndarray, tokens: np.ndarray) -> None:
        self.postings = np.sort(tokens * len(self.sizes) + owners)
        self.indexed = int(self.wanted.sum())
        self.starts = np.searchsorted(self.postings, np.arange(self.tokens.max(initial=0) + 2) * len(self.sizes))

    def forget(self, found: np.ndarray) -> None:
        """Search no more for these sets; the lists are made anew once half of their sets are gone."""
        self.wanted[found] = False
        if self.wanted.sum() * 2 < self.indexed:
            owners = self.postings % len(self.sizes)
            kept = self.wanted[owners]
            self._build(owners[kept], self.postings[kept] // len(self.sizes))

    def search(self, query: int) -> np.ndarray:
        """The wanted sets that link with set ``query``."""
        tokens = self.tokens[self.bounds[query] : self.bounds[query + 1]]
        lengths = self.starts[tokens + 1] - self.starts[tokens]
        tokens = tokens[np.argsort(lengths, kind="stable")]
        least = -(-self.percent * len(tokens) // 100)
        aside = min(least - 1, int(least / (PROBE_COST * math.log2(lengths.max() + 1) + 1)))
        short, long = tokens[: len(tokens) - aside], tokens[len(tokens) - aside :]
        n = len(self.sizes)
        lists = [self.postings[self.starts[t] : self.starts[t + 1]] - t * n for t in short.tolist()]
        if sum(map(len, lists)) <= HEAP_ENTRIES:
            merged = heapq.merge(*(x.tolist() for x in lists if len(x)))
            counts = np.array([(x, sum(1 for _ in run)) for x, run in itertools.groupby(merged)], np.int64).reshape(-1, 2)
            found, total = counts[:, 0], counts[:, 1]
        else:
            total = np.bincount(np.concatenate(lists), minlength=n)
            found = np.flatnonzero(total)
            total = total[found]
        kept = self.wanted[found] & (total >= least - aside)
        found, total = found[kept], total[kept]
        if len(long) and len(self.postings):
            for at in range(0, len(found), 1000):
                keys = long[None, :] * n + found[at : at + 1000, None]
                spots = np.minimum(np.searchsorted(self.postings, keys), len(self.postings) - 1)
                total[at : at + 1000] += (self.postings[spots] == keys).sum(axis=1)
        return found[total >= needed_overlap(len(tokens), self.sizes[found], self.percent)]


def group_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the position of the first set of its group; sets are distinct and not empty."""
    index = OverlapIndex(sets, percent)
    group = list(range(len(sets)))
    for first in range(len(sets)):
        if not index.wanted[first]:
            continue
        queue = [first]
        index.forget(np.array([first]))
        while queue and index.wanted.any():
            found = index.search(queue.pop())
            index.forget(found)
            queue.extend(found.tolist())
            for x in found.tolist():
                group[x] = first
    return group


def _search_blocks(
    placed: DataFrame, space: Workspace, name: str, docs: DataFrame, key: str, text: str, size: int, percent: int
) -> DataFrame:
    """Group the sets that ``placed`` (doc, set_id, block, rank), table ``name`` of this run, puts into each block; heads come first in theirs.

    Returns (block, set_id, root): the set and the first set of its group.
    """
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    texts = space.matching(texts, "doc", placed.select("doc"), name).join(space.hint(placed, name), "doc")

    def make(batch: pa.RecordBatch) -> Iterator[dict]:
        expected = batch["set_id"].to_numpy()
        for part, values, _, sizes, ids in _sets(batch["text"], size):
            ends = np.cumsum(sizes)
            rows = np.flatnonzero(ids == expected[part.first : part.first + part.rows])
            yield {
                "block": batch["block"].take(rows + part.first),
                "rank": batch["rank"].take(rows + part.first),
                "set_id": ids[rows],
                "members": pa.array([values[ends[r] - sizes[r] : ends[r]].tobytes() for r in rows.tolist()], pa.binary()),
            }

    columns = [F.col("text"), F.col("set_id"), F.col("block"), F.col("rank")]
    sets = map_batches(texts, columns, "block long, rank int, set_id long, members binary", make)

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("block", "set_id", "members")), strict=True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, ids, roots = [], [], []
        for block, rows in itertools.groupby(rows_of(batches), lambda r: r[0]):
            members = {set_id: np.frombuffer(data, np.uint64) for _, set_id, data in rows}
            names = list(members)
            blocks += [block] * len(names)
            ids += names
            roots += [names[x] for x in group_sets(list(members.values()), percent)]
            if len(ids) > 10_000:
                yield pa.RecordBatch.from_pydict({"block": blocks, "set_id": ids, "root": roots})
                blocks, ids, roots = [], [], []
        if ids:
            yield pa.RecordBatch.from_pydict({"block": blocks, "set_id": ids, "root": roots})

    dealt = sets.repartition("block").sortWithinPartitions("block", "rank", "set_id")
    return map_arrow(dealt, search, "block long, set_id long, root long")


def _clusters(texts: DataFrame, size: int, percent: int, space: Workspace, name: str, common: np.ndarray | None = None) -> DataFrame:
    """Return (set_id, cluster) for the sets of column ``text`` that share a part with another set."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def near(turn: int) -> DataFrame:
        def sign(batch: pa.RecordBatch) -> Iterator[dict]:
            for _, values, rows, sizes, ids in _sets(batch["text"], size):
                # Copies within the slice sign once, so a much copied text sends few rows.
                once = np.zeros(len(ids), bool)
                once[np.unique(ids, return_index=True)[1]] = True
                keep = once[rows]
                signature, row = part_signatures(values[keep], rows[keep], np.where(once, sizes, 0), percent, shared.value, turn)
                yield {"signature": signature.view(np.int64), "set_id": ids[row]}

        signed = map_batches(texts, [F.col("text")], "signature long, set_id long", sign)
        # Only (signature, set) pairs are sorted here, and the first set of a signature is carried along, not gathered.
        first = F.expr("first(set_id) over (partition by signature order by set_id rows between unbounded preceding and current row)")
        pairs = signed.select(first.alias("a"), F.col("set_id").alias("b")).where("a != b")
        return space.save(pairs.distinct(), f"{name}-near-{turn}")

    # The signatures take more disk than the texts, so those for even and for odd size classes are shuffled in turn.
    found = connected(near(0).union(near(1)), space, name)
    return found.select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))


def _common_ngrams(texts: DataFrame, size: int, space: Workspace) -> np.ndarray:
    """A flag per counter: whether its n-grams occur in clearly more sets of column ``text`` than the average."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for _, values, _, _, _ in _sets(batch["text"], size):
                total += np.bincount(_counter(tb.mix(values)), minlength=len(total))
        used = np.flatnonzero(total)
        for at in range(0, len(used), 100_000):
            some = used[at : at + 100_000]
            yield pa.RecordBatch.from_pydict({"counter": some, "n": total[some]})

    counted = map_arrow(texts.select("text"), count, "counter long, n long")
    counts = space.save(counted.groupBy("counter").agg(F.sum("n").alias("n")), "ngram-counts")
    most = 3 + 2 * (counts.agg(F.sum("n")).first()[0] or 0) / (1 << COUNT_BITS)
    flags = np.zeros(1 << COUNT_BITS, bool)
    flags[counts.where(F.col("n") > most).select("counter").toArrow()["counter"].to_numpy()] = True
    return flags


def _cut(members: DataFrame, task_ngrams: int) -> DataFrame:
    """Add to (doc, set_id, n, cluster) how many pieces the cluster needs, and the set's piece; rank 0 is the cluster's head."""
    totals = members.groupBy("cluster").agg(
        F.ceil(F.sum("n") / task_ngrams).cast("int").alias("pieces"), F.min("set_id").alias("head")
    )
    return (
        members.join(totals, "cluster")
        .withColumn("piece", F.expr("cast(pmod(xxhash64(set_id), pieces) as int)"))
        .withColumn("rank", F.expr("if(set_id = head, 0, 1)"))
    )


def _place(members: DataFrame, blocks: str) -> DataFrame:
    """Put each member into blocks named by a SQL array of numbers, within its cluster."""
    return members.select("doc", "set_id", "rank", F.explode(F.expr(blocks)).alias("at"), "cluster").select(
        "doc", "set_id", "rank", F.xxhash64("cluster", F.col("at").cast("long")).alias("block")
    )


def similar_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: int = 5,
    percent: int = 80,
    task_ngrams: int = TASK_NGRAMS,
) -> DataFrame:
    """Return (key, n_shingles, component_id) for every document.

    Two documents link when at least ``percent`` % of their distinct
    ``size``-word sequences, taken together, are in both. Words are what white
    space separates, with A-Z as a-z. A text of fewer words counts as one
    sequence. A null, empty or blank text has no sequences and links with
    nothing; ``component_id`` is then the document's own key. It is otherwise
    the smallest key that links reach, the document's own included.

    Repeated rows give repeated results. Rows with a null key are in no group
    and get a null ``component_id``. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "jaccard-join")
    kind = docs.schema[key].dataType.simpleString()

    def describe(batch: pa.RecordBatch) -> Iterator[dict]:
        for part, _, _, sizes, ids in _sets(batch["text"], size):
            yield {"doc": batch["doc"].slice(part.first, part.rows), "n": sizes, "set_id": pa.array(ids, mask=sizes == 0)}

    columns = [F.col(key).alias("doc"), F.col(text).alias("text")]
    all_docs = space.save(map_batches(docs, columns, f"doc {kind}, n long, set_id long", describe), "documents")

    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("text"))
    clusters = _clusters(texts, size, percent, space, "clusters")
    classes = all_docs.where("doc is not null and set_id is not null").groupBy("set_id").agg(
        F.min("doc").alias("doc"), F.first("n").alias("n")
    )
    members = space.save(_cut(classes.join(clusters, "set_id"), task_ngrams), "members")
    large = space.save(members.where("pieces > 1").select("doc", "set_id", "n"), "large")
    if large.head(1):
        # Passages that many documents quote hold large clusters together; parts chosen without them fall apart.
        quoting = space.matching(texts, "doc", large.select("doc"), "large").join(space.hint(large.select("doc"), "large"), "doc")
        again = _clusters(quoting, size, percent, space, "clusters-again", _common_ngrams(quoting, size, space))
        members = space.save(
            members.where("pieces = 1").unionByName(_cut(large.join(again, "set_id"), task_ngrams)), "members-again"
        )
    # The head of a cluster is in each of its pieces, so what links with it is in one group.
    placed = space.save(_place(members, "if(rank = 0, sequence(0, pieces - 1), array(piece))"), "blocks")
    links = space.save(_search_blocks(placed, space, "blocks", docs, key, text, size, percent), "links")
    edges = links.select(F.col("root").alias("a"), F.col("set_id").alias("b"))
    if members.where("pieces > 1").head(1):
        # What does not link with the head still has to meet the other pieces.
        rest = links.select("set_id", "root").join(members.where("pieces > 1 and rank = 1"), "set_id").where("root != head")
        rest = space.save(rest.select("cluster", "set_id", "doc", "n", "pieces").distinct(), "rest")
        shares = rest.groupBy("cluster").agg(F.ceil(F.sum("n") / task_ngrams).cast("int").alias("shares"))
        rest = rest.join(shares, "cluster").withColumn("share", F.expr("pmod(xxhash64(set_id, 1), shares)")).withColumn("rank", F.lit(0))
        others = members.where("pieces > 1").join(shares, "cluster").withColumn("rank", F.lit(1))
        placed = space.save(
            _place(rest, "transform(sequence(0, pieces - 1), p -> share * pieces + p)").union(
                _place(others, "transform(sequence(0, shares - 1), s -> s * pieces + piece)")
            ),
            "more-blocks",
        )
        more = _search_blocks(placed, space, "more-blocks", docs, key, text, size, percent)
        edges = edges.union(more.select(F.col("root").alias("a"), F.col("set_id").alias("b")))
    groups = connected(edges, space, "groups")

    grouped = classes.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    least = grouped.groupBy("root").agg(F.min("doc").alias("component_id"))
    named = space.save(grouped.join(least, "root").select("set_id", "component_id"), "named")
    # A set that many documents share is a hot key on one side only, which adaptive execution splits.
    return all_docs.join(named, "set_id", "left").select(
        F.col("doc").alias(key),
        F.col("n").alias("n_shingles"),
        F.expr("if(doc is null, null, coalesce(component_id, doc))").alias("component_id"),
    )


def without_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, but one document only of each group; see ``similar_groups``.

    The document with the smallest key stays. Rows that share a key count as one
    document only if their texts are equal. Rows with a null key are compared
    like all others, and stay only if no alike document has a key.
    """
    space = Workspace(docs.sparkSession, "near-copies")
    shared = docs.groupBy(F.col(key).alias("id")).count().where("id is null or count > 1").head(1)
    # Where keys do not tell documents apart, the digest of the text does; null keys come last.
    exact = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), F.sha2(F.coalesce(text, F.lit("")), 256).alias("digest"))
    rows = docs.select(F.struct("*").alias("row"), (exact if shared else F.col(key)).alias("id"), F.col(text).alias("text"))
    groups = similar_groups(rows, "id", "text", size, percent)
    copies = space.save(groups.where("id != component_id").select(F.col("id").alias("copy")).distinct(), "copies")
    left = space.without(rows, "id", copies, "copies")
    if not shared:
        return left.select("row.*")
    repeated = space.save(left.groupBy("id").count().where("count > 1").select(F.col("id").alias("again")), "repeated")
    several = left.join(space.hint(repeated, "repeated"), F.col("id") == F.col("again"), "left_semi")
    once = left.join(space.hint(repeated, "repeated"), F.col("id") == F.col("again"), "left_anti")
    return once.union(several.dropDuplicates(["id"])).select("row.*")


def trigram_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share nine tenths of their three-word sequences."""
    return similar_groups(read_table(spark, folder, "documents"), size=3, percent=90)
