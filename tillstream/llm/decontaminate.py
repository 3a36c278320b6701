"""Find benchmark items inside training documents with a BM25 index over the items.

The benchmark is the indexed side and stays small. Each document is cut into
overlapping passages, and every passage is a query against the index. Terms are
pairs of adjacent words, ignoring case and punctuation; ordinary text shares few
of them with any item. An item's BM25 score is divided by the score it gives
itself, so 1 means that the passage holds all of it. Block-max WAND skips the
items that cannot reach the threshold and returns all that do. A hit counts
once enough of the item's question and enough of its answer are in the passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tillstream.llm import textbytes as tb
from tillstream.llm.tables import map_arrow
from tillstream.sources.tables import read_table

K1, B = 1.2, 0.75
# Postings under one block maximum.
BLOCK = 64
# Characters of benchmark text that one index holds; a larger benchmark is searched in several passes.
INDEX_CHARS = 50_000_000


@dataclass
class ItemIndex:
    """Inverted lists of benchmark items, with the highest impact of each list and of each block of it."""

    vocabulary: np.ndarray
    items: list
    docs: list[list[int]]
    impacts: list[list[float]]
    highest: np.ndarray
    block_highest: list[list[float]]
    questions: list[set[int]] = field(default_factory=list)
    answers: list[set[int]] = field(default_factory=list)
    longest: int = 1

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items whose score for these distinct terms is at least ``threshold``, by block-max WAND."""
        at = [[self.docs[t][0], t, 0] for t in terms]
        found = []
        while at:
            at.sort()
            bound, pivot = 0.0, -1
            for i, (_, term, _) in enumerate(at):
                bound += self.highest[term]
                if bound >= threshold:
                    pivot = i
                    break
            if pivot < 0:
                break
            doc = at[pivot][0]
            while pivot + 1 < len(at) and at[pivot + 1][0] == doc:
                pivot += 1
            bound, follows = 0.0, at[pivot + 1][0] if pivot + 1 < len(at) else len(self.items)
            for _, term, spot in at[: pivot + 1]:
                spot = bisect_left(self.docs[term], doc, spot)
                if spot < len(self.docs[term]):
                    bound += self.block_highest[term][spot // BLOCK]
                    end = min((spot // BLOCK + 1) * BLOCK, len(self.docs[term]))
                    follows = min(follows, self.docs[term][end - 1] + 1)
            if bound >= threshold:
                if at[0][0] == doc:
                    score = sum(self.impacts[term][spot] for _, term, spot in at[: pivot + 1])
                    if score >= threshold:
                        found.append((doc, score))
                    follows = doc + 1
                else:
                    follows = doc
            follows = max(follows, doc if at[0][0] < doc else doc + 1)
            for cursor in at[: pivot + 1]:
                cursor[2] = bisect_left(self.docs[cursor[1]], follows, cursor[2])
                cursor[0] = self.docs[cursor[1]][cursor[2]] if cursor[2] < len(self.docs[cursor[1]]) else -1
            at = [x for x in at if x[0] >= 0]
        return found


def _terms(texts: list[str | None]) -> tuple[list[np.ndarray], list[int]]:
    """Word-pair hashes and word counts of some texts."""
    terms, lengths = [], []
    for part in tb.slices(pa.array([(x or "").lower() for x in texts], pa.string())):
        words = tb.find_words(part, tb.PUNCTUATION)
        pairs, rows, _ = tb.shingles(tb.span_hashes(part, words.starts, words.ends), words.bounds, 2)
        cuts = np.searchsorted(rows, np.arange(part.rows + 1))
        terms += [pairs[cuts[i] : cuts[i + 1]] for i in range(part.rows)]
        lengths += np.diff(words.bounds).tolist()
    return terms, lengths


def build_index(items: list[tuple]) -> ItemIndex:
    """Index (item id, question, answer) rows; items without words are left out.

    An answer or question of fewer than two words cannot be told from chance, so the whole item stands in for it.
    """
    items = [(i, q or "", a or "") for i, q, a in items]
    (whole, lengths), (asked, nq), (answered, na) = (_terms(x) for x in (
        [f"{q} {a}" for _, q, a in items], [q for _, q, _ in items], [a for _, _, a in items]))
    kept = [i for i, n in enumerate(lengths) if n]
    vocabulary, number = np.unique(np.concatenate([whole[i] for i in kept] or [np.zeros(0, np.uint64)]), return_inverse=True)
    docs: list[list[int]] = [[] for _ in vocabulary]
    tfs: list[list[int]] = [[] for _ in vocabulary]
    own, at = [], 0
    for new, i in enumerate(kept):
        terms, tf = np.unique(number[at : at + len(whole[i])], return_counts=True)
        at += len(whole[i])
        own.append(terms)
        for t, n in zip(terms.tolist(), tf.tolist(), strict=True):
            docs[t].append(new)
            tfs[t].append(n)
    mean = np.mean([lengths[i] for i in kept]) if kept else 1
    impacts: list[list[float]] = []
    total: dict[int, float] = defaultdict(float)
    for ids, counts in zip(docs, tfs, strict=True):
        idf = np.log1p((len(kept) - len(ids) + 0.5) / (len(ids) + 0.5))
        norms = np.array([lengths[kept[d]] for d in ids]) / mean
        tf = np.array(counts)
        impacts.append((idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * norms))).tolist())
        for d, x in zip(ids, impacts[-1], strict=True):
            total[d] += x
    impacts = [[x / total[d] for d, x in zip(ids, row, strict=True)] for ids, row in zip(docs, impacts, strict=True)]
    find = lambda terms: set(np.searchsorted(vocabulary, terms).tolist())
    return ItemIndex(
        vocabulary,
        [items[i][0] for i in kept],
        docs,
        impacts,
        np.array([max(x) for x in impacts]),
        [[max(x[i : i + BLOCK]) for i in range(0, len(x), BLOCK)] for x in impacts],
        [find(asked[i]) if nq[i] > 1 else set(own[new].tolist()) for new, i in enumerate(kept)],
        [find(answered[i]) if na[i] > 1 else set(own[new].tolist()) for new, i in enumerate(kept)],
        max([lengths[i] for i in kept], default=1),
    )


def search_texts(index: ItemIndex, texts: pa.Array, threshold: float, overlap: float) -> Iterator[tuple]:
    """Yield (row, item number, score, question overlap, answer overlap), the best passage of each row and item."""
    if not index.items:
        return
    bits = 20
    maybe = np.zeros(1 << bits, bool)
    maybe[index.vocabulary >> np.uint64(64 - bits)] = True
    for part in tb.slices(texts):
        words = tb.find_words(part, tb.PUNCTUATION)
        pairs, rows, at = tb.shingles(tb.span_hashes(part, words.starts, words.ends), words.bounds, 2)
        near = np.flatnonzero(maybe[pairs >> np.uint64(64 - bits)])
        term = np.minimum(np.searchsorted(index.vocabulary, pairs[near]), len(index.vocabulary) - 1)
        hit = index.vocabulary[term] == pairs[near]
        term, rows, at = term[hit], rows[near[hit]], at[near[hit]]
        # Passages are twice the longest item and start every such item, so each item lies whole in one of them.
        step = (at - words.bounds[rows]) // index.longest
        passage = np.concatenate([step, step - 1])
        keep = passage >= 0
        key = np.stack([np.tile(rows, 2)[keep], passage[keep], np.tile(term, 2)[keep]])
        if not key.size:
            continue
        key = np.unique(key, axis=1)
        new = np.flatnonzero(np.r_[True, (np.diff(key[:2], axis=1) != 0).any(axis=0)])
        ends = np.r_[new[1:], key.shape[1]]
        reach = np.add.reduceat(index.highest[key[2]], new)
        best: dict[tuple[int, int], tuple] = {}
        for i in np.flatnonzero(reach >= threshold).tolist():
            terms = key[2, new[i] : ends[i]].tolist()
            row, have = int(key[0, new[i]]) + part.first, set(terms)
            for item, score in index.search(terms, threshold):
                asked = len(index.questions[item] & have) / len(index.questions[item])
                answered = len(index.answers[item] & have) / len(index.answers[item])
                if min(asked, answered) >= overlap:
                    best[row, item] = max(best.get((row, item), ()), (score, asked, answered))
        yield from ((row, item, *found) for (row, item), found in best.items())


def split_items(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Benchmark texts as (item, question, answer): the last sentence is the answer, what stands before it the question."""
    whole = F.trim(F.coalesce(F.col(text), F.lit("")))
    two_parts = r"(?s)^(.*[.!?])\s+(\S.*)$"
    split = whole.rlike(two_parts)
    return benchmark.select(
        F.col(key).alias("item"),
        F.when(split, F.regexp_extract(whole, two_parts, 1)).otherwise(whole).alias("question"),
        F.when(split, F.regexp_extract(whole, two_parts, 2)).otherwise(F.lit("")).alias("answer"),
    )


def _indexes(items: DataFrame, most: int) -> Iterator[ItemIndex]:
    """One index over the benchmark, or several if its texts have more than ``most`` characters."""
    sized = items.select("item", "question", "answer")
    chars = sized.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    shares = int(chars // most) + 1
    for share in range(shares):
        rows = sized.where(F.expr(f"pmod(xxhash64(question, answer), {shares})") == share)
        yield build_index(sorted(map(tuple, rows.collect()), key=repr))


def contaminated(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    threshold: float = 0.6,
    overlap: float = 0.6,
    index_chars: int = INDEX_CHARS,
) -> DataFrame:
    """Return (key, item_id, score, question_overlap, answer_overlap) for every benchmark item inside a document.

    ``items`` has the columns item, question and answer. ``threshold`` is the
    share of an item's own BM25 score that a passage has to reach, ``overlap``
    the share of word pairs of both the question and the answer. A null or
    empty text holds no item, an item without words is in no text, and repeated
    rows give repeated results. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    kind, item_kind = docs.schema[key].dataType.simpleString(), items.schema["item"].dataType
    schema = f"`{key}` {kind}, item_id {item_kind.simpleString()}, score double, question_overlap double, answer_overlap double"
    item_type = to_arrow_type(item_kind)
    out = None
    for index in _indexes(items, index_chars):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(search_texts(shared.value, batch["text"], threshold, overlap))
                rows, hits, *scores = zip(*found, strict=True) if found else ((), (), (), (), ())
                ids = pa.array([shared.value.items[x] for x in hits], item_type)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc"].take(pa.array(rows, pa.int64())), ids, *(pa.array(x, pa.float64()) for x in scores)],
                    [key, "item_id", "score", "question_overlap", "answer_overlap"],
                )

        part = map_arrow(docs.select(F.col(key).alias("doc"), F.lower(text).alias("text")), run, schema)
        out = part if out is None else out.union(part)
    return out


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **limits) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no benchmark item; see ``contaminated`` for the limits."""
    threshold, overlap = limits.get("threshold", 0.6), limits.get("overlap", 0.6)
    for index in _indexes(items, limits.get("index_chars", INDEX_CHARS)):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                texts = pc.utf8_lower(batch[text])
                clean[[x[0] for x in search_texts(shared.value, texts, threshold, overlap)]] = False
                yield batch.filter(pa.array(clean))

        docs = map_arrow(docs, run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``documents`` that holds an item of ``benchmark``."""
    return contaminated(read_table(spark, folder, "documents"), split_items(read_table(spark, folder, "benchmark")))
