"""How far the word use of each source departs from the other sources of its language, in exact integers.

A count vectorizer per language keeps every term that enough documents hold.
By that vocabulary each document becomes an exact sparse vector, and the vectors
are summed per (language, source). Two sources are compared by the terms that
both hold; what only one of them holds follows from a histogram of its counts,
and what neither holds from the number of such terms. No pair of sources is
walked through the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import textbytes as tb
from tillstream.llm.tables import Workspace, map_arrow
from tillstream.sources.tables import read_table

# Terms are runs of ASCII letters and of characters beyond ASCII.
NOT_IN_TERMS = tb.byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))

# A vocabulary holds all terms that enough documents have, however many.
ANY_SIZE = 2**31 - 1

# Distinct terms that one vectorizer sees at most, about. Its vocabulary is held by the driver and by each
# worker, so more terms are dealt by hash to several vectorizers, with the same sums.
VECTORIZER_TERMS = 3_000_000

# Entries that a task gathers at least before it sums equal ones, and summed ones after which it starts anew.
GATHERED, HELD = 1 << 14, 1 << 21

# Stands between language and term; no term contains it.
MARK = "\x01"

# A count's share in billionths, divided in two steps so that no product leaves 64 bits.
SHARE = (
    "1 + 10000 * ((100000 * ({n} + 2)) div (total + 2 * kept))"
    " + (10000 * ((100000 * ({n} + 2)) % (total + 2 * kept))) div (total + 2 * kept)"
)
GAP = "(({p}) - ({q})) * (({p}) - ({q})) div (({p}) + ({q}))"


def _terms(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[tb.Slice, tb.Words, np.ndarray]]:
    """For each slice of texts: its terms and their hashes, A-Z as a-z, which differ from language to language."""
    for part in tb.slices(texts):
        words = tb.find_words(part, NOT_IN_TERMS)
        hashes = tb.span_hashes(part, words.starts, words.ends, fold=True)
        lang = np.concatenate([tb.span_hashes(p, p.offsets[:-1], p.offsets[1:]) for p in tb.slices(langs.slice(part.first, part.rows))])
        yield part, words, tb.mix(hashes + tb.mix(lang)[words.rows])


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order, each with the sum of its values."""
    keys, values = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values, first) if len(keys) else values


def _due(parts: list[tuple[np.ndarray, np.ndarray]]) -> bool:
    """Whether so much was added to the first part, which is summed, that summing again pays."""
    return sum(len(keys) for keys, _ in parts[1:]) > GATHERED + len(parts[0][0]) // 2


def _within(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted table, and whether it is there."""
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, table[at] == values if len(table) else np.zeros(len(values), bool)


def _enough_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, terms): each document's distinct terms, but for those that the task has met in ``min_docs`` documents before.

    Leaving those out does not change which terms reach ``min_docs`` documents.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enough = np.zeros(0, np.uint64)
        met = [(enough, np.zeros(0, np.int64))]
        for batch in batches:
            for part, words, hashes in _terms(batch["text"], batch["lang"]):
                new = np.flatnonzero(~_within(hashes, enough)[1])
                order = new[np.lexsort((hashes[new], words.rows[new]))]
                rows, values = words.rows[order], hashes[order]
                once = np.ones(len(order), bool)
                once[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
                chosen = np.sort(order[once])
                met.append((hashes[chosen], np.ones(len(chosen), np.int64)))
                if _due(met):
                    met = [_summed(met)]
                    enough = met[0][0][met[0][1] >= min_docs]
                    if len(met[0][0]) > HELD:
                        met = [(met[0][0][:0], met[0][1][:0])]
                starts, ends = words.starts[chosen], words.ends[chosen]
                steps = np.zeros(len(part.data) + 1, np.int8)
                steps[starts] += 1
                steps[ends] -= 1
                letters = part.data[np.cumsum(steps[:-1], dtype=np.int8) > 0]
                letters[(letters >= 65) & (letters <= 90)] += 32
                spans = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
                strings = pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(spans), pa.py_buffer(letters))
                bounds = np.searchsorted(chosen, words.bounds).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "lang": batch["lang"].slice(part.first, part.rows),
                    "terms": pa.ListArray.from_arrays(bounds, strings.cast(pa.string())),
                })

    return map_arrow(docs.select("lang", "text"), choose, "lang string, terms array<string>")


def _vocabulary(terms: DataFrame, min_docs: int) -> pa.Table:
    """(lang, term) of all terms that ``min_docs`` documents of the language hold, as a count vectorizer finds them."""
    words = terms.select(F.expr(f"transform(terms, t -> concat(lang, '{MARK}', t))").alias("words"))
    # An empty vocabulary is an error to the vectorizer, so it also gets a term of its own.
    own = terms.sparkSession.range(min_docs).select(F.array(F.lit(MARK)).alias("words"))
    model = CountVectorizer(inputCol="words", outputCol="vector", minDF=float(min_docs), vocabSize=ANY_SIZE).fit(words.union(own))
    items = [item.rpartition(MARK) for item in model.vocabulary if item != MARK]
    return pa.table({"lang": pa.array([x[0] for x in items], pa.string()), "term": pa.array([x[2] for x in items], pa.string())})


def _group_sums(docs: DataFrame, vocabulary: pa.Table) -> DataFrame:
    """(lang, source, at, n): the documents' sparse count vectors, summed per source; ``at`` is a term's place in the vocabulary."""
    hashes = [x for _, _, x in _terms(vocabulary["term"].combine_chunks(), vocabulary["lang"].combine_chunks())]
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    places = np.argsort(hashes)
    shared = docs.sparkSession.sparkContext.broadcast((hashes[places], places.astype(np.int32)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, places = shared.value
        groups: dict[tuple, int] = {}
        nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        sums = [nothing]

        def out() -> pa.RecordBatch:
            keys, counts = _summed(sums)
            bounds = np.searchsorted(keys, np.arange(len(groups) + 1) << 32).astype(np.int32)
            vectors = {"at": (keys & 0xFFFFFFFF).astype(np.int32), "n": counts}
            lists = {name: pa.ListArray.from_arrays(bounds, pa.array(x)) for name, x in vectors.items()}
            return pa.RecordBatch.from_pydict({"lang": [g[0] for g in groups], "source": [g[1] for g in groups]} | lists)

        for batch in batches:
            names = list(zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), strict=True))
            group = np.array([groups.setdefault(name, len(groups)) for name in names], np.int64)
            for part, words, hashes in _terms(batch["text"], batch["lang"]):
                # A large table is searched several times faster in ascending order.
                order = np.argsort(hashes)
                at, there = _within(hashes[order], known)
                keys = (group[part.first : part.first + part.rows][words.rows[order[there]]] << 32) | places[at[there]]
                sums.append((keys, np.ones(len(keys), np.int64)))
            if _due(sums):
                sums = [_summed(sums)]
                if len(sums[0][0]) > HELD:
                    yield out()
                    groups, sums = {}, [nothing]
        if groups:
            yield out()

    vectors = map_arrow(docs.select("lang", "source", "text"), add, "lang string, source string, at array<int>, n array<long>")
    each = vectors.select("lang", "source", F.explode(F.arrays_zip("at", "n")).alias("c"))
    return each.groupBy("lang", "source", F.col("c.at").alias("at")).agg(F.sum("c.n").alias("n"))


def term_counts(docs: DataFrame, min_docs: int, space: Workspace, most_terms: int = VECTORIZER_TERMS) -> tuple[DataFrame, DataFrame]:
    """How often each source uses each term that ``min_docs`` documents of its language hold.

    Returns (lang, source, at, n) and (at, lang, term). Reads lang, source and text, which hold no nulls.
    """
    terms = space.save(_enough_terms(docs, min_docs), "terms")
    seen = terms.select("lang", F.explode("terms").alias("term")).agg(F.approx_count_distinct(F.xxhash64("lang", "term"))).first()[0]
    shares = -(-seen // most_terms) or 1
    counts, names = [], []
    for share in range(shares):
        mine = terms.withColumn("terms", F.expr(f"filter(terms, t -> pmod(xxhash64(t), {shares}) = {share})")) if shares > 1 else terms
        vocabulary = _vocabulary(mine, min_docs)
        number = (F.col("at") + F.lit(share << 32)).alias("at")
        counts.append(space.save(_group_sums(docs, vocabulary).select("lang", "source", number, "n"), f"counts-{share}"))
        places = pa.array(range(len(vocabulary)), pa.int32())
        named = docs.sparkSession.createDataFrame(vocabulary.append_column("at", places))
        names.append(space.save(named.select(number, "lang", "term"), f"vocabulary-{share}"))
    return reduce(DataFrame.union, counts), reduce(DataFrame.union, names)


def _common(by_term: DataFrame) -> DataFrame:
    """(lang, source_a, source_b, common): over the terms that both sources hold, how far their true gap is from what
    one gets by taking the term from one source at a time; ``source_a`` is the smaller name.
    """

    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[tuple, int] = {}
        sums = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            bounds = batch["held"].offsets.to_numpy()
            held = batch["held"].flatten()
            langs = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            keys = zip(batch["lang"].take(pa.array(langs)).to_pylist(), held.field("source").to_pylist(), strict=True)
            group = np.array([names.setdefault(key, len(names)) for key in keys], np.int64)
            p, zero = held.field("p").to_numpy(), held.field("zero").to_numpy()
            ends = (bounds[1:] - bounds[0])[langs]
            at, step = np.arange(len(p)), 1
            while len(at := at[at + step < ends[at]]):
                other = at + step
                value = gap(p[at], p[other]) - gap(p[at], zero[other]) - gap(zero[at], p[other]) + gap(zero[at], zero[other])
                sums.append((group[at] << 32 | group[other], value))
                step += 1
                if _due(sums):
                    sums = [_summed(sums)]
        keys, values = _summed(sums)
        every = list(names)
        for at in range(0, len(keys), 10_000):
            pairs = [(every[k >> 32], every[k & 0xFFFFFFFF][1]) for k in keys[at : at + 10_000].tolist()]
            yield pa.RecordBatch.from_pydict({
                "lang": [a[0] for a, _ in pairs], "source_a": [a[1] for a, _ in pairs], "source_b": [b for _, b in pairs],
                "common": values[at : at + 10_000],
            })

    compared = map_arrow(by_term.select("lang", "held"), compare, "lang string, source_a string, source_b string, common long")
    return compared.groupBy("lang", "source_a", "source_b").agg(F.sum("common").alias("common"))


def _pairs(groups: DataFrame, shares: DataFrame, by_term: DataFrame, space: Workspace) -> DataFrame:
    """(lang, source, item, value): the gap between every two sources of a language, summed over all kept terms."""
    zero = groups.select("lang", "source", "zero", "kept", "held")
    left, right = (zero.select("lang", *[F.col(c).alias(f"{c}_{side}") for c in ("source", "zero", "held")], *extra)
                   for side, extra in (("a", ["kept"]), ("b", [])))
    both = left.join(right, "lang")

    # Terms that one source holds, as if the other held none of them.
    steps = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    alone = steps.join(right, "lang").where("source != source_b").groupBy("lang", "source", "source_b").agg(
        F.expr(f"sum(terms * ({GAP.format(p='p', q='zero_b')}))").alias("alone")
    )
    alone = space.save(alone, "alone")
    none = GAP.format(p="zero_a", q="zero_b")
    value = (
        f"coalesce(common, 0) + coalesce(alone_a, 0) + coalesce(alone_b, 0) + if(kept = 0, 0, (kept - held_a - held_b) * ({none}))"
    )
    half = (
        both.where("source_a < source_b")
        .join(_common(by_term), ["lang", "source_a", "source_b"], "left")
        .join(alone.toDF("lang", "source_a", "source_b", "alone_a"), ["lang", "source_a", "source_b"], "left")
        .join(alone.toDF("lang", "source_b", "source_a", "alone_b"), ["lang", "source_a", "source_b"], "left")
        .select("lang", "source_a", "source_b", F.expr(value).cast("long").alias("value"))
    )
    ways = F.array(*[F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in (("source_a", "source_b"), ("source_b", "source_a"))])
    return half.select("lang", F.explode(ways).alias("w"), "value").select("lang", "w.*", "value")


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
    min_docs: int = 10, top: int = 10, most_terms: int = VECTORIZER_TERMS,
) -> DataFrame:
    """Return (lang, source, part, item, value, rank) for every (language, source) that occurs.

    A term's share in a source or a language is its count, plus 2, in billionths of all counts
    so raised, plus 1. The value of two shares is their squared difference over their sum,
    rounded down. Part ``pair`` compares a source with each other source (``item``) of its
    language, summed over all terms that ``min_docs`` documents of the language hold. Part
    ``term`` lists up to ``top`` terms that the source uses more than its language does.
    Ranks start at 1 with the largest value, ties by item.

    Null texts, languages and sources count as empty. A source without kept terms is compared
    as well; a language without kept terms has pairs of value 0. Repeated rows count as often
    as they occur. Without rows there is no result. Other columns are not read.
    """
    space = Workspace(docs.sparkSession, "source-divergence")
    names = {"lang": lang, "source": source, "text": text}
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in names.items()])
    counts, terms = term_counts(docs, min_docs, space, most_terms)

    sizes = space.save(counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held")), "sizes")
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    langs = space.save(sizes.groupBy("lang").agg(F.sum("total").alias("total")).join(kept, "lang"), "langs")
    groups = (
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs.select("lang", "kept"), "lang", "left")
        .fillna(0, ["total", "held", "kept"])
        .withColumn("zero", F.expr(f"if(kept = 0, 1, {SHARE.format(n=0)})"))
    )
    groups = space.save(groups, "groups")
    shares = counts.join(space.hint(groups, "groups"), ["lang", "source"]).select(
        "lang", "source", "at", "n", "zero", F.expr(SHARE.format(n="n")).alias("p")
    )
    shares = space.save(shares, "shares")
    # Each term with the sources that hold it: for the pairs of sources, and for the term's share in the whole language.
    held = F.sort_array(F.collect_list(F.struct("source", "p", "zero"))).alias("held")
    by_term = space.save(shares.groupBy("lang", "at").agg(held, F.sum("n").alias("n")), "by-term")
    usual = by_term.join(space.hint(langs, "langs"), "lang").select("lang", "at", F.expr(SHARE.format(n="n")).alias("q"), F.inline("held"))
    own = usual.where("p > q").join(terms.select("at", "term"), "at").select(
        "lang", "source", F.col("term").alias("item"), F.expr(GAP.format(p="p", q="q")).alias("value")
    )
    order = "int(row_number() over (partition by lang, source order by value desc, item))"
    pairs = _pairs(groups, shares, by_term, space).withColumn("rank", F.expr(order))
    tops = own.withColumn("rank", F.expr(order)).where(F.col("rank") <= top)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(tops.withColumn("part", F.lit("term")).select(columns))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences in word use between the sources of ``documents``, per language."""
    return source_divergence(read_table(spark, folder, "documents"))
