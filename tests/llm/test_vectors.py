"""Groups of embeddings, hard negatives and source divergence against plain Python. All rows here are made up."""

from __future__ import annotations

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstream.llm import embedding_groups, hard_negatives, source_divergence

# The extra columns have names that the operators use themselves.
VECTORS = "vec_id long, embedding array<double>, label int, size string, id string"
DOCS = "doc_id long, text string, lang string, source string, at string, n string"
BAD = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]


def table(spark, vectors, labels=None):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], labels[i] if labels else 0, "x", "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS)


def groups_of(vectors, least=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    root = np.arange(len(near))
    while True:
        low = np.where(near, root[None, :], len(near)).min(axis=1)
        if (low == root).all():
            return near.sum(axis=1) - 1, root
        root = low


@pytest.mark.parametrize("cell", [1024, 8])
def test_groups_match_brute_force_also_where_a_key_is_crowded(spark, cell):
    draw = np.random.default_rng(1)
    hubs = np.repeat(draw.normal(size=(12, 32)), [60, 40, *[4] * 10], axis=0)
    vectors = np.concatenate([hubs + draw.normal(scale=0.05, size=hubs.shape), draw.normal(size=(100, 32)), hubs[:3], hubs[:1] * 7])
    links, root = groups_of(vectors)
    got = {r.vec_id: r for r in embedding_groups.similar_vectors(table(spark, vectors.tolist()), cell=cell).collect()}
    assert [(got[i].n_links, got[i].component_id, got[i].kept) for i in range(len(vectors))] == [
        (n, r, r == i) for i, (n, r) in enumerate(zip(links, root, strict=True))
    ]


@pytest.mark.parametrize("offset", [0.0, 3.0])
def test_nearly_all_pairs_at_the_threshold_are_found(spark, offset):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(400, 48)) + offset
    aside = draw.normal(size=base.shape)
    aside -= base * (aside * base).sum(axis=1, keepdims=True) / (base**2).sum(axis=1, keepdims=True)
    aside *= np.linalg.norm(base, axis=1, keepdims=True) / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate([base, 0.952 * base + np.sqrt(1 - 0.952**2) * aside])
    links, _ = groups_of(vectors)
    got = embedding_groups.similar_vectors(table(spark, vectors.tolist())).agg(F.sum("n_links")).first()[0]
    assert 0.9 * links.sum() <= got <= links.sum()


def test_odd_vectors_link_with_nothing(spark):
    rows = embedding_groups.similar_vectors(table(spark, [*BAD, [1, 0], [2, 0], [1]])).orderBy("vec_id").collect()
    # A shorter vector goes on with zeros.
    assert [(r.n_links, r.component_id) for r in rows] == [*[(0, i) for i in range(6)], (2, 6), (2, 6), (2, 6)]
    assert embedding_groups.similar_vectors(table(spark, [])).count() == 0
    assert embedding_groups.similar_vectors(table(spark, BAD)).where("kept").count() == len(BAD)


def brute_negatives(vectors, labels, every, least=80):
    v = np.floor(256 * vectors).astype(np.int64)
    out = set()
    for a in range(0, len(v), every):
        score = v @ v[a]
        order = [int(x) for x in np.lexsort((np.arange(len(v)), -score)) if x != a]
        for p in [x for x in order if labels[x] == labels[a]][:5]:
            fit = [x for x in order if labels[x] != labels[a] and least * score[p] <= 100 * score[x] <= 100 * score[p]]
            out |= {(a, p, i + 1, x, int(score[p]), int(score[x])) for i, x in enumerate(fit[:5])}
    return out


@pytest.mark.parametrize("scale", [1, 1e5])
def test_hard_negatives_match_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    draw = np.random.default_rng(3)
    # Few distinct components make many equal scores; an anchor of zeros scores all rows alike.
    vectors = np.round(draw.normal(size=(600, 6)) * 2) / 4 * scale
    vectors[40] = 0
    labels = draw.integers(0, 3, 600).tolist()
    rows = hard_negatives.hard_negatives(table(spark, vectors.tolist(), labels), F.col("vec_id") % 20 == 0).collect()
    assert len(rows) == len(set(rows))
    assert {tuple(r) for r in rows} == brute_negatives(vectors, labels, 20)


def test_hard_negatives_of_odd_rows(spark):
    nothing = hard_negatives.hard_negatives(table(spark, [x for x in BAD if x != [] and x != [0.0, 0.0]]), F.lit(True))
    assert nothing.count() == 0
    assert hard_negatives.hard_negatives(table(spark, []), F.lit(True)).count() == 0
    rows = table(spark, [[1, 1], [1, 1], [1, 1], None], [0, 0, 1, 1])
    twice = hard_negatives.hard_negatives(rows.union(rows), F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r.negative_id, r.rank) for r in twice] == [(1, 2, 1)]


def brute_divergence(rows, min_docs, top=10):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    by_lang = collections.defaultdict(list)
    for text, lang, source in rows:
        by_lang[lang or ""].append((re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(low)), source or ""))
    gap = lambda p, q: (p - q) ** 2 // (p + q)
    out = set()
    for lang, docs in by_lang.items():
        held = collections.Counter(t for terms, _ in docs for t in set(terms))
        kept = [t for t, n in held.items() if n >= min_docs]
        counts = {s: collections.Counter() for _, s in docs}
        for terms, source in docs:
            counts[source].update(t for t in terms if t in set(kept))

        def shares(count, kept=kept):
            return {t: 1 + 10**9 * (count[t] + 2) // (count.total() + 2 * len(kept)) for t in kept}

        own, usual = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), collections.Counter()))
        for s in counts:
            pairs = [(sum(gap(own[s][t], own[o][t]) for t in kept), o) for o in counts if o != s]
            terms = [(gap(own[s][t], usual[t]), t) for t in kept if counts[s][t] and own[s][t] > usual[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("most_terms", [3_000_000, 20])
def test_divergence_matches_plain_python(spark, most_terms):
    draw = np.random.default_rng(4)
    # 'en' is also a word, and 'es' both a word and a language.
    vocabulary = ["en", "es", "Ärger", "ärger", "x", "RAIN", "rain", "don't", "日本", *[f"w{chr(97 + i)}" for i in range(20)]]
    rows = [(" ".join(draw.choice(vocabulary, draw.integers(0, 30))), str(draw.choice(["en", "es"])), f"s{draw.integers(0, 4)}") for _ in range(150)]
    rows += [(None, None, None), ("", "en", None), ("lone words here", "de", "a"), ("others", "de", "b"), (None, "en", "silent"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], DOCS)
    got = source_divergence.source_divergence(docs, most_terms=most_terms).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_divergence(rows, 10)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0
