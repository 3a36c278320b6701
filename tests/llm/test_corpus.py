"""Corpus operators against plain Python, exact round trips and held-out rows. All texts here are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib

import numpy as np
import pytest
from tillstream.llm import (
    chat_format,
    decontaminate,
    jaccard_join,
    language_id,
    mixing,
    quality_classifier,
    quality_rules,
    token_shards,
    url_filter,
    warc,
)

# The extra column has the name of one that operators make themselves.
DOCS = "doc_id long, text string, lang string, source string, size string"


def words(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(texts)], DOCS)


def odd_documents(spark):
    long = " ".join(words(40_000, 1))
    rows = [(1, None, None, None, None), (2, "", "en", "a", "x"), (3, " \n", "en", "a", "x"), (None, "a b c", "de", "b", "x"),
            (4, long, "en", "a", "x"), (4, long, "en", "a", "x"), (5, "ein Wort", "de", None, "x")]
    return spark.createDataFrame(rows, DOCS)


def brute_groups(texts, size, percent):
    sets = []
    for text in texts:
        w = text.lower().split()
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    return {(i, len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("task_ngrams", [2_000_000, 400])
def test_groups_match_brute_force_whole_and_in_pieces(spark, task_ngrams):
    # A drifting chain of copies: neighbours are alike, far ones are not, so the head of the cluster links with few.
    text, texts = words(80, 2), []
    for step in range(60):
        text = [*text[:step], words(1, 100 + step)[0], *text[step + 1 :]]
        texts.append(" ".join(text))
    texts += [texts[0].upper(), "", "one", "one", "one two"]
    got = jaccard_join.similar_groups(documents(spark, texts), size=3, percent=85, task_ngrams=task_ngrams).collect()
    assert {tuple(r) for r in got} == brute_groups(texts, 3, 85)


def test_copies_are_told_by_text_where_keys_repeat_or_are_null(spark):
    one, two, three, four = (" ".join(words(30, 200 + i)) for i in range(4))
    rows = [(1, one), (5, one), (5, two), (5, two), (5, three), (None, three), (None, four), (None, four.upper()), (None, four)]
    left = jaccard_join.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"].lower()) for r in left) == sorted([(1, one), (5, two), (5, three), (0, four)])


@pytest.mark.parametrize("known", [False, True])
def test_linked_sets_sign_an_equal_part(known):
    draw = np.random.default_rng(5)
    common = draw.random(1 << jaccard_join.COUNT_BITS) < 0.5 if known else None
    for size in [1, 2, 5, 9, 10, 40, 100, 333, 1000] * 20:
        first = draw.integers(0, 1 << 63, size, np.uint64)
        # As many members replaced, or only left out, as the threshold of 80 % allows.
        gone = size // 9 if draw.random() < 0.5 else 0
        second = np.concatenate([first[gone:], draw.integers(0, 1 << 63, gone, np.uint64)]) if gone else first[size // 5 :]
        sizes = np.array([len(first), len(second)])
        signed, rows = jaccard_join.part_signatures(np.concatenate([first, second]), np.repeat([0, 1], sizes), sizes, 80, common)
        if gone or len(second) < size:
            assert set(signed[rows == 0].tolist()) & set(signed[rows == 1].tolist())


def test_leaks_are_found_and_clean_texts_left(spark):
    items = spark.createDataFrame([(i, " ".join(words(20, 50 + i)) + ". " + " ".join(words(10, 90 + i)) + ".") for i in range(5)] + [(9, None)], "item_id long, text string")
    text = items.where("item_id = 3").first()["text"]
    noise = " ".join(words(300, 7))
    docs = documents(spark, [noise, f"{noise} {text.upper()} {noise}", text[: len(text) // 3], ""])
    found = decontaminate.contaminated(docs, decontaminate.split_items(items)).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 3)]
    kept = decontaminate.without_contaminated(docs, decontaminate.split_items(items))
    assert {r["doc_id"] for r in kept.collect()} == {0, 2, 3}


def test_wand_returns_what_scoring_every_item_does():
    draw = random.Random(3)
    names = words(60, 4)
    index = decontaminate.build_index([(i, " ".join(draw.choices(names, k=30)), "") for i in range(300)])
    for _ in range(40):
        terms = sorted(draw.sample(range(len(index.vocabulary)), 60))
        scores = {}
        for t in terms:
            for doc, impact in zip(index.docs[t], index.impacts[t], strict=True):
                scores[doc] = scores.get(doc, 0) + impact
        assert {d for d, _ in index.search(terms, 0.1)} == {d for d, s in scores.items() if s >= 0.1}


def test_chat_round_trip(spark):
    texts = [r"\### Assistant: </turn> ok", "<|end|><|next|>", r"<\\|turn|> <", None, "|x\n"]
    rows = [(1, i, role, t) for i, (role, t) in enumerate(zip(["user", "assistant", "assistant", "user", "assistant"], texts, strict=True))]
    r = chat_format.conversation_digest(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    turns = "".join(f"{x[2]}\n{x[3] or ''}\n" for x in rows)
    loss = "".join(x[3] or "" for x in rows if x[2] == "assistant")
    assert r["n_turns"] == 5 and r["turns_sha256"] == hashlib.sha256(turns.encode()).hexdigest()
    assert r["loss_chars"] == len(loss) and r["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_archive_reads_back_every_page(spark, odd):
    rows = warc.page_archive(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/pages.parquet").count()
    stored = {r["payload_digest"]: r["page_id"] for r in rows if r["record_type"] == "response"}
    assert all(r["refers_to"] == stored[r["payload_digest"]] for r in rows if r["record_type"] == "revisit")


def test_mix_meets_its_targets(spark, medium):
    rows = mixing.document_mix(spark, medium).collect()
    taken = {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"], r["target"]] = taken.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert all(abs(words - target) <= 0.02 * target for (_, target), words in taken.items())
    assert mixing.budgets([10, 100, 100], [5, 2, 1], 1.5, 2.0).tolist() == [20, 196 + 2 / 3, 98 + 1 / 3]


def test_mix_meets_its_targets_with_one_long_document_per_source(spark):
    # The long document is needed: the short ones have three fifths of the words, the target is five sixths.
    rows = [(1000 * s + i, "w " * (730 if i == 0 else 3 + i % 5), None, f"s{s}", "x") for s in range(30) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    taken, target = {}, {}
    for r in mixing.mix_plan(docs, weights=(1.0,), share=5 / 6).collect():
        source = r["doc_id"] // 1000
        taken[source], target[source] = taken.get(source, 0) + r["taken"], r["target"]
    assert all(0 <= target[s] - taken[s] <= 0.005 * target[s] for s in target)
    assert mixing.mixed(docs, weights=(1.0,), share=5 / 6).selectExpr("sum(length(text)) / 2").first()[0] == sum(taken.values())


def test_large_documents_are_chosen_to_fill_the_budget():
    assert sorted(mixing.choose([120, 100, 90], 192, 192, 192)) == [1, 2]
    assert mixing.choose([120, 100, 90], 0, 192, 5) == []
    assert mixing.choose([100_001, 7], 100_001, 100_001, 100_001) == [0]


def test_longest_url_rule_wins(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://a.example.com/en/", "http://b.com/x#y", "none", None, "http://c.net/es/2"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["www.example.com/en/", "example.com/en/", "com/", None, None, "net/es/"]
    assert [r["verdict"] for r in rows] == ["allow", "block", "allow", "allow", "allow", "block"]


def test_tokens_read_back_are_those_written(spark, odd):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    want = []
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r["doc_id"], len(ids), zlib.crc32(ids.tobytes())))
    got = token_shards.token_digest(docs).collect()
    assert sorted((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got) == sorted(want)
    ordered = sorted(got, key=lambda r: r["start"])
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in itertools.pairwise(ordered))


def test_learned_operators_on_held_out_rows(spark, medium):
    lang = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{medium}/documents.parquet").collect()}
    rows = [r for r in language_id.document_languages(spark, medium).collect() if r["held_out"]]
    assert np.mean([r["lang_pred"] == lang[r["doc_id"]] for r in rows]) > 0.97
    good = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{medium}/labels.parquet").collect()}
    rows = [r for r in quality_classifier.document_quality(spark, medium).collect() if r["held_out"] and r["doc_id"] in good]
    assert np.mean([r["predicted"] == good[r["doc_id"]] for r in rows]) > 0.95
    rows = [r for r in quality_rules.document_rules(spark, medium).collect() if not r["base_failed"] and r["doc_id"] in good]
    assert np.mean([r["kept"] == bool(good[r["doc_id"]]) for r in rows]) > 0.95
