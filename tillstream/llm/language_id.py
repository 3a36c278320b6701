"""Language identification in two steps: the language family, then the language within it.

Both steps are linear support vector machines over hashed character n-grams. One
machine per family tells it from the others; within a family, one machine per
pair of languages votes, so closely related languages are told apart by what
differs between those two alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import textbytes as tb
from tillstream.llm.tables import bound_batches, map_arrow, release_memory
from tillstream.sources.tables import read_table

# Languages (ISO 639-1) by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
GRAMS = (2, 3)
BITS = 13
# Training documents per language.
SAMPLE = 400
# Score below which a text is hardly in a learned language. Held-out texts in English, German, French and Spanish scored
# 0.43 or more; texts in five other languages, random letters and encoded bytes 0.38 or less.
LEAST_SCORE = 0.4
# Bytes of text below which a low score says little.
SHORT_TEXT = 50


@dataclass
class LanguageModel:
    """A column of weights per machine: one per family, then one per pair of languages in a family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Languages and scores from the machines' margins, one row per text."""
        n = len(self.families)
        best = np.argmax(margins[:, :n], axis=1)
        sure = 1 / (1 + np.exp(-4 * margins[:, :n].clip(-9, 9)))
        names = np.empty(len(margins), object)
        score = sure[np.arange(len(margins)), best] if n > 1 else np.ones(len(margins))
        for family, languages in enumerate(self.families):
            rows = np.flatnonzero(best == family)
            votes = np.zeros((len(rows), len(languages)))
            for at, (a, b) in enumerate(self.pairs, n):
                if a in languages:
                    share = 1 / (1 + np.exp(-4 * margins[rows, at].clip(-9, 9)))
                    votes[:, languages.index(a)] += share
                    votes[:, languages.index(b)] += 1 - share
            names[rows] = np.array(languages, object)[np.argmax(votes, axis=1)]
            if len(languages) > 1:
                score[rows] *= votes.max(axis=1) / (len(languages) - 1)
        return names, score


def _family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def _train_machine(x: np.ndarray, y: np.ndarray, rounds: int = 60, strength: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine by averaged stochastic subgradient steps; ``y`` is 1 or -1."""
    order = np.random.default_rng(1)
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y)
    w, b, mean_w, mean_b, steps = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0, 0
    for turn in range(rounds):
        for rows in np.array_split(order.permutation(len(y)), max(1, len(y) // 64)):
            rate = 1 / (1 + 0.05 * steps)
            wrong = rows[y[rows] * (x[rows] @ w + b) < 1]
            w *= 1 - rate * strength
            w += rate * (x[wrong] * (y[wrong] * share[wrong])[:, None]).sum(axis=0) / len(rows)
            b += 0.1 * rate * float((y[wrong] * share[wrong]).sum()) / len(rows)
            steps += 1
            if turn >= rounds // 2:
                mean_w, mean_b = mean_w + w, mean_b + b
    done = max(1, steps - steps // rounds * (rounds // 2))
    return mean_w / done, mean_b / done


def _frequencies(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the root of each bucket's share of its n-grams."""
    for part in tb.slices(texts):
        buckets = [tb.gram_buckets(part, n, BITS) for n in GRAMS]
        for start, end in itertools.pairwise(part.offsets.tolist()):
            seen = np.concatenate([x[start:end] for x in buckets]) if end > start else np.zeros(0, np.int64)
            yield np.sqrt(np.bincount(seen, minlength=1 << BITS) / max(len(seen), 1)).astype(np.float32)


def train(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit the machines on labelled texts that fit in memory."""
    names = sorted(set(languages))
    grouped = [list(g) for _, g in itertools.groupby(sorted(names, key=lambda x: (_family(x), x)), _family)]
    x = np.empty((len(texts), 1 << BITS), np.float32)
    for row, shares in enumerate(_frequencies(pa.array(texts, pa.large_string()))):
        x[row] = shares
    lang = np.array(languages, object)
    machines, pairs = [], []
    for family in grouped:
        machines.append(_train_machine(x, np.where(np.isin(lang, family), 1, -1)))
    for family in grouped:
        for a, b in itertools.combinations(family, 2):
            rows = np.flatnonzero((lang == a) | (lang == b))
            machines.append(_train_machine(x[rows], np.where(lang[rows] == a, 1, -1)))
            pairs.append((a, b))
    weights = np.array([w for w, _ in machines]).reshape(len(machines), 1 << BITS).T
    return LanguageModel(grouped, pairs, weights, np.array([b for _, b in machines]))


def label_sample(docs: DataFrame, label: str, text: str, key: str, most: int) -> list[tuple[str, str]]:
    """About ``most`` documents of each label, chosen by a hash of their key, as (text, label)."""
    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = dict(map(tuple, labelled.groupBy(label).count().orderBy(F.desc("count"), label).limit(1000).collect()))
    if not counts:
        return []
    share = F.lit(None).cast("double")
    for name, n in counts.items():
        share = F.when(F.col(label) == name, min(1.0, most / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(1 << 30)) / (1 << 30) < share
    rows = labelled.where(drawn).select(text, label, key).limit(2 * most * len(counts) + 100).collect()
    return [(r[0], r[1]) for r in sorted(rows, key=lambda r: (repr(r[2]), r[0]))]


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", key: str = "doc_id", sample: int = SAMPLE) -> LanguageModel | None:
    """Fit a model on about ``sample`` documents per language; None if no row has both a text and a language."""
    rows = label_sample(docs, lang, text, key, sample)
    model = train([x for x, _ in rows], [y for _, y in rows]) if rows else None
    release_memory()
    return model


def predict_texts(model: LanguageModel | None, texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text; ``letters`` tells which texts have a letter."""
    names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if model is None:
        return names, scores
    tables = np.ascontiguousarray(model.weights.T)
    for part in tb.slices(texts):
        length = np.diff(part.offsets)
        buckets = [tb.gram_buckets(part, n, BITS) for n in GRAMS]
        margins = np.zeros((part.rows, len(tables)))
        for row in np.flatnonzero(length).tolist():
            seen = np.concatenate([x[part.offsets[row] : part.offsets[row + 1]] for x in buckets])
            shares = np.sqrt(np.bincount(seen, minlength=1 << BITS) / len(seen))
            margins[row] = tables @ shares
        rows = slice(part.first, part.first + part.rows)
        names[rows], scores[rows] = model.predict(margins + model.bias)
    names[~letters], scores[~letters] = UNKNOWN, 0.0
    return names, scores


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """Return the ``keep`` columns with ``lang_pred`` and ``score`` (0 to 1) of every text.

    A text that is null or has no letter, and any text without a model, gets
    ``und`` and 0. Repeated rows give repeated results.
    """
    chosen = docs.select(*(keep or ["doc_id"]), F.col(text).alias("_text"), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = chosen.drop("_text", "_letters").columns
    schema = chosen.drop("_text", "_letters").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict_texts(shared.value, batch["_text"], batch["_letters"].to_numpy(zero_copy_only=False))
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"])

    return map_arrow(chosen, run, schema)


def keep_identified(docs: DataFrame, model: LanguageModel | None, text: str = "text", least: float = 0.0) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose language is known with a score of at least ``least``.

    A text of fewer than ``SHORT_TEXT`` bytes stays whatever its score.
    Without a model, as when no row has a language to learn from, every text with a letter stays.
    """
    lettered = docs.where(F.col(text).rlike(r"\p{L}"))
    if model is None:
        return lettered
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict_texts(shared.value, batch[text], np.ones(batch.num_rows, bool))
            short = pc.binary_length(batch[text]).to_numpy(zero_copy_only=False) < SHORT_TEXT
            yield batch.filter(pa.array((names != UNKNOWN) & (short | (scores >= least))))

    return map_arrow(lettered, run, docs.schema)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that training never sees, by the CRC-32 of its key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, folder, "documents")
    model = fit(docs.where(~held_out("doc_id", 3, 1)))
    return identify(docs, model, keep=[F.col("doc_id"), held_out("doc_id", 3, 1).alias("held_out")])
