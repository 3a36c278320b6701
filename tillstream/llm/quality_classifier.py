"""Score text quality with supervised subword embeddings.

Every word, and every run of a few characters, has a learned vector, found by
its hash. A document is the average of its vectors, and a softmax over the
average gives its class. Training is stochastic gradient descent in numpy on a
bounded sample of labelled documents. For scoring, each vector is reduced to
what it adds to the difference between the two classes, so a document costs one
table lookup per word and n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import textbytes as tb
from tillstream.llm.tables import map_arrow
from tillstream.sources.tables import read_table

BITS, GRAMS, DIMENSIONS = 14, (3, 4), 8
# Training documents per class.
SAMPLE = 1500


@dataclass
class QualityModel:
    """What each bucket adds to the score before the sigmoid, and the constant part."""

    weights: np.ndarray
    bias: float


def _features(part: tb.Slice) -> tuple[np.ndarray, tb.Words, np.ndarray]:
    """Buckets of the character n-grams at every byte, and of the words and word pairs at every word; all share one table."""
    words = tb.find_words(part)
    hashes = tb.span_hashes(part, words.starts, words.ends)
    # A pair is hashed by the difference of its words, so a word said twice has one vector whatever the word.
    following = np.append(hashes[1:], np.zeros(min(len(hashes), 1), np.uint64))
    last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
    following[last] = 0
    pairs = tb.mix(following - hashes + np.uint64(1))
    named = np.stack([hashes, pairs]) >> np.uint64(64 - BITS)
    return np.stack([tb.gram_buckets(part, n, BITS) for n in GRAMS]), words, named.astype(np.int64)


def averages(texts: pa.Array) -> np.ndarray:
    """For each text, the share of each bucket among its words and n-grams."""
    out = np.zeros((len(texts), 1 << BITS), np.float32)
    for part in tb.slices(texts):
        grams, words, named = _features(part)
        for row in range(part.rows):
            seen = np.concatenate([grams[:, part.offsets[row] : part.offsets[row + 1]].ravel(), named[:, words.bounds[row] : words.bounds[row + 1]].ravel()])
            out[part.first + row] = np.bincount(seen, minlength=1 << BITS) / max(len(seen), 1)
    return out


def train(texts: list[str], labels: list[int], rounds: int = 40, rate: float = 4.0, seed: int = 5) -> QualityModel:
    """Fit embeddings and softmax on texts labelled 1 (good) or 0; both classes weigh the same."""
    x, y = averages(pa.array(texts, pa.large_string())), np.eye(2, dtype=np.float32)[np.array(labels, int)]
    weight = (0.5 / np.maximum(y.mean(axis=0), 1e-9)) @ y.T
    draw = np.random.default_rng(seed)
    vectors = draw.normal(0, 0.5, (1 << BITS, DIMENSIONS)).astype(np.float32)
    out, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    for turn in range(rounds):
        step = rate * (1 - turn / rounds)
        for rows in np.array_split(draw.permutation(len(x)), max(1, len(x) // 32)):
            mean = x[rows] @ vectors
            logits = mean @ out + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            gap = (odds / odds.sum(axis=1, keepdims=True) - y[rows]) * weight[rows, None] / len(rows)
            # An n-gram is a small share of a text, so its vector takes larger steps than the softmax.
            vectors -= 50 * step * (x[rows].T @ (gap @ out.T))
            out -= step * (mean.T @ gap)
            bias -= 0.1 * step * gap.sum(axis=0)
    return QualityModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def score_texts(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """The probability of class 1 for each text."""
    out = np.full(len(texts), model.bias)
    for part in tb.slices(texts):
        grams, words, named = _features(part)
        total = sum(part.sums(model.weights[x]) for x in grams) + sum(tb.segment_sums(model.weights[x], words.bounds) for x in named)
        count = len(GRAMS) * np.diff(part.offsets) + len(named) * np.diff(words.bounds)
        out[part.first : part.first + part.rows] += total / np.maximum(count, 1)
    return 1 / (1 + np.exp(-out.clip(-500, 500)))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", most: int = SAMPLE
) -> list[tuple[str, int]]:
    """At most ``most`` labelled documents of each class, drawn by a hash of their key, as (text, label)."""
    order = F.xxhash64("doc", F.lit(3))
    named = labels.select(F.col(key).alias("doc"), F.col(label).alias("label")).where("doc is not null and label in (0, 1)")
    drawn = [named.where(F.col("label") == x).orderBy(order, "doc").limit(most) for x in (0, 1)]
    texts = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("text is not null")
    # The drawn keys are bounded, so the documents are read where they lie.
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1]).distinct()), "doc").limit(4 * most).collect()
    return [(r["text"], r["label"]) for r in sorted(rows, key=lambda r: (r["doc"], r["label"], r["text"]))]


def score_quality(
    docs: DataFrame, model: QualityModel | None, text: str = "text", keep: list[Column] | None = None, threshold: float = 0.7
) -> DataFrame:
    """Return the ``keep`` columns with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    A null or empty text gets the model's constant part, and any text 0.5
    without a model. Repeated rows give repeated results.
    """
    chosen = docs.select(*(keep or [F.col("doc_id")]))
    kept, schema = chosen.columns, chosen.schema.add("score", "double").add("predicted", "integer")
    shared = docs.sparkSession.sparkContext.broadcast(model or QualityModel(np.zeros(1 << BITS), 0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = score_texts(shared.value, batch["_text"])
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(score), pa.array((score >= threshold).astype(np.int32))], [*kept, "score", "predicted"])

    return map_arrow(docs.select(*(keep or [F.col("doc_id")]), F.col(text).alias("_text")), run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    rows = labelled_texts(docs, labels.where(~out), "quality")
    model = train(*(list(x) for x in zip(*rows, strict=True))) if rows else None
    return score_quality(docs, model, keep=[F.col("doc_id"), out.alias("held_out")])
