"""Filter documents by a learned, readable list of rules on text statistics.

Sequential covering learns the list from labelled documents. Each rule grows by
the threshold that best separates bad documents from good ones, and is pruned
on examples it did not grow from; what it covers is set aside before the next
one. The result is an ordered Spark expression that says which rule drops a
document, and can be read, stored and edited as SQL.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import textbytes as tb
from tillstream.llm.tables import Workspace, map_batches
from tillstream.sources.tables import read_table

SYMBOLS = tb.byte_table(b"#*$%&|<>")
NOT_LETTERS = tb.byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
CAPITALS = tb.byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
# Labelled documents that rules are learned from, at most.
SAMPLE = 20_000
# What rules may test, as SQL over the statistics.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "other_chars": "n_other / greatest(word_chars, 1)",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_other")


def count_statistics(texts: pa.Array) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    """For each slice of texts, its first row and the ``COUNTS`` of its rows."""
    for part in tb.slices(texts):
        words = tb.find_words(part)
        inside = ~tb.SPACES[part.data]
        point = inside & ((part.data & 0xC0) != 0x80)
        # Three-word windows that occur again in the text, and the words they cover.
        full = np.diff(words.bounds) >= 3
        windows, rows, at = tb.shingles(tb.span_hashes(part, words.starts, words.ends), words.bounds, 3)
        windows, rows, at = windows[full[rows]], rows[full[rows]], at[full[rows]]
        order = np.lexsort((windows, rows))
        same = (np.diff(windows[order].view(np.int64)) == 0) & (np.diff(rows[order]) == 0)
        again = at[order[np.r_[same, False] | np.r_[False, same]]] if len(order) else at
        covered = np.zeros(len(words.starts) + 3, bool)
        for step in range(3):
            covered[again + step] = True
        # Lines end at line feeds and at the end of the text; only lines with a word count.
        breaks = np.flatnonzero(part.data == 0x0A)
        starts = np.sort(np.concatenate([part.offsets[:-1], breaks + 1]))
        row = np.searchsorted(part.offsets, starts, "right") - 1
        real = np.diff(np.searchsorted(words.starts, np.append(starts, len(part.data)))) > 0
        ends = np.append(starts[1:], len(part.data))
        ends = np.where(np.isin(ends - 1, breaks) & (ends > starts), ends - 1, ends)
        starts, ends, row = starts[real], ends[real], row[real]
        lines = tb.span_hashes(part, starts, ends)
        order = np.lexsort((lines, row))
        copy = order[1:][(np.diff(lines[order].view(np.int64)) == 0) & (np.diff(row[order]) == 0)]
        yield part.first, {
            "n_words": np.diff(words.bounds),
            "word_chars": part.sums(point),
            "n_symbols": part.sums(SYMBOLS[part.data]),
            "n_dup_lines": np.bincount(row[copy], minlength=part.rows),
            "n_repeat_words": tb.segment_sums(covered[: len(words.starts)], words.bounds),
            "n_lines": np.bincount(row, minlength=part.rows),
            "n_capitals": part.sums(CAPITALS[part.data]),
            "n_other": part.sums(inside & NOT_LETTERS[part.data]),
        }


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return the key and the ``COUNTS`` of every text; a null text has none of anything."""
    kind = docs.schema[key].dataType.simpleString()

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, found in count_statistics(batch["text"]):
            yield {"doc": batch["doc"].slice(first, len(found["n_words"])), **found}

    columns = [F.col(key).alias("doc"), F.col(text).alias("text")]
    return map_batches(docs, columns, f"doc {kind}, " + ", ".join(f"{x} long" for x in COUNTS), count)


Rule = list[tuple[int, bool, float]]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    out = np.ones(len(x), bool)
    for column, above, cut in rule:
        out &= (x[:, column] >= cut) if above else (x[:, column] <= cut)
    return out


def _best_test(x: np.ndarray, bad: np.ndarray) -> tuple[float, tuple[int, bool, float]] | None:
    """The threshold with the highest information gain for telling bad rows apart, as first-order rule learners measure it."""
    p, n, best = int(bad.sum()), int((~bad).sum()), None
    before = math.log2(p / (p + n))
    for column in range(x.shape[1]):
        for above in (True, False):
            values = -x[:, column] if above else x[:, column]
            order = np.argsort(values, kind="stable")
            ends = np.flatnonzero(np.diff(values[order]))
            if not len(ends):
                continue
            hits = np.cumsum(bad[order])[ends]
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / (ends + 1)) - before)
            at = int(np.argmax(gain))
            if best is None or gain[at] > best[0]:
                # Halfway to the next value, so that unseen rows near the border fall on the nearer side.
                cut = float((x[order[ends[at]], column] + x[order[ends[at] + 1], column]) / 2)
                best = (float(gain[at]), (column, above, cut))
    return best


def learn_rules(x: np.ndarray, bad: np.ndarray, most: int = 12, tests: int = 4, least: float = 0.9, seed: int = 2) -> list[Rule]:
    """Learn rules that cover bad rows; each is right for at least ``least`` of the rows it covers."""
    rules: list[Rule] = []
    left = np.random.default_rng(seed).permutation(len(x))
    while len(rules) < most and bad[left].sum() >= 4:
        grow, prune = left[np.arange(len(left)) % 3 != 0], left[::3]
        rule: Rule = []
        rows = grow
        while len(rule) < tests and bad[rows].any() and not bad[rows].all():
            found = _best_test(x[rows], bad[rows])
            if not found or found[0] <= 0:
                break
            rule.append(found[1])
            rows = grow[_covers(rule, x[grow])]

        def worth(part: Rule, prune: np.ndarray = prune) -> float:
            hit = bad[prune[_covers(part, x[prune])]]
            return (hit.sum() - (~hit).sum()) / (len(hit) + 1)

        while len(rule) > 1 and worth(rule[:-1]) >= worth(rule):
            rule = rule[:-1]
        covered = _covers(rule, x[left])
        if not rule or not covered.any() or bad[left[covered]].mean() < least:
            break
        rules.append(rule)
        left = left[~covered]
    return rules


def rule_sql(rule: Rule) -> str:
    """A rule as a SQL condition on the statistics."""
    names = list(MEASURES)
    return " and ".join(f"{MEASURES[names[c]]} {'>=' if above else '<='} {cut!r}D" for c, above, cut in rule)


def first_rule(rules: list[Rule]) -> Column:
    """The condition of the first rule that a document meets, or null."""
    out = F.lit(None).cast("string")
    for text in reversed([rule_sql(r) for r in rules]):
        out = F.when(F.expr(text), text).otherwise(out)
    return out


def judge_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    min_words: int = 50, repeated_percent: int = 50, sample: int = SAMPLE,
) -> DataFrame:
    """Return the key, the base statistics, ``base_failed``, ``kept`` and ``dropped_by`` of every document.

    Short texts, and those mostly made of repeated three-word runs, fail
    without a learned rule. The rules are learned from at most ``sample``
    documents with a ``label`` of 1 (good) or 0. Without labels, only the base rules
    apply. A null text has no words and fails. Repeated rows give repeated results.
    """
    space = Workspace(docs.sparkSession, "quality-rules")
    stats = space.save(text_statistics(docs, key, text), "statistics")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > repeated_percent * F.col("n_words"))
    named = labels.select(F.col(key).alias("doc"), F.col(label).alias("label")).where("doc is not null and label in (0, 1)")
    named = named.orderBy(F.xxhash64("doc", F.lit(9)), "doc", "label").limit(sample)
    seen = stats.where(~failed).join(F.broadcast(named), "doc").select("doc", "label", *(F.expr(f"double({x})") for x in MEASURES.values()))
    rows = sorted(map(tuple, seen.limit(2 * sample).collect()))
    data = np.array([r[1:] for r in rows], float).reshape(len(rows), 1 + len(MEASURES))
    rules = learn_rules(data[:, 1:], data[:, 0] == 0)
    judged = stats.withColumn("base_failed", failed).withColumn("dropped_by", F.when(~failed, first_rule(rules)))
    return judged.select(
        F.col("doc").alias(key), *COUNTS[:5], "base_failed", (~failed & F.col("dropped_by").isNull()).alias("kept"), "dropped_by"
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the learned rules keep."""
    return judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
