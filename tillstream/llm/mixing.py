"""Mix document sources to target weights by weighted sampling without replacement.

Each source gets a budget of words by its weight. Whole passes over the source
come first; the rest of the budget is a sample. For the sample every document
draws an exponential key divided by its quality weight (Efraimidis and
Spirakis), and documents are taken in the order of their keys until the budget
is reached. Keys come from a hash of the document's key, so reruns agree.

A source of few or very uneven documents can end far below its budget that way:
the short documents are used up before a long one that no longer fits. Its long
documents are then chosen first, so that they and the short ones fill the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tables import Workspace, few_rows
from tillstream.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
# Steps into which the keys of a source are cut; only documents in the last step taken are ranked one by one.
STEPS = 4096
# Times the gap that a too large document leaves is filled with later, smaller ones.
FILLS = 4
# Share of its target that a source may miss before its large documents are chosen first.
TOLERANCE = 0.001
# Share of a source's budget above which a document is large.
LARGE = 0.01
# Large documents of a source, in the order of keys, that are chosen from; they hold at least a hundred budgets.
CHOICES = 10_000
# Steps into which a budget is cut to choose large documents.
CELLS = 100_000


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """A sampling weight from 0.05 to 1 that falls with the share of markup-like symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.greatest(F.lit(0.05), 1 - 5 * F.coalesce(F.try_divide(symbols, F.length(text)), F.lit(0.0)))


def budgets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """Split ``share`` times the total size by weight; what a source gets beyond ``most`` times its size goes to the others."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    target, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = min(share, most) * sizes.sum()
    while open_.any():
        wish = left * weights * open_ / (weights * open_).sum()
        over = open_ & (wish >= most * sizes)
        if not over.any():
            target[open_] = wish[open_]
            break
        target[over] = most * sizes[over]
        left = max(0.0, left - target[over].sum())
        open_ &= ~over
    return target


def _keyed(docs: DataFrame, key: str, text: str, source: str, seed: int) -> DataFrame:
    """Add to each whole row its size, its sampling key and the key's step."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    row = docs.select(
        F.struct("*").alias("row"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        (-F.log(uniform) / text_quality(F.col(text))).alias("rank"),
    )
    return row.withColumn("step", F.floor(STEPS * (1 - F.exp(-F.col("rank")))))


def _take(left: DataFrame, state: list[tuple], spark: SparkSession) -> dict[int, tuple]:
    """How far each source gets in the order of keys within its budget: {source: (step, rank, words taken)}.

    ``state`` has (source number, budget, most words of a document, step, rank) with the place reached so far.
    """
    now = few_rows(spark, state, "number int, budget double, most double, at_step long, at_rank double")
    open_ = left.join(F.broadcast(now), "number").where(
        "size > 0 and size <= least(budget, most) and struct(step, rank) > struct(at_step, at_rank)"
    )
    steps = open_.groupBy("number", "budget", "step").agg(F.sum("size").alias("words"))
    steps = steps.withColumn("upto", F.expr("sum(words) over (partition by number order by step)"))
    whole = steps.groupBy("number").agg(
        F.expr("coalesce(max(upto) filter (where upto <= budget), 0)").alias("before"),
        F.expr("min(step) filter (where upto > budget)").alias("last"),
    )
    inside = open_.join(F.broadcast(whole), "number").where("step = last")
    inside = inside.withColumn("upto", F.expr("before + sum(size) over (partition by number order by rank)"))
    ends = inside.where("upto <= budget").groupBy("number").agg(F.max("rank").alias("rank"), F.max("upto").alias("words"))
    rows = whole.join(ends, "number", "left").collect()
    return {
        r["number"]: (r["last"] if r["last"] is not None else STEPS + 1, r["rank"] if r["rank"] is not None else -1.0,
                      r["words"] if r["words"] is not None else r["before"])
        for r in rows
    }


def _draw(docs: DataFrame, budget: dict[int, float], most: dict[int, float]) -> tuple[dict[int, list[dict]], dict[int, float]]:
    """Take documents of up to ``most`` words in the order of keys: the cuts of each source, and the words it still lacks."""
    at = dict.fromkeys(budget, (-1, -1.0))
    cuts: dict[int, list[dict]] = {i: [] for i in budget}
    lacks = dict(budget)
    for _ in range(FILLS):
        state = [(i, lacks[i], most[i], *place) for i, place in at.items() if lacks[i] >= 1]
        if not state:
            break
        taken = _take(docs, state, docs.sparkSession)
        for i, words, longest, step, rank in state:
            if i not in taken:
                del at[i]
                continue
            to_step, to_rank, found = taken[i]
            cuts[i].append({"size": int(min(words, longest)), "step": step, "rank": rank, "to_step": to_step, "to_rank": to_rank})
            lacks[i], at[i] = words - found, (to_step, to_rank)
    return cuts, lacks


def choose(sizes: Sequence[int], low: float, high: int, wish: float) -> list[int]:
    """Positions of some ``sizes`` that sum up to between ``low`` and ``high``, as near to ``wish`` as possible.

    If no sum is in between, the largest below ``low``. Of equal sums, the one found first in the given order.
    """
    unit = max(1, -(-high // CELLS))
    cells = high // unit
    # Rounded up, so that no choice exceeds ``high``.
    steps = [min(cells, -(-size // unit)) if size <= high else cells + 1 for size in sizes]
    reached, last = np.zeros(cells + 1, bool), np.zeros(cells + 1, np.int32)
    reached[0] = True
    for i, step in enumerate(steps):
        if step <= cells:
            new = step + np.flatnonzero(reached[: cells + 1 - step] & ~reached[step:])
            reached[new], last[new] = True, i
    sums = np.flatnonzero(reached)
    cell = int(sums[np.lexsort((abs(sums * unit - wish), np.maximum(0, low - sums * unit)))[0]])
    chosen = []
    while cell:
        chosen.append(int(last[cell]))
        cell -= steps[chosen[-1]]
    return chosen


def _choose_large(docs: DataFrame, budget: dict[int, float]) -> dict[int, list[tuple]]:
    """The large documents to take of each source, as (rank, size, words with all repeated rows).

    They get their share of the source's words, or what the short documents cannot fill if that is more.
    """
    limits = few_rows(docs.sparkSession, [(i, b, LARGE * b) for i, b in budget.items()], "number int, budget double, short double")
    fits = docs.join(F.broadcast(limits), "number").where("size > 0 and size <= budget")
    sums = fits.groupBy("number").agg(F.sum("size").alias("all"), F.expr("coalesce(sum(size) filter (where size <= short), 0)").alias("short"))
    large = fits.where("size > short").groupBy("number", "rank", "size").agg(F.sum("size").alias("words"))
    large = large.withColumn("place", F.expr("row_number() over (partition by number order by rank, size)"))
    found: dict[int, list[tuple]] = {i: [] for i in budget}
    for r in large.where(F.col("place") <= CHOICES).orderBy("number", "place").collect():
        found[r["number"]].append((r["rank"], r["size"], r["words"]))
    for r in sums.collect():
        i, words = r["number"], budget[r["number"]]
        wish = words * (r["all"] - r["short"]) / r["all"]
        found[i] = [found[i][x] for x in choose([x[2] for x in found[i]], words - r["short"], int(words), wish)]
    return found


def plan_mix(
    docs: DataFrame, key: str, text: str, source: str, weights: Sequence[float], share: float, most: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """The sizes and sampling keys of all documents, and one row per source with what to take of it.

    A source's row has its size, target, whole passes, and the sample: single
    large documents, and cuts, which hold documents up to ``size`` words between
    two places in the order of keys.
    """
    spark = docs.sparkSession
    space = Workspace(spark, "mix")
    slim = _keyed(docs.select(key, text, source), key, text, source, seed).withColumn("id", F.col(f"row.`{key}`")).drop("row")
    slim = space.save(slim, "sizes")
    sums = slim.groupBy("source").agg(F.sum("size").alias("words")).collect()
    sums = sorted(sums, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in sums]
    target = budgets(sizes, [weights[i % len(weights)] for i in range(len(sums))], share, most)
    passes = [int(t // s) if s else 0 for t, s in zip(target, sizes, strict=True)]
    names = few_rows(spark, [(r["source"], i) for i, r in enumerate(sums)], "source string, number int")
    numbered = slim.join(F.broadcast(names), slim["source"].eqNullSafe(names["source"])).drop("source")
    budget = {i: float(t - p * s) for i, (t, p, s) in enumerate(zip(target, passes, sizes, strict=True)) if s}
    cuts, lacks = _draw(numbered, budget, budget)
    single: dict[int, list[dict]] = {}
    short = {i: budget[i] for i, words in lacks.items() if words >= max(1, TOLERANCE * target[i])}
    if short:
        large = _choose_large(numbered, short)
        rest = {i: b - sum(words for _, _, words in large[i]) for i, b in short.items()}
        again, still = _draw(numbered, rest, {i: LARGE * b for i, b in short.items()})
        for i in short:
            if still[i] < lacks[i]:
                cuts[i], single[i] = again[i], [{"rank": rank, "size": size} for rank, size, _ in large[i]]
    cut = "size: bigint, step: bigint, rank: double, to_step: bigint, to_rank: double"
    rows = [
        (r["source"], s, float(t), p, single.get(i, []), cuts.get(i, []))
        for i, (r, s, t, p) in enumerate(zip(sums, sizes, target, passes, strict=True))
    ]
    kind = f"source_name string, source_size long, target double, passes int, single array<struct<rank: double, size: bigint>>, cuts array<struct<{cut}>>"
    return slim, few_rows(spark, rows, kind)


# How often the mix takes a document: the whole passes, and once more if it is in the sample.
COPIES = """passes + int(exists(single, d -> rank = d.rank and size = d.size) or exists(cuts, c -> size > 0 and size <= c.size
    and struct(step, rank) > struct(c.step, c.rank) and struct(step, rank) <= struct(c.to_step, c.to_rank)))"""


def mix_plan(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
) -> DataFrame:
    """Return (key, size, source_size, target, taken) for every document, all in words.

    Sources in code point order, null last, get the ``weights`` in turn and
    share ``share`` times all words. None gets more than ``most`` times its own.
    A null text has no words. Repeated rows have one sampling key and are taken
    or left together. Columns other than the three named ones are not read.
    """
    slim, plan = plan_mix(docs, key, text, source, weights, share, most, seed)
    return slim.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("source_name"))).select(
        F.col("id").alias(key), "size", "source_size", "target", (F.col("size") * F.expr(COPIES)).cast("long").alias("taken")
    )


def mixed(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 11,
) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as ``mix_plan`` takes it."""
    _, plan = plan_mix(docs, key, text, source, weights, share, most, seed)
    rows = _keyed(docs, key, text, source, seed).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("source_name")))
    return rows.select("row", F.explode(F.expr(f"array_repeat(0, {COPIES})"))).select("row.*")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document goes into a mix of the sources of ``documents``."""
    return mix_plan(read_table(spark, folder, "documents"))
