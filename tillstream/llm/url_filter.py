"""Decide which URLs to keep by host and path rules, and by a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of the host
and the path, trained from a small table of labelled URLs. It reads the URL
alone, so a page can be turned away before it is fetched.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import textbytes as tb
from tillstream.llm.tables import map_arrow
from tillstream.sources.tables import read_table

# (verdict, host, path): a rule holds for the host and all its subdomains, and for paths that start with its path.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Labelled (host, path) pairs, made up: names as advertising, gambling, adult and pharmacy sites use them, and ordinary ones.
BLOCKED = """
cheap-pills.test/buy  pills-online.test/order  best-pharmacy-deals.test/viagra  meds-discount.test/cheap  rx-cheap.test/pills
casino-royal.test/play  online-casino.test/bonus  win-casino.test/slots  free-bets.test/odds  sport-bets.test/free-bet  poker-win.test/jackpot
adult-video.test/watch  adult-cams.test/live  xxx-tube.test/free  hot-adult.test/x  sexy-chat.test/adult
spam-links.test/farm  link-farm.test/seo  seo-spam.test/backlinks  content-farm.test/a  spam-mail.test/list
ads-network.test/click  track-ads.test/pixel  ad-tracker.test/track  click-track.test/ads  popup-ads.test/serve
fast-loans.test/payday  payday-loan.test/apply  get-rich-quick.test/now  crypto-doubler.test/free  free-prize.test/win
"""
ALLOWED = """
en.encyclopedia.test/wiki/Rain  www.dailynews.test/politics/2021  blog.gardener.test/en/roses  docs.library.test/manual/intro.html
www.university.test/research/physics  m.weather.test/de/berlin  museum.test/collection/42  forum.woodwork.test/thread/812
recipes.kitchen.test/soup  www.cityhall.test/services/permits  journal.medicine.test/articles/11  school.test/en/timetable
blog.traveller.test/fr/lyon  www.bookshop.test/history  archive.test/texts/letters  news.radio.test/es/cultura
www.hospital.test/departments  science.magazine.test/stars  mathnotes.test/algebra  m.orchestra.test/concerts
theatre.test/programme  www.railway.test/timetable  birdwatch.test/species/heron  blog.letters.test/en/100
open.code.test/project/readme  www.parliament.test/debates  cooking.test/en/bread.html  mountains.test/maps/7
www.history.test/en/rome  language.test/grammar  shop.furniture.test/chairs  atlas.test/rivers  observer.test/opinion/12
"""
BITS, GRAMS = 14, (3, 4, 5)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _buckets(hosts: pa.Array, paths: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, offsets and n-gram buckets of host and path together."""
    joined = pc.binary_join_element_wise("^", hosts, paths, "$", "")
    for part in tb.slices(joined):
        yield part.first, part.offsets, np.stack([tb.gram_buckets(part, n, BITS) for n in GRAMS])


def train(labelled: Sequence[tuple[str, str, int]], rounds: int = 600, rate: float = 8.0, strength: float = 1e-4) -> tuple[np.ndarray, float]:
    """Fit weights and a bias on (host, path, 1 for block) rows by gradient descent."""
    hosts, paths, y = (list(x) for x in zip(*labelled, strict=True))
    x = np.zeros((len(y), 1 << BITS))
    for first, offsets, buckets in _buckets(pa.array(hosts), pa.array(paths)):
        for row in range(len(offsets) - 1):
            seen = buckets[:, offsets[row] : offsets[row + 1]].ravel()
            x[first + row] = np.bincount(seen, minlength=1 << BITS) / np.sqrt(len(seen))
    y, w, b = np.array(y, float), np.zeros(1 << BITS), 0.0
    for _ in range(rounds):
        gap = 1 / (1 + np.exp(-(x @ w + b))) - y
        w -= rate * (x.T @ gap / len(y) + strength * w)
        b -= rate * gap.mean()
    return w, b


def seed_urls() -> list[tuple[str, str, int]]:
    """The built-in labelled table as (host, path, 1 for block).

    Every site is also given with common subdomains and page names, so that
    these say nothing about the label.
    """
    rows = []
    for text, label in ((BLOCKED, 1), (ALLOWED, 0)):
        for site in text.split():
            host, _, path = site.partition("/")
            for start, end in (("", ""), ("www.", "/12.html"), ("blog.", "/en/345"), ("m.", "/de/67"), ("", "/fr/8"), ("news.", "/es/910")):
                rows.append((start + host, f"/{path}{end}" if len(end) < 6 else end, label))
    return rows


def fitting_rule(rules: dict[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str | None, str | None]:
    """The longest rule that fits, and its verdict; ``rules`` has (path, verdict) by host."""
    best: tuple[int, str, str] | None = None
    while host:
        for start, verdict in rules.get(host, ()):
            if path.startswith(start) and (best is None or len(host + start) > best[0]):
                best = (len(host + start), host + start, verdict)
        host = host.partition(".")[2]
    return best[1:] if best else (None, None)


def judge_urls(
    pages: DataFrame, key: str = "page_id", url: str = "url", rules: Sequence[tuple[str, str, str]] = RULES,
    labelled: Sequence[tuple[str, str, int]] | None = None, threshold: float = 0.5,
) -> DataFrame:
    """Return (key, host, path, rule, verdict, block_score) for every row.

    The longest fitting rule decides. Without one, the URL is blocked if the
    classifier's ``block_score`` reaches ``threshold``. A null URL, or one without
    ``://``, has an empty host and path; no rule fits it, and it is allowed.
    Repeated rows give repeated results. Other columns of ``pages`` are not read.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))
    shared = pages.sparkSession.sparkContext.broadcast((by_host, *train(labelled or seed_urls())))
    kind = pages.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, bias = shared.value
        for batch in batches:
            score = np.zeros(batch.num_rows)
            for first, offsets, buckets in _buckets(batch["host"], batch["path"]):
                sums = tb.segment_sums(weights[buckets].sum(axis=0), offsets)
                score[first : first + len(sums)] = 1 / (1 + np.exp(-(sums / np.sqrt(len(GRAMS) * np.diff(offsets)) + bias)))
            hosts, paths = batch["host"].to_pylist(), batch["path"].to_pylist()
            found = [fitting_rule(known, h, p) for h, p in zip(hosts, paths, strict=True)]
            verdicts = [v or ("block" if s >= threshold and (h or p) else "allow") for (_, v), s, h, p in zip(found, score, hosts, paths, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["host"], batch["path"], pa.array([r for r, _ in found], pa.string()), pa.array(verdicts, pa.string()), pa.array(score)],
                [key, "host", "path", "rule", "verdict", "block_score"],
            )

    parts = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return map_arrow(parts, run, f"`{key}` {kind}, host string, path string, rule string, verdict string, block_score double")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each URL of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"))
