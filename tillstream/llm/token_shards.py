"""Token ids of a corpus in binary shards, with constant-time access by document key.

A shard is two files. ``.ids`` is the raw payload: the little-endian ids of its
documents one after the other, ready for a memory map. ``.index.npz`` finds a
document in it: a minimal perfect hash gives every key of the shard its own
number below the count of keys, and arrays hold at that number a fingerprint of
the key, the first id and the row. The keys themselves are not stored; the
fingerprint turns a foreign key away.
"""

from __future__ import annotations

import io
import os
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from string import ascii_letters
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tables import Workspace, map_arrow
from tillstream.llm.textbytes import mix
from tillstream.session import run_folder
from tillstream.sources.tables import read_table

# Stands for a null key inside a shard.
NO_KEY = -(1 << 63)
# Encoded words that a task remembers.
REMEMBERED = 600_000
# Marks that a word may end in, each encoded apart from the letters before it.
ENDINGS = ".,;:!?*#$%&"
_ONE, _SIX, _LOW = np.uint64(1), np.uint64(6), np.uint64(63)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: levels of bits, each set where exactly one key fell.

    Keys that share a place go on to the next level. A key's number is the
    count of set bits before its own.
    """

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words, self.sizes = words, sizes
        counts = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        words, sizes = [], []
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            places = cls._places(keys, len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[places]]
        return cls(np.concatenate([np.zeros(0, "<u8"), *words]), np.array(sizes, np.int64))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; of a key that was not built in, any number or -1."""
        out, start = np.full(len(keys), -1), 0
        todo = np.arange(len(keys))
        for level, size in enumerate(self.sizes.tolist()):
            places = self._places(keys[todo], level, size) + start
            word, bit = self.words[places >> 6], (places & 63).astype(np.uint64)
            hit = (word >> bit & _ONE).astype(bool)
            below = np.bitwise_count(word & ((_ONE << bit) - _ONE)).astype(np.int64)
            out[todo[hit]] = (self.before[places >> 6] + below)[hit]
            todo, start = todo[~hit], start + size
        return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)


@lru_cache(maxsize=2)
def _tokenizer(path: str, changed: int):
    """The tokenizer of a file that was last changed at ``changed``, loaded once per process.

    A tokenizer remembers words in memory that the process never gets back, so a new one for each task would add up.
    """
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Encodes texts word by word, and each distinct word once.

    This needs a tokenizer that folds case, drops white space and never joins
    letters with punctuation, so the ids of a text are those of its parts. A
    tokenizer that gives other ids for a probe text is refused.

    Known words and their ids are Arrow arrays, which take a fraction of the memory of Python strings.
    """

    PROBE = "An Example, with\nSeveral (odd) words: caf\u00C9.. it's 42%!"

    def __init__(self, path: str, kind: str):
        self.tokenizer, self.kind = _tokenizer(path, os.stat(path).st_mtime_ns), kind
        self.model, self.splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        self._forget()
        if self.encode(self.PROBE) != self._whole(self.PROBE):
            raise ValueError(f"{path} joins words or keeps case; its texts cannot be encoded word by word")

    def _forget(self) -> None:
        self.words, self.ids, self.stems = pa.array([], pa.large_string()), pa.array([], pa.large_binary()), {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _letters(self, stem: str) -> bytes:
        """Ids of lower-case letters, straight from the model: there is nothing to normalise or to split."""
        parts = [stem] if stem.isascii() else [x for x, _ in self.splitter.pre_tokenize_str(stem)]
        return np.array([token.id for part in parts for token in self.model.tokenize(part)], self.kind).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a word with other characters than ASCII letters."""
        stem = word.rstrip(ENDINGS)
        # Letters are folded one by one, without regard to their neighbours. Some leave a mark that joins what follows.
        lower = "".join(map(str.lower, stem))
        letters = stem.isalpha() and lower.isalpha() and is_normalized("NFC", stem)
        part = lower if letters else word
        found = self.stems.get(part)
        if found is None:
            self.stems[part] = found = self._letters(part) if letters else self._whole(part)
        return found + self._word(word[len(stem) :]) if letters and len(stem) < len(word) else found

    def _learn(self, words: pa.Array) -> None:
        """Encode words that are new, and remember them."""
        ids, ends = bytearray(), [0]
        for word in words.to_numpy(zero_copy_only=False).tolist():
            ids += self._letters(word) if word.isascii() and word.isalpha() else self._word(word)
            ends.append(len(ids))
        new = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(np.array(ends)), pa.py_buffer(ids)])
        self.words, self.ids = pa.concat_arrays([self.words, words]), pa.concat_arrays([self.ids, new])

    def _find(self, words: pa.Array) -> pa.Array:
        """Ids of each word as bytes."""
        if len(self.words) + len(self.stems) > REMEMBERED:
            self._forget()
        distinct = words.dictionary_encode()
        known = pc.index_in(distinct.dictionary, value_set=self.words)
        if known.null_count:
            self._learn(distinct.dictionary.filter(known.is_null()))
            known = pc.index_in(distinct.dictionary, value_set=self.words)
        return self.ids.take(known.take(distinct.indices))

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text. Arrow finds the distinct words, so Python handles a new word once, not at each place."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        places = split.flatten().dictionary_encode()
        words = places.dictionary
        stems = pc.utf8_rtrim(words, characters=ENDINGS)
        # Most words are ASCII letters with or without an ending. Their case and ending are taken off here.
        plain = pc.ascii_is_alpha(stems)
        heads = pc.if_else(plain, pc.ascii_lower(stems), words)
        tails = pc.if_else(plain, pc.ascii_ltrim(words, characters=ascii_letters), "")
        ids = self._find(pa.concat_arrays([heads, tails]))
        ids = pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))
        _, ends, data = ids.take(places.indices).buffers()
        ends = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()]
        return [data[a:b].to_pybytes() for a, b in pairwise(ends.tolist())]

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0]


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", kind: str = "<u2"
) -> DataFrame:
    """Encode every text, append ``end_id`` to it, and write shards in ascending key order; return their list.

    The list has (first_key, last_key, path, documents, ids), one row per shard.
    ``kind`` is the numpy type of a stored id. See ``WordEncoder``
    for the tokenizers that fit. A null text
    is empty and has only the end id. Null keys come first. Rows that share a
    key are stored next to each other in the order of their texts. A task that
    is run again writes files of a new name, and only those it reports are listed.
    """
    rows = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer, kind), np.array([end_id], kind).tobytes()
        system, root = _folder(folder)
        system.create_dir(root, recursive=True)
        path, keys, lengths = f"{root}/{uuid.uuid4().hex}", [], []
        with system.open_output_stream(f"{path}.ids") as out:
            for batch in batches:
                keys.append(batch["key"].to_numpy())
                for ids in encoder.encode_all(batch["text"]):
                    lengths.append(len(ids) // len(end) + 1)
                    out.write(ids + end)
        keys = np.concatenate([np.zeros(0, np.int64), *keys])
        if not len(keys):
            system.delete_file(f"{path}.ids")
            return
        ends = np.cumsum(lengths)
        distinct, first = np.unique(keys, return_index=True)
        distinct = distinct.view(np.uint64)
        table = PerfectHash.build(distinct)
        order = np.empty(len(distinct), np.int64)
        order[table.numbers(distinct)] = np.arange(len(distinct))
        buffer = io.BytesIO()
        np.savez(
            buffer, words=table.words, sizes=table.sizes, prints=fingerprints(distinct)[order], row=first[order],
            copies=np.diff(np.append(first, len(keys)))[order], starts=np.concatenate([[0], ends]),
        )
        with system.open_output_stream(f"{path}.index.npz") as out:
            out.write(buffer.getvalue())
        name = f"{folder.rstrip('/')}/{os.path.basename(path)}"
        yield pa.RecordBatch.from_pydict(
            {"first_key": keys[:1], "last_key": keys[-1:], "path": [name], "documents": [len(keys)], "ids": ends[-1:]}
        )

    return map_arrow(rows, write, "first_key long, last_key long, path string, documents long, ids long")


class Shard:
    """One shard opened for reading."""

    def __init__(self, path: str, kind: str):
        system, at = _folder(path)
        with system.open_input_file(f"{at}.index.npz") as file:
            parts = np.load(io.BytesIO(file.read()))
        self.table = PerfectHash(parts["words"], parts["sizes"])
        self.prints, self.row, self.copies, self.starts = (parts[x] for x in ("prints", "row", "copies", "starts"))
        self.payload, self.kind = system.open_input_file(f"{at}.ids"), np.dtype(kind)

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys each stored document answers, and the document's row in the shard."""
        keys = keys.view(np.uint64)
        number = self.table.numbers(keys)
        known = np.flatnonzero((number >= 0) & (self.prints[number] == fingerprints(keys)))
        copies = self.copies[number[known]]
        step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        return np.repeat(known, copies), np.repeat(self.row[number[known]], copies) + step

    def ids(self, row: int) -> np.ndarray:
        """The ids of one document, read from its place in the payload."""
        start, end = (int(x) * self.kind.itemsize for x in self.starts[row : row + 2])
        return np.frombuffer(self.payload.read_at(end - start, start), self.kind)


def read_documents(shards: DataFrame, keys: DataFrame, key: str = "doc_id", kind: str = "<u2") -> DataFrame:
    """Look up keys in written shards; return (key, start, n_tokens, ids) for each document stored under them.

    ``start`` counts the ids of all documents before it in the whole corpus.
    A key that was not written gives no row; one written more than once gives a
    row for each copy. The list of shards is on the driver: a row per shard.
    """
    listed = sorted(map(tuple, shards.select("first_key", "last_key", "path", "ids").collect()))
    before = np.concatenate([[0], np.cumsum([x[3] for x in listed])]).tolist()
    firsts = [x[0] for x in listed]
    wanted = keys.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key")).distinct()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, shard = -1, None
        for batch in batches:
            asked = batch["key"].to_numpy()
            places = np.array([bisect_right(firsts, x) - 1 for x in asked.tolist()], np.int64)
            for place in np.unique(places[places >= 0]).tolist():
                if place != now:
                    now, shard = place, Shard(listed[place][2], kind)
                some = asked[places == place]
                which, rows = shard.rows(some)
                for at in range(0, len(rows), 500):
                    ids = [shard.ids(r).astype("<u4") for r in rows[at : at + 500].tolist()]
                    found = some[which[at : at + 500]]
                    yield pa.RecordBatch.from_pydict({
                        key: pa.array(found, mask=found == NO_KEY),
                        "start": shard.starts[rows[at : at + 500]] + before[place],
                        "n_tokens": [len(x) for x in ids],
                        "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                    })

    # The keys are few bytes, but each stands for a document to read, so they stay in as many parts as shuffles have.
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = wanted.repartitionByRange(parts, "key").sortWithinPartitions("key")
    return map_arrow(ordered, read, f"`{key}` long, start long, n_tokens long, ids binary")


def token_digest(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write a corpus as token shards, read every document back, and return (key, start, n_tokens, ids_crc32).

    The checksum is over the ids as little-endian 32-bit integers. ``tokenizer``
    is the path of a tokenizer file, by default the word-level one in the
    folder that TOKENIZER_DIR names. See ``write_shards`` for nulls and repeats.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    listed = write_shards(docs, run_folder(spark, "token-shards"), tokenizer, end_id, key, text)
    shards = Workspace(spark, "token-shard-list").save(listed, "shards")
    return read_documents(shards, docs, key).select(key, "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of the token ids of every document."""
    return token_digest(read_table(spark, folder, "documents"))
