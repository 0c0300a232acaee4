"""Removal of passages that an earlier document already holds.

A word goes when some window of ``window`` consecutive words covers it and the
same word sequence also stands in a document with a smaller id. Windows are
judged on the texts as given.

Hashing and shuffling every window of a corpus costs a row per word. Instead,
only short anchors at the positions of a difference cover are compared first.
The cover {0, 1, 3} modulo 7 holds two members at every distance modulo 7, so
wherever two documents share a window, one of its first seven positions is a
cover position in both, and the anchor there (``window - 6`` words) is the same.
The windows around shared anchors are then extended to their full length and
compared by a 64-bit hash, which takes two different ones for equal about once in
10^19 comparisons.

Documents are grouped into shards by id. A shard sends each anchor and window
once, however many of its documents hold it, so a passage that stands in a
third of all documents arrives as one row per shard. The texts travel compressed,
since their one shuffle is among the largest.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.text import hash_runs, hash_words, words_of

PERIOD = 7
COVER = (0, 1, 3)
LAST_ID = 2**63 - 1
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


class ShardWords:
    """The words of a shard's documents as one sequence of hashes."""

    def __init__(self, docs: pa.Table):
        self.ids = docs["id_order"].to_numpy()
        unpack = zstandard.ZstdDecompressor().decompress
        self.texts = [text and unpack(text) for text in docs["text"].to_pylist()]
        words = [words_of(text) for text in self.texts]
        self.counts = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.counts) - self.counts
        self.hashes = hash_words(list(chain.from_iterable(words)))
        self.doc = np.repeat(np.arange(len(words)), self.counts)
        self.position = np.arange(len(self.hashes)) - self.starts[self.doc]
        self.left = self.counts[self.doc] - self.position

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Word positions and hashes of the anchors of documents that hold a window."""
        length = window - PERIOD + 1
        hashes = hash_runs(self.hashes, length)
        at = np.flatnonzero(np.isin(self.position % PERIOD, COVER)[:len(hashes)]
                            & (self.left[:len(hashes)] >= length)
                            & (self.counts[self.doc[:len(hashes)]] >= window))
        return at, hashes[at] >> np.uint64(16)  # 48 bits do: anchors only narrow the search

    def windows(self, window: int, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the windows that start at most six words
        before one of the given ``anchors``."""
        at, hashes = self.anchors(window)
        near = np.zeros(len(self.hashes) + PERIOD, np.int64)
        near[at[np.isin(hashes, anchors)] + 1] = 1
        near = np.cumsum(near)
        hashes = hash_runs(self.hashes, window)
        n = len(hashes)
        found = np.flatnonzero((near[PERIOD:PERIOD + n] > near[:n]) & (self.left[:n] >= window))
        return found, hashes[found]


def _by_hash(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes, with the least and the greatest of the ids that have each."""
    if not len(hashes):
        return hashes, ids, ids
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    starts = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    return hashes[starts], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)


def _shard_of(docs: pa.Table, rows: int) -> np.ndarray:
    return np.full(rows, docs["shard"][0].as_py() if rows else 0, np.int32)


def _shard_anchors(window: int):
    def emit(docs: pa.Table) -> pa.Table:
        shard = ShardWords(docs)
        at, hashes = shard.anchors(window)
        hashes, first, last = _by_hash(hashes, shard.ids[shard.doc[at]])
        return pa.table({"shard": _shard_of(docs, len(hashes)), "anchor": hashes.view(np.int64),
                         "several": first != last})
    return emit


def _shard_windows(window: int):
    def emit(docs: pa.Table, anchors: pa.Table) -> pa.Table:
        shard = ShardWords(docs)
        at, hashes = shard.windows(window, anchors["anchor"].to_numpy().view(np.uint64))
        hashes, first, last = _by_hash(hashes, shard.ids[shard.doc[at]])
        return pa.table({"shard": _shard_of(docs, len(hashes)), "hash": hashes.view(np.int64),
                         "first_id": first, "spread": last - first})
    return emit


def cut_words(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the words marked in ``removed`` and the white space after each."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([0], removed, [0])).astype(np.int8)))
    kept, at = [], 0
    for begin, end in zip(edges[::2], edges[1::2]):
        kept.append(text[at:starts[begin]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def _shard_texts(window: int):
    def emit(docs: pa.Table, repeated: pa.Table) -> pa.Table:
        shard = ShardWords(docs)
        removed = np.zeros(len(shard.hashes), bool)
        if repeated.num_rows and len(removed):
            hashes = hash_runs(shard.hashes, window)
            known = repeated["hash"].to_numpy().view(np.uint64)
            order = np.argsort(known, kind="stable")
            row = order[np.minimum(np.searchsorted(known[order], hashes), len(known) - 1)]
            n = len(hashes)
            again = ((known[row] == hashes)
                     & (repeated["first_id"].to_numpy()[row] < shard.ids[shard.doc[:n]])
                     & (shard.left[:n] >= window))
            change = np.zeros(len(removed) + 1, np.int64)
            change[:n] += again
            change[window:window + n] -= again
            removed = np.cumsum(change)[:-1] > 0
        gone = np.concatenate(([0], np.cumsum(removed)))
        n_removed = gone[shard.starts + shard.counts] - gone[shard.starts]
        texts = [cut_words(text, removed[start:start + count]) if cut else text
                 for text, start, count, cut in
                 zip(shard.texts, shard.starts, shard.counts, n_removed)]
        return pa.table({"row": docs["row"], "text": pa.array(texts, pa.binary()),
                         "n_words": shard.counts, "n_removed": n_removed})
    return emit


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` (doc_id, text and any others) with each repeated passage cut out.

    Adds ``n_words`` (words given) and ``n_removed``; columns of these names in
    ``docs`` are replaced. A null or empty text has no words and stays as it is.
    Rows that share a doc_id never remove words from each other; a null doc_id
    counts as the largest id. ``window`` is at least 8 words.
    """
    if window < PERIOD + 1:
        raise ValueError(f"window must be at least {PERIOD + 1} words")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    id_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))

    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor(level=3).compress
        return pa.array([text and pack(text) for text in texts.to_pylist()], pa.binary())

    rows = docs.select(
        F.pmod(F.xxhash64(id_order), F.lit(4 * partitions)).cast("int").alias("shard"),
        id_order.alias("id_order"), compressed(F.col("text").cast("binary")).alias("text"),
        F.struct(*kept).alias("row"))
    words = rows.groupBy("shard")  # one shuffle of the texts serves all three passes

    of_anchor = Window.partitionBy("anchor")
    anchors = (words.applyInArrow(_shard_anchors(window), "shard int, anchor long, several boolean")
               .withColumn("shards", F.count(F.lit(1)).over(of_anchor))
               .where((F.col("shards") > 1) | F.col("several")).select("shard", "anchor"))

    of_window = Window.partitionBy("hash")
    repeated = (words.cogroup(anchors.groupBy("shard"))
                .applyInArrow(_shard_windows(window),
                              "shard int, hash long, first_id long, spread long")
                .withColumn("last_id", F.col("first_id") + F.col("spread"))
                .withColumn("first_id", F.min("first_id").over(of_window))
                .where(F.col("first_id") < F.col("last_id")).drop("last_id", "spread"))

    row_type = rows.schema["row"].dataType.simpleString()
    cleaned = words.cogroup(repeated.groupBy("shard")).applyInArrow(
        _shard_texts(window), f"row {row_type}, text binary, n_words long, n_removed long")
    return cleaned.select(
        *[F.col("row").getField(c).alias(c) if c != "text" else F.col("text").cast("string").alias(c)
          for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
