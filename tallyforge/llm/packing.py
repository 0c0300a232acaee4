"""Documents cut and packed into training sequences with little padding.

Each text becomes token ids with an end id behind them. Documents longer than a
sequence are first cut into full windows. The rest is packed by best fit, the
longest piece first: each piece goes to the open sequence with the least room
that still holds it.

Each task packs the documents it reads, a block at a time, and keeps sequences
open across blocks, so nothing is shuffled, a task holds one block, and a task
that runs again gives the same sequences.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE cuts a text into words before it merges bytes.
WORD_PATTERN = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|"
                r"\s++$|\s+(?!\S)|\s")


def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizers`` JSON file, run by ``tiktoken``.

    Both give the same ids; this one takes about a sixth of the time. The file
    writes each byte as a character: printable Latin-1 characters stand for
    themselves, the other bytes follow from code point 256 in byte order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    bytes_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(bytes_of.__getitem__, token)): rank
             for token, rank in stored["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Little-endian 32-bit ids of ``text``; special tokens are read wherever they stand."""
    ids = encoding.encode_to_numpy(text, allowed_special="all", disallowed_special=())
    return ids.astype("<u4", copy=False).tobytes()


class OpenSequences:
    """Unfilled sequences, found by their remaining room.

    A segment tree over the possible amounts of room holds in each node whether
    some sequence below it is open, so the tightest fit takes one walk up and down.
    """

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` among the open sequences."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of ``length`` tokens."""
        room = self.tightest(length)
        if room is None:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        else:
            sequence = self.open[room].pop()
            self._change(room, -1)
        if room > length:
            self.open[room - length].append(sequence)
            self._change(room - length, 1)
        return sequence, self.capacity - room


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                    ("offset", pa.int64()), ("ids", pa.binary())])


def pack_block(doc_ids: list, tokens: list[bytes], sequences: OpenSequences) -> pa.RecordBatch:
    """One row for each piece of the given documents, placed in ``sequences``."""
    full = sequences.capacity
    pieces = [(min(full, len(ids) // 4 - start), doc, start)
              for doc, ids in enumerate(tokens) for start in range(0, len(ids) // 4, full)]
    pieces.sort(key=lambda piece: -piece[0])
    rows = [(doc_ids[doc], start, length, len(tokens[doc]) // 4, *sequences.place(length),
             tokens[doc][4 * start:4 * (start + length)]) for length, doc, start in pieces]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), PIECES)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
                   block_tokens: int = 4_000_000) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text), each with its place and its token ids.

    ``start`` counts the document's tokens before the piece, ``offset`` those before
    it in its sequence; ``ids`` holds little-endian 32-bit ids. A null or empty text
    has the end id alone. Sequence ids are unique, not consecutive.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_file)
        sequences = OpenSequences(length, TaskContext.get().partitionId() << 40)
        ids, tokens, held = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids += part.column(0).to_pylist()
                new = [encode(encoding, text or "") + end for text in part.column(1).to_pylist()]
                tokens += new
                held += sum(map(len, new)) // 4
                if held >= block_tokens:
                    yield pack_block(ids, tokens, sequences)
                    ids, tokens, held = [], [], 0
        if ids:
            yield pack_block(ids, tokens, sequences)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, "
              "offset long, ids binary")
