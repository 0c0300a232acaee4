"""Sampled subword segmentations that decode back to the exact text.

Every way to write a text in vocabulary pieces is a path through a lattice.
Forward filtering sums the probability of all paths up to each character;
backward sampling then draws one path from the end, each with its exact
probability. The draws depend on a row's key and the place in its text alone, so
a row has the same segmentation in every run, whatever partition it is in.

A piece holds spaces only at its start, so the lattice of a text falls into one
for each word with the spaces before it. Each distinct word of some hundred rows is
filtered once, and all of their words are sampled together.

Characters without a piece are written in byte pieces. As usual for these
vocabularies, one space is put before the text and taken off again by decoding.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.text import mix

WORD = re.compile(r" *[^ ]+| +")
CHARACTERS_AT_ONCE = 2_000_000  # of the texts sampled together; bounds a task's memory
SPACE = "▁"  # how the vocabulary writes a space


class PieceSampler:
    """Samples segmentations with the vocabulary of a SentencePiece BPE model.

    Such a model ranks its pieces by frequency but stores no probabilities; they
    are taken from Zipf's law, one over the rank. ``sharpness`` above 1 favours
    the likeliest segmentations, below 1 evens them out.
    """

    def __init__(self, model_file: str, sharpness: float = 1.0):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.size = model.get_piece_size()
        self.bytes_of: list[bytes] = [b""] * self.size
        self.byte_ids = np.zeros(256, np.int32)
        norm = np.log(np.sum(1 / np.arange(1, self.size + 1)))
        chance, pieces = [], {}
        for number in range(self.size):
            piece = model.id_to_piece(number)
            chance.append(-sharpness * (np.log(max(1 - model.get_score(number), 1)) + norm))
            if model.is_byte(number):
                value = int(piece[3:5], 16)
                self.byte_ids[value], self.bytes_of[number] = number, bytes([value])
            elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
                text = piece.replace(SPACE, " ")
                if " " in text.lstrip(" "):
                    raise ValueError(f"piece {piece!r} crosses a word boundary")
                self.bytes_of[number] = text.encode()
                pieces[text] = number
        self.chance = np.array([*chance, -30.0])  # the last: a character in byte pieces
        self._build_trie(pieces)

    def _build_trie(self, pieces: dict[str, int]) -> None:
        """Prefixes of all pieces; a step is found by (prefix, next character)."""
        prefixes = {"": 0}
        for text in pieces:
            for end in range(1, len(text) + 1):
                prefixes.setdefault(text[:end], len(prefixes))
        steps = sorted((prefixes[text[:-1]] << 21 | ord(text[-1]), number)
                       for text, number in prefixes.items() if text)
        self.step_key = np.array([step[0] for step in steps] + [2**62])
        self.step_to = np.array([step[1] for step in steps] + [0])
        self.piece_at = np.array([pieces.get(text, -1) for text in prefixes])

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """First and last character and piece of every piece that the words hold, and
        how many shorter pieces end at the same character.

        A character that is no piece itself gets a number beyond the vocabulary.
        """
        found, ending = [], np.zeros(len(codes), np.int64)
        at, prefix, length = np.arange(len(codes)), np.zeros(len(codes), np.int64), 0
        while len(at):
            step = prefix << 21 | codes[at + length]
            row = np.searchsorted(self.step_key, step)
            known = self.step_key[row] == step
            at, prefix = at[known], self.step_to[row[known]]
            piece = self.piece_at[prefix]
            whole = piece >= 0
            last = at[whole] + length
            found.append((at[whole], last, piece[whole], ending[last]))
            ending[last] += 1
            if not length:
                lacking = np.ones(len(codes), bool)
                lacking[at[whole]] = False
                lacking = np.flatnonzero(lacking)
                found.append((lacking, lacking, self.size + codes[lacking], ending[lacking]))
                ending[lacking] += 1
            length += 1
            longer = left[at] > length
            at, prefix = at[longer], prefix[longer]
        return tuple(np.concatenate(column) for column in zip(*found))

    def _lattice(self, words: list[str]) -> tuple[np.ndarray, ...]:
        """Filter all words forward. Gives the last node of each word, the first edge
        into each node and, sorted by target node, each edge's share, source node
        (-1: the start) and piece.

        A node stands behind a character; nodes are numbered by their place in the
        word, so that sources come first. The share is that of the target's
        probability which this edge and those before it hold.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(lengths)
        place = np.arange(len(codes)) - np.repeat(ends - lengths, lengths)
        node = np.empty(len(codes), np.int64)
        node[np.argsort(place, kind="stable")] = np.arange(len(codes))

        first, last, piece, rank = self._edges(codes, np.repeat(lengths, lengths) - place)
        target = node[last]
        group = np.concatenate(([0], np.cumsum(np.bincount(target, minlength=len(codes)))))
        order = np.empty(len(target), np.int64)
        order[group[target] + rank] = np.arange(len(target))
        first, target, piece, rank = first[order], target[order], piece[order], rank[order]
        source = np.where(place[first] > 0, node[first - 1], -1)
        chance = self.chance[np.minimum(piece, self.size)]
        total = np.zeros(len(codes) + 1)  # logarithms; the last one belongs to source -1
        level = np.concatenate(([0], np.cumsum(np.bincount(place)))) if len(codes) else [0]
        for low, high in zip(level[:-1], level[1:]):
            begin, end = group[low], group[high]
            starts = group[low:high] - begin
            chance[begin:end] += total[source[begin:end]]
            top = np.maximum.reduceat(chance[begin:end], starts)
            size = np.diff(np.append(starts, end - begin))
            total[low:high] = top + np.log(np.add.reduceat(
                np.exp(chance[begin:end] - np.repeat(top, size)), starts))
        share = np.exp(chance - total[target])
        for k in range(1, rank.max() + 1):  # add up within each node alone
            at = np.flatnonzero(rank == k)
            share[at] += share[at - 1]
        share[group[1:] - 1] = 1.0
        return node[ends - 1], group, share, source, piece

    def sample(self, texts: list[str], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of ids of each text."""
        rows = [WORD.findall(" " + text) if text else [] for text in texts]
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        number = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(rows)))}
        if not number:
            return np.zeros(0, np.int32), counts
        ends, group, share, source, piece = self._lattice(list(number))
        node = ends[np.fromiter(map(number.__getitem__, chain.from_iterable(rows)),
                                np.int64, counts.sum())]
        text = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(node)) - np.repeat(np.cumsum(counts) - counts, counts)
        state = mix(mix(seeds)[text] + place.astype(np.uint64))
        word, found, steps = np.arange(len(node)), [], np.zeros(len(node), np.int64)
        while len(word):
            draw = (mix(state[word] + np.uint64(len(found))) >> np.uint64(11)) * 2.0**-53
            edge = group[node]
            behind = np.flatnonzero(share[edge] <= draw)
            while len(behind):
                edge[behind] += 1
                behind = behind[share[edge[behind]] <= draw[behind]]
            found.append((word, piece[edge]))
            steps[word] += 1
            node = source[edge]
            word, node = word[node >= 0], node[node >= 0]
        ids, end = np.empty(steps.sum(), np.int64), np.cumsum(steps) - 1
        for step, (word, drawn) in enumerate(found):
            ids[end[word] - step] = drawn
        return self._spell(ids, np.bincount(text, steps, len(texts)).astype(np.int64))

    def _spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Write characters that have no piece as the ids of their UTF-8 bytes."""
        beyond = np.flatnonzero(ids >= self.size)
        spelled = [chr(code).encode() for code in (ids[beyond] - self.size).tolist()]
        width = np.ones(len(ids), np.int64)
        width[beyond] = list(map(len, spelled))
        row = np.repeat(np.arange(len(counts)), counts)
        wide = np.repeat(ids, width)
        wide[np.repeat(ids >= self.size, width)] = self.byte_ids[
            np.frombuffer(b"".join(spelled), np.uint8)]
        return wide.astype(np.int32), np.bincount(row, width, len(counts)).astype(np.int64)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of rows of ids that stand one behind the other and end at ``ends``."""
        spelled = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        lengths = np.fromiter(map(len, self.bytes_of), np.int64, self.size)
        begins, width = np.cumsum(lengths) - lengths, lengths[ids]
        behind = np.concatenate(([0], np.cumsum(width)))
        text = spelled[np.repeat(begins[ids] - behind[:-1], width) + np.arange(behind[-1])].tobytes()
        stops = behind[ends].tolist()
        return [text[start + 1:stop].decode() for start, stop in zip([0, *stops], stops)]


def _seeds(keys: pa.Array, seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(str(key), seed) for key in keys.to_pylist()),
                       np.uint64, len(keys))


def sampled_pieces(text: Column, key: Column, model_file: str, seed: int = 0,
                   sharpness: float = 1.0) -> Column:
    """A struct for each text: its piece ``ids``, sampled by ``key``, and ``lossless``,
    whether they decode to the exact text. A null or empty text has no ids.

    Rows with the same key and text get the same ids. Decoding takes place beside the
    sampling, so the ids need no second pass through Python to be checked.
    """
    samplers: dict[str, PieceSampler] = {}

    @F.arrow_udf("struct<ids:array<int>,lossless:boolean>")
    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        if model_file not in samplers:
            samplers[model_file] = PieceSampler(model_file, sharpness)
        sampler, seeds = samplers[model_file], _seeds(keys, seed)
        ids, counts, lossless, begin = [np.zeros(0, np.int32)], [[0]], [], 0
        for end in _part_ends(texts):
            part = [text or "" for text in texts.slice(begin, end - begin).to_pylist()]
            drawn, lengths = sampler.sample(part, seeds[begin:end])
            lossless += map(str.__eq__, part, sampler.decode(drawn, np.cumsum(lengths)))
            ids.append(drawn)
            counts.append(lengths)
            begin = end
        ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids), pa.int32())),
             pa.array(lossless, pa.bool_())], ["ids", "lossless"])
    # Else each field of the struct would sample every text again.
    return encode.asNondeterministic()(text, key.cast("string"))


def _part_ends(texts: pa.Array) -> list[int]:
    """Where to cut ``texts`` into parts of about ``CHARACTERS_AT_ONCE``."""
    held = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    part = held // CHARACTERS_AT_ONCE
    return [*(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(texts)]


def decoded_text(ids: Column, model_file: str) -> Column:
    """The text of a column of piece ids; null stays null."""
    samplers: dict[str, PieceSampler] = {}

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        if model_file not in samplers:
            samplers[model_file] = PieceSampler(model_file)
        parts = []
        for at in range(0, len(rows), 1000):
            part = rows.slice(at, 1000)
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)
            texts = samplers[model_file].decode(part.flatten().to_numpy(), np.cumsum(counts))
            parts += [text if known else None for text, known in zip(texts, part.is_valid().to_pylist())]
        return pa.array(parts, pa.string())
    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text) with the sampled piece ids of each text in ``ids``, and
    in ``lossless`` whether they decode to the exact text."""
    return docs.select("doc_id", "text", sampled_pieces(
        F.col("text"), F.col("doc_id"), model_file, seed).alias("pieces")).select(
        "doc_id", "text", "pieces.*")
