"""The document operators against plain statements of their rules, on small made-up rows."""

from __future__ import annotations

import os
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyforge.llm import near_copies
from tallyforge.llm.fingerprints import fingerprint, likeness
from tallyforge.llm.line_rules import LineRules, apply_line_rules
from tallyforge.llm.near_copies import group_near_copies
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.passages import remove_repeated_passages
from tallyforge.llm.pieces import decoded_text, encode_documents, sampled_pieces

WORDS = [f"w{i}" for i in range(4000)]


def sentence(start: int, count: int) -> str:
    return " ".join(WORDS[start:start + count])


# Null and empty texts, a null id, a repeated row, copies, edited copies and passages.
ROWS = [(1, sentence(0, 60)), (2, sentence(0, 60)), (3, sentence(0, 30) + " X " + sentence(31, 29)),
        (4, None), (5, ""), (6, " \n\t "), (7, "one two"), (8, "ONE  two\n"),
        (9, sentence(200, 20) + "\n" + sentence(10, 13) + "\n" + sentence(300, 20)),
        (9, sentence(200, 20) + "\n" + sentence(10, 13) + "\n" + sentence(300, 20)),
        (10, sentence(400, 5) + " " + sentence(12, 12)), (None, sentence(0, 60)),
        (11, sentence(1000, 3000)), (12, "x" * 50_000), (13, "a b " * 100)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", 7, "row", 1.5) for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, "
                                       "shard string, component double").repartition(3)


def removed_by_rule(rows, window=13):
    first = {}
    for i, text in rows:
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, 2**63), i if i is not None else 2**63 - 1)
    for i, text in rows:
        words = (text or "").split()
        cut = [False] * len(words)
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < (i if i is not None else 2**63 - 1):
                cut[k:k + window] = [True] * window
        yield i, len(words), sum(cut), tuple(w for w, gone in zip(words, cut) if not gone)


def test_repeated_passages(docs):
    got = remove_repeated_passages(docs)
    assert set(got.columns) == {*docs.columns, "n_removed"}
    found = Counter((r["doc_id"], r["n_words"], r["n_removed"], tuple((r["text"] or "").split()))
                    for r in got.collect())
    assert found == Counter(removed_by_rule(ROWS))
    assert {r["text"] for r in got.where("doc_id IN (4, 6)").collect()} == {None, " \n\t "}


def test_repeated_passages_any_alignment(spark):
    """A shared passage of exactly 13 words is found wherever it starts in either text."""
    rows = [(1, sentence(0, 40))] + [
        (2 + k, sentence(500 + 50 * k, k) + " " + sentence(k, 13) + " end") for k in range(14)]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["n_removed"] for r in got.collect()} == {1: 0} | {2 + k: 13 for k in range(14)}


def groups_by_rule(rows, percent=85):
    sets = []
    for i, text in rows:
        words = (text or "").lower().split()
        sets.append((i, {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()))
    group = {i: i for i, _ in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and 100 * len(a & b) >= percent * len(a | b):
                    low = min(group[i], group[j])
                    changed |= group[i] != group[j]
                    group[i] = group[j] = low
    return Counter((i, len(a), group.get(i), i is None or group[i] == i) for i, a in sets)


def test_near_copies(docs):
    got = Counter(tuple(r) for r in group_near_copies(docs).collect())
    assert got == groups_by_rule(ROWS)


def test_near_copies_that_are_only_alike_beside_the_centre(spark):
    """Copies of one text: some edits take others along, some chains pass no common centre."""
    base, rows = WORDS[:150], []
    for i in range(60):
        words = list(base)
        for k in range(i % 12):
            words[(7 * k + i // 12) % 150] = f"edit{k}-{i // 24}"
        rows.append((1000 - i, " ".join(words)))
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in got.collect()) == groups_by_rule(rows)


def test_near_copies_whose_bands_have_unlike_centres(spark, monkeypatch):
    """Made-up bands: each text shares any one of its bands with a few unlike texts, but two
    bands only with its copy."""
    def lines(shingles, bands, seed=11):
        number, place = shingles.min() % np.uint64(121), np.arange(bands, dtype=np.uint64) % np.uint64(11)
        return (number + number // np.uint64(11) * place) % np.uint64(11) + np.uint64(100) * place

    monkeypatch.setattr(near_copies, "band_values", lines)
    rows = [(i, sentence(90 * i, 80)) for i in range(40)]
    rows += [(100 + i, text + " end") for i, text in rows[10:30]]
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(tuple(r) for r in got.collect()) == groups_by_rule(rows)


def test_packing_keeps_every_token(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = [r.asDict() for r in pack_documents(docs, file, length=256, block_tokens=900).collect()]
    texts = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"] or 0, p["start"])):
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] <= 256
        texts.setdefault(p["doc_id"], []).extend(ids)
    for i, text in ROWS:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert Counter(texts[i]) == Counter(want * (2 if i == 9 else 1))
        assert i == 9 or texts[i] == want
    for sequence in {p["sequence_id"] for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256


def test_sampled_pieces_round_trip(docs, spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    odd = spark.createDataFrame([(20, "a  ▁b\n é日本 \U0001F600 "), (21, "\0")] + [
        (i, "the neighbourhood remembered everything " * 20) for i in (30, 31)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").unionByName(odd)
    got = encode_documents(texts, model).withColumn("again", decoded_text(F.col("ids"), model)).collect()
    assert all(r["again"] == (r["text"] or "") and r["lossless"] for r in got)
    ids = {r["doc_id"]: r["ids"] for r in got}
    rerun = {r["doc_id"]: r["ids"] for r in encode_documents(texts.repartition(5), model).collect()}
    assert ids == rerun
    assert ids[30] != ids[31], "each row draws its own segmentation"
    sharp = texts.select("doc_id", sampled_pieces(F.col("text"), F.lit(1), model, 0, 40.0)["ids"].alias("ids"))
    sharp = {r["doc_id"]: r["ids"] for r in sharp.collect()}
    assert sharp[30] == sharp[31] and len(sharp[30]) < len(ids[30])


def test_line_rules(spark):
    prose = "\n".join(sentence(13 * k, 13) + "." for k in range(12))
    rows = [(1, prose), (2, None), (3, "Too short."), (4, prose + "\nHome\nAll rights reserved."),
            (5, "\n".join(f"{w} | {w}b | {w}c | {w}d |" for w in WORDS[:30])), (6, "same again " * 60),
            (7, prose.upper().replace(".", "!!"))]
    got = {r["doc_id"]: r for r in apply_line_rules(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r["kept"]} == {1, 4}
    assert {i for i, r in got.items() if r["base_failed"]} == {2, 3, 6}
    assert got[4]["clean_text"] == got[1]["clean_text"] == prose
    assert got[6]["n_repeat_words"] == 120 and got[5]["n_symbols"] == 120
    repeated = apply_line_rules(spark.createDataFrame([(1, "a\n b\na\n\na ")], "doc_id long, text string")).first()
    assert (repeated["n_dup_lines"], repeated["word_chars"], repeated["n_words"]) == (1, 4, 4)


def test_wrapped_lines_are_judged_as_one_paragraph(spark):
    menu = "\nHome\nAbout us\nTerms and conditions\nContact\nNews of the week\nJobs\nPress\nShop"
    paragraphs = [" ".join(f"neighbourhood{k}x{i}" for i in range(30)) + "." for k in range(6)]
    wrapped = "\n\n".join(textwrap.fill(p, 72) for p in paragraphs)
    notice = textwrap.fill("We and all our partners everywhere use cookies to understand how visitors "
                           "use these pages.", 60)
    rows = [(1, wrapped), (2, wrapped + "\n" + menu), (3, wrapped + "\n\n" + notice)]
    for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        assert r["kept"] and r["clean_text"].split() == wrapped.split()


def test_boilerplate_terms_are_whole_words():
    for line in ("She found the catalog in the attic.", "They design upstairs.", "He will spread more butter."):
        assert LineRules().keeps_line(line, line)
    for line in ("Log in to go on.", "We use cookies.", "Unsubscribe here.", "Read more."):
        assert not LineRules().keeps_line(line, line)


def winnowed(text, gram=3, window=8):
    """Positions that winnowing selects, for any hash without ties between other runs."""
    words = (text or "").split()
    return len(words) - gram + 1 if len(words) >= gram else min(len(words), 1)


def test_fingerprints(docs):
    marks = docs.select("doc_id", "text", fingerprint(F.col("text")).alias("marks"))
    for r in marks.collect():
        places = sorted(2**31 - 1 - (m & (2**31 - 1)) for m in r["marks"])
        runs = winnowed(r["text"])
        assert len(places) > 0 if runs else not places
        if runs > 8:  # some place in every window of eight runs
            assert places[0] < 8 and places[-1] >= runs - 8
            assert max(np.diff(places)) <= 8
    passage = " " + sentence(600, 10) + " "
    pair = docs.limit(1).select(
        fingerprint(F.lit(sentence(700, 40) + passage + " u v")).alias("a"),
        fingerprint(F.lit("other start " + passage + sentence(800, 40))).alias("b"))
    near = pair.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("a"))).first()
    assert 0 < near[0] < 1 and near[1] == 1
    tied = docs.limit(1).select(fingerprint(F.lit("a b " * 5)).alias("a")).first()[0]
    assert max(2**31 - 1 - (m & (2**31 - 1)) for m in tied) >= 6, "the rightmost of equal hashes"


@pytest.mark.parametrize("apply", [remove_repeated_passages, group_near_copies, apply_line_rules])
def test_empty_table(spark, apply):
    assert apply(spark.createDataFrame([], "doc_id long, text string")).count() == 0
