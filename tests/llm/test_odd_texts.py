"""Texts that are odd, in other languages or very long, and tables without rows. All are made up."""

from __future__ import annotations

import base64
import os
import textwrap
import time

import pytest
from pyspark.sql import functions as F

from tallyforge.llm.line_rules import LineRules, judge_text
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.page_text import extract_pages, main_text
from tallyforge.llm.pieces import encode_documents
from tallyforge.llm.preference import LIMIT, fit_quality_model, quality_score
from tallyforge.llm.secret_scan import find_secrets, redacted_text, scan_secrets
from tallyforge.llm.url_rules import UrlRule, judge_urls, rule_table

PARAGRAPHS = [" ".join(f"neighbourhood{k}x{i}" for i in range(40)) + "." for k in range(4)]


def test_line_of_a_no_break_space():
    text = "\n".join(textwrap.wrap(PARAGRAPHS[0], 72)[:-1]) + "\n \n" + PARAGRAPHS[1]
    assert judge_text(text, LineRules())["kept"]
    assert judge_text(" \n ", LineRules())["n_words"] == 2


@pytest.mark.parametrize("width", [25, 39, 72, 140, 300])
def test_text_wrapped_at_any_width_is_kept(width):
    short = [" ".join(f"word{i % 10}" if i % 4 else f"w{k}i{i}" for i in range(90)) + "." for k in range(4)]
    text = "\n\n".join(textwrap.fill(p, width) for p in short)
    judged = judge_text(text, LineRules(max_repeat_percent=100))
    assert judged["n_good_lines"] >= 0.95 * judged["n_lines"]


def test_paragraph_breaks_stay():
    text = "\n\n".join([PARAGRAPHS[0], "Home", PARAGRAPHS[1] + "\nLogin", PARAGRAPHS[2], "Imprint"])
    assert judge_text(text, LineRules())["clean_text"] == "\n\n".join(PARAGRAPHS[:3])


RUSSIAN = "Старый дом у реки стоял пустым уже много лет, и жители города говорили, что он никому не нужен. "
ITALIAN = "La vecchia casa vicino al fiume era vuota da molti anni e gli abitanti dicevano che nessuno la voleva. "
JAPANESE = "川のそばの古い家は何年も空き家で、町の人々は誰も欲しがらないと言っていた。" * 4


@pytest.mark.parametrize("story", [RUSSIAN, ITALIAN, JAPANESE])
def test_articles_in_other_languages(story):
    page = f"<nav>Menu</nav><div>{story}</div><div>{story}</div><div><a href=1>{story}</a></div><footer>x</footer>"
    assert main_text(page) == f"{story.strip()} {story.strip()}"


def test_linked_headline_and_items_of_an_article():
    page = "<article><h1><a href=/1>Old house</a></h1><p>It stood.</p><ul><li><a href=2>Plan</a></li></ul></article>"
    assert main_text(page) == "Old house It stood. Plan"


def test_quotes_in_tags():
    page = "<article><p title=\"a > b\">One</p><p title='it's 5\" tall'>two</p><a href=\"x>three</a> four</article>"
    assert main_text(page).startswith("One two")


KEY = base64.b64encode(bytes([0x30, 0x82, 0x40, 0x00, 0x02, 0x01, 0x00, 0x04, 0x82, 0x3F, 0xF9]) + bytes(37)).decode()


@pytest.mark.parametrize("judge, text", [
    (lambda text: judge_text(text, LineRules()), "\n".join([base64.b64encode(bytes(range(48))).decode()] * 80_000)),
    (main_text, "<p " * 1_700_000), (main_text, '<p class="a' * 450_000), (main_text, '<b x=">" ' * 550_000),
    (main_text, "<p " * 1_700_000 + ">"), (main_text, "<!-- " * 1_000_000), (main_text, "<script>" * 600_000),
    (find_secrets, "\n".join([KEY] * 70_000)), (find_secrets, "b3BlbnNzaC1rZXktdjEA" * 250_000),
    (find_secrets, "eyJhbGci" * 600_000)])
def test_time_grows_with_the_length(judge, text):
    """Some 5 MB each; work that grows with the square of the length would take hours."""
    start = time.process_time()
    judge(text)
    assert time.process_time() - start < 60


def test_public_keys_are_no_secrets():
    def value(tag: int, data: bytes) -> bytes:
        return bytes([tag, 0x81, len(data)]) + data

    number, names = value(2, bytes(range(1, 130))), value(0x30, bytes([6, 3, 42, 3, 4, 5, 0]))
    for parts, secret in (([names, value(3, bytes(120))], False), ([number, value(2, b"\1\0\1")], False),
                          ([names, names, value(3, bytes(100))], False), ([names, value(4, bytes(120))], True),
                          ([bytes([2, 1, 0]), names, value(4, bytes(100))], True)):
        text = base64.b64encode(value(0x30, b"".join(parts))).decode()
        assert bool([s for s in find_secrets(text) if s[0] == "der_key"]) == secret


def test_prose_after_secret_stays(spark):
    texts = {"The secret: friendship and patience.": None, "the Token: Friendship.": None,
             "password: hunter2hunter2": "[secret]", "secret = friendship": "[secret]",
             '"secret": "friendship"': '"[secret]"', "api_key: abcdEFGHijkl": "[secret]"}
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    got = [r[0] for r in rows.orderBy("n").select(redacted_text(F.col("text"))).collect()]
    assert got == [clean or text for text, clean in texts.items()]


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y")], "doc_id long, text string, features string")
    for labels in (spark.createDataFrame([], "doc_id long, quality int"),
                   spark.createDataFrame([(1, None), (9, 1)], "doc_id long, quality int")):
        model = fit_quality_model(docs, labels)
        assert [round(r[0], 9) for r in docs.select(quality_score(F.col("text"), model)).collect()] == [LIMIT] * 2
    none = docs.limit(0)
    folder = os.environ["TOKENIZER_DIR"]
    assert encode_documents(none, os.path.join(folder, "piece_bpe_32k.model")).count() == 0
    assert pack_documents(none, os.path.join(folder, "byte_bpe_50k.json")).count() == 0
    assert scan_secrets(none).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_pages(pages).count() == 0
    assert judge_urls(pages, rule_table(spark, [UrlRule("block", "net")])).count() == 0
