"""Pages, URLs, secrets and quality scores on small made-up rows."""

from __future__ import annotations

import base64
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import preference
from tallyforge.llm.page_text import extract_pages, main_text
from tallyforge.llm.preference import fit_quality_model, quality_score
from tallyforge.llm.secret_scan import find_secrets, redact, scan_secrets
from tallyforge.llm.url_rules import UrlRule, judge_urls, rule_table

STORY = "The house by the river was old and the people of the town said that it was not for sale. "


def test_article_is_kept_whole():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>"
            "<nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>Fish &amp; chips</h1><p>One.<p><b>Two<br>three</b>\n\n four.</p>"
            "<script>var a='</p>';</script><aside>Related</aside><!-- hidden -->"
            "<form><label>Name</label></form><div id=comments><p>Nice!</p></div></article>"
            "<footer>&copy; us</footer>")
    assert main_text(page) == "Fish & chips One. Two three four."


def test_short_blocks_follow_their_neighbours():
    page = (f"<div>Login</div><div><a href=1>One</a> <a href=2>Two</a></div><div>{STORY}</div>"
            f"<div>He left.</div><div>{STORY}</div><div><a href=3>Next</a></div><div>Imprint</div>")
    assert main_text(page) == " ".join([STORY.strip(), "He left.", STORY.strip()])


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>{}</p></main><aside>Links</aside></div>",
    "<div class='has-sidebar'><article><p>{}</p></article><div class=sidebar>Links</div></div>",
    "<form id=aspnetForm><div class=menu>Home</div><article>{}<form><label>Name</label></form></article></form>",
    "<form id=aspnetForm><nav>Home</nav><div>{}</div><footer>Imprint</footer></form>",
    "<div class='page-widget'><main><div class='has-sidebar'><article>{}</article></div></main></div>",
    "<div class='has-sidebar'><article>{}</article><div class='comments-area'><article>Nice!</article></div></div>",
    "<div>{}</div><div class='comments-area'><article class='comment-body'>Nice!</article></div>",
    "<div>{}</div><aside><article>Other news</article></aside><div class=related><article>More</article></div>"])
def test_layout_around_the_article_is_no_furniture(page):
    assert main_text(page.format(STORY)) == STORY.strip()


def test_broken_pages(spark):
    pages = spark.createDataFrame(
        [(1, "u", None, 0), (2, "u", "", 0), (3, "u", "<p>a < b <p", 0), (4, "u", "<article>" + "x " * 9000, 0),
         (5, None, "</div></p><article><p title='>'>ok</p>", 0), (6, "u", "<" * 3000, 0)],
        "page_id long, url string, html string, text int")
    got = {r["page_id"]: r["text"] for r in extract_pages(pages).collect()}
    assert got[1] == got[2] == "" and got[5] == "ok" and len(got[4]) == 17999 and got[3].startswith("a < b")


def test_url_rules(spark):
    rules = rule_table(spark, [UrlRule("block", "net"), UrlRule("allow", "a.net", "/en/"),
                               UrlRule("block", "a.net", "/en/x"), UrlRule("block", "org", "/fr/"),
                               UrlRule("allow", "org", "/fr/")])
    urls = {"http://B.a.NET/en/1?q": ("a.net/en/", "allow"), "x://a.net/en/xyz": ("a.net/en/x", "block"),
            "http://za.net/en/": ("net/", "block"), "http://a.net?x": (None, "allow"),
            "http://a.com/en/": (None, "allow"), "a.net/en/": (None, "allow"), None: (None, "allow"),
            "http://w.org/fr/": ("org/fr/", "allow"), "http://w.org/f": (None, "allow"), "://": (None, "allow")}
    pages = spark.createDataFrame([(i, url, "p") for i, url in enumerate([*urls, None])],
                                  "page_id long, url string, path string")
    got = judge_urls(pages, rules).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == dict(enumerate([*urls.values(), (None, "allow")]))
    assert next(r for r in got if r["page_id"] == 0)[1:3] == ("b.a.net", "/en/1")
    assert {r["verdict"] for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def token(header: dict) -> str:
    return ".".join(base64.urlsafe_b64encode(part).decode().rstrip("=")
                    for part in (json.dumps(header).encode(), b'{"sub":"made up"}', b"not a signature"))


def test_secrets(spark):
    """All credentials here are made up for the test."""
    key = base64.b64encode(bytes([0x30, 0x25, 0x02, 0x01, 0x00, 0x04, 0x20]) + bytes(range(32))).decode()
    signed = token({"alg": "none"})
    texts = {
        'é api_key = "abcdefgh1"': [("assign", 2, 22)], "secret: short": [], "PassWord:12345678": [("assign", 0, 17)],
        "secret: token: abcdefghij": [], "AKIA" + "B" * 12: [("access", 0, 16)], "AKIA" + "B" * 11: [],
        "f" * 32 + "g": [("hex", 0, 32)], "f" * 31: [], f"see {signed} now": [("signed_token", 4, 4 + len(signed))],
        token({"typ": "x"}): [], f"x {key}": [("der_key", 2, 2 + len(key))], "A" * 64: [],
        "token=" + "0" * 40: [("assign", 0, 46), ("hex", 6, 46)], None: [], "": []}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in scan_secrets(docs).collect()}
    assert got == dict(enumerate(texts.values()))
    text = "a token=" + "0" * 40 + " b"
    assert redact(text, find_secrets(text)) == "a [secret] b"


def string(data: bytes) -> bytes:
    return len(data).to_bytes(4, "big") + data


def made_up_keys() -> dict[str, bytes]:
    """Bytes with the structure of keys, made up for the test."""
    number = bytes([0x02, 0x81, 0xC8]) + bytes(range(1, 201))
    body = bytes([0x02, 0x01, 0x00]) + number * 2
    ssh = b"openssh-key-v1\0" + string(b"none") * 2 + string(b"") + bytes([0, 0, 0, 1])
    return {"der_key": bytes([0x30, 0x82]) + len(body).to_bytes(2, "big") + body,
            "ssh_key": ssh + string(bytes(range(51))) + string(bytes(range(100, 250)))}


@pytest.mark.parametrize("kind", ["der_key", "ssh_key"])
def test_keys_are_found_however_they_are_written(kind):
    """All keys here are made up for the test."""
    plain = base64.b64encode(made_up_keys()[kind]).decode()
    lines = [plain[k:k + 64] for k in range(0, len(plain), 64)]
    bare = "\n".join(lines).rstrip("=")
    begin, end = "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"
    for before, key, after in [
            (begin + "\n", "\n".join(lines), "\n" + end), (begin + "\r\n", "\r\n".join(lines), "\r\n" + end),
            (f"key: |\n    {begin}\n    ", "\n    ".join(lines), f"\n    {end}\n"),
            (f'{{"private_key": "{begin}\\n', "\\n".join(lines), f'\\n{end}\\n"}}'),
            (begin, plain.replace("/", "\\/"), end), ("", bare, "\nwords of the next line"),
            ("", bare, "\nThis follows."), ("key=", bare.replace("+", "-").replace("/", "_"), " and more")]:
        text = before + key + after
        assert [s for s in find_secrets(text) if s[0] == kind] == [(kind, len(before), len(before + key))]
    assert not [s for s in find_secrets(plain[:200]) if s[0] == "der_key"]


def test_quality_model_on_held_out_texts(spark):
    random = np.random.default_rng(3)

    def text(good: bool) -> str:
        words = ["".join(random.choice(list("abcdefghij"), random.integers(2, 9))) for _ in range(80)]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q if i else None) for i, _, q in rows if i < 200], "doc_id long, quality int")
    for sample in (labels, labels.where("quality = 1")):
        model = fit_quality_model(docs, sample)
        got = {r[0]: r[1] for r in docs.select("doc_id", quality_score(F.col("text"), model)).collect()}
        assert len(got) == 402 and all(0 <= score <= 1 for score in got.values())
        if sample is labels:
            right = [(got[i] >= 0.3) == bool(q) for i, _, q in rows if i >= 200]
            assert np.mean(right) > 0.97


def test_every_labelled_document_is_in_a_pair(spark, monkeypatch):
    monkeypatch.setattr(preference, "LEAST_PAIRS", 1)
    for n_good, n_bad in ((60, 7), (7, 60)):
        rows = [(i, i < n_good, [float(i)]) for i in range(n_good + n_bad)]
        labelled = spark.createDataFrame(rows, "doc_id long, good boolean, features array<double>")
        pairs = [(int(better[0]), int(worse[0])) for better, worse in preference._pairs(labelled, n_good, n_bad).collect()]
        assert len(pairs) == 60
        assert {b for b, _ in pairs} == set(range(n_good))
        assert {w for _, w in pairs} == set(range(n_good, n_good + n_bad))
