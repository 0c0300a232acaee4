"""Quality rules that judge a text line by line before they judge it as a whole.

Each line is tested for three faults: it lacks sentence punctuation, it is
navigation or mark-up rather than prose, or it is boilerplate. Faulty lines are
removed, and a document that loses too much of its text is rejected. Before
that, a document fails at once when it is too short or mostly repeats itself.

Text wrapped at a fixed width has sentences that run over several lines. Such
lines are judged by the length, end mark and wording of the whole run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.text import hash_runs, hash_words, words_of

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS, CLOSERS = frozenset(".!?…:;。！？"), "\"'”’»)]"
# Notices that sites and licences put on many pages, in four languages.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|released under the|terms of (?:use|service)|privacy policy|"
    r"cookies?|(?:un)?subscribe|sign up|log ?in|click here|read more|javascript|"
    r"tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)\b", re.IGNORECASE)


# Usual widths at which texts are wrapped. At others only evenly filled lines of several
# words count as wrapped: shorter ones are lists otherwise, longer ones paragraphs.
WRAP_WIDTHS = range(40, 133)
WORDS_IN_WRAPPED_LINE = 3


def ends_sentence(line: str) -> bool:
    return line.rstrip().rstrip(CLOSERS)[-1:] in SENTENCE_ENDS


def goes_on(line: str, following: str, width: int) -> bool:
    """True if ``line`` has no end mark and the next word wouldn't have fitted."""
    first = following.split(maxsplit=1)[:1]  # none if there are only odd white-space characters
    return bool(first) and not ends_sentence(line) and len(line.rstrip()) + 1 + len(first[0]) > width


def is_wrapped(block: list[str], width: int) -> bool:
    """True if the lines up to a blank one seem to be wrapped at ``width``."""
    if width in WRAP_WIDTHS:
        return True
    open_lines = [pair for pair in zip(block, block[1:]) if not ends_sentence(pair[0])]
    filled = sum(goes_on(line, following, width) for line, following in open_lines)
    return (sum(len(line.split()) for line in block) >= WORDS_IN_WRAPPED_LINE * len(block)
            and 10 * filled >= 9 * len(open_lines))


def wrapped_runs(lines: list[str]) -> list[str]:
    """For each line the text it is part of: its run of wrapped lines, or itself.

    The width is that of the lines around a line, up to a blank one; a tenth of them may
    be longer, as unbreakable words and headings are.
    """
    runs: list[str] = []
    block: list[str] = []
    for line in [*lines, ""]:
        if line.strip(WHITE_SPACE):
            block.append(line)
            continue
        lengths = sorted(len(line.rstrip()) for line in block)
        width = lengths[-1 - len(block) // 10] if block else 0
        wrapped, start = is_wrapped(block, width), 0
        for at, part in enumerate(block, 1):
            if at < len(block) and wrapped and goes_on(part, block[at], width):
                continue
            runs += [" ".join(block[start:at])] * (at - start)
            start = at
        block = []
    return runs


@lru_cache(2)
def words_and_end(run: str) -> tuple[int, bool]:
    """Number of words of a run and whether it has an end mark, worked out once for all its lines."""
    return len(run.split()), ends_sentence(run)


def without_lines(lines: list[str], good: list[bool]) -> str:
    """The good ones of ``lines``, with the blank lines between paragraphs.

    ``good`` has a verdict for each line that isn't blank. Where a whole paragraph goes,
    the blank line behind it goes too.
    """
    kept, gap, verdicts = [], True, iter(good)
    for line in lines:
        blank = not line.strip(WHITE_SPACE)
        if blank and not gap or not blank and next(verdicts):
            kept.append(line)
            gap = False
        elif not blank:  # a removed line: the next blank one stays only after text
            gap = not kept or not kept[-1].strip(WHITE_SPACE)
    while kept and not kept[-1].strip(WHITE_SPACE):
        kept.pop()
    return "\n".join(kept)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; the shares are of a line's or a document's words."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_words: float = 0.3
    max_shouted_words: float = 0.5
    prose_words: int = 12
    boilerplate_words: int = 25
    min_kept_words: float = 0.5

    def keeps_line(self, line: str, run: str) -> bool:
        """True for a line of prose, given the run of wrapped lines that it is part of.

        A long run needs no end mark: it may be cut off.
        """
        words = line.split()
        marked = sum(word[-1] in SYMBOLS or word[0] in SYMBOLS for word in words)
        if marked > self.max_symbol_words * len(words):
            return False
        shouted = sum(len(word) > 1 and word.isupper() for word in words)
        if len(words) > 3 and shouted > self.max_shouted_words * len(words):
            return False
        run_words, ended = words_and_end(run)
        if run_words <= self.boilerplate_words and BOILERPLATE.search(run):
            return False
        return run_words >= self.prose_words or ended


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = hash_runs(hash_words(words), 3)
    _, at, counts = np.unique(windows, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), bool)
    for start in range(3 if len(at) else 0):
        covered[start:start + len(at)] |= counts[at] > 1
    return int(covered.sum())


def judge_text(text: str, rules: LineRules) -> dict:
    """The counts, the verdicts and the cleaned text of one document."""
    words = words_of(text.encode())
    every_line = text.split("\n")
    lines = [line for line in every_line if line.strip(WHITE_SPACE)]
    repeats = repeated_words(words)
    failed = (len(words) < rules.min_words
              or 100 * repeats > rules.max_repeat_percent * len(words))
    seen: set[str] = set()
    good = []
    for line, run in zip(lines, wrapped_runs(every_line)):
        good.append(line not in seen and rules.keeps_line(line, run))
        seen.add(line)
    n_kept = sum(len(line.split()) for line, keep in zip(lines, good) if keep)
    return {"n_words": len(words),
            "word_chars": len(text) - sum(text.count(c) for c in WHITE_SPACE),
            "n_symbols": sum(text.count(c) for c in SYMBOLS),
            "n_dup_lines": len(lines) - len(seen), "n_repeat_words": repeats,
            "base_failed": failed, "n_lines": len(lines), "n_good_lines": sum(good),
            "kept": not failed and n_kept >= rules.min_kept_words * len(words),
            "clean_text": text if all(good) else without_lines(every_line, good)}


JUDGED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, n_lines long, n_good_lines long, kept boolean, clean_text string")


def line_verdicts(text: Column, rules: LineRules = LineRules()) -> Column:
    """A struct of the counts, verdicts and cleaned text of a text column.

    Null counts as the empty text: no words, ``base_failed``, not kept.
    """
    @F.arrow_udf(JUDGED)
    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([judge_text(text or "", rules) for text in texts.to_pylist()],
                        type=JUDGED_ARROW)
    # Else a filter on the verdict would be moved below it and judge every text twice.
    return judge.asNondeterministic()(text)


JUDGED_ARROW = pa.struct([(name, {"long": pa.int64(), "boolean": pa.bool_(),
                                  "string": pa.string()}[kind])
                          for name, kind in (field.split() for field in JUDGED.split(", "))])


def apply_line_rules(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """``docs`` (doc_id, text) judged: doc_id and the fields of :func:`line_verdicts`."""
    return (docs.select("doc_id", line_verdicts(F.col("text"), rules).alias("verdict"))
            .select("doc_id", "verdict.*"))
