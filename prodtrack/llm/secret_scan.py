"""Finds credentials in texts: fixed patterns, and values that are hard to guess.

A value in a credential context (``pwd: ...``, ``Authorization: Bearer ...``) is
rated by the number of guesses that a cracker needs: the cheapest way to build
it from common words, dates, repeats, keyboard walks and single characters.
Cheap values are placeholders or prose; dear ones are reported.
"""

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from prodtrack.llm.byte_bpe import load_ranks
from prodtrack.llm.text import map_texts, narrow
from prodtrack.session import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "guess")

# Names that announce a credential, alone or at the end of a longer name, and the value behind them.
CONTEXT = re.compile(r"""(?:(?:api|access|auth|private|secret)[_-]?key|pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer|login)"""
                     r"""(?![a-z-])["']?\x20*(?:(?:[:=]|\bis\b)\x20*)?["']?""", re.I | re.A)
# An address of a page is no secret, unless it holds a user's password.
VALUE = re.compile(r"""(?!https?://[^\s@]*(?:\s|$))[^\s"',;]{6,}""", re.I)
# Frequent parts of guessed passwords and of placeholders.
WORDS = ("password passwd pass secret token admin root user login welcome letmein monkey dragon master shadow sunshine "
         "princess football baseball superman batman iloveyou trustno hello test example sample changeme default your "
         "here the and for with this that from key value string none null true false insert redacted hidden summer "
         "winter spring autumn love king queen star blue green black white house money computer internet").split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
# A year alone is no date here: it costs less as four digits.
DAY, MONTH, YEAR, SEP = r"(?:0[1-9]|[12]\d|3[01])", r"(?:0[1-9]|1[0-2])", r"(?:19|20)\d\d", "[-/.]?"
DATE = re.compile("|".join(SEP.join(order) for order in [(YEAR, MONTH, DAY), (DAY, MONTH, YEAR), (MONTH, DAY, YEAR)]))
MIN_GUESSES = 10.0


def common_words(rank_file: str) -> list[str]:
    """Frequent words, most frequent first: those made for guessing, then the whole words of a byte-level vocabulary."""
    ranks = load_ranks(rank_file)
    known = (t[1:].decode().lower() for t in sorted(ranks, key=ranks.get) if len(t) > 3 and t[:1] == b" " and t[1:].isalpha())
    return list(dict.fromkeys([*WORDS, *known]))


class GuessCost:
    """Guesses needed for a value, as a power of ten."""

    def __init__(self, words: list[str] = WORDS):
        self.words = {w: math.log10(rank + 2) for rank, w in enumerate(words)}
        self.lengths = sorted({len(w) for w in self.words})
        self.next = {(a, b) for row in KEYBOARD for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}

    def __call__(self, value: str) -> float:
        low, n = value.lower(), len(value)
        dates: dict[int, int] = {}
        for start in (i for i, c in enumerate(low) if c.isdigit()):
            if m := DATE.match(low, start):
                dates[m.end()] = start
        best, walk, repeat = [0.0] * (n + 1), 0, 0
        for end in range(1, n + 1):
            c = low[end - 1]
            kind = 10 if c.isdigit() else 26 if value[end - 1] == c and c.isalpha() else 52 if c.isalpha() else 33
            cost = best[end - 1] + math.log10(kind)
            if end > 1:
                walk = walk if (low[end - 2], c) in self.next else end - 1
                repeat = repeat if low[end - 2] == c else end - 1
            if end - walk >= 3:
                cost = min(cost, best[walk] + math.log10(47 * 2 * (end - walk)))
            if end - repeat >= 3:
                cost = min(cost, best[repeat] + math.log10(kind * (end - repeat)))
            if end in dates:
                cost = min(cost, best[dates[end]] + math.log10(365 * 100))
            for size in self.lengths:
                if size <= end and (word := self.words.get(low[end - size:end])) is not None:
                    case = 0.0 if value[end - size:end].islower() else 0.5
                    cost = min(cost, best[end - size] + word + case)
            best[end] = cost
        return best[n]


def find_secrets(text: str | None, cost: GuessCost, min_guesses: float = MIN_GUESSES) -> list[tuple[int, int, int]]:
    """Start, kind (an index of KINDS) and end of every secret, in code points and in order."""
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    fixed = sorted((s, e) for s, _, e in found)
    # Values come in order, so one step through the fixed spans serves all of them.
    end, at, covered = 0, 0, 0
    for m in CONTEXT.finditer(text):
        # A name can be the value of the one before it, as in "login password: ..."; what follows it is a value of its own.
        if m.end() >= end and (value := VALUE.match(text, m.end())):
            start, end = value.span()
            while at < len(fixed) and fixed[at][0] <= start:
                covered = max(covered, fixed[at][1])
                at += 1
            if end > covered and cost(value[0]) >= min_guesses:
                found.append((start, 3, end))
    return sorted(found)


def scan(docs: DataFrame, words: list[str] = WORDS, min_guesses: float = MIN_GUESSES) -> DataFrame:
    """One row per document: doc_id and ``secrets``, an array of kind, start and end.

    docs: doc_id, text.  words: most frequent first, as ``common_words`` lists
    them.  Null texts are empty; repeated rows give repeated results; an empty
    table gives an empty result.  ``guess`` spans cover values that no fixed pattern covers whole and
    whose guess cost, a power of ten, reaches ``min_guesses``.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cost = GuessCost(words)
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"].tolist(), "secrets": [
                [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(t, cost, min_guesses)] for t in b["text"]]})

    return map_texts(narrow(docs, "doc_id", "text"), run, "secrets array<struct<kind:string,start:int,end:int>>")
