"""Spelling variants against generating and looking up every edit."""

import random
import re
from collections import Counter

import pytest

from prodtrack.llm import spelling

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))


def edits(word: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}
            | {a + c + b for a, b in cuts for c in LETTERS}) - {word}


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in edits(w) if x in counts] for w in counts}
    form = {w: min((-counts[x], x) for x in near[w])[1] for w in counts if near[w] and max(counts[x] for x in near[w]) >= 5 * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [None, "", "12 34", "ÀÉÎõü×÷ " * 6, "aaaaaa " * 700 + "aaaaab " * 130 + "aaaabb " * 26 + "aaabbb " * 5, "x" * 5000 + " "]
    texts += ["x" * 5000 + " " + "x" * 4999 + "y"] * 5
    for _ in range(150):
        word = "".join(rng.choices("abcdeÉé", k=rng.randint(5, 9)))
        for n in (200, 30, 5, 5):
            texts.append(f"{word.title()} " * (n // 2) + f"{word}-" * (n - n // 2))
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", "ü"]) + word[at + rng.randint(0, 1):]
    return texts


@pytest.mark.parametrize("blocks", [1 << 22, 100])
def test_equals_looking_up_all_edits(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "MAX_BLOCKS", blocks)  # a full filter lets more through, without effect
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, n string").repartition(3)
    got = [tuple(r) for r in spelling.group_variants(docs).collect()]
    assert len(got) == len({g[0] for g in got}) and {*got} == brute_force(texts)


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).collect() == []
