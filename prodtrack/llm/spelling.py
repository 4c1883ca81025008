"""Groups spelling variants: words one letter apart, of which one is far more common.

Words that could lie one letter from a word are generated and looked up in a
Bloom filter of the vocabulary that every executor holds.  Only what the filter
lets through is shuffled to a join with the vocabulary, which removes the
filter's false positives.  The filter has a shard for each word length; a word is
three bits of one 64-bit block.  Long words have more edits and get more blocks.
The filter's size is bounded: a larger vocabulary lets more through, and the
result stays the same.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.storage import stored
from prodtrack.llm.text import narrow
from prodtrack.session import ship_package

MIN_LENGTH = 6
MIN_COUNT = 5
# A form is this many times as common as its variant.
RATIO = 5
# Words of this length and above share a shard.
LAST_SHARD = 64
LETTERS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 22

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
LETTERS = np.r_[97:123, 192:256].astype(np.uint8)
CODES = np.random.default_rng(5).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the runs of letters in all texts, with A-Z lower-cased."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for b in batches:
            for text in b["text"]:
                counts.update(w for w in WORD.findall(text or "") if len(w) >= min_length)
                if len(counts) > 200_000:
                    yield pd.DataFrame({"word": [w.translate(LOWER) for w in counts], "n": [*counts.values()]})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": [w.translate(LOWER) for w in counts], "n": [*counts.values()]})

    words = narrow(docs, "text").mapInPandas(run, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def shard_bounds(letters: dict[int, int]) -> np.ndarray:
    """First block of each shard, 0 to LAST_SHARD + 1, from the letters of all its words."""
    blocks = np.array([-(-letters.get(k, 0) // LETTERS_PER_BLOCK) for k in range(LAST_SHARD + 1)])
    if blocks.sum() > MAX_BLOCKS:
        blocks = np.ceil(blocks * ((MAX_BLOCKS - len(blocks)) / blocks.sum())).astype(int)
    return np.r_[0, np.cumsum(blocks)]


def places(hashes: np.ndarray, length: int, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of words of one length."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    first, end = bounds[min(length, LAST_SHARD):][:2]
    one, low = np.uint64(1), np.uint64(63)
    bits = one << (h & low) | one << (h >> np.uint64(6) & low) | one << (h >> np.uint64(12) & low)
    return first + ((h >> np.uint64(32)) * np.uint64(end - first) >> np.uint64(32)).astype(np.int64), bits


def powers(n: int) -> np.ndarray:
    out = np.full(n, BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def by_length(words: pd.Series) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the places of its words and their letters, one row a word."""
    lengths = words.str.len().to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        for some in np.array_split(at, -(-len(at) * int(n) // 200_000)):
            yield int(n), some, np.frombuffer("".join(words.iloc[some]).encode("latin-1"), np.uint8).reshape(len(some), n)


def build_filter(words: DataFrame, bounds: np.ndarray) -> np.ndarray:
    """The filter's blocks, put together by Spark from what each task has seen."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for n, _, letters in by_length(b["word"]):
                block, bits = places((CODES[letters] * powers(n)).sum(1, dtype=np.uint64), n, bounds)
                yield pd.DataFrame({"block": block, "bits": bits.view(np.int64)})

    blocks = words.select("word").mapInPandas(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    out = np.zeros(bounds[-1] + 1, np.uint64)
    out[blocks["block"]] = blocks["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def edits(letters: np.ndarray, bounds: np.ndarray, blocks: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray | None]]:
    """Words that the filter may hold, one deletion or one replacement by a later letter away.

    Yields rows, the letter's place, and the new letters (none for deletions).
    The other direction of each pair is found from the other word.
    """
    n = letters.shape[1]
    power = powers(n)
    values = CODES[letters] * power
    whole = values.sum(1, dtype=np.uint64)

    def held(hashes: np.ndarray, length: int) -> np.ndarray:
        block, bits = places(hashes, length, bounds)
        return blocks[block] & bits == bits

    before, down = np.zeros(len(letters), np.uint64), np.uint64(pow(BASE, -1, 1 << 64))
    shorter = np.diff(bounds[min(n - 1, LAST_SHARD):][:2])[0] > 0
    for i in range(n):
        after = whole - before - values[:, i]
        if shorter:
            # Of equal neighbours, only the first is deleted.
            hit = held(before + after * down, n - 1)
            yield np.flatnonzero(hit & (letters[:, i] != letters[:, i - 1]) if i else hit), i, None
        row, new = np.nonzero(held((before + after)[:, None] + CODES[LETTERS] * power[i], n) & (LETTERS > letters[:, i, None]))
        yield row, i, LETTERS[new]
        before = before + values[:, i]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of near words, both ways: word, n, near, near_n.  words: word, n; distinct, of Latin letters."""
    shard = F.least(F.length("word"), F.lit(LAST_SHARD))
    bounds = shard_bounds({r[0]: r[1] for r in words.groupBy(shard).agg(F.sum(F.length("word"))).collect()})
    held = words.sparkSession.sparkContext.broadcast(build_filter(words, bounds))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for _, at, letters in by_length(b["word"]):
                texts, n = b["word"].iloc[at].tolist(), b["n"].to_numpy()[at]

                def table(rows: list, near: list) -> pd.DataFrame:
                    return pd.DataFrame({"word": [texts[r] for r in rows], "n": n[rows], "near": near})

                rows, near = [], []
                for row, i, new in edits(letters, bounds, held.value):
                    chars = new.tobytes().decode("latin-1") if new is not None else [""] * len(row)
                    rows.extend(row)
                    near.extend(texts[r][:i] + c + texts[r][i + 1:] for r, c in zip(row, chars))
                    if len(rows) * letters.shape[1] > 1 << 22:
                        yield table(rows, near)
                        rows, near = [], []
                if rows:
                    yield table(rows, near)

    found = words.mapInPandas(run, "word string, n long, near string")
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def group_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """One row per frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    docs: text.  Words are runs of letters A-Z, a-z and U+00C0 to U+00FF with A-Z
    lower-cased.  Two are near if one letter is inserted, deleted or replaced.  A
    word's form is its most common near word (the first in code-point order of
    equals), if that is at least ``RATIO`` times as common; the root is where
    following forms ends.  Null texts have no words; without frequent words the
    result is empty.
    """
    ship_package(docs.sparkSession)
    words = stored(count_words(docs, min_length, min_count), "vocabulary")
    best = F.min(F.when(F.col("near_n") >= RATIO * F.col("n"), F.struct((-F.col("near_n")).alias("less"), "near")))
    near = stored(near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "near-words")
    step = near.where("best is not null").select("word", F.col("best.near").alias("root"))
    # Each step is RATIO times as common, so 2 ** 5 steps reach every root.
    for _ in range(5):
        step = stored(step, "roots")
        further = step.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = step.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return words.join(near, "word", "left").join(step, "word", "left").select(
        "word", F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), (-F.col("best.less")).alias("form_n"))
