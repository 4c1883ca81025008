"""Exact removal of long repeated strings, as a suffix array would find them.

Only the first ``length`` bytes of each suffix matter: its window.  Windows are
sorted into groups by digits of falling significance, and only groups with more
than one member go on to the next pass:

1. The anchor: of the window's ``ANCHOR``-byte strings, the one with the lowest
   hash.  Neighbouring windows mostly share it, so one row stands for a run.
2. What ``STEPS[0]`` neighbouring windows have in common, around the anchor.
3. The whole window.

In each pass, members of a group that agree in all their bytes are repeated as
they stand; one of them goes on, to be told from the rest of its group.  Windows
still together after the last pass are exactly the repeated ones.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.storage import stored
from prodtrack.llm.text import map_texts, narrow
from prodtrack.session import ship_package

LENGTH = 200
ANCHOR = 100
# Windows to a row in the passes after the first.
STEPS = (8, 1)
BLOCK = 1 << 19
PLACE = np.uint64((1 << 20) - 1)
BASE = 0x9E3779B97F4A7C15
CODES = np.random.default_rng(7).integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


UP, DOWN = powers(BASE, BLOCK + 4096), powers(pow(BASE, -1, 1 << 64), BLOCK + 4096)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * UP[:len(data)], out=out[1:])
    return out


def hashed(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings between the given places."""
    return mixed((sums[end] - sums[start]) * DOWN[start])


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def packed(first: np.ndarray, last: np.ndarray, place: np.ndarray) -> np.ndarray:
    """First and last window of a run and its anchor's place in one number."""
    return first << 24 | (last - first) << 12 | (place - first)


def unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first = spans >> 24
    return first, first + (spans >> 12 & 4095), first + (spans & 4095)


def content(sums: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all bytes of the given runs, and of where their anchors lie in them."""
    return hashed(sums, first, last + length) ^ mixed(((place - first) * 4096 + last - first).astype(np.uint64))


def runs(data: np.ndarray, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor, in blocks: the packed run, hash of the anchor, hash of all bytes."""
    for at in range(0, max(0, len(data) - length + 1), BLOCK - length + 1):
        block = data[at:at + BLOCK]
        sums = prefix_sums(block)
        n = len(block) - ANCHOR + 1
        strings = mixed((sums[ANCHOR:] - sums[:n]) * DOWN[:n])
        # The place in the low bits makes the leftmost of equal strings the anchor.
        anchor = lowest((strings & ~PLACE) | np.arange(n, dtype=np.uint64), length - ANCHOR + 1) & PLACE
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], len(anchor)] - 1
        place = anchor[first].astype(np.int64)
        yield packed(first + at, last + at, place + at), strings[place], content(sums, first, last, place, length)


def split_runs(data: np.ndarray, spans: np.ndarray, step: int, length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """The given runs cut into ``step`` windows each: the packed part, hash of what its windows share, hash of all bytes.

    Cuts are counted from the anchor, so that equal windows fall into parts that share the same bytes.
    """
    spans = np.sort(spans)
    cuts = np.searchsorted(spans >> 24, np.arange(0, len(data) + BLOCK, BLOCK))
    for number, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:])):
        if begin == end:
            continue
        at = number * BLOCK
        sums = prefix_sums(data[at:at + BLOCK + 4096])
        first, last, place = (x - at for x in unpacked(spans[begin:end]))
        # Distances from a window's start to the anchor.
        near, far = place - last, place - first
        parts = far // step - near // step + 1
        run = np.repeat(np.arange(len(parts)), parts)
        part = np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts) + near[run] // step
        low, high = part * step, np.minimum(part * step + step - 1, length - ANCHOR)
        place = place[run]
        first, last = place - np.minimum(far[run], high), place - np.maximum(near[run], low)
        shared = hashed(sums, place - low, place - high + length) ^ mixed(part.astype(np.uint64))
        yield packed(first + at, last + at, place + at), shared, content(sums, first, last, place, length)


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def find_runs(docs: DataFrame, length: int, step: int | None = None) -> DataFrame:
    """One row per run: key, packed ``run``, and hashes of the bytes its windows share and of all its bytes.

    With a ``step``, docs have an array ``runs``, and those are cut into parts of so many windows.
    """
    def frame(parts: list) -> pd.DataFrame:
        key, run, shared, whole = map(np.concatenate, zip(*parts))
        return pd.DataFrame({"key": key, "run": run, "shared": shared.view(np.int64), "whole": whole.view(np.int64)})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts, size = [], 0
            for key, text, asked in zip(b["key"], b["text"], b["runs"] if step else b["key"]):
                data = as_bytes(text)
                for found in split_runs(data, asked, step, length) if step else runs(data, length):
                    parts.append((np.full(len(found[0]), key, np.int64), *found))
                    size += len(found[0])
                    if size > 200_000:
                        yield frame(parts)
                        parts, size = [], 0
            if parts:
                yield frame(parts)

    return docs.mapInPandas(find, "key long, run long, shared long, whole long")


def settle(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as they stand, and one of each kind that must be told from others by smaller parts."""
    # Counted with partial sums, so that a group of copies of any size is no hot spot.
    groups = stored(found.groupBy("shared").agg(F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
                    .where("n > 1").select("shared", (F.col("low") != F.col("high")).alias("mixed")), "groups")
    left = stored(found.join(groups, "shared"), "grouped-runs")
    mixed_runs = left.where("mixed")
    kinds = stored(mixed_runs.groupBy("shared", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "run")).alias("one"))
                   .select("shared", "whole", "n", "one.*"), "kinds")
    twice = mixed_runs.join(kinds.where("n > 1").select("shared", "whole"), ["shared", "whole"])
    return left.where("not mixed").select("key", "run").union(twice.select("key", "run")), kinds.select("key", "run")


def cut(text: str | None, spans: np.ndarray | None, length: int) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, removed runs and what is left."""
    data = as_bytes(text)
    if spans is None:
        return len(data), 0, 0, data.tobytes()
    first, last, _ = unpacked(spans)
    change = np.bincount(first, minlength=len(data) + 1) - np.bincount(last + length, minlength=len(data) + 1)
    gone = np.cumsum(change[:-1]) > 0
    starts = np.count_nonzero(gone & ~np.r_[False, gone[:-1]])
    return len(data), int(gone.sum()), int(starts), data[~gone].tobytes()


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    docs: doc_id, text.  Removes every byte covered by a string of ``length``
    bytes that also starts anywhere else, in this document or another one.  Null
    texts are empty; an empty table gives an empty result.  Rows that are equal
    in id and text repeat each other.
    """
    if not ANCHOR < length <= 2048:
        raise ValueError(f"length must lie above {ANCHOR} and be 2048 or less")
    ship_package(docs.sparkSession)
    docs = narrow(docs, "doc_id", "text").withColumn("key", F.xxhash64("doc_id", "text"))
    repeated, unsettled = settle(stored(find_runs(docs, length), "runs"))
    for step in STEPS:
        asked = docs.join(unsettled.groupBy("key").agg(F.collect_list("run").alias("runs")), "key").select("key", "text", "runs")
        more, unsettled = settle(stored(find_runs(asked, length, step), "runs"))
        repeated = repeated.union(more)
    spans = repeated.groupBy("key").agg(F.collect_list("run").alias("spans"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [cut(t, s, length) for t, s in zip(b["text"], b["spans"])]
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=b["doc_id"].tolist())

    return map_texts(docs.join(spans, "key", "left").select("doc_id", "text", "spans"), run,
                     "n_bytes long, n_removed long, n_spans long, kept binary")
