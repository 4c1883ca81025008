"""Near-duplicates by MinHash, verified one batch of hashes after another.

Each distinct set of shingles gets a signature of 160 minimum hashes.  Sets that
agree in one of 32 bands of five hashes meet in a bucket.  There, signatures are
compared batch by batch, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below ``MISS``.  Sets
with a partner left are compared in full, which alone decides about a link.

A bucket looks for one link between two groups, not for all pairs: sets that are
connected already, by earlier bands or by links found in the bucket, are not
compared again.
"""

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.components import components
from prodtrack.llm.storage import stored
from prodtrack.llm.text import narrow
from prodtrack.session import ship_package

SHINGLE_WORDS = 2
MIN_SIMILARITY = 80  # percent
BANDS, ROWS = 32, 5
FIRST_BANDS = 4
BATCH = 32
# Chance to drop a pair that is just similar enough, in one comparison.
MISS = 1e-6
# Shingles of a bucket, together, that one task compares at once.
BLOCK = 1 << 21
CHUNK = 1 << 20

BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RANDOM = np.random.default_rng(11)
CODES = RANDOM.integers(0, 2 ** 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CODES[65:91] = CODES[97:123]  # A-Z count as a-z
SALTS, FACTORS = RANDOM.integers(0, 2 ** 32, (2, BANDS * ROWS), dtype=np.uint32) | np.uint32(1)
BASE = 0x9E3779B97F4A7C15


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word in UTF-8 bytes; works through pieces that end at a blank."""
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = at + CHUNK
        while end < len(data) and not BLANK[data[end]]:
            end += 1
        part = data[at:end]
        edge = np.diff(np.r_[True, BLANK[part], True].astype(np.int8))
        first, after = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if len(first):
            size = after - first
            power = np.full(size.max(), BASE, np.uint64)
            power[0] = 1
            power = np.cumprod(power, dtype=np.uint64)
            ends = np.cumsum(size)
            place = np.arange(ends[-1]) - np.repeat(ends - size, size)
            letters = CODES[part[~BLANK[part]]] * power[place]
            starts.append(first + at)
            hashes.append(mixed(np.add.reduceat(letters, ends - size)))
        at = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingle_sets(texts: list[str | None], size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a text of fewer words is one shingle."""
    parts, total = [], 0
    for i, text in enumerate(texts):
        parts.append((text or "").encode())
        total += len(parts[-1]) + 1
        if total < CHUNK and i < len(texts) - 1:
            continue
        starts, words = word_hashes(np.frombuffer(b" ".join(parts), np.uint8))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)]))
        for a, b in zip(bounds[:-1], bounds[1:]):
            n = min(size, b - a)
            if not n:
                yield np.zeros(0, np.uint64)
                continue
            h = np.full(b - a - n + 1, n, np.uint64)
            for k in range(n):
                h = mixed(h * np.uint64(BASE) + words[a + k:b - n + k + 1])
            yield np.unique(h)
        parts, total = [], 0


def signature(shingles: np.ndarray) -> np.ndarray:
    """The lowest value of each hash function over a set that isn't empty."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.minimum.reduce([((short[i:i + 2048, None] ^ SALTS) * FACTORS).min(0) for i in range(0, len(short), 2048)])


def fewest_matches(least: float = MIN_SIMILARITY / 100, miss: float = MISS) -> list[int]:
    """How many of the first 32, 64, ... hashes must agree for a pair to stay.

    From a uniform prior, m matches in n hashes leave the similarity a Beta(m + 1,
    n - m + 1); its mass above ``least`` is that of a binomial tail.
    """
    def above(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * least ** k * (1 - least) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if above(m, n) >= miss) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, size and digest of the set, its signature cut to a byte per hash, and the keys of its bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = mixed(np.arange(1, BANDS + 1, dtype=np.uint64))
        for b in batches:
            sizes, digests, rows = [], [], []
            for s in shingle_sets(b.column("text").to_pylist()):
                sizes.append(len(s))
                digests.append(xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None)
                rows.append(signature(s) if len(s) else np.zeros(BANDS * ROWS, np.uint32))
            rows = np.array(rows, np.uint32).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(place, rows.shape[:2])
            for k in range(ROWS):
                keys = mixed(keys * np.uint64(BASE) + rows[:, :, k])
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                pa.array([r.tobytes() for r in rows.astype(np.uint8)], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * BANDS, keys.ravel().view(np.int64)),
            ], ["doc_id", "n_shingles", "digest", "signature", "keys"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, signature binary, keys array<long>")


def whole_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each cell together, from batches sorted by ``cell``."""
    rest = []
    for b in batches:
        cuts = np.flatnonzero(b["cell"].to_numpy()[1:] != b["cell"].to_numpy()[:-1]) + 1
        if rest and len(b) and rest[-1]["cell"].iat[-1] != b["cell"].iat[0]:
            yield pd.concat(rest)
            rest = []
        for start, end in zip([0, *cuts], [*cuts, len(b)]):
            if end < len(b):
                yield pd.concat([*rest, b[start:end]]) if rest else b[start:end]
                rest = []
            elif end > start:
                rest.append(b[start:end])
    if rest:
        yield pd.concat(rest)


def with_partner(signatures: np.ndarray, groups: np.ndarray, fewest: list[int]) -> np.ndarray:
    """Which rows have a row of another group that no batch of hashes rules out."""
    found = np.zeros(len(groups), bool)
    for i in range(len(groups) - 1):
        others = np.flatnonzero(groups[i + 1:] != groups[i]) + i + 1
        matches = np.zeros(len(others), np.int32)
        for k, least in enumerate(fewest):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signatures[others, batch] == signatures[i, batch]).sum(1, dtype=np.int32)
            others, matches = others[matches >= least], matches[matches >= least]
        found[others] = True
        found[i] |= len(others) > 0
    return found


def links_between(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of similar sets that connect all groups which any such pair connects."""
    groups = groups.copy()
    sizes = np.array([len(s) for s in sets])
    ids = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    for i in range(len(sets) - 1):
        others = np.flatnonzero((groups != groups[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        others = others[others > i]
        if not len(others):
            continue
        own = np.zeros(ids.max() + 1, bool)
        own[ids[ends[i] - sizes[i]:ends[i]]] = True
        common = np.array([np.count_nonzero(own[ids[ends[j] - sizes[j]:ends[j]]]) for j in others])
        for j in others[100 * common >= percent * (sizes[others] + sizes[i] - common)]:
            if groups[j] != groups[i]:
                groups[groups == groups[j]] = groups[i]
                yield i, j


def bucket_links(nodes: DataFrame, sets: DataFrame, bands: slice, percent: int) -> DataFrame:
    """Links a, b that connect the groups of ``nodes`` (node, size, part, signature, keys) within the given bands."""
    keys = F.slice("keys", bands.start + 1, bands.stop - bands.start)
    rows = nodes.select("node", "size", "part", F.explode(keys).alias("bucket"))
    opened = (rows.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.sum("size").alias("total"))
              .where("low <> high").select("bucket", F.ceil(F.col("total") / BLOCK).cast("int").alias("blocks")))
    # A large bucket is dealt out in blocks; each pair of blocks meets in a cell of its own.
    block = F.pmod(F.xxhash64("node"), "blocks")
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda i: F.xxhash64("bucket", F.least(i.cast("long"), block), F.greatest(i.cast("long"), block)))
    rows = rows.join(opened, "bucket").select("node", F.explode(cells).alias("cell"))
    fewest = fewest_matches(percent / 100)

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for c in whole_cells(batches):
            signatures = np.frombuffer(b"".join(c["signature"]), np.uint8).reshape(len(c), -1)
            yield c[["cell", "node", "part"]][with_partner(signatures, c["part"].to_numpy(), fewest)]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for c in whole_cells(batches):
            found = links_between([np.frombuffer(s, np.uint64) for s in c["shingles"]], c["part"].to_numpy(), percent)
            at = np.array([*found], np.int64).reshape(-1, 2)
            yield pd.DataFrame({"a": c["node"].to_numpy()[at[:, 0]], "b": c["node"].to_numpy()[at[:, 1]]})

    left = (rows.join(nodes.select("node", "part", "signature"), "node").repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(screen, "cell long, node long, part long"))
    return (left.join(sets, "node").repartition("cell").sortWithinPartitions("cell")
            .mapInPandas(verify, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = MIN_SIMILARITY) -> DataFrame:
    """One row per document: doc_id, ``n_shingles``, ``component_id`` (the smallest doc_id it is linked to) and ``kept``.

    docs: doc_id, text.  Two documents link when their sets of two-word shingles
    have a Jaccard similarity of ``percent`` or more; A-Z are lower-cased.  Null
    and blank texts have no shingles and link with nothing.  Rows with one id
    count as one document.  A row without an id takes the component of an equal
    set; without one it has none and is kept.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = narrow(docs, "doc_id", "text")
    found = stored(sketches(docs), "minhash-sketches")
    nodes = stored(found.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("signature").alias("signature"),
        F.first("keys").alias("keys")), "minhash-nodes")
    # Only sets that share a bucket with another one are needed in full.
    keys = nodes.select("node", F.explode("keys").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    shared = keys.join(shared.select("bucket"), "bucket", "left_semi").select("node").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [s.tobytes() for s in shingle_sets(b.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    sets = stored(docs.withColumnRenamed("doc_id", "node").join(shared, "node", "left_semi")
                  .mapInArrow(run, "node long, shingles binary"), "minhash-sets")
    links = stored(bucket_links(nodes.withColumn("part", F.col("node")), sets, slice(0, FIRST_BANDS), percent), "minhash-links")
    parts = stored(components(links), "minhash-parts")
    grouped = nodes.join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    more = stored(bucket_links(grouped, sets, slice(FIRST_BANDS, BANDS), percent), "minhash-links")
    parts = components(links.union(more))
    classes = nodes.join(parts, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    own = F.coalesce("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")))
    return (found.join(classes, "digest", "left").select("doc_id", "n_shingles", own.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())))
