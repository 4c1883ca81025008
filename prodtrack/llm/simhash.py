"""Near-duplicates by SimHash, found with multi-index hashing.

A fingerprint has two halves of 32 bits.  If two fingerprints differ in at most
three bits, one half differs in at most one.  So every fingerprint looks up, for
each half, that half and all 32 variants with one bit flipped in a table of
halves, and whole distances are verified on the matches.  Equal fingerprints are
collapsed first: a group of copies is one entry, whatever its size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.components import components
from prodtrack.llm.text import BLANKS, map_texts, narrow
from prodtrack.session import ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
STEP = 1 << 16
TO_BLANK = str.maketrans({c: " " for c in BLANKS})
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles, as a signed 64-bit number; 0 without words.

    A-Z are lower-cased.  A text of fewer words than a shingle is one shingle.
    """
    words = [w for w in (text or "").translate(TO_BLANK).translate(LOWER).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words)] if len(words) < size else map(" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    ones = sum(np.unpackbits(hashes[i:i + STEP].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), STEP))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``fp`` of every row; null texts count as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"doc_id": b["doc_id"].tolist(), "fp": [fingerprint(t, size) for t in b["text"]]})

    return map_texts(narrow(docs, "doc_id", "text"), run, "fp long")


def near_pairs(table: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints at most ``max_bits`` (3 or fewer) apart.

    table: fp, distinct.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one flipped bit find up to 3 differing bits")
    low, high = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32)
    halves = F.array(F.struct(F.lit(0).alias("half"), low.alias("bits")), F.struct(F.lit(1).alias("half"), high.alias("bits")))
    entries = table.select(F.col("fp").alias("b"), F.explode(halves).alias("x")).select("b", "x.*")
    ball = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(32)])
    probes = (table.select(F.col("fp").alias("a"), F.explode(halves).alias("x")).select("a", "x.*")
              .select("a", "half", "bits", F.explode(ball).alias("flip"))
              .select("a", "half", F.col("bits").bitwiseXOR(F.col("flip")).alias("bits")))
    # Spark takes a table for as small as it was before its arrays were exploded, and would broadcast all the variants.
    return (probes.join(entries.hint("merge"), ["half", "bits"]).where("a < b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, ``fp`` and ``component_id``, the smallest doc_id it is linked to.

    docs: doc_id, text.  Documents link when their fingerprints differ in at
    most ``max_bits`` bits; texts without words all have fingerprint 0.  Repeated
    rows give repeated results; rows without an id take part by their text.  An
    empty table gives an empty result.
    """
    # Fingerprinting is the costly step and is read four times below.
    from prodtrack.llm.storage import stored

    prints = stored(fingerprints(docs, size), "fingerprints")
    table = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    parts = components(near_pairs(table.select("fp"), max_bits))
    grouped = (table.join(parts, table["fp"] == parts["node"], "left")
               .select("fp", "first", F.coalesce("component", "fp").alias("component")))
    lowest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = grouped.join(lowest, "component").select("fp", "component_id")
    # Every fingerprint has a class; in a left join, Spark never broadcasts the table that has a row per document.
    return prints.join(classes, "fp", "left").select("doc_id", "fp", "component_id")
