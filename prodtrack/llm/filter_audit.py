"""How document filters overlap: what each removes, in every order in which they can be applied.

Duplicates are found with radix tries.  Every task puts its texts in a trie that
keeps the smallest id at the end of each text, so copies meet before anything is
shuffled.  The distinct texts are then partitioned by ranges of their openings
and put in tries again; the ids left there are the first of their text.  Every
other question is answered by counting documents per set of failed filters.
"""

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.text import BLANKS, narrow
from prodtrack.session import ship_package

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT = 65  # percent of the words
MAX_CAPITALS = 5  # percent of the characters
SYMBOLS = "#$%&*|"
TO_BLANK = str.maketrans({c: " " for c in BLANKS})
CAPITALS = [chr(65 + i) for i in range(26)]
# Characters that a trie may hold before its texts are passed on.
TRIE_SIZE = 1 << 26


class Trie:
    """Texts in a compressed trie, with the smallest value given for each."""

    def __init__(self) -> None:
        self.root = [{}, None]  # children by first character: [label, node]; value of the text that ends here
        self.size = 0

    def add(self, text: str, value: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node[0].get(text[at])
            if edge is None:
                edge = node[0][text[at]] = [text[at:], [{}, None]]
                self.size += len(text) - at
            elif not text.startswith(edge[0], at):
                same, end = 1, min(len(edge[0]), len(text) - at)
                while same < end:  # halves what is left until the first difference
                    half = (same + end + 1) // 2
                    if text.startswith(edge[0][same:half], at + same):
                        same = half
                    else:
                        end = half - 1
                label, below = edge
                edge[:] = [label[:same], [{label[same]: [label[same:], below]}, None]]
            node, at = edge[1], at + len(edge[0])
        node[1] = value if node[1] is None else min(node[1], value)

    def items(self) -> Iterator[tuple[str, tuple]]:
        stack = [("", self.root)]
        while stack:
            text, node = stack.pop()
            if node[1] is not None:
                yield text, node[1]
            stack.extend((text + label, below) for label, below in node[0].values())


def first_ids(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``hash`` of the document of lowest id of each distinct text."""
    def distinct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = Trie()

        def drained() -> Iterator[pd.DataFrame]:
            rows, size = [], 0
            for text, (key, hashed) in trie.items():
                rows.append((text, hashed, key))
                size += len(text)
                if size > 1 << 22:
                    yield pd.DataFrame(rows, columns=["text", "hash", "doc_id"])
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=["text", "hash", "doc_id"])

        for b in batches:
            for text, hashed, key in zip(b["text"], b["hash"], b["doc_id"]):
                trie.add(text, (key, hashed))
                if trie.size > TRIE_SIZE:
                    yield from drained()
                    trie = Trie()
        yield from drained()

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, last = Trie(), None
        for b in batches:
            rows = []
            for text, hashed, key in zip(b["text"], b["hash"], b["doc_id"]):
                # Rows are sorted by hash within an opening: at a new hash, all earlier texts are complete.
                if trie.size > TRIE_SIZE and hashed != last:
                    rows.extend(value for _, value in trie.items())
                    trie = Trie()
                trie.add(text, (key, hashed))
                last = hashed
            yield pd.DataFrame(rows, columns=["doc_id", "hash"])
        yield pd.DataFrame([value for _, value in trie.items()], columns=["doc_id", "hash"])

    schema = "text string, hash long, doc_id long"
    # Texts with a common opening are told apart by hash, so that a frequent one is no hot spot.
    order = [F.substring("text", 1, 64), F.col("hash")]
    return (docs.where("doc_id is not null").select("text", "hash", "doc_id").mapInPandas(distinct, schema)
            .repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(smallest, "doc_id long, hash long"))


def failures(text: str) -> int:
    """The filters A to D that a text fails, as bits 1 to 8."""
    words = text.translate(TO_BLANK).split(" ")
    blank = words.count("")
    n, distinct = len(words) - blank, len(set(words)) - (blank > 0)
    failed = (n < MIN_WORDS, 100 * distinct < MIN_DISTINCT * n,
              100 * sum(map(text.count, CAPITALS)) > MAX_CAPITALS * len(text), any(c in text for c in SYMBOLS))
    return sum(f << i for i, f in enumerate(failed))


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, ``part`` and ``mask`` of every document: one bit for each of the five filters it fails."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[["id", "part", "hash"]].assign(mask=[failures(t) for t in b["text"]])

    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("hash", F.xxhash64("text"))
    firsts = first_ids(docs).withColumn("first", F.lit(True))
    # As text, an id stays exact beside a null one.
    rated = (docs.select(F.col("doc_id").cast("string").alias("id"), "part", "hash", "text")
             .mapInPandas(run, "id string, part string, hash long, mask int")
             .select(F.col("id").cast("long").alias("doc_id"), "part", "hash", "mask"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 16).otherwise(0)
    return rated.join(firsts, ["doc_id", "hash"], "left").select("doc_id", "part", (F.col("mask") + copy).alias("mask"))


def steps() -> Column:
    """Every step of every order: the order, the step's number, its filter's bit and those of the filters before it."""
    rows = []
    for order in map("".join, permutations(FILTERS)):
        before = 0
        for k, name in enumerate(order, 1):
            bit = 1 << FILTERS.index(name)
            rows.append(F.struct(F.lit(order).alias("filter_order"), F.lit(k).alias("step"), F.lit(bit).alias("bit"), F.lit(before).alias("before")))
            before |= bit
    return F.array(*rows)


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per ``part`` (source), order of the filters and step: what the step's filter keeps, removes and shares.

    docs: doc_id, text, source; labels: doc_id, quality, toxic.  A: few words; B:
    repeated words; C: many capitals; D: a symbol; E: same text as a document of
    lower id.  Null texts and sources are empty; a document without an id is no
    copy, and one without a label is neither good nor toxic.  ``shapley`` sums what
    the filter removes over all orders: a document that fails k filters is
    removed by each of them in one order of k.  An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    masks = (failed_filters(narrow(docs, "doc_id", "text", "source")).join(marks, "doc_id", "left").groupBy("part", "mask")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    fails, earlier = F.col("mask").bitwiseAND(F.col("bit")) > 0, F.col("mask").bitwiseAND(F.col("before")) > 0
    orders = 1
    for k in range(2, len(FILTERS) + 1):
        orders *= k

    def total(rows: Column, value: Column | str = "n") -> Column:
        return F.sum(F.when(rows, F.col(value) if isinstance(value, str) else value).otherwise(0)).cast("long")

    return (masks.select("*", F.explode(steps()).alias("at")).select("*", "at.*").groupBy("part", "filter_order", "step").agg(
        total(~fails & ~earlier).alias("kept"), total(fails & ~earlier).alias("removed"), total(fails & earlier).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"), total(fails & ~earlier, "good").alias("good_lost"),
        total(fails & ~earlier, "toxic").alias("toxic_lost"),
        total(fails, F.col("n") * orders / F.bit_count("mask")).alias("shapley")))
