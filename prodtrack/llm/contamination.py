"""Finds test items of benchmarks in training documents.

The test items make up a BM25 inverted index, which every passage of every
document queries.  A term's postings are split into blocks of items, each with
its highest weight.  The sum of a passage's highest weights in a block bounds
the score of all items in it, so only blocks that can reach the threshold are
scored.  What is retrieved counts as a leak if the passage also holds the item's
question and its answer, word for word.
"""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodtrack.llm.storage import stored
from prodtrack.llm.text import narrow
from prodtrack.session import ship_package

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
SHINGLE = 5
# Share of an item's own score that a passage must reach to be looked at.
MIN_SCORE = 0.5
MIN_OVERLAP = 0.8
INDEX_BYTES = 1 << 20
# Documents and block bounds worked on at once.
SOME_DOCUMENTS = 256
SOME_BOUNDS = 1 << 22
MARKS = r"[\p{P}$+<=>^`|~]+"
LAST_SENTENCE = re.compile(r"[.?!:]\s+(?=\w)")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in a row, in lower case, and where each text begins and ends.  Marks part words as blanks do."""
    lists = pc.utf8_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), MARKS, " "))
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    ends = np.cumsum(pc.list_value_length(lists).to_numpy())
    return words.filter(real), before[np.r_[0, ends]]


class Totals(NamedTuple):
    """Figures of all test items: their number, and the mean and highest number of words."""
    items: int = 0
    mean: float = 1.0
    longest: int = 0


class Index:
    """BM25 postings of some test items, weighted so that an item scores 1 against itself.

    items: id, text, and in how many of all items each of its words occurs.
    """

    def __init__(self, items: list[tuple[int, str, dict[str, int]]], totals: Totals):
        items = sorted(items, key=lambda item: len(item[1]))
        cuts = [max((m.end() for m in LAST_SENTENCE.finditer(t)), default=len(t)) for _, t, _ in items]
        # The last sentence is the answer.
        halves = [half for (_, t, _), cut in zip(items, cuts) for half in (t[:cut], t[cut:])]
        words, ends = split_words(pa.array(halves, pa.string()))
        numbers: dict[str, int] = {}
        sequence = [numbers.setdefault(w, len(numbers)) for w in words.to_pylist()]
        spans = [(i, *ends[2 * n:2 * n + 3]) for n, (i, *_) in enumerate(items) if ends[2 * n] < ends[2 * n + 2]]
        self.ids = [i for i, *_ in spans]
        self.parts = [[shingles(s) for s in (sequence[a:b], sequence[b:c]) if s] for _, a, b, c in spans]
        self.terms = pa.array(list(numbers), pa.string())
        texts = [sequence[a:c] for _, a, _, c in spans]
        self.longest = totals.longest
        held = {numbers[w]: n for *_, words_of in items for w, n in words_of.items()}
        self.highest = np.zeros((len(numbers), -(-len(texts) // BLOCK_ITEMS)), np.float32)
        # Terms of each block, in order, and their weight in each of its items.
        self.blocks: list[tuple[np.ndarray, np.ndarray]] = []
        for begin in range(0, len(texts), BLOCK_ITEMS):
            some = texts[begin:begin + BLOCK_ITEMS]
            terms = np.unique(np.concatenate(some))
            weights = np.zeros((len(terms), len(some)))
            for i, s in enumerate(some):
                for t, n in Counter(s).items():
                    weights[np.searchsorted(terms, t), i] = (np.log(1 + (totals.items - held[t] + 0.5) / (held[t] + 0.5))
                                                             * n * (K1 + 1) / (n + K1 * (1 - B + B * len(s) / totals.mean)))
            weights /= weights.sum(axis=0)
            self.highest[terms, begin // BLOCK_ITEMS] = weights.max(axis=1)
            self.blocks.append((terms, weights))

    def scores(self, block: int, terms: np.ndarray) -> np.ndarray:
        """The score of each item of a block for a passage with these terms."""
        known, weights = self.blocks[block]
        at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        return weights[at[known[at] == terms]].sum(axis=0)


def shingles(s: list[int], size: int = SHINGLE) -> set:
    return {tuple(s[i:i + size]) for i in range(max(1, len(s) - size + 1))}


def leaks(texts: pa.Array, index: Index, min_score: float, min_overlap: float) -> dict[tuple[int, int], tuple]:
    """Score and overlap with question and answer of every leak, by the text's place and the item."""
    found: dict[tuple[int, int], tuple] = {}
    if not index.ids:
        return found
    words, ends = split_words(texts)
    terms = pc.fill_null(pc.index_in(words, value_set=index.terms), -1).to_numpy().astype(np.int64)
    # Passages begin every ``step`` words and are two steps long, so every
    # stretch as long as the longest item lies whole in one.
    step, size = max(index.longest, 32), len(index.terms)
    steps = np.r_[0, np.cumsum(-(-np.diff(ends) // step))]
    at = np.flatnonzero(terms >= 0)
    text = np.searchsorted(ends, at, side="right") - 1
    place = at - ends[text]
    held = (steps[text] + place // step) * size + terms[at]
    # A term counts once per passage.
    held = np.sort(np.r_[held, held[place >= step] - size])
    held = held[np.r_[True, held[1:] != held[:-1]][:len(held)]]
    passages, terms_of = np.divmod(held, size)
    first = np.flatnonzero(np.r_[True, passages[1:] != passages[:-1]][:len(passages)])
    last = np.r_[first[1:], len(passages)]
    some = max(1, SOME_BOUNDS // (2 * step * len(index.blocks)))
    for begin in range(0, len(first), some):
        starts, end = first[begin:begin + some], last[min(begin + some, len(last)) - 1]
        bounds = np.add.reduceat(index.highest[terms_of[starts[0]:end]], starts - starts[0], axis=0)
        for row, block in zip(*np.nonzero(bounds >= min_score - 1e-4)):
            here = begin + row
            scores = index.scores(block, terms_of[first[here]:last[here]])
            for i in np.flatnonzero(scores >= min_score):
                doc = int(np.searchsorted(steps, passages[first[here]], side="right")) - 1
                item, score = block * BLOCK_ITEMS + i, float(scores[i])
                key = doc, index.ids[item]
                if key in found and found[key][0] >= score:
                    continue
                start = ends[doc] + (passages[first[here]] - steps[doc]) * step
                passage = terms[start:min(start + 2 * step, ends[doc + 1])].tolist()
                overlap = [len(part & shingles(passage, len(next(iter(part))))) / len(part) for part in index.parts[item]]
                if min(overlap) >= min_overlap:
                    found[key] = score, overlap[0], overlap[-1]
    return found


def with_words(items: DataFrame) -> DataFrame:
    """Distinct test items that have words, with these words in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            words, ends = split_words(b["text"])
            yield pa.RecordBatch.from_arrays([b["item_id"], b["text"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)],
                                             names=["item_id", "text", "words"])

    return (narrow(items, "item_id", "text").distinct()
            .mapInArrow(run, "item_id long, text string, words array<string>").where(F.size("words") > 0))


def index_blocks(listed: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str, dict[str, int]]]]:
    """The test items, each with its words' numbers of items, in lists of bounded size, streamed to the driver."""
    words = listed.select("item_id", "text", F.explode(F.array_distinct("words")).alias("word"))
    known = words.join(words.groupBy("word").agg(F.count("*").alias("n")), "word")
    rows = known.groupBy("item_id", "text").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("held"))
    block, size = [], 0
    for r in rows.orderBy("item_id", "text").toLocalIterator():
        if block and size + len(r["text"]) > block_bytes:
            yield block
            block, size = [], 0
        block.append((r["item_id"], r["text"], r["held"]))
        size += len(r["text"])
    yield block


def find_leaks(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, min_overlap: float = MIN_OVERLAP,
               block_bytes: int = INDEX_BYTES) -> DataFrame:
    """One row per document and test item found in it: doc_id, item_id, ``score``, ``question`` and ``answer`` overlap.

    docs: doc_id, text.  items: item_id, text.  All documents are held against
    every block of the index, whose size changes no score.  Null and empty texts hold nothing; repeated rows
    give repeated results; without items the result is empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = narrow(docs, "doc_id", "text")
    listed = stored(with_words(items), "test-items")
    size = F.size("words")
    totals = Totals(*listed.agg(F.count("*"), F.coalesce(F.avg(size), F.lit(1.0)), F.coalesce(F.max(size), F.lit(0))).first())
    result = None
    for block in index_blocks(listed, block_bytes):
        shared = spark.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Index(shared.value, totals)
            for b in batches:
                for at in range(0, len(b), SOME_DOCUMENTS):
                    part = b.slice(at, SOME_DOCUMENTS)
                    rows = leaks(part["text"], index, min_score, min_overlap)
                    figures = list(zip(*rows.values())) or [()] * 3
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array([d for d, _ in rows], pa.int32())), pa.array([i for _, i in rows], pa.int64()),
                         *[pa.array(f, pa.float64()) for f in figures]], names=["doc_id", "item_id", "score", "question", "answer"])

        part = docs.mapInArrow(run, "doc_id long, item_id long, score double, question double, answer double")
        result = part if result is None else result.union(part)
    return result
