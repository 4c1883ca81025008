"""Token counts of documents under a unigram model over a public vocabulary.

The words of a batch go into a trie.  The forward scores of a word (for each
prefix, the best log probability of any segmentation and its number of tokens)
depend only on the prefix, so each shared prefix is worked out once; the node
where a word ends stores its count.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from prodtrack.llm.byte_bpe import load_ranks
from prodtrack.llm.simhash import TO_BLANK
from prodtrack.llm.text import map_texts, narrow
from prodtrack.session import ship_package

REMEMBERED = 400_000


class UnigramCounter:
    """Best segmentations of words into vocabulary tokens.

    A token's probability follows Zipf's law on its rank.  Single bytes are
    always tokens, so every word has a segmentation.
    """

    def __init__(self, ranks: dict[bytes, int]):
        norm = math.log(sum(1 / (r + 1) for r in ranks.values()))
        # Ends of tokens are listed too: a longer token may begin further left.
        self.scores = {t[i:]: -math.inf for t in ranks for i in range(len(t))}
        self.scores |= {t: -math.log(r + 1) - norm for t, r in ranks.items()}
        self.known: dict[str, int] = {}

    def extend(self, word: bytes, totals: list[float], tokens: list[int]) -> None:
        """Add the forward scores of the prefixes of ``word`` that the lists lack."""
        score_of = self.scores.get
        for end in range(len(totals), len(word) + 1):
            best, fewest = -math.inf, 0
            for start in range(end - 1, -1, -1):
                score = score_of(word[start:end])
                if score is None:
                    break
                score += totals[start]
                # Of equally likely segmentations the one with fewer tokens counts.
                if score > best or score == best and tokens[start] < fewest:
                    best, fewest = score, tokens[start]
            totals.append(best)
            tokens.append(fewest + 1)

    def learn(self, words: set[str]) -> None:
        """Walk the trie of the new words in depth-first order, which is their order as strings."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        totals, tokens, last = [0.0], [0], b""
        for text in sorted(w for w in words if w not in self.known):
            word, shared = b" " + text.encode(), 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del totals[shared + 1:], tokens[shared + 1:]
            self.extend(word, totals, tokens)
            self.known[text], last = tokens[-1], word


def count_tokens(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: doc_id, ``n_words`` and ``n_tokens``.

    docs: doc_id, text.  Words are runs without ASCII blanks, each with a space
    before it.  Null texts are empty and have no tokens; repeated rows give
    repeated results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    # A worker process keeps the counter, and what it remembers, from task to task.
    shared = spark.sparkContext.broadcast(UnigramCounter(load_ranks(rank_file)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = shared.value
        for b in batches:
            for at in range(0, len(b), 256):
                part = b.iloc[at:at + 256]
                texts = [Counter(w for w in (t or "").translate(TO_BLANK).split(" ") if w) for t in part["text"]]
                counter.learn(set().union(*texts))
                yield pd.DataFrame({"doc_id": part["doc_id"].tolist(), "n_words": [c.total() for c in texts],
                                    "n_tokens": [sum(n * counter.known[w] for w, n in c.items()) for c in texts]})

    return map_texts(narrow(docs, "doc_id", "text"), run, "n_words long, n_tokens long")
