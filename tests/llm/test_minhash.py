"""Near-duplicates by MinHash against comparing every pair of documents."""

import random

from prodtrack.llm import minhash

SCHEMA = "doc_id long, text string, size int"


def brute_force(docs: list[tuple]) -> dict:
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    sets = []
    for _, text, *_ in docs:
        for c in "\t\n\x0b\x0c\r":
            text = (text or "").replace(c, " ")
        words = [w for w in text.translate(lower).split(" ") if w]
        sets.append({*zip(words, words[1:])} if len(words) > 1 else {*words})
    part = {d[0]: d[0] for d in docs}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = sorted((part[docs[i][0]], part[docs[j][0]]), reverse=True)
                part = {k: new if v == old else v for k, v in part.items()}
    return {d[0]: (len(s), part[d[0]], part[d[0]] == d[0]) for d, s in zip(docs, sets)}


def made_up_documents() -> list[tuple]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs = [None, "", " \t\n", "one", "ONE", "Ünder one", "same text", "same text"]
    for _ in range(12):  # chains of copies, each some edits further away
        text = rng.choices(words, k=rng.choice([10, 60, 300]))
        for _ in range(12):
            docs.append(" ".join(text))
            text = text.copy()
            for _ in range(rng.randint(0, 1 + len(text) // 25)):
                text[rng.randrange(len(text))] = rng.choice(words)
    docs.append("long " * 30_000 + "x" * 3_000_000)
    rng.shuffle(docs)
    return [(2 ** 60 + i, text, 1) for i, text in enumerate(docs)]


def result(df) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


def test_equals_comparing_all_pairs(spark):
    docs = made_up_documents()
    assert result(minhash.near_duplicates(spark.createDataFrame(docs, SCHEMA).repartition(3))) == brute_force(docs)


def test_buckets_dealt_out_in_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 500)
    monkeypatch.setattr(minhash, "CHUNK", 1000)
    docs = made_up_documents()[:100]
    assert result(minhash.near_duplicates(spark.createDataFrame(docs, SCHEMA))) == brute_force(docs)


def test_rows_without_ids_and_repeated_rows(spark):
    docs = [(None, "a b c", 1), (2 ** 60 + 1, "a b c", 1), (2 ** 60 + 1, "a b c", 1), (None, "other words here", 1), (None, None, 1)]
    rows = minhash.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()
    same = 2 ** 60 + 1
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(None, 2, same, False), (same, 2, same, True), (same, 2, same, True), (None, 2, None, True), (None, 0, None, True)], key=repr)


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_similar_pairs_are_rarely_ruled_out():
    least = minhash.fewest_matches()
    assert least == sorted(least) and 32 * 0.3 < least[0] < 32 * 0.8 and 160 * 0.6 < least[-1] < 160 * 0.8
