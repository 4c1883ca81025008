"""The filter audit against applying every order of the filters one document at a time."""

from collections import Counter
from itertools import permutations

from prodtrack.llm import filter_audit

DOCS = "doc_id long, text string, source string, n long"


def made_up_documents() -> list[tuple]:
    plain = " ".join(f"w{i}" for i in range(60))
    texts = [plain, plain, plain + "!", plain[:-1], "short", "short", "", None, "a b " * 40, "a b " * 40 + "#", plain.upper(), plain + " | " + "A" * 30,
             plain + "\t\x0b$", "short but LOUD &", "é" * 70_000, "é" * 70_000 + "x", "x " * 30_000 + "y"]
    return [(2 ** 60 + i, text, [None, "", "news", "blog"][(i * 7) % 4], 1) for i, text in enumerate(texts * 2)] + [(None, plain, "news", 1), (None, "short", None, 1)]


def brute_force(docs: list[tuple], labels: dict) -> dict:
    def fails(row: tuple) -> str:
        text = row[1] or ""
        words = "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ")
        words = [w for w in words if w]
        copy = row[0] is not None and any(d[0] is not None and d[0] < row[0] and (d[1] or "") == text for d in docs)
        found = [len(words) < 50, 100 * len({*words}) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
                 any(c in "#$%&*|" for c in text), copy]
        return "".join(n for n, f in zip("ABCDE", found) if f)

    failed = [(d[2] or "", fails(d), labels.get(d[0], (0, 0))) for d in docs]
    out, shapley = {}, Counter()
    for order in permutations("ABCDE"):
        left = failed
        for k, name in enumerate(order, 1):
            for part in {f[0] for f in failed}:
                own = [f for f in failed if f[0] == part]
                here = [f for f in left if f[0] == part]
                gone = [f for f in here if name in f[1]]
                shapley[part, name] += len(gone)
                out[part, "".join(order), k] = [len(here) - len(gone), len(gone), sum(name in f[1] for f in own) - len(gone), sum(f[1] == name for f in own),
                                                sum(f[2][0] == 1 for f in gone), sum(f[2][1] == 1 for f in gone)]
            left = [f for f in left if name not in f[1]]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_applying_all_orders(spark, monkeypatch):
    docs = made_up_documents()
    labels = {d[0]: (i % 2, int(i % 3 == 0)) for i, d in enumerate(docs[:20])}
    rows = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    for size in (1 << 26, 100):
        monkeypatch.setattr(filter_audit, "TRIE_SIZE", size)
        got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(spark.createDataFrame(docs, DOCS).repartition(3), rows).collect()}
        assert got == brute_force(docs, labels)


def test_trie_holds_the_smallest_value_of_each_text():
    texts = ["", "a", "ab", "abc", "abd", "b", "abcdef" * 50, "abcdef" * 50 + "x", "abcdef" * 49]
    trie = filter_audit.Trie()
    for value, text in enumerate(texts * 2):
        trie.add(text, (value,))
    assert sorted(trie.items()) == sorted((t, (i,)) for i, t in enumerate(texts))


def test_empty_tables(spark):
    assert filter_audit.audit(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
