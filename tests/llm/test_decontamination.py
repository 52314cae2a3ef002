"""Benchmark passages against a plain search for every window, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from haulbook.llm.decontamination import find_benchmark_passages

DOCS = "doc_id bigint, text string, item_id string, hash string, words string, spans string"
ITEMS = "item_id bigint, text string, doc_id string"


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, size):
    windows = defaultdict(set)
    for item, text, *_ in items:
        words = split(text)
        for i in range(len(words) - min(size, len(words)) + 1) if words else ():
            windows[tuple(words[i : i + size])].add("" if item is None else str(item))
    for i, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for length in {len(w) for w in windows}:
            for at in range(len(words) - length + 1):
                if names := windows.get(tuple(words[at : at + length])):
                    hit.update(range(at, at + length))
                    found |= names
        yield i, len(words), sorted(hit), sorted(found)


def search(spark, docs, items, **options):
    found = find_benchmark_passages(
        spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), **options
    ).collect()
    for r in found:  # spans are sorted and do not touch
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))
    return [(r.id, r.n_words, [w for s in r.spans for w in range(s.start, s.end)], r["items"]) for r in found]


def test_equals_a_plain_search(spark):
    """Few different words, so that windows overlap, repeat and nearly match all the time."""
    rng = random.Random(3)

    def text(n):
        return " ".join(rng.choice(["a", "B", "c", "é", "4"]) for _ in range(n))

    items = [(i, text(n), "x") for i, n in enumerate([12, 12, 9, 3, 1, 30, 10, 7])] + [(8, None, "x"), (None, text(11), "x"), (3, text(12), "x")]
    docs = [(i, text(rng.randrange(400)), "i", "h", "w", "s") for i in range(60)]
    docs += [(100, items[5][1] + ", " + items[0][1], *"ihws"), (101, None, *"ihws"), (102, "", *"ihws"), (None, items[5][1], *"ihws"), docs[0]]
    for size, shingle in ((10, 5), (6, 6), (8, 3)):
        found = search(spark, docs, items, window_words=size, shingle_words=shingle)
        assert sorted(map(repr, found)) == sorted(map(repr, plain_search(docs, items, size)))


def test_passages_in_a_very_long_text(spark):
    """The whole passage is found in the middle; its first nine words at the end are too few."""
    passage = [f"word{i}" for i in range(40)]
    filler = " ".join(f"other{i % 977}" for i in range(300_000))
    docs = [(1, " ".join([filler, *passage, filler, *passage[:9]]), *"ihws"), (2, filler, *"ihws")]
    found = search(spark, docs, [(7, " ".join(passage), "x")])
    assert sorted(found) == [(1, 600_049, list(range(300_000, 300_040)), ["7"]), (2, 300_000, [], [])]


def test_empty_tables(spark):
    assert search(spark, [], [(1, "a b", "x")]) == []
    assert search(spark, [(1, "a b", *"ihws")], []) == [(1, 2, [], [])]
    nothing = spark.createDataFrame([(1, "!")], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "a b", *"ihws")], DOCS)
    assert find_benchmark_passages(docs, nothing).where(F.size("items") > 0).count() == 0
