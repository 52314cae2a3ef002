"""Resampling against a plain computation over made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from haulbook.llm import importance_resampling
from haulbook.llm.importance_resampling import nth_value, resample

SCHEMA = "doc_id bigint, text string, score string, id string, `rank` string"
WORDS = "alpha Beta gamma délta eps1lon zeta eta theta iota kappa".split()


def made_up(ids):
    return [(i, None if i % 7 == 0 else " ".join(WORDS[(i * k) % 10] for k in range(i % 9)), "s", "i", "r") for i in ids]


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_scores(rows, target):
    corpus, wanted = Counter(), Counter()
    for r in rows:
        corpus.update(features(r[1])[1])
    for t in target:
        wanted.update(features(t)[1])
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    for i, text, *_ in rows:
        _, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in found) // max(len(found), 1)
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        yield i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def test_equals_a_plain_draw(spark):
    rows = made_up([*range(200), 2**62, -5])
    target = ["alpha beta gamma", "Theta iota", None, ""]
    docs, texts = spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string")
    scores = {s[0]: s for s in plain_scores(rows, target)}
    able = sorted((i for i, t, *_ in rows if features(t)[0] >= 3), key=lambda i: (-scores[i][3], i))
    drawn = {i: n for n, i in enumerate(able[: len(able) * 25 // 100], 1)}
    found = resample(docs, texts, percent=25, min_words=3).collect()
    assert sorted(tuple(r) for r in found) == sorted((*s, drawn.get(i)) for i, s in scores.items())


@pytest.mark.parametrize("percent", [0, 37, 100])
def test_repeated_and_null_ids_give_an_exact_number(spark, percent):
    """All rows of one id tie in everything, and still as many are drawn as asked for."""
    rows = [(5, "a b c", "", "", "")] * 60 + [(None, "a b c", "", "", "")] * 40
    found = resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], "text string"), percent=percent, min_words=1).collect()
    ranks = sorted(r["rank"] for r in found if r["rank"])
    assert len(found) == 100 and ranks == list(range(1, percent + 1))


def test_bisection_over_wide_ranges(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "_PARTS", 3)
    values = sorted([-(2**63), -7, -7, -7, 0, 12, 12, 2**63 - 1])
    rows = spark.createDataFrame([(v,) for v in values], "v bigint")
    for n, value in enumerate(values, 1):
        assert nth_value(rows, "v", n) == (value, values.index(value))


def test_empty_table(spark):
    assert resample(spark.createDataFrame([], SCHEMA), spark.createDataFrame([("a",)], "text string")).count() == 0
