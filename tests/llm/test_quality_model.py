"""The quality classifier against explicit pair sums and on documents it did not learn from."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from haulbook.llm import quality_model, queries
from tests.conftest import data_dir


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(3)
    texts = ["one two three", "", None, "a b a b c " * 5, " ".join(f"w{i}" for i in range(60))]
    x = quality_model.featurize(texts, np.array([[0.5]] * len(texts)))
    dense = int((x.index >= quality_model.WORD_BUCKETS).sum()) // len(texts)
    features = quality_model.WORD_BUCKETS + dense
    model = quality_model.FactorisationMachine(
        rng.normal(0, 0.3, features), rng.normal(0, 0.3, (features, quality_model.FACTORS)), np.full(dense, 0.1), np.full(dense, 0.7)
    )
    ends = np.cumsum(x.size)
    for end, size, score in zip(ends, x.size, model.score(x)):
        entries = []
        for i, v in zip(x.index[end - size : end], x.value[end - size : end]):
            entries.append((i, np.clip((v - 0.1) / 0.7, -4, 4) / 4 if i >= quality_model.WORD_BUCKETS else v))
        margin = sum(model.weights[i] * v for i, v in entries)
        margin += sum(model.vectors[i] @ model.vectors[j] * v * w for (i, v), (j, w) in combinations(entries, 2))
        assert np.isclose(score, 1 / (1 + np.exp(-margin)))


def test_a_long_text_has_one_entry_per_bucket():
    words = 3 * quality_model.WORD_BUCKETS
    x = quality_model.featurize([" ".join(map(str, range(words)))], np.array([[1.0]]))
    hashed = x.index < quality_model.WORD_BUCKETS
    assert len(np.unique(x.index)) == len(x.index) and hashed.sum() <= quality_model.WORD_BUCKETS
    assert np.isclose(x.value[hashed].sum() * np.sqrt(words), words)


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.1")
    labels = queries.read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id").where("quality is not null").toPandas()
    good, bad = (scored.score[scored.quality == q].to_numpy() for q in (1, 0))
    assert len(good) > 100 and len(bad) > 50
    assert (good[:, None] > bad[None, :]).mean() > 0.97
