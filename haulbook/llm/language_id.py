"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, word edges included) by rank. A document gets its own list, and the
out-of-place distance adds up how far each of its n-grams is from its rank in
the profile; n-grams missing there count as a whole list. The nearest profile
wins. Both profiles and documents use whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNDETERMINED = "und"
_SLICE = 1 << 20
_TEXTS_AT_ONCE = 200
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, as integers of 21 bits a letter, and their counts."""
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    chars = np.where(_letters()[chars], chars, _SPACE).astype(np.int64)
    chars = chars[np.concatenate([[True], (chars[1:] != _SPACE) | (chars[:-1] != _SPACE)])]
    codes, counts = [], []
    for i in range(0, len(chars), _SLICE):
        one = chars[i : i + _SLICE + 2]
        two = one[:-1] << 21 | one[1:]
        three = two[:-1] << 21 | one[2:]
        own = min(_SLICE, len(chars) - i)  # the slice's last letters start n-grams that reach past it
        grams = np.concatenate([one[:own][one[:own] != _SPACE], two[:own], three[:own][one[1:-1][:own] != _SPACE]])
        c, n = np.unique(grams, return_counts=True)
        codes.append(c)
        counts.append(n)
    return _merge(codes, counts)


def _merge(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up counts of equal n-grams."""
    if len(codes) == 1:
        return codes[0], counts[0]
    merged, at = np.unique(np.concatenate(codes), return_inverse=True)
    return merged, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def learn_profiles(labelled: DataFrame, profile_size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Most frequent n-grams per language, from all rows of ``text``, ``lang`` with both set.

    N-grams are counted per task and summed by Spark; only ``profile_size``
    rows per language reach the driver. Ties go to the smaller n-gram.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted: dict[str, list] = {}
            for i in range(0, len(batch), _TEXTS_AT_ONCE):
                for lang, texts in batch.slice(i, _TEXTS_AT_ONCE).to_pandas().groupby("lang")["text"]:
                    counted.setdefault(lang, []).append(gram_counts(" ".join(texts)))
            for lang, parts in counted.items():
                codes, counts = _merge(*map(list, zip(*parts)))
                yield pa.record_batch([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "gram", "n"])

    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    totals = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    profiles: dict[str, list[int]] = {}
    for lang, gram in ranked.where(F.col("rank") <= profile_size).orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(lang, []).append(gram)
    return profiles


class ProfileMatcher:
    """Nearest profile of a text by out-of-place distance."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.languages = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=0)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
        # Rank of each known n-gram per language; a last column for unknown ones.
        self.ranks = np.full((len(self.languages), len(self.grams) + 1), -1, dtype=np.int64)
        for row, lang in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def match(self, text: str | None) -> tuple[str, float]:
        """Language and a score from 0 to 1: one minus the share of the largest possible distance."""
        codes, counts = gram_counts(text or "")
        if not self.languages or not len(codes):
            return UNDETERMINED, 0.0
        top = codes[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        at = np.where(self.grams[at] == top, at, len(self.grams))
        ranks = self.ranks[:, at]
        distance = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(distance))
        return self.languages[best], float(1 - distance[best] / (self.size * len(top)))


def identify_languages(
    docs: DataFrame, profiles: dict[str, list[int]], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``id``, ``lang_pred`` and ``score`` for every row.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when no language was learned. Ties go to the first language by name.
    Repeated rows stay, other columns are ignored, and an empty table gives an
    empty result.
    """
    matcher = ProfileMatcher(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def match(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher.match(t) for t in texts], columns=["lang_pred", "score"])

    rows = docs.select(F.col(id_column).alias("id"), match(F.col(text_column)).alias("found"))
    return rows.select("id", "found.lang_pred", "found.score")
