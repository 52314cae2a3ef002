"""Case folding equals Unicode's full folding for every letter."""

from __future__ import annotations

import sys

from haulbook.functions.text import fold_case, fold_case_trim


def test_every_letter(spark):
    letters = [c for c in map(chr, range(1, sys.maxunicode + 1)) if c.isprintable() and (c.isalpha() or c.casefold() != c)]
    lines = ["".join(letters[i : i + 500]) for i in range(0, len(letters), 500)]
    for line, folded in spark.createDataFrame([(x,) for x in lines], "line string").select("line", fold_case("line")).collect():
        assert folded == line.casefold()


def test_words(spark):
    words = ["Maß", "　MASS ", "mass", "ΟΔΟΣ", "οδος", "ﬁne", "FINE", None, ""]
    out = [r[0] for r in spark.createDataFrame([(w,) for w in words], "w string").select(fold_case_trim("w")).collect()]
    assert out == ["mass", "mass", "mass", "οδοσ", "οδοσ", "fine", "fine", None, ""]
