"""Rejecting documents whose text statistics are outliers for their language and source.

Each document becomes a short vector of transformed statistics. Per language and
source, a minimum-covariance-determinant estimate finds where most documents
lie, undisturbed by the junk among them. It starts from three rough estimates.
Each step keeps the share of documents nearest to the current estimate and takes
mean and covariance from them alone, which makes the covariance's determinant
smaller, until it stops falling. The start that reaches the smallest determinant
counts. Documents are rejected by their Mahalanobis distance from the result.

Small sources say little about themselves, so each source's estimate is drawn
towards that of its language, and this one towards that of all documents; the
more documents it rests on, the less.

Everything is built-in column functions and grouped aggregates: texts are read
once, the steps work on the vectors, and distances come from a Cholesky factor
written out as columns, so groups of any number and size stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.workspace import Workspace

# Share of a group's documents that an estimate rests on.
CORE_SHARE = 0.75
# Steps that every start gets before the best one of each group goes on alone.
FIRST_STEPS = 2
# An estimate is settled when a step lowers the logarithm of its determinant by less.
SETTLED = 0.02
# A document of a well-behaved group is rejected with about this probability.
REJECT_PROBABILITY = 1e-4
# An estimate from as many documents counts as much as the wider one it is drawn towards.
BORROWED = 500

# Each statistic's smallest spread: groups more alike than this aren't judged more strictly.
VECTOR = {
    "word_length": 0.08,
    "symbols": 0.05,
    "repeated_lines": 0.06,
    "repeated_words": 0.1,
    "capitals": 0.06,
    "marks": 0.06,
}
# The cell of all documents; the others are named by their language and source as JSON.
ALL = "all"
_WHITE = r"[ \t\n\x0B\f\r]"


def _later(array: Column, by: int) -> Column:
    """An array without its first ``by`` elements."""
    return F.slice(array, by + 1, F.greatest(F.size(array), F.lit(1)))


def _windows(words: Column) -> Column:
    """Hashes of all windows of three words, in order."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    pairs = F.zip_with(hashes, _later(hashes, 1), lambda a, b: F.xxhash64(a, b))
    hashed = F.zip_with(pairs, _later(hashes, 2), lambda a, b: F.xxhash64(a, b))
    return F.slice(hashed, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add counts over the whole text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_capitals`` and ``n_marks``; the text column itself is dropped.

    Words are separated by ASCII white space. A null text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]"))
    split = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, _WHITE + "+"), ""),
            "_lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("bigint"),
            "n_marks": F.regexp_count(text, F.lit(r"[!?]")).cast("bigint"),
        }
    ).drop(text_column)
    counted = split.select(
        *[c for c in split.columns if c not in ("_words", "_lines")],
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        _windows(F.col("_words")).alias("_windows"),
    )
    # Words in repeated windows: hashes are sorted with their places, equal neighbours give
    # the places of repeated windows, and each place adds the words up to the next.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    sorted_windows = counted.withColumn("_placed", F.when(some, placed)).drop("_windows")
    same = F.filter(
        F.zip_with("_placed", _later(F.col("_placed"), 1), lambda a, b: F.when(a["h"] == b["h"], F.struct(a["i"].alias("a"), b["i"].alias("b")))),
        lambda x: x.isNotNull(),
    )
    pairs = sorted_windows.withColumn("_same", same).drop("_placed")
    places = pairs.withColumn("_places", F.sort_array(F.array_union("_same.a", "_same.b"))).drop("_same")
    reach = F.zip_with("_places", _later(F.col("_places"), 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    return places.withColumn(
        "n_repeat_words", F.coalesce(F.aggregate(reach, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("bigint")
    ).drop("_places")


def _chi_square(probability: float, dimensions: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    k = 2 / (9 * dimensions)
    return dimensions * (1 - k + NormalDist().inv_cdf(probability) * math.sqrt(k)) ** 3


_D = range(len(VECTOR))
_PAIRS = [(i, j) for i in _D for j in range(i + 1)]


def _with_factor(estimates: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of the covariances ``c_i_j``, row by row, and the logarithm of their determinant."""
    for i, j in _PAIRS:
        rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
        estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates.withColumn("log_det", 2 * sum((F.log(f"l_{i}_{i}") for i in _D), F.lit(0.0)))


def with_distance(rows: DataFrame, estimates: DataFrame, key: str = "cell") -> DataFrame:
    """Join the estimates of a row's ``key`` and add ``distance``, the squared Mahalanobis distance of its vector."""
    near = rows.join(estimates, key, "left")
    for i, name in enumerate(VECTOR):
        done = sum((F.col(f"l_{i}_{k}") * F.col(f"z_{k}") for k in range(i)), F.lit(0.0))
        near = near.withColumn(f"z_{i}", (F.col(name) - F.col(f"m_{i}") - done) / F.col(f"l_{i}_{i}"))
    return near.withColumn("distance", sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in _D), F.lit(0.0)))


def _keep(work: Workspace, per_group: DataFrame, name: str) -> DataFrame:
    """Write a table with a row per group as one file, so that its size tells Spark to send it to the documents, not them to it."""
    return work.save(per_group.repartition(1), name)


def _covariances(columns: list[Column]) -> list[Column]:
    return [F.covar_pop(columns[i], columns[j]).alias(f"v_{i}_{j}") for i, j in _PAIRS]


def _estimates(moments: DataFrame, covariance: Callable[[int, int], Column], *keep: str) -> DataFrame:
    """Means ``m_i`` and covariances ``c_i_j`` with the smallest spreads added, and their factor."""
    floors = list(VECTOR.values())
    found = [(covariance(i, j) + (floors[i] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in _PAIRS]
    return _with_factor(moments.select("cell", *keep, *[f"m_{i}" for i in _D], *found))


def _starts(vectors: DataFrame, work: Workspace) -> DataFrame:
    """Three rough estimates per cell, each around the medians.

    The first has the quartiles' spreads and no correlation. The others take the
    covariance of the standardized vectors after pulling in far values: by the
    hyperbolic tangent of each, and by giving every vector the same length.
    """
    quartiles = vectors.groupBy("cell").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75], 1000).alias(n) for n in VECTOR])
    spreads = [F.sqrt(F.pow((F.col(n)[2] - F.col(n)[0]) / 1.349, 2) + floor**2).alias(f"s_{i}") for i, (n, floor) in enumerate(VECTOR.items())]
    middle = _keep(work, quartiles.select("cell", *[F.col(n)[1].alias(f"m_{i}") for i, n in enumerate(VECTOR)], *spreads), "middle")
    scaled = vectors.join(middle, "cell").select("cell", *[((F.col(n) - F.col(f"m_{i}")) / F.col(f"s_{i}")).alias(n) for i, n in enumerate(VECTOR)])
    length = F.sqrt(sum((F.col(n) * F.col(n) for n in VECTOR), F.lit(1e-9)))
    scaled = scaled.withColumn("length", length)
    bounded = {"tanh": [F.tanh(n) for n in VECTOR], "sign": [F.col(n) / F.col("length") for n in VECTOR]}
    by_kind = [F.struct(*_covariances(columns)).alias(kind) for kind, columns in bounded.items()]
    rough = _keep(work, scaled.groupBy("cell").agg(*by_kind).join(middle, "cell"), "rough")

    def scale(i: int, j: int) -> Column:
        return F.col(f"s_{i}") * F.col(f"s_{j}")

    starts = _estimates(rough, lambda i, j: scale(i, j) if i == j else F.lit(0.0)).withColumn("start", F.lit(0))
    for number, kind in enumerate(bounded, 1):
        start = _estimates(rough, lambda i, j: scale(i, j) * F.col(f"{kind}.v_{i}_{j}"))
        starts = starts.unionByName(start.withColumn("start", F.lit(number)))
    return _keep(work, starts, "estimates")


def _step(vectors: DataFrame, estimates: DataFrame, work: Workspace) -> DataFrame:
    """New estimates per ``cell`` and ``start`` from the share of vectors nearest to the old ones."""
    keys = ["cell", "start"]
    limits = with_distance(vectors, estimates).groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
    limited = _keep(work, estimates.join(limits, keys), "limits")
    core = with_distance(vectors, limited).where("distance <= limit")
    moments = core.groupBy(*keys).agg(*[F.avg(n).alias(f"m_{i}") for i, n in enumerate(VECTOR)], *_covariances([F.col(n) for n in VECTOR]))
    # The core of a normal sample spreads less than the whole; scale it back.
    inflate = CORE_SHARE / _core_mass(_chi_square(CORE_SHARE, len(VECTOR)), len(VECTOR))
    return _keep(work, _estimates(moments, lambda i, j: F.col(f"v_{i}_{j}") * inflate, "start"), "estimates")


def _best(estimates: DataFrame) -> DataFrame:
    """The estimate with the smallest determinant of every cell."""
    order = Window.partitionBy("cell").orderBy("log_det", "start")
    return estimates.withColumn("place", F.row_number().over(order)).where("place = 1").drop("place")


def robust_estimates(vectors: DataFrame, work: Workspace) -> DataFrame:
    """Minimum-covariance-determinant estimate per ``cell``: means, covariances, their factor and determinant.

    Ends because every further round needs a determinant that falls by a fixed
    share, and the smallest spreads keep determinants above zero.
    """
    estimates = _starts(vectors, work)
    for _ in range(FIRST_STEPS):
        estimates = _step(vectors, estimates, work)
    best = _keep(work, _best(estimates), "best")
    while True:
        refined = _step(vectors, best, work)
        before = best.select("cell", F.col("log_det").alias("before"))
        falls = refined.join(before, "cell").where(F.col("log_det") < F.col("before") - SETTLED)
        moving = falls.limit(1).count()
        best = _keep(work, _best(refined.unionByName(best.withColumn("start", F.lit(-1)))).withColumn("start", F.lit(0)), "best")
        if not moving:
            return best


def drawn_together(groups: DataFrame, estimates: DataFrame) -> DataFrame:
    """Per ``group``, its own estimate drawn towards its language's, and that one towards that of all documents.

    ``groups`` names the ``own`` and ``wide`` cells with their sizes.
    """
    values = [*[f"m_{i}" for i in _D], *[f"c_{i}_{j}" for i, j in _PAIRS]]
    near = groups.withColumn("all", F.lit(ALL))
    for level in ("own", "wide", "all"):
        near = near.join(estimates.select(F.col("cell").alias(level), F.struct(*values).alias(f"of_{level}")), level)

    def weighted(size: str, narrow: Column, wide: Column) -> Column:
        return (F.col(size) * narrow + BORROWED * wide) / (F.col(size) + BORROWED)

    drawn = [
        weighted("size", F.col(f"of_own.{v}"), weighted("wide_size", F.col(f"of_wide.{v}"), F.col(f"of_all.{v}"))).alias(v) for v in values
    ]
    return _with_factor(near.select("group", *drawn))


def _core_mass(limit: float, dimensions: int) -> float:
    """Chi-square probability up to ``limit`` with two more dimensions, by the same approximation."""
    k = 2 / (9 * (dimensions + 2))
    return NormalDist().cdf(((limit / (dimensions + 2)) ** (1 / 3) - 1 + k) / math.sqrt(k))


def judge_quality(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_columns: tuple[str, str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_share: float = 0.5,
) -> DataFrame:
    """Judge every document by two fixed limits and by its distance from its group.

    Returns one row per input row: ``id``, the counts of ``text_statistics``,
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated windows), ``distance`` (null where
    the limits already failed) and ``kept``.

    A null text has no words and fails. Null languages and sources form groups
    of their own. Repeated rows are judged alike, an empty table gives an empty
    result, and other columns are ignored.
    """
    rows = _grouped(docs, text_column, group_columns).withColumn("id", F.col("doc").getField(id_column)).drop("doc")
    return _judge(rows, min_words, max_repeat_share).drop("group", *VECTOR)


def drop_rejected_documents(
    docs: DataFrame,
    text_column: str = "text",
    group_columns: tuple[str, str] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_share: float = 0.5,
) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their columns."""
    return _judge(_grouped(docs, text_column, group_columns), min_words, max_repeat_share).where("kept").select("doc.*")


def _grouped(docs: DataFrame, text_column: str, group_columns: tuple[str, str]) -> DataFrame:
    """``doc`` (the whole row), its ``text`` and its ``group``."""
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col(text_column).cast("string").alias("text"),
        F.struct(*[F.col(c).cast("string").alias(f"g{i}") for i, c in enumerate(group_columns)]).alias("group"),
    )


def _judge(rows: DataFrame, min_words: int, max_repeat_share: float) -> DataFrame:
    """Count the ``text`` of rows with a ``group`` and add ``base_failed``, ``distance`` and ``kept``."""
    work = Workspace(rows.sparkSession, "quality-rules")
    counts = work.save(text_statistics(rows), "counts")
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    vector = {
        "word_length": F.log(chars / words),
        "symbols": F.sqrt(F.col("n_symbols") / chars),
        "repeated_lines": F.sqrt(F.col("n_dup_lines") / words),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
        "capitals": F.sqrt(F.col("n_capitals") / chars),
        "marks": F.sqrt(F.col("n_marks") / chars),
    }
    judged = counts.withColumns({"base_failed": failed, **vector})
    sound = judged.where("not base_failed")
    own = F.to_json("group", {"ignoreNullFields": "false"})
    wide = F.to_json(F.struct(F.col("group.g0").alias("g0")), {"ignoreNullFields": "false"})
    sizes = sound.groupBy("group").agg(F.count("*").alias("size")).withColumns({"own": own, "wide": wide})
    groups = _keep(work, sizes.join(sizes.groupBy("wide").agg(F.sum("size").alias("wide_size")), "wide"), "groups")
    cells = groups.select("group", F.explode(F.array("own", "wide", F.lit(ALL))).alias("cell"))
    vectors = work.save(sound.join(cells, "group").select("cell", *VECTOR), "vectors")
    estimates = _keep(work, drawn_together(groups, robust_estimates(vectors, work)), "drawn")
    limit = _chi_square(1 - REJECT_PROBABILITY, len(VECTOR))
    measured = with_distance(judged, estimates, "group").withColumn("distance", F.when(~F.col("base_failed"), F.col("distance")))
    return measured.select(*judged.columns, "distance").withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= limit))
