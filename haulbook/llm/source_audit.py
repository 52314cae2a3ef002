"""Auditing how the sources of each language differ in their wording.

Every source gives each term a share, and two sources differ by the sum over
all terms of ``(p - q)^2 / (p + q)``. Comparing all terms for all pairs of
sources costs terms times pairs. Most of that work repeats itself: rare terms
occur once or twice in few sources, and thousands of them look alike.

So the sum is taken as if no term occurred in both sources, from the number of
terms per source and share, and then corrected for those that do. The
corrections come from a frequent-pattern tree: each term is a row of its
sources and their shares, in a fixed order of sources, and rows that begin
alike share a path. A correction is worked out once for every node and each
node above it, times the number of terms that pass.

The rows arrive sorted, so a task walks its part of the tree with only the
current path in memory. Corrections add up, so the tree can be split anywhere.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.words import LETTERS
from haulbook.llm.workspace import Workspace

# Shares are whole parts of this many.
PARTS = 1_000_000_000
# Terms that one Python worker counts before it hands them on.
_COUNTED_TERMS = 400_000
_BATCH_ROWS = 50_000
# Nodes of the tree that a task holds before it works out their corrections.
_TREE_NODES = 500_000


def count_terms(texts: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``uses`` and ``docs`` (documents with the term) of binary ``text`` rows."""

    def counted(uses: dict, docs: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in uses.items():
            names = list(terms)
            for i in range(0, len(names), _BATCH_ROWS):
                part = names[i : i + _BATCH_ROWS]
                yield pa.record_batch(
                    [
                        pa.array([lang] * len(part), pa.string()),
                        pa.array([source] * len(part), pa.string()),
                        pa.array(part, pa.binary()),
                        pa.array([terms[t] for t in part], pa.int64()),
                        pa.array([docs[lang, source][t] for t in part], pa.int64()),
                    ],
                    ["lang", "source", "term", "uses", "docs"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, docs = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for i in range(0, len(batch), 256):
                for lang, source, text in zip(*(c.to_pylist() for c in batch.slice(i, 256).columns)):
                    terms = text.translate(LETTERS).split()
                    uses[lang, source].update(terms)
                    docs[lang, source].update(set(terms))
                if sum(map(len, uses.values())) > _COUNTED_TERMS:
                    yield from counted(uses, docs)
                    uses.clear()
                    docs.clear()
        yield from counted(uses, docs)

    schema = "lang string, source string, term binary, uses bigint, docs bigint"
    partial = texts.select("lang", "source", "text").mapInArrow(run, schema)
    return partial.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs")
    )


def gap(p: int | np.ndarray, q: int | np.ndarray) -> int | np.ndarray:
    """What one term adds to the difference of two sources, or several terms each."""
    return (p - q) * (p - q) // (p + q)


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _share(uses: str, total: str, terms: str) -> Column:
    """Smoothed share of a term, in parts; exact for any count."""
    return F.expr(f"1 + ({PARTS} * cast({uses} + 2 as decimal(20, 0))) div greatest({total} + 2 * {terms}, 1)")


def walk_tree(rows: Iterable[tuple[str, list[tuple[str, int, int]], int]]) -> Iterator[tuple[str, str, str, int]]:
    """Corrections ``(lang, source, other, value)`` from sorted rows ``(lang, path, times)``.

    A path lists ``(source, share, share of an unseen term)``. When a row leaves
    a node, its count is final and moves up to its parent. The tree of a
    language is settled in parts of bounded size.
    """
    path: list[tuple[str, int, int]] = []
    places: list[int] = []
    nodes: list[tuple[str, int, int]] = []
    parents: list[int] = []
    times: list[int] = []
    current = None

    def leave(depth: int) -> None:
        while len(places) > depth:
            path.pop()
            node = places.pop()
            if places:
                times[places[-1]] += times[node]

    for lang, row, n in rows:
        if lang != current or len(nodes) >= _TREE_NODES:
            leave(0)
            yield from ((current, a, b, v) for a, b, v in _settled(nodes, parents, times))
            for done in (nodes, parents, times):
                done.clear()
            current = lang
        shared = 0
        while shared < min(len(path), len(row)) and path[shared] == row[shared]:
            shared += 1
        leave(shared)
        for step in row[shared:]:
            parents.append(places[-1] if places else -1)
            places.append(len(nodes))
            nodes.append(step)
            times.append(0)
        path += row[shared:]
        times[places[-1]] += n
    leave(0)
    yield from ((current, a, b, v) for a, b, v in _settled(nodes, parents, times))


def _settled(nodes: list[tuple[str, int, int]], parents: list[int], times: list[int]) -> list[tuple[str, str, int]]:
    """The corrections ``(source, other, value)`` of every node with each node above it, all nodes one level at a time."""
    if not nodes:
        return []
    names, shares, unseen = zip(*nodes)
    sources = list(dict.fromkeys(names))
    codes = dict(zip(sources, range(len(sources))))
    source, p, p0, up, n = (np.array(x, np.int64) for x in ([codes[s] for s in names], shares, unseen, parents, times))
    sums = np.zeros(len(sources) ** 2, np.int64)
    node, above = np.arange(len(nodes)), up
    while len(node := node[above >= 0]):
        above = above[above >= 0]
        q, q0 = p[above], p0[above]
        value = gap(p[node], q) - gap(p[node], q0) - gap(p0[node], q) + gap(p0[node], q0)
        np.add.at(sums, source[above] * len(sources) + source[node], n[node] * value)
        above = up[above]
    return [(sources[i // len(sources)], sources[i % len(sources)], int(sums[i])) for i in np.flatnonzero(sums)]


def tree_corrections(occurrences: DataFrame) -> DataFrame:
    """Corrections per ``lang``, ``source`` and ``item`` for terms that both sources use.

    Small sources come first in a path, since their counts repeat the most.
    """
    step = F.struct("total", "source", "p", "p0")
    rows = occurrences.groupBy("lang", "term").agg(F.sort_array(F.collect_list(step)).alias("path")).where(F.size("path") > 1)
    alike = rows.groupBy("lang", "path").agg(F.count("*").alias("times"))
    ordered = alike.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                lang, path, times = batch.columns
                steps = path.flatten()
                steps = list(zip(*(steps.field(name).to_pylist() for name in ("source", "p", "p0"))))
                end = np.cumsum(path.value_lengths().to_numpy()).tolist()
                yield from zip(lang.to_pylist(), map(steps.__getitem__, map(slice, [0, *end], end)), times.to_pylist())

        part = []
        for found in walk_tree(rows()):
            part.append(found)
            if len(part) == _BATCH_ROWS:
                yield _corrections(part)
                part = []
        if part:
            yield _corrections(part)

    return ordered.mapInArrow(run, "lang string, source string, item string, value bigint")


def _corrections(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.string(), pa.string(), pa.string(), pa.int64())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["lang", "source", "item", "value"])


def audit_sources(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    source_column: str = "source",
    min_docs: int = 10,
    top_terms: int = 10,
) -> DataFrame:
    """Compare the wording of every source with each other source of its language.

    Terms are runs of letters (A-Z lower-cased, everything outside ASCII
    counts) found in at least ``min_docs`` documents of the language. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    - ``part`` 'pair': ``item`` is another source and ``value`` how much the two differ;
    - ``part`` 'term': ``item`` is one of the ``top_terms`` terms that the
      source uses more than its language does, and ``value`` what it adds.

    The largest value has rank 1, ties by ``item``. Null texts, languages and
    sources count as empty. A source without terms is still compared; with no
    terms in the whole language the values are 0. Repeated rows count each
    time, an empty table gives an empty result, other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "source-audit")
    blank = F.lit("")
    named = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), blank).alias("lang"),
        F.coalesce(F.col(source_column).cast("string"), blank).alias("source"),
        F.coalesce(F.col(text_column).cast("string"), blank).cast("binary").alias("text"),
    )
    by_term = count_terms(named).groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "uses")).alias("sources"), F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs")
    )
    kept = work.save(by_term.where(F.col("docs") >= min_docs).drop("docs"), "terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    totals = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn("p0", _share("0", "total", "terms"))
    groups = work.save(groups, "groups")

    used = kept.select("lang", "term", "lang_uses", F.inline("sources")).join(groups, ["lang", "source"])
    occurrences = work.save(
        used.select("lang", "source", "term", "total", _share("uses", "total", "terms").alias("p"), "p0", _share("lang_uses", "lang_total", "terms").alias("q")),
        "occurrences",
    )
    top = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    more = occurrences.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    terms = more.withColumn("rank", F.row_number().over(top)).where(F.col("rank") <= top_terms)

    others = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    unseen = groups.join(others, "lang").where("source != item").select("lang", "source", "item", (F.col("terms") * _gap("p0", "q0")).alias("value"))
    alike = occurrences.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("times"))
    one_sided = alike.join(others, "lang").where("source != item").select(
        "lang", "source", "item", (F.col("times") * (_gap("p", "q0") - _gap("p0", "q0"))).alias("value")
    )
    found = one_sided.unionByName(tree_corrections(occurrences)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    found = work.save(found, "differences")
    turned = found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = unseen.unionByName(found).unionByName(turned).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(top))
    return pairs.unionByName(terms)
