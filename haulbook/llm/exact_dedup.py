"""Exact duplicate texts, owned by Patricia tries.

Texts are compared byte by byte, never by digest alone. A compressed radix trie
holds each distinct text once; the node where a text ends keeps the identifier
that stays and the number of copies. This happens twice:

1. Every input partition inserts its own rows, so a text repeated a million
   times leaves the task as one entry per task. A trie over its memory budget
   spills its largest subtree: the entries go to the shuffle early, and their
   rows are merged again after it.
2. The entries are shuffled by text length and content hash and arrive sorted
   by both. Equal texts are then neighbours, so between two keys every entry of
   the trie is complete, and a trie over its budget can be written out whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text bytes that one Python worker's trie may hold, and bytes per output batch.
TRIE_BYTES = 48 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 5_000


class _Node:
    __slots__ = ("label", "children", "entry")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.entry: list | None = None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Compressed radix trie from byte strings to ``[id, copies, rest]`` entries."""

    def __init__(self, keep_largest: bool = False):
        self.root = _Node(b"")
        self.keep_largest = keep_largest
        self.sizes: dict[int | None, int] = {}

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    def _stays(self, new: list, old: list) -> bool:
        """Whether ``new`` replaces ``old``. Null ids lose; equal ids are told apart by the other columns."""
        if new[0] == old[0]:
            return repr(new[2]) < repr(old[2])
        if new[0] is None or old[0] is None:
            return old[0] is None
        return (new[0] > old[0]) == self.keep_largest

    def insert(self, text: bytes, key: Any, copies: int, rest: Any) -> None:
        node, at, top = self.root, 0, text[0] if text else None
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.sizes[top] = self.sizes.get(top, 0) + len(child.label) + 200
            elif not text.startswith(child.label, at):
                shared = _shared(child.label, text[at : at + len(child.label)])
                middle = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                middle.children[child.label[0]] = child
                child = middle
                self.sizes[top] += 200
            node, at = child, at + len(child.label)
        new = [key, copies, rest]
        if node.entry is None:
            node.entry = new
            self.sizes.setdefault(top, 0)
        else:
            copies += node.entry[1]
            node.entry = new if self._stays(new, node.entry) else node.entry
            node.entry[1] = copies

    def take(self, top: int | None = None) -> Iterator[tuple[bytes, list]]:
        """Remove and return the entries below one first byte, or all of them."""
        if top is None:
            start, self.root, self.sizes = self.root, _Node(b""), {}
        else:
            start = self.root.children.pop(top)
            del self.sizes[top]
        stack = [(b"", start)]
        while stack:
            before, node = stack.pop()
            text = before + node.label if node.label else before
            if node.entry is not None:
                yield text, node.entry
            stack += [(text, child) for child in node.children.values()]

    def take_largest(self) -> Iterator[tuple[bytes, list]]:
        return self.take(max((t for t in self.sizes if t is not None), key=self.sizes.__getitem__))


def _batches(entries: Iterator[tuple[bytes, list]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for text, (key, copies, rest) in entries:
        rows.append((key, text, copies, rest))
        size += len(text)
        if size >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
            rows, size = [], 0
    if rows:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _merge(entries: DataFrame, keep_largest: bool, trie_bytes: int, complete: bool) -> DataFrame:
    """Merge equal texts of each partition. ``complete``: equal texts are neighbours, and none may leave early."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = RadixTrie(keep_largest), None
        schema = None
        for batch in batches:
            schema = batch.schema
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                for key, text, copies, rest in zip(*(c.to_pylist() for c in part.columns)):
                    if trie.size > trie_bytes and text != last:
                        yield from _batches(trie.take() if complete else trie.take_largest(), schema)
                    trie.insert(text, key, copies, rest)
                    last = text
        if schema is not None:
            yield from _batches(trie.take(), schema)

    return entries.mapInArrow(run, entries.schema)


def distinct_texts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """One row per distinct text: ``id`` of the row that stays, ``text`` (binary), ``copies``, ``rest``.

    ``keep`` says whether the ``smallest`` or ``largest`` id stays. ``rest`` is
    a struct: ``missing`` (the text was null) and ``columns``, the row's other
    columns.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_column, text_column)] or [F.lit(True).alias("none")]
    entries = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"),
        F.lit(1).cast("bigint").alias("copies"),
        F.struct(F.col(text_column).isNull().alias("missing"), F.struct(*others).alias("columns")).alias("rest"),
    )
    local = _merge(entries, keep == "largest", trie_bytes, complete=False)
    keyed = local.withColumns({"size": F.octet_length("text"), "hash": F.xxhash64("text")})
    # Texts are only compared where length and hash are the same.
    owned = keyed.repartition("size", "hash").sortWithinPartitions("size", "hash", "text").drop("size", "hash")
    return _merge(owned, keep == "largest", trie_bytes, complete=True)


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row of ``docs`` per distinct text, with all its columns.

    A null text equals an empty one. Of equal texts the ``smallest`` or
    ``largest`` id stays; a null id only stays when no other has the text. Rows
    alike in id and text leave one row too. An empty table stays empty.
    """
    kept = distinct_texts(docs, id_column, text_column, keep)
    text = F.when(~F.col("rest.missing"), F.col("text").cast("string"))
    origin = {id_column: F.col("id"), text_column: text}
    return kept.select(
        *[origin.get(c, F.col("rest.columns").getField(c)).alias(c) for c in docs.columns]
    )


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest"
) -> DataFrame:
    """Tell for every row which row of its text stays.

    Returns one row per input row: ``id``, ``keep_id``, ``copies`` (rows with
    this text) and ``text_sha256``. The same rules as for
    ``drop_exact_duplicates`` hold, and repeated rows each get a row. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    owners = distinct_texts(rows, "id", "text", keep).select(digest, F.col("id").alias("keep_id"), "copies")
    return rows.select("id", digest).join(owners, "text_sha256", "left").select("id", "keep_id", "copies", "text_sha256")
