"""Sum-of-squares packing of documents into sequences of a fixed length.

Each document goes where the sum, over all residual gaps, of the squared number
of open sequences with that gap becomes smallest. The rule avoids piling up many
sequences with the same leftover, which later documents could not fill. It needs
only the number of open sequences per gap, never the sequences themselves.

Documents are tokenized once, in place. Their lengths are then dealt by hash
into groups of a fixed expected number of tokens; each group is packed on its
own, longest piece first, so the work spreads over the cluster and the share of
sequences left open at a group's end stays the same at any input size.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.workspace import Workspace

TOKENIZER_FILE = "byte_bpe_50k.json"
# Expected tokens of a packing group: about 4,000 sequences of 2,048.
GROUP_TOKENS = 1 << 23
_TEXTS_AT_ONCE = 500
# Where a byte-level vocabulary splits a text before it merges bytes: contractions, letters,
# numbers, other marks and white space. Public with the vocabulary.
_SPLITS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_values() -> dict[str, int]:
    """The byte that each letter of the vocabulary stands for: printable ones themselves, the rest from 256 on."""
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)).difference(plain)))}


@lru_cache(maxsize=2)
def read_tokenizer(definition: str) -> tiktoken.Encoding:
    """The encoding that a byte-level BPE tokenizer file describes, special tokens included.

    Pairs are merged in the order of the ids they get, so the file has to list them in that order.
    """
    content = json.loads(definition)
    vocabulary, letters = content["model"]["vocab"], _byte_values()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's merges are not in the order of their ids")
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLITS, mergeable_ranks=ranks, special_tokens=special)


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces; only the first may be shorter than ``capacity``."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((s, capacity) for s in range(first, length, capacity))]


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize ``id``, ``text`` rows and cut them: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = read_tokenizer(definition.value), end_id.to_bytes(4, "little")
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(i, _TEXTS_AT_ONCE)
                rows, took = [], []
                for row, text in enumerate(part.column("text")):
                    ids = tokenizer.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4").tobytes() + end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        took.append(row)
                        rows.append((piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.record_batch([part.column("id").take(pa.array(took)), *columns], ["id", "piece", "start", "length", "ids_crc32"])

    return docs.select("id", "text").mapInArrow(run, f"id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint")


def sum_of_squares_packing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order.

    With ``n[g]`` open sequences of gap ``g``, moving one from ``g`` to
    ``g - length`` changes the sum of squares by
    ``2 * (n[g - length] - n[g] + 1)``; full sequences don't count.
    """
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    counts = np.zeros(capacity + 1, dtype=np.int64)
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        fits = np.flatnonzero(counts[length:])  # gaps left after placing it
        if len(fits):
            change = 2 * (counts[fits] - counts[fits + length] + 1)
            if fits[0] == 0:
                change[0] = 1 - 2 * counts[length]
            left = int(fits[np.argmin(change)])
            gap = left + length
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        else:
            gap, left, number, made = capacity, capacity - length, made, made + 1
        if left:
            open_by_gap[left].append(number)
            counts[left] += 1
        sequence[i], offset[i] = number, capacity - gap
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """Pack all documents into token sequences of at most ``capacity``.

    Each document is its token ids and then ``end_id``. Documents longer than a
    sequence are cut into full pieces, the first of which may be shorter.
    Returns one row per piece: ``id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (the
    piece's place there; the pieces of a sequence leave no gap).
    ``tokenizer_path`` defaults to the 50k byte-level file in ``TOKENIZER_DIR``.

    A null or empty text is ``end_id`` alone. Repeated rows and null ids are
    packed like any other. An empty table gives an empty result. Other columns
    are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = Workspace(docs.sparkSession, "packing").save(token_pieces(rows, path, end_id, capacity), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // group_tokens) or 1
    # Ids may repeat or be null, so the ids' checksum helps to deal the pieces out.
    spread = F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    schema = f"{pieces.schema.simpleString()[7:-1].replace(':', ' ')}, sequence_id bigint, offset bigint"

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="group").sort_values(["length", "ids_crc32"], ascending=False, kind="stable")
        sequence, offset = sum_of_squares_packing(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * groups + key[0], offset=offset)

    return pieces.select("*", spread).groupBy("group").applyInPandas(pack, schema)
