"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

A byte-pair model merges, again and again, the adjacent pair of symbols whose
joined piece scores best, leftmost first. No piece of the supported models
holds a space after another character, so no merge crosses from one word into
the next, and all words of a batch can be merged side by side:

1. The characters of all words not seen before lie in one flat numpy array.
2. Each round finds the minimum pair rank per word, merges that pair at its
   leftmost non-overlapping places in all words at once, and closes the gaps.
3. Words without a mergeable pair leave the arrays; the rounds end when none
   is left.

Merging several places of one word in one round equals merging them one by one
unless a merge creates a pair that ranks no worse than the current one. Such
words are found before merging and take only their leftmost merge.

Encoded words are kept in a bounded dictionary per Python worker, since words
repeat. Characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
_CODE_POINTS = 0x110000
_NO_PAIR = np.iinfo(np.int32).max
# Words kept per Python worker, about 100 MB, and texts encoded at a time.
_KEPT_WORDS = 300_000
_TEXTS_AT_ONCE = 500
_WORDS_AT_ONCE = 20_000
_SPACED_WORDS = re.compile(" +[^ ]+| +")


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("mark-each-byte", _one_mark_per_byte)


class PieceCodec:
    """Encoder and decoder for one SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._normalize = sp.normalize
        size = sp.vocab_size()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        kinds = [(sp.is_control(i), sp.is_unknown(i), sp.is_byte(i)) for i in range(size)]
        normal = {p: i for i, p in enumerate(pieces) if not any(kinds[i])}
        self._bytes = {pieces[i]: i for i in range(size) if kinds[i][2]}
        if len(self._bytes) != 256:
            raise ValueError("the model needs byte fallback")
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in normal):
            raise ValueError("the model has pieces that reach across words")
        if sp.normalize("a") != SPACE + "a":
            raise ValueError("the model must put a space before each text")
        probe = " a  b\t\nﬁ ①"
        self._identity = sp.normalize(probe) == SPACE + probe.replace(" ", SPACE)
        self._begin, self._end = sp.bos_id(), sp.eos_id()
        self._byte_ids = np.array([self._bytes[f"<0x{b:02X}>"] for b in range(256)], dtype="<u4")

        # Each character starts as its piece; characters without one start as byte pieces.
        self._char_piece = np.full(_CODE_POINTS, -1, dtype=np.int32)
        for p, i in normal.items():
            if len(p) == 1:
                self._char_piece[ord(p)] = i
        self._size = size
        key_type = np.int32 if size <= 46_340 else np.int64  # so that size * size fits
        ranks = {s: r for r, s in enumerate(sorted({sp.get_score(i) for i in normal.values()}, reverse=True))}
        pairs: dict[int, tuple[int, int]] = {}

        for p, i in normal.items():
            for cut in range(1, len(p)):
                left, right = normal.get(p[:cut]), normal.get(p[cut:])
                if left is not None and right is not None:
                    pairs[left * size + right] = (i, ranks[sp.get_score(i)])
        if any(c not in normal for p in normal for c in p):
            raise ValueError("every character of a piece must be a piece")
        self._pair_keys = np.array(sorted(pairs), dtype=key_type)
        self._pair_piece = np.array([pairs[k][0] for k in self._pair_keys.tolist()], dtype=np.int32)
        self._pair_rank = np.array([pairs[k][1] for k in self._pair_keys.tolist()], dtype=np.int32)
        # No merge crosses a line break that is in no piece, so words can be cut there too.
        self._cut_lines = not any("\n" in p for p in normal)

        # What each id writes: text of pieces, one byte of byte pieces, nothing for control ids.
        written = []
        for i, (p, (control, unknown, byte)) in enumerate(zip(pieces, kinds)):
            if control:
                written.append(b"")
            elif unknown:
                written.append(" ⁇ ".encode())
            elif byte:
                written.append(bytes([int(p[3:5], 16)]))
            else:
                written.append(p.replace(SPACE, " ").encode())
        self._written = np.frombuffer(b"".join(written), np.uint8)
        self._written_size = np.fromiter(map(len, written), np.int64, size)
        self._written_at = np.cumsum(self._written_size) - self._written_size
        self._control = np.array([k[0] for k in kinds])
        self._opens_with_space = {i for p, i in normal.items() if p.startswith(SPACE)}
        self._words: dict[str, bytes] = {}

    # Encoding ------------------------------------------------------------
    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of symbol pairs; ``_NO_PAIR`` where they don't join."""
        keys = left * self._pair_keys.dtype.type(self._size) + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        found = self._pair_keys[at] == keys
        return np.where(found, self._pair_rank[at], _NO_PAIR), self._pair_piece[at]

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as little-endian unsigned 32-bit integers. No word is empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        sym = self._char_piece[text]
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        if len(foreign := np.flatnonzero(sym < 0)):
            chars, which = np.unique(text[foreign], return_inverse=True)
            ids = [self._byte_ids[list(chr(c).encode())] for c in chars.tolist()]
            size = np.ones(len(sym), dtype=np.int64)
            size[foreign] = np.fromiter(map(len, ids), np.int64, len(ids))[which]
            at = np.cumsum(size) - size
            sym, word = np.repeat(sym, size), np.repeat(word, size)
            for k in range(4):
                kth = np.array([x[k] if k < len(x) else -1 for x in ids], dtype=np.int32)[which]
                sym[at[foreign][kth >= 0] + k] = kth[kth >= 0]
        out_word, out_sym = [], []

        rank = np.full(len(sym), _NO_PAIR, dtype=np.int32)
        piece = np.zeros(len(sym), dtype=np.int32)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside], piece[inside] = self._look_up(sym[inside], sym[inside + 1])
        while len(sym):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            counts = np.diff(first, append=len(sym))
            least = np.minimum.reduceat(rank, first)
            open_words = least < _NO_PAIR
            if not open_words.all():
                going = np.repeat(open_words, counts)
                out_word.append(word[~going])
                out_sym.append(sym[~going])
                sym, word, rank, piece = sym[going], word[going], rank[going], piece[going]
                if not len(sym):
                    break
                counts, least = counts[open_words], least[open_words]
            at = np.flatnonzero(rank == np.repeat(least, counts))
            # Of overlapping places in a row, every other one from the left merges.
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            at = self._in_order(at, sym, word, rank, piece)

            sym[at] = piece[at]
            stays = np.ones(len(sym), dtype=bool)
            stays[at + 1] = False
            at = at - np.arange(len(at))
            sym, word, rank, piece = sym[stays], word[stays], rank[stays], piece[stays]
            for left in (at, at[at > 0] - 1):
                rank[left] = _NO_PAIR
                left = left[left + 1 < len(sym)]
                left = left[word[left] == word[left + 1]]
                rank[left], piece[left] = self._look_up(sym[left], sym[left + 1])

        sym = np.concatenate(out_sym)
        word = np.concatenate(out_word)
        order = np.argsort(word, kind="stable")
        sym, word = sym[order], word[order]
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        ids, starts = sym.astype("<u4").tobytes(), np.concatenate([[0], ends[:-1]])
        return [ids[4 * s : 4 * e] for s, e in zip(starts.tolist(), ends.tolist())]

    def _in_order(self, at, sym, word, rank, piece) -> np.ndarray:
        """Leave out merges that would come later than a pair which an earlier merge creates."""
        again = np.flatnonzero(word[at[1:]] == word[at[:-1]])
        if not len(again):
            return at
        several = np.isin(word[at], word[at[again]])
        m = at[several]
        joined, own = piece[m], rank[m]
        early = np.zeros(len(m), dtype=bool)
        right = np.minimum(m + 2, len(sym) - 1)
        r, _ = self._look_up(joined, sym[right])
        early |= (r <= own) & (m + 2 < len(sym)) & (word[right] == word[m])
        before = np.maximum(m - 1, 0)
        touches = np.diff(m, prepend=-9) == 2
        left = np.where(touches, np.roll(joined, 1), sym[before])
        r, _ = self._look_up(left, joined)
        early |= (r <= own) & (m > 0) & (word[before] == word[m])
        if not early.any():
            return at
        stepwise = np.isin(word[at], word[m[early]])
        return at[~stepwise | (np.diff(word[at], prepend=-1) != 0)]

    def _split(self, text: str) -> list[str]:
        """Keys of a text's words: a word alone stands for a space and the word.

        Keys that start with a space or a line break are taken as they are.
        """
        text = text.replace(SPACE, " ") if self._identity else self._normalize(text)[1:].replace(SPACE, " ")
        words = (text.replace("\n", " \n") if self._cut_lines else text).split(" ")
        if "" in words or not self._cut_lines and "\n" in text:
            words = [w if w[1:2] in ("", " ", "\n") else w[1:] for w in _SPACED_WORDS.findall(" " + text)]
        return words

    def encode_batch(self, texts: list[str], ends: bool = True) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        begin, end = (self._begin.to_bytes(4, "little"), self._end.to_bytes(4, "little")) if ends else (b"", b"")
        out = []
        for i in range(0, len(texts), _TEXTS_AT_ONCE):
            split = [self._split(t) if t else [] for t in texts[i : i + _TEXTS_AT_ONCE]]
            used = set().union(*split)
            if len(self._words) > _KEPT_WORDS:  # the words of this batch stay, frequent ones among them
                self._words = {w: self._words[w] for w in used.intersection(self._words)}
            known = self._words
            new = list(used.difference(known))
            for j in range(0, len(new), _WORDS_AT_ONCE):
                part = new[j : j + _WORDS_AT_ONCE]
                spelled = [w.replace(" ", SPACE) if w[0] in " \n" else SPACE + w for w in part]
                known.update(zip(part, self.merge_words(spelled)))
            out += [begin + b"".join(map(known.__getitem__, words)) + end for words in split]
        return out

    # Decoding ------------------------------------------------------------
    def decode(self, ids: bytes) -> str:
        """Text of little-endian unsigned 32-bit ids; the space that opens a text is dropped."""
        ids = np.frombuffer(ids, "<u4")
        control = np.flatnonzero(self._control[ids])
        # Byte pieces on two sides of a control id don't form one character.
        parts = [p for p in np.split(ids, control) if len(p) > 1 or len(p) and not self._control[p[0]]]
        text = "".join(self._write(p).decode("utf-8", "mark-each-byte") for p in parts)
        if not parts:
            return text
        opening = parts[0][1] if self._control[parts[0][0]] else parts[0][0]
        return text[1:] if int(opening) in self._opens_with_space else text

    def _write(self, ids: np.ndarray) -> bytes:
        size = self._written_size[ids]
        ends = np.cumsum(size)
        return self._written[np.repeat(self._written_at[ids] - ends + size, size) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_and_decode(
    docs: DataFrame, model_path: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text with begin and end ids, and decode the ids again.

    Returns one row per input row: ``id``, ``ids`` (binary, little-endian
    unsigned 32-bit integers) and ``decoded`` (string). ``model_path`` defaults
    to the 32k model in the folder that ``TOKENIZER_DIR`` names.

    A null or empty text has only the begin and end ids and decodes to empty
    text. Repeated rows and null ids stay as they are; other columns are
    ignored. An empty table gives an empty result.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for i in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(i, _TEXTS_AT_ONCE)
                ids = codec.encode_batch([t or "" for t in part.column("text").to_pylist()])
                decoded = [codec.decode(x) for x in ids]
                yield pa.record_batch([part.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {id_type}, ids binary, decoded string")


