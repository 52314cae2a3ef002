"""The results over a folder of tables, column by column, against plain computations.

The tables are made up: nulls, empty texts, copies, a near copy, odd white
space, a long text and invented personal data.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from haulbook.llm import queries
from haulbook.session import shared_dir

WORDS = "river stone lamp bread quiet north paper cloud seven horse market window garden silver winter road".split()
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"
SPACE = "[^\x20\x09-\x0d]+"


def prose(seed: int, length: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, length)) + "."


TEXTS = [
    None, "", " \n\t", "one", prose(1, 80), prose(1, 80), prose(1, 80), prose(2, 400), prose(2, 400) + " Really?",
    "Write to ann@example.com or +44 20 7946 0958. Card 4111 1111 1111 1111, host 10.0.0.1, not 10.0.0.999. " + prose(3, 90),
    "Same line\n" * 40, "日本語 😀 <|endoftext|> # * $ " + prose(4, 60), prose(5, 6000), "| menu | # | home | " * 30,
]
ROWS = [(i * 7, t, ["en", None][i % 2], ["web", "book", None][i % 3], len(t or "")) for i, t in enumerate(TEXTS)]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def written(spark, rows) -> str:
    folder = f"{shared_dir(spark)}/haulbook-tests/corpus-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def folder(spark):
    return written(spark, ROWS)


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(ROWS)
    return {r.doc_id: r for r in rows}


def test_exact_duplicates(spark, folder):
    out = by_id(queries.exact_duplicates(spark, folder))
    ids = defaultdict(list)
    for i, text, *_ in ROWS:
        ids[text or ""].append(i)
    for i, text, *_ in ROWS:
        same = ids[text or ""]
        assert tuple(out[i]) == (i, max(same), len(same), i == max(same), sha(text or ""))


def test_piece_tokens(spark, folder):
    out = by_id(queries.piece_tokens(spark, folder))
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, text, *_ in ROWS:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert tuple(out[i]) == (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids)))


def test_personal_data(spark, folder):
    """Strict kinds; a card number's groups and an address with a part over 255 are told apart."""
    out = by_id(queries.personal_data(spark, folder))
    text = ROWS[9][1]
    strict = {"email": "ann@example.com", "ip": "10.0.0.1", "card": "4111 1111 1111 1111", "phone": "+44 20 7946 0958"}
    spans = [f"{kind}:{text.index(found)}:{text.index(found) + len(found)}" for kind, found in strict.items()]
    assert out[63].base_sha256 == sha(",".join(spans)) and set(spans) <= set(out[63].spans.split(","))
    assert [out[63][f"n_{kind}"] for kind in strict] == [1, 1, 1, 1]
    assert all(r.base_sha256 == sha("") and r.n_email == 0 for i, r in out.items() if i != 63)


def test_fingerprints(spark, folder):
    out = by_id(queries.near_duplicate_groups(spark, folder))
    prints = {}
    for i, text, *_ in ROWS:
        words = re.findall(SPACE, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert out[i].fingerprint == f"{prints[i]:016x}"
    group = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads along links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r.component_id for i, r in out.items()} == group


def test_shards(spark, folder):
    out = by_id(queries.document_shards(spark, folder))
    for i, text, *_ in ROWS:
        data = (text or "").encode()
        assert (out[i]["size"], out[i].text_crc32, out[i].law, out[i].grown_shard) == (len(data) + 8, zlib.crc32(data), "rows", None)
    slots = defaultdict(list)
    for r in out.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) == 1


def test_packed_sequences(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in queries.packed_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        bins[r.sequence_id].append((r.offset, r.length))
    for i, text, *_ in ROWS:
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        mine = sorted(pieces[i], key=lambda r: r.piece)
        assert len(mine) == -(-len(ids) // 2048)
        for n, r in enumerate(mine):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for placed in bins.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048


def test_quality_statistics(spark, folder):
    out = by_id(queries.quality_verdicts(spark, folder))
    for i, text, *_ in ROWS:
        text = text or ""
        words = re.findall(SPACE, text)
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if times[w] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if re.search(SPACE, line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)


def test_pipeline_stages(spark, folder):
    """Every stage works on what the one before kept, and returns its columns."""
    docs, kept = queries.read_table(spark, folder, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, folder)
        assert done.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in done.collect()}
        docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in kept[name].items()], DOCUMENTS)
    assert {28, 35, 42, 49, 56, 63} <= set(kept["quality_rules"]) and not {0, 7, 14, 21, 70} & set(kept["quality_rules"])
    assert {28, 35, 42} & set(kept["exact_dedup"]) == {42}
    assert len({49, 56} & set(kept["near_dedup"])) <= len({49, 56} & set(kept["exact_dedup"]))
    assert "ann@example.com" not in kept["mask_pii"][63] and kept["mask_pii"][42] == TEXTS[6]
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(kept["mask_pii"])


def test_pipeline_over_an_empty_table(spark):
    assert corpus_pipeline.run(spark, written(spark, [])).collect() == []
