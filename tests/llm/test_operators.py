"""The corpus operators on small made-up rows, odd ones included, against plain computations."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haulbook.llm import (
    exact_dedup,
    language_id,
    packing,
    pii,
    piece_codec,
    quality_model,
    quality_rules,
    sharding,
    simhash,
    url_filter,
)
from haulbook.llm.queries import fold, read_table
from haulbook.llm.workspace import Workspace
from tests.conftest import data_dir

EN = "The quick brown fox jumps over the lazy dog and then it sleeps under the old tree near the river. "
DE = "Der schnelle braune Fuchs springt über den faulen Hund und dann schläft er unter dem alten Baum. "
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, hash string, row string, size string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty texts, copies, a repeated row, ties, odd white space and one very long text."""
    texts = [None, "", "  \n", EN, EN, EN + "!", DE, "word", "a b", "日本 😀\u2581x\x00", EN * 3000, "x" * 200_000]
    made = [(i, t, "en", "web", len(t or ""), "h", None, "s") for i, t in enumerate(texts)]
    return [*made, made[3], (None, EN, None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, empty, rows):
    found = exact_dedup.duplicate_groups(docs, keep="largest").collect()
    copies = Counter(r[1] or "" for r in rows)
    assert sorted(r.copies for r in found) == sorted(copies[r[1] or ""] for r in rows)
    assert {r.keep_id for r in found if r.copies == copies[EN]} == {4}
    kept = exact_dedup.drop_exact_duplicates(docs, keep="largest")
    assert kept.columns == docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter(set(copies))
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.drop_exact_duplicates(empty).count() == 0


def test_trie_spills_whole_subtrees(docs, rows):
    """With almost no memory allowed the owners are the same."""
    tight = exact_dedup.distinct_texts(docs, keep="smallest", trie_bytes=1).collect()
    assert {bytes(r.text).decode(): r.copies for r in tight} == Counter(r[1] or "" for r in rows)
    assert {r.id for r in tight if bytes(r.text).decode() == EN} == {3}


def test_near_duplicates_match_all_pairs(spark, docs, empty):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 12)
    prints = sorted({int(b ^ np.bitwise_xor.reduce(1 << rng.integers(0, 62, k))) for b in base for k in (1, 2, 3, 4)})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), 2).collect()

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in root.values()}

    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert near and groups(near) == groups([tuple(r) for r in links])

    found = {r.id: r for r in simhash.near_duplicates(docs).collect() if r.id is not None}
    assert found[4].component_id == 3 and found[0].fingerprint == 0 and found[2].component_id == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.component_id for r in found.values()})
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_pieces_match_the_library(docs, empty, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [r[1] or "" for r in rows] + [" a  b ", "aab" * 99, "\n\n x\n", "a \n b", "====  ==", "\t a"]
    with open(path, "rb") as f:
        codec = piece_codec.PieceCodec(f.read())
    for text, ids in zip(texts, codec.encode_batch(texts)):
        expected = [library.bos_id(), *library.encode(text), library.eos_id()]
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert codec.decode(ids) == library.decode(expected)
    assert piece_codec.encode_and_decode(docs).count() == len(rows)
    assert piece_codec.encode_and_decode(empty).count() == 0


def test_personal_data():
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(?:\.[0-9]+){3}",
    }
    # Made-up contact data and numbers.
    text = "mail a.b@c.example, _x@y.z@w.v host 10.0.0.255 or 1.2.3.256, card 4539 5787 6362 1486 or 4539578763621487, +1 (269) 555-3296"
    found = [s[:3] for s in pii.find_personal_data(text)]
    assert [text[s:e] for k, s, e in found if k == "email"] == re.findall(plain["email"], text)
    assert [text[s:e] for k, s, e in found if k == "ip"] == re.findall(plain["ip"], text)[:1]
    assert [text[s:e] for k, s, e in found if k == "card"] == ["4539 5787 6362 1486"]
    assert [text[s:e] for k, s, e in found if k == "phone"] == ["+1 (269) 555-3296"]
    assert pii.find_personal_data("account GB82 WEST 1234 5698 7654 32")[0][0] == "iban"
    assert [s[0] for s in pii.find_personal_data("call 269-555-3296")] == ["local_phone"]
    assert pii.find_personal_data("269-555-3296") == pii.find_personal_data(None) == []
    assert pii.mask_personal_data("to a@b.c now") == "to [EMAIL] now"


def test_long_text_full_of_personal_data():
    """A made-up log of several million characters takes seconds, since time is linear in the text."""
    line = "from 10.1.2.3 call 269-555-3296 or 123-45-6789 (ssn), a@b.example\n"
    started = time.process_time()
    kinds = Counter(s[0] for s in pii.find_personal_data(line * 50_000))
    assert kinds == dict.fromkeys(["email", "ip", "local_phone", "national_id"], 50_000)
    assert time.process_time() - started < 30


def test_account_numbers_end_at_their_length():
    """Capitals and numbers after an account number don't hide it. The numbers are published examples."""
    german, british = "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"
    for text, masked in {
        "IBAN DE89370400440532013000 BIC COBADEFF": "IBAN [IBAN] BIC COBADEFF",
        f"{german} EUR 250": "[IBAN] EUR 250",
        f"{british} SWIFT code": "[IBAN] SWIFT code",
        f"{british} {german} BIC": "[IBAN] [IBAN] BIC",
        f"REF AB12 {german} BIC": "REF AB12 [IBAN] BIC",
        "DE89370400440532013001 BIC COBADEFF": "DE89370400440532013001 BIC COBADEFF",
        "DE89370400440532013000X": "DE89370400440532013000X",
    }.items():
        assert pii.mask_personal_data(text) == masked


def test_languages(spark, docs, empty, rows):
    labelled = spark.createDataFrame([(EN, "en"), (DE, "de"), (None, "fr"), (EN, None)], "text string, lang string")
    profiles = language_id.learn_profiles(labelled)
    assert sorted(profiles) == ["de", "en"]
    found = language_id.identify_languages(docs, profiles).collect()
    by_id = {r.id: r.lang_pred for r in found if r.id is not None}
    assert (by_id[0], by_id[1], by_id[3], by_id[6]) == ("und", "und", "en", "de") and len(found) == len(rows)
    assert language_id.identify_languages(empty, {}).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_quality_model(spark, docs, empty, rows):
    """Held-out documents are told apart after learning from a few."""
    made = [(i, (EN if i % 2 else "BUY!! NOW!! ") * (3 + i % 5), "x", "y", 9, None, None, None) for i in range(200)]
    table = spark.createDataFrame(made, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(None, 1), (5, None)], "id bigint, label int")
    model = quality_model.learn_quality(table, labels)
    assert all((r.score >= 0.5) == bool(r.id % 2) for r in quality_model.score_quality(table, model).collect())
    assert all(0 <= r.score <= 1 for r in quality_model.score_quality(docs, model).collect())
    assert quality_model.learn_quality(empty, labels) is None
    assert quality_model.score_quality(empty, None).count() == 0


def test_urls(spark):
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("a.org", "/x/", "block")]
    urls = ["http://W.A.org/x/1?q", "http://b.a.org/y", "http://aorg/x/", None, "no scheme", "http://ads-track.example.com/p", "x://h://i"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    model = url_filter.learn_url_model(spark)
    found = {r.id: r for r in url_filter.judge_urls(pages, rules, model).collect()}
    assert [found[i].rule for i in range(4)] == ["a.org/x/", "org/", None, None]
    assert (found[0].host, found[0].path, found[0].verdict) == ("w.a.org", "/x/1", "block")
    assert (found[3].host, found[4].path, found[5].verdict) == ("", "", "block")
    assert (found[6].host, found[6].path) == ("h:", "//i")
    assert url_filter.judge_urls(pages.limit(0), rules, model).count() == 0


def test_unwanted_hosts_are_blocked_by_names_not_learned(spark):
    names = ["ads-track", "casino-win", "free-bets", "spam-farm", "cheap-pills", "adult-x"]
    assert not [n for n in names if n in url_filter.LABELLED_URLS["block"]]
    judged = url_filter.judge_urls(read_table(spark, data_dir("sf0.1"), "pages"), [], url_filter.learn_url_model(spark))
    unwanted = F.col("host").rlike("|".join(names))
    blocked = {r.unwanted: r.share for r in judged.groupBy(unwanted.alias("unwanted")).agg(F.avg((F.col("verdict") == "block").cast("int")).alias("share")).collect()}
    assert blocked[True] > 0.9 and blocked[False] < 0.01


def test_shards(docs, empty, rows):
    found = sharding.shard_documents(docs, 4, seed=3)
    placed = [(r["shard"], r["slot"]) for r in found.collect()]
    assert sorted(s * 4 + k for k, s in placed) == list(range(len(rows)))
    again = sharding.shard_documents(docs.repartition(5), 4, seed=3)
    assert sorted(map(str, found.collect())) == sorted(map(str, again.collect()))
    assert sharding.shard_documents(empty, 4).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 12, 13, 122, 1000])
def test_shuffle_is_a_permutation(spark, rows):
    """Also for 13 and 122 rows, where some numbers of the grid outside the rows lead only to each other."""
    position = sharding.shuffled_position(spark, F.col("id"), rows, 0)
    assert sorted(r.p for r in spark.range(rows).select(position.alias("p")).collect()) == list(range(rows))


def test_packing(docs, empty, rows):
    """Every piece holds the library's ids, and every sequence is filled without gaps."""
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    found = packing.pack_documents(docs, 64, group_tokens=1 << 14).toPandas()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    expected = Counter()
    for row in rows:
        ids = np.array([*library.encode(row[1] or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, (start, length) in enumerate(packing.cut(len(ids), 64)):
            expected[row[0] if row[0] is not None else -1, piece, start, length, zlib.crc32(ids[start : start + length].tobytes())] += 1
    columns = [found.id.fillna(-1), found.piece, found.start, found.length, found.ids_crc32]
    assert Counter(zip(*(c.astype(int) for c in columns))) == expected
    assert packing.pack_documents(empty).count() == 0
    sequence, _ = packing.sum_of_squares_packing(np.array([6, 6, 4, 4, 10]), 10)
    assert len(set(sequence)) == 3


def test_token_ids_match_the_library():
    """On random texts made of contractions, odd white space, rare letters and special tokens, whole and broken."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    library, ours, rng = Tokenizer.from_str(definition), packing.read_tokenizer(definition), random.Random(2)
    parts = ["'s", "'LL", " ", "  ", "\n", "\r", "\t", "\x85", "\xa0", "\u3000", "\x1c", "a", "word", "é", "1", "²", "中", "😀", ".", "<|endoftext|>", "<|end"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert ours.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids
    letters = ["a{0}b {0}{0} 1{0}".format(chr(c)) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    assert [ours.encode(t) for t in letters] == [e.ids for e in library.encode_batch(letters, add_special_tokens=False)]


def test_quality_rules(docs, empty, spark):
    found = {r.id: r for r in quality_rules.judge_quality(docs).collect() if r.id is not None}
    assert found[0].n_words == 0 and found[0].base_failed and not found[0].kept
    assert (found[10].n_words, found[10].n_repeat_words) == (len((EN * 3000).split()),) * 2
    text = "a b c a b c d\na b\n\na b\n# x"
    counts = quality_rules.text_statistics(spark.createDataFrame([(text,)], "text string")).first()
    assert (counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, counts.n_repeat_words) == (13, 13, 1, 1, 6)
    kept = quality_rules.drop_rejected_documents(docs)
    assert kept.columns == docs.columns
    assert quality_rules.judge_quality(empty).count() == quality_rules.drop_rejected_documents(empty).count() == 0


def test_smallest_determinant_is_found(spark):
    """Against numpy, which refines hundreds of random starts, on made-up correlated vectors with a fifth of far ones."""
    rng = np.random.default_rng(4)
    d, names, floors = len(quality_rules.VECTOR), list(quality_rules.VECTOR), np.diag(np.square(list(quality_rules.VECTOR.values())))
    clean = rng.normal(size=(160, d)) @ rng.normal(size=(d, d))
    vectors = np.vstack([clean, rng.normal(6, 0.3, size=(40, d))])
    core = int(len(vectors) * quality_rules.CORE_SHARE)
    inflate = quality_rules.CORE_SHARE / quality_rules._core_mass(quality_rules._chi_square(quality_rules.CORE_SHARE, d), d)

    def estimate(rows):
        return rows.mean(axis=0), np.cov(rows.T, bias=True) * inflate + floors

    def refined(rows):
        for _ in range(50):
            mean, covariance = estimate(rows)
            away = vectors - mean
            rows = vectors[np.argsort(np.einsum("ij,jk,ik->i", away, np.linalg.inv(covariance), away))[:core]]
        return estimate(rows)

    best = min((refined(vectors[rng.choice(len(vectors), d + 1, replace=False)]) for _ in range(300)), key=lambda e: np.linalg.det(e[1]))
    table = spark.createDataFrame([("a", *map(float, v)) for v in vectors], ["cell", *names])
    found = quality_rules.robust_estimates(table, Workspace(spark, "test")).first()
    assert found.log_det == pytest.approx(np.linalg.slogdet(best[1])[1], abs=0.05)
    assert [found[f"m_{i}"] for i in range(d)] == pytest.approx(best[0], abs=0.1)
    away = vectors - best[0]
    expected = np.einsum("ij,jk,ik->i", away, np.linalg.inv(best[1]), away)
    ours = quality_rules.with_distance(table, spark.createDataFrame([found])).toPandas().distance.to_numpy()
    assert np.sort(ours) == pytest.approx(np.sort(expected), rel=0.1, abs=0.5)


def test_junk_is_told_from_clean_documents(spark):
    """On labelled documents of the half that the rejection limit was not chosen on."""
    folder = data_dir("sf0.1")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 2) == 1).withColumnRenamed("doc_id", "id")
    judged = quality_rules.judge_quality(read_table(spark, folder, "documents")).where("not base_failed")
    kept = {r.quality: r.kept for r in judged.join(labels, "id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[0] < 0.02 and kept[1] > 0.99


@pytest.mark.parametrize("junk", [1, 50, 100])
def test_small_sources_are_judged_by_their_whole_language(spark, junk):
    """Made-up documents: a large clean source, a small clean one and a small one full of junk."""
    rng = random.Random(0)

    def text(joint: str) -> str:
        return joint.join(rng.choice(EN.split()) + rng.choice("abcdefgh") for _ in range(rng.randint(60, 200)))

    made = [(f"{source}{i}", text(joint), "en", source) for source, n, joint in (("large", 400, " "), ("small", 20, " "), ("junk", junk, " | ")) for i in range(n)]
    found = quality_rules.judge_quality(spark.createDataFrame(made, "doc_id string, text string, lang string, source string")).collect()
    kept = Counter(r.id.rstrip("0123456789") for r in found if r.kept)
    assert kept["junk"] == 0 and kept["small"] == 20 and kept["large"] >= 396
