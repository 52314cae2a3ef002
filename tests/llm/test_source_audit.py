"""The source audit against a plain count over made-up documents, odd rows included."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from haulbook.llm.source_audit import audit_sources

SCHEMA = "doc_id bigint, text string, lang string, source string, term string, p string, value string"


def made_up(rows):
    return [(i, t, lang, source, "t", None, "v") for i, (t, lang, source) in enumerate(rows)]


def plain_audit(rows, min_docs, top_terms):
    """The same comparison term by term and pair by pair."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        counts = {s: c for (other, s), c in uses.items() if other == lang}

        def share(c, term):
            return 1 + 10**9 * (c[term] + 2) // (sum(c[t] for t in kept) + 2 * len(kept))

        def gap(a, b, term):
            p, q = share(a, term), share(b, term)
            return (p - q) ** 2 // (p + q)

        whole = sum(counts.values(), Counter())
        for s, c in counts.items():
            pairs = [(-sum(gap(c, d, t) for t in kept), o.encode()) for o, d in counts.items() if o != s]
            terms = [(-gap(c, whole, t), t.encode()) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                found |= {(lang, s, part, item.decode(), -v, i) for i, (v, item) in enumerate(listed, 1)}
    return found


def test_equals_a_plain_comparison(spark):
    texts = ["red Red fish", "blue fish swims é", "one fish 2fish", "É red-blue", None, "", "42 !", "x" * 50_000 + " red"]
    rows = made_up([(t, lang, s) for n, s in enumerate(["web", "news", "wiki", "é", None]) for lang in ("en", "de") for t in texts[n:] + texts[:3] * n])
    rows += rows[:5] + made_up([("red", None, "web"), ("lone", "fr", "web"), ("lone", "fr", "empty"), (None, "xx", "a"), (None, "xx", "b")])
    for min_docs in (1, 3):
        found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=min_docs, top_terms=2).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain_audit(rows, min_docs, 2)


def test_sources_without_terms_do_not_differ(spark):
    rows = made_up([(None, "xx", "a"), ("!", "xx", "b")])
    found = audit_sources(spark.createDataFrame(rows, SCHEMA), min_docs=1).collect()
    assert {(r.source, r["item"], r.value, r["rank"]) for r in found} == {("a", "b", 0, 1), ("b", "a", 0, 1)}


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
