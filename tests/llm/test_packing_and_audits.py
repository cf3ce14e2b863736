"""Packing, filter interactions and source divergence against plain versions. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerprep.llm import filter_audit, packing, source_terms

DOCS = "doc_id long, text string, lang string, source string, part string, value int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(seed, words, stems="ka lo mi re su ta no vi é 日"):
    draw, parts = random.Random(seed), stems.split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Long and short texts, copies, a repeated row, odd symbols, and rows without text, language or source."""
    texts = [_text(i, 40 + 9 * i) for i in range(40)]
    texts += [texts[3], texts[3], "", None, "A B <|endoftext|>c% |" * 30, "UP " * 60, _text(99, 3000), "x" * 5000]
    out = [(i, t, None if i % 11 == 0 else f"l{i % 2}", None if i % 7 == 0 else f"s{i % 3}", "p", 1) for i, t in enumerate(texts)]
    return [*out, out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_packed_documents_are_whole_and_unpadded(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = packing.load_tokenizer(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(docs, path, sequence=512, end_id=2).collect():
        pieces[p["doc_id"]].append(p)
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for key, text in {r[0]: r[1] for r in rows if r[0] != 5}.items():
        ids, at = b"", 0
        for p in sorted(pieces[key], key=lambda p: p["start"]):
            assert p["start"] == at and len(p["ids"]) == 4 * p["length"]
            ids, at = ids + p["ids"], at + p["length"]
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert {p["doc_tokens"] for p in pieces[key]} == {len(want)}
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [o for o, _ in sorted(places)] == ends[:-1]
        assert ends[-1] <= 512 and ends[-1] & (ends[-1] - 1) == 0


def test_plain_words_take_the_short_way_to_the_same_tokens(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Plain words, ÉTÉ naïve.. (x) x** *** ... ß× a_b Don't x1 日本 e\u0301t <|endoftext|>"
    words = packing.WordTokens(path)
    assert words.encode([text.encode()])[0].tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    whole = packing.WordTokens(path)
    monkeypatch.setattr(whole, "_ids", None)  # the whole tokenizer is not needed for these
    plain = "Plain words, ÉTÉ naïve.. x** *** ..."
    assert whole.encode([plain.encode()])[0].tolist() == words.tokenizer.encode(plain, add_special_tokens=False).ids


def test_best_fill_is_the_closest_sum():
    draw = random.Random(4)
    for _ in range(200):
        pieces = [draw.randint(1, 30) for _ in range(draw.randint(0, 7))]
        room = draw.randint(0, 90)
        want = max(sum(c) for k in range(len(pieces) + 1) for c in combinations(pieces, k) if sum(c) <= room)
        chosen = packing.best_fill(np.bincount(pieces, minlength=31), room)
        assert sum(n * k for n, k in chosen.items()) == want
        assert not chosen - Counter(pieces)


def _failed(rows):
    first = {}
    for key, text, *_ in rows:
        first[text or ""] = min(key, first.get(text or "", key))
    for key, text, _, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first[text] < key}
        yield source or "", key, {c for c, f in fails.items() if f}


def test_filters_in_every_order(docs, rows):
    parts = defaultdict(list)
    for part, key, failed in _failed(rows):
        parts[part].append((key, failed))
    want, removed = {}, Counter()
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                gone = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                removed[part, letter] += len(gone)
                failing = [f for _, f in members if letter in f]
                want[part, order, step] = [len(left), len(gone), len(failing) - len(gone), failing.count({letter}),
                                           sum(k % 3 == 0 for k, _ in gone), sum(k % 5 == 0 for k, _ in gone)]
    failed = filter_audit.failed_filters(docs).withColumns({"good": F.col("doc_id") % 3 == 0, "toxic": F.col("doc_id") % 5 == 0})
    got = {tuple(r[:3]): list(r[3:]) for r in filter_audit.filter_interactions(failed).collect()}
    assert got == {k: [*v, removed[k[0], k[1][k[2] - 1]]] for k, v in want.items()}


def test_source_divergence(docs, rows, monkeypatch):
    monkeypatch.setattr(source_terms, "MIN_DOCUMENTS", 3)
    monkeypatch.setattr(source_terms, "BLOCK_CELLS", 64)
    monkeypatch.setattr(source_terms, "TOP", 4)
    counts, found = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = [t.lower() for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    want = set()
    for lang in found:
        kept = [t for t, n in found[lang].items() if n >= 3]
        groups = {s: c for (name, s), c in counts.items() if name == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 5) // total for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        for source, own in groups.items():
            p = shares(own)
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, q in ((s, shares(c)) for s, c in groups.items()) if other != source]
            terms = [(whole[t] - p[t], t) for t in kept if own[t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
                want |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    assert {tuple(r) for r in source_terms.source_divergence(docs).collect()} == want


def test_skyband_holds_every_term_that_few_others_dominate():
    import pyarrow as pa

    draw = random.Random(7)
    rows = sorted({(-draw.randint(1, 9), draw.randint(1, 9), f"t{draw.randint(0, 99)}") for _ in range(700)})
    table = pa.table({"n": [-r[0] for r in rows], "seen": [r[1] for r in rows], "term": [r[2] for r in rows]})
    want = [r for r in rows if sum(o != r and all(a <= b for a, b in zip(o, r, strict=True)) for o in rows) < 5]
    kept = source_terms.leading(table, 5).to_pylist()
    assert [(-r["n"], r["seen"], r["term"]) for r in kept] == want


def test_empty_tables(docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert packing.pack_documents(none, path).isEmpty()
    assert source_terms.source_divergence(none).isEmpty()
    flagged = filter_audit.failed_filters(none).withColumns({"good": F.lit(True), "toxic": F.lit(True)})
    assert filter_audit.filter_interactions(flagged).isEmpty()
