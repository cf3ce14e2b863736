"""Text operators against plain versions of themselves. All texts and pages are made up for the tests."""

import base64
import hashlib
import math
import os
import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerprep.llm import (archive, contamination, language, language_model, mixing, near_duplicates, quality, repeats,
                            tokens, url_rules)
from ledgerprep.llm.words import stored, without_old_shuffles
from ledgerprep.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, quality string, copy int"


def _prose(seed, words, stems="ka lo mi re su ta no vi"):
    draw, parts = random.Random(seed), stems.split()
    return " ".join("".join(draw.choices(parts, k=3)) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, odd white space, junk, and rows without text."""
    base, passage = _prose(1, 300), _prose(2, 60)
    rows = [base, base, base.replace("ka", "KA", 1), " ".join(base.split()[:290]), _prose(3, 80) + "\n" + passage,
            passage + "\t " + _prose(4, 90), "one two three", "one two three", "", None, "%%% ### " * 60, "x" * 9000,
            _prose(5, 120, "ß é 日 жи ok wa zu pe")]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "a" if k % 2 else None, None if k % 5 == 0 else f"s{k % 2}", 1, "q", 7)
                                  for k, t in texts.items()], DOCS).repartition(3)


def _words(text):
    return (text or "").encode().split()


def test_repeats_match_brute_force(docs, texts):
    windows = Counter(tuple(w[i:i + 35]) for w in map(_words, texts.values()) for i in range(len(w) - 34))
    cut, name = repeats.cut_repeats(docs)
    for row in cut.collect():
        words = _words(texts[row["doc_id"]])
        gone = {i + k for i in range(len(words) - 34) if windows[tuple(words[i:i + 35])] > 1 for k in range(35)}
        assert _words(row[name]["text"]) == [w for i, w in enumerate(words) if i not in gone]
        assert (row[name]["n_words"], row[name]["n_removed"]) == (len(words), len(gone))


def test_windows_that_touch_become_one_stretch_of_words():
    kind = pa.list_(pa.struct([("first", pa.int32()), ("windows", pa.int32())]))
    runs = pa.array([[(40, 2), (0, 3), (3, 3)], [], [(5, 1)], [(0, 10), (2, 1), (44, 1), (80, 1)]], kind)
    found = [[(r["first"], r["words"]) for r in text] for text in repeats._joined_runs(runs).to_pylist()]
    assert found == [[(0, 76)], [], [(5, 35)], [(0, 79), (80, 35)]]
    assert repeats._joined_runs(runs.slice(0, 0)).to_pylist() == []


def test_crowded_prefixes_give_the_same_repeats(docs, monkeypatch):
    def removed():
        cut, name = repeats.cut_repeats(docs)
        return {r["doc_id"]: r[name]["n_removed"] for r in cut.collect()}

    usual = removed()
    monkeypatch.setattr(repeats, "TREE_PASSAGES", 1)
    assert removed() == usual


def test_near_duplicate_classes(docs):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, 11: 11, 12: 12}


def test_near_duplicates_are_found_among_many_different_texts_in_one_bucket(spark, monkeypatch):
    import pyarrow as pa

    sketch, bands = near_duplicates._bands, list(range(near_duplicates.BANDS))

    def one_bucket(texts: pa.Array) -> pa.Array:
        content, own, marks = sketch(texts).flatten()
        return pa.StructArray.from_arrays([content, pa.array([bands] * len(own), pa.list_(pa.int64())), marks], ["content", "bands", "marks"])

    monkeypatch.setattr(near_duplicates, "BLOCK", 10)
    monkeypatch.setattr(near_duplicates, "_bands", one_bucket)
    rows = {i: _prose(100 + i % 60, 100) + " end" * (i // 60) for i in range(64)}
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(df).collect()}
    assert found == {i: i % 60 for i in range(64)}


def test_a_document_delivered_twice_keeps_its_text(spark):
    rows = [(k, t, "a", "s", len(t), "q", 1) for k, t in ((1, _prose(31, 90)), (1, _prose(31, 90)), (2, _prose(32, 90)))]
    kept = near_duplicates.keep_one_of_each(spark, spark.createDataFrame(rows, DOCS), "")
    found = repeats.drop_repeats(spark, kept, "").collect()
    assert sorted((r["doc_id"], r["text"]) for r in found) == [(1, _prose(31, 90)), (2, _prose(32, 90))]


def test_probability_jaccard_matches_its_definition():
    x, y = {1: 2, 2: 1, 5: 4, 9: 1}, {1: 1, 2: 3, 5: 4, 7: 2}
    keys = set(x) | set(y)
    want = sum(1 / sum(max(x.get(k, 0) / x[d], y.get(k, 0) / y[d]) for k in keys) for d in set(x) & set(y))
    arrays = [np.array(a) for a in (sorted(x), [x[k] for k in sorted(x)], sorted(y), [y[k] for k in sorted(y)])]
    assert near_duplicates.probability_jaccard(*arrays) == pytest.approx(want)


def test_contained_items(spark, docs, texts):
    items = spark.createDataFrame([(1, _prose(2, 60)), (2, _prose(77, 40)), (3, "one two"), (4, None), (1, _prose(2, 60))],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in contamination.find_contained(docs, items).collect()}
    assert found == {(4, 1): 1.0, (5, 1): 1.0}


def test_quality_counts_and_verdicts(docs, texts):
    judged, counts, probability = quality.judge_quality(docs)
    rows = {r["doc_id"]: r for r in judged.collect()}
    assert {r["quality"] for r in rows.values()} == {"q"}
    assert rows[12][counts]["word_chars"] == sum(len(w.decode()) for w in _words(texts[12]))
    assert rows[10][counts]["n_symbols"] == 360 and rows[9][counts]["n_words"] == 0
    assert rows[10][probability] < 0.5 <= rows[0][probability] == rows[1][probability]


def test_quality_counts_match_plain_ones(docs, texts):
    judged, counts, _ = quality.judge_quality(docs)
    for row in judged.collect():
        text = texts[row["doc_id"]] or ""
        words, lines = _words(text), [line for line in text.split("\n") if line.strip(" \t\r\f\v")]
        triples = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for k in range(3)}
        want = (len(words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert tuple(row[counts][c] for c in ("n_words", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def test_languages_are_learned_from_all_over_a_text(spark):
    header, rows = "licence text that all documents open with " * 40, []
    for i in range(24):
        rows.append((i, header + _prose(i, 600, "ka lo mi re" if i % 2 else "schu tze ung ber"), "ab"[i % 2]))
    model = language.learn_languages(spark.createDataFrame(rows, "id long, text string, lang string"), "id", "text", "lang")
    assert model.predict([_prose(50, 40, "ka lo mi re"), _prose(51, 40, "schu tze ung ber")])[0] == ["b", "a"]


def test_languages_on_texts_not_learned(spark):
    stems = {"aa": "ka lo mi re", "bb": "schu tze ung ber", "cc": "eau oux que tre"}
    rows = [(i, _prose(i, 60, stems[k]), k) for i, k in enumerate(sorted(stems) * 12)]
    df = spark.createDataFrame([*rows, (90, None, "aa"), (91, "12 34 %", "aa"), (92, "", None)], "id long, text string, lang string")
    model = language.learn_languages(df.where("id < 18"), "id", "text", "lang")
    found, name = language.add_language(df.where("id >= 18"), model)
    for row in found.collect():
        assert row[name]["lang"] == (row["lang"] if row["id"] < 90 else "und")
        assert 0 <= row[name]["score"] <= 1


def test_chunked_token_counts_equal_whole_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, draw = tokens.load_tokenizer(path), random.Random(5)
    pieces = [" ", "  ", "\n\n", "<|endoftext|>", "x" * 90, "日本語" * 30, " " * 40, "can't stop, won't", _prose(6, 50)]
    for _ in range(60):
        text = "".join(draw.choices(pieces, k=12))
        assert tokens.count_in_chunks(tokenizer, text, 60, 4) == len(tokenizer.encode(text, add_special_tokens=False))


def test_text_without_spaces_is_encoded_in_small_chunks():
    class Watched:
        longest = 0

        def encode(self, text, **options):
            self.longest = max(self.longest, len(text))
            return tokenizer.encode(text, **options)

    tokenizer = tokens.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    text, watched = "".join(random.Random(9).choices("天地玄黄宇宙洪荒日月盈昃，。！7", k=6000)), Watched()
    assert tokens.count_in_chunks(watched, text, 500, 50) == len(tokenizer.encode(text, add_special_tokens=False))
    assert watched.longest < 1000


def test_archives_round_trip_in_order(spark):
    pages = {5: ("http://www.b.example/x?q=1", "same é"), 2: ("http://b.example/", "same é"), 9: (None, None), 7: ("bad\r\nurl", ""),
             1: ("http://a.example/", "WARC/1.1\r\n\r\nother\n")}
    rows = [(k, u, h) for k, (u, h) in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds("page_id"))
    path = work_dir(spark, "archives")
    archive.write_archives(df, path)
    found = archive.index_archives(spark, path).collect()
    assert [r[:3] for r in found] == sorted(r[:3] for r in found) and len(found) == 5
    for r in found:
        data = (pages[r["page_id"]][1] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {r["page_id"]: r["refers_to"] for r in found} == {5: None, 2: 5, 9: None, 7: 9, 1: None}


def test_loser_tree_merges_like_sorting():
    draw = random.Random(8)
    for runs in range(7):
        parts = [sorted((draw.randrange(9), "", 0) for _ in range(draw.randrange(6))) for _ in range(runs)]
        assert list(archive.LoserTree([iter(p) for p in parts])) == sorted(sum(parts, []))


def test_url_rules_longest_wins(spark):
    rules = spark.createDataFrame([("net/", "block"), ("example.net/en/", "allow"), ("deep.example.net/", "block")], "rule string, verdict string")
    urls = {1: "http://WWW.example.net/en/a", 2: "https://example.net/de/", 3: "http://badexample.net/en/", 4: None, 5: "example.net/en/",
            6: "http://x.deep.example.net/en/a?b", 7: "http://example.org/", 8: "http://net"}
    df = spark.createDataFrame([*urls.items(), (1, urls[1])], "page_id long, url string")
    found = url_rules.judge_urls(df, rules, "page_id").collect()
    assert len(found) == 9
    assert {r["page_id"]: r["rule"] for r in found} == {1: "example.net/en/", 2: "net/", 3: "net/", 4: None, 5: None,
                                                        6: "deep.example.net/", 7: None, 8: None}


def test_mix_meets_targets(spark):
    df = spark.range(3000).select("id", (F.col("id") % 97 + F.when(F.col("id") == 7, 5000).otherwise(0)).alias("size"),
                                  F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"))
    rows = mixing.mix_sources(df, "id", "size", "source").collect()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert len(rows) == 3000 and len(target) == 3
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] / t - 1) < 0.01 for s, t in target.items())


def test_language_model_beats_its_base_on_unseen_text(spark, docs, texts):
    train = spark.createDataFrame([(i, _prose(i, 200)) for i in range(30)], "doc_id long, text string")
    model, sizes = language_model.fit_model(train)
    seen = Counter(w for i in range(30) for w in [*_prose(i, 200).lower().split(), None])
    total, kinds = sum(seen.values()), len(seen)
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, model, sizes).collect()}
    for key, text in texts.items():
        own = [*(w.decode() for w in (text or "").encode().lower().split()), None]
        base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (rows[key]["n_tokens"], rows[key]["n_known"]) == (len(own), sum(w in seen for w in own))
        assert rows[key]["base_score"] == pytest.approx(base)
    assert rows[4]["score"] > rows[4]["base_score"]


def test_language_model_learns_which_word_follows_which(spark):
    train = spark.createDataFrame([(i, "жук ест мёд дом нов " * 20) for i in range(5)], "doc_id long, text string")
    model, sizes = language_model.fit_model(train)
    asked = spark.createDataFrame([(1, "жук ест мёд дом нов"), (2, "жук мёд нов ест дом")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in language_model.score_texts(asked, model, sizes).collect()}
    assert rows[1]["base_score"] == pytest.approx(rows[2]["base_score"])
    assert rows[1]["score"] > rows[2]["score"] + 3
    twice = language_model.score_texts(asked.union(asked.where("doc_id = 1")), model, sizes).collect()
    assert sorted((r["doc_id"], r["n_tokens"]) for r in twice) == [(1, 6), (1, 6), (2, 6)]


def test_probabilities_after_each_word_sum_to_one(spark):
    # Made-up text for the test, with pairs that occur once, some times, and many times.
    train = spark.createDataFrame([(i, _prose(i, 200, "ka lo") + " ka lo" * 90) for i in range(30)], "doc_id long, text string")
    model, sizes = language_model.fit_model(train)
    after = np.mean([s.room for s in model.samples], axis=0)
    for r in language_model.pair_masses(model).collect():
        after[r["key"] >> language_model.ID_BITS] += r["value"]
    assert after == pytest.approx(language_model.STRENGTH + model.totals)
    assert all(s.chance.sum() == pytest.approx(1) for s in model.samples)
    again, _ = language_model.fit_model(train.repartition(5))
    scores = [sorted(map(tuple, language_model.score_texts(t, m, sizes).collect())) for t, m in ((train, model), (train.repartition(3), again))]
    assert np.array(scores[0]) == pytest.approx(np.array(scores[1]))


def test_learning_leaves_no_shuffle_files_of_its_tables(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {f for f in files.split("\n") if "/shuffle_" in f}

    before = shuffled()
    with without_old_shuffles(spark):
        table = stored(spark.range(1000).groupBy("id").count(), "counted")
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before
    assert table.count() == 1000


def test_tables_follow_their_exact_distribution():
    # Weights of all seatings of four customers, one customer after the other.
    d, weight, ways = 0.75, 1.3, Counter({(1,): 1.0})
    for _ in range(3):
        grown = Counter()
        for seats, w in ways.items():
            grown[(*seats, 1)] += w
            for i, s in enumerate(seats):
                grown[(*seats[:i], s + 1, *seats[i + 1:])] += w * (s - d)
        ways = grown
    expected = np.bincount([len(s) for s in ways], [w * weight ** len(s) for s, w in ways.items()])
    luck = (np.arange(100_000) + 0.5) / 100_000
    got = np.bincount(language_model.draw_tables(np.full(100_000, 4), np.full(100_000, weight), d, luck).astype(int))
    assert got / 100_000 == pytest.approx(expected / expected.sum(), abs=1e-4)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.duplicate_classes(none).isEmpty()
    assert repeats.cut_repeats(none)[0].isEmpty()
    assert quality.judge_quality(none)[0].isEmpty()
    assert mixing.mix_sources(none.withColumn("size", F.lit(1)), "doc_id", "size", "source").isEmpty()
    model, sizes = language_model.fit_model(none)
    assert language_model.score_texts(none, model, sizes).isEmpty()
    assert language_model.score_texts(docs, model, sizes).count() == 13
