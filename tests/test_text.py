"""Field text, narrative, chat templates and tokens on small hand-made rows."""

import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerprep.functions.chat import CHATML, PHI3, render_messages, render_turns
from ledgerprep.functions.prompts import with_narrative
from ledgerprep.functions.text import with_field_text, with_float_text
from ledgerprep.functions.tokens import token_count
from ledgerprep.operators.conversations import render_conversations
from ledgerprep.operators.feed import assign_batches, pad_batches, padded_feed, tokenize


def _py(v):
    return "nan" if v is None or v != v else repr(v)


def test_float_text_examples(spark):
    values = [1.0, 12345678.9, 10000000.0, 0.0001, 1e-05, 1e16, -42.5, 0.0, -0.0, 0.1 + 0.2, 2e23, 5e-324,
              float("inf"), float("-inf"), 1e22, 123.456789, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.s for r in with_float_text(df, "x", "s").collect()]
    assert got == [_py(v) for v in values]


def test_float_text_random_amounts(spark):
    rnd = random.Random(7)
    values = [round(rnd.uniform(-1e5, 1e5), 2) for _ in range(3000)] + \
             [round(rnd.uniform(0, 100), 6) for _ in range(3000)] + \
             [struct.unpack("d", struct.pack("Q", rnd.getrandbits(64)))[0] for _ in range(3000)]
    values = [v for v in values if v == v]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = with_float_text(df, "x", "s").collect()
    bad = [(r.x, r.s) for r in rows if r.s != _py(r.x)]
    # Java's formatter may round the 17th digit differently from Python in rare cases.
    assert all(len(repr(x).replace("-", "").split("e")[0].replace(".", "").strip("0")) >= 17 for x, _ in bad)
    assert len(bad) <= len(values) // 1000


@settings(max_examples=25, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12).map(lambda v: round(v, 4)))
def test_float_text_property(spark, v):
    df = spark.createDataFrame([(v,)], "x double")
    assert with_float_text(df, "x", "s").first().s == repr(v)


def test_field_text_absent_and_missing(spark):
    df = spark.createDataFrame([("a", None, 3), ("", "x", None)], "s string, t string, n int")
    rows = (with_field_text(with_field_text(with_field_text(df, "t", "t_txt"), "n", "n_txt"), "device_id", "d_txt")
            .collect())
    assert [(r.t_txt, r.n_txt, r.d_txt) for r in rows] == [("nan", "3", "N/A"), ("x", "nan", "N/A")]


def test_narrative_layout(spark):
    df = spark.createDataFrame([("T1", 1.0, None)], "transaction_id string, amount double, merchant_city string")
    text = with_narrative(df, "n").first().n
    lines = text.split("\n")
    assert lines[0] == "Analyse the following payment transaction and classify it:"
    assert lines[2] == "  Transaction ID   : T1"
    assert "  Amount (USD)     : 1.0" in lines
    assert "  Merchant City    : nan" in lines
    assert "  Device ID        : N/A" in lines
    assert text.endswith("\n\nWhat is the fraud classification for this transaction?")
    assert len(lines) == 15


def test_templates(spark):
    df = spark.createDataFrame([("sys", "usr", "LBL")], "s string, u string, a string")
    turns = [("system", F.col("s")), ("user", F.col("u")), ("assistant", F.col("a"))]
    chatml = df.select(render_turns(turns, CHATML).alias("t")).first().t
    assert chatml == "<|im_start|>system\nsys<|im_end|>\n<|im_start|>user\nusr<|im_end|>\n" \
                     "<|im_start|>assistant\nLBL<|im_end|>\n"
    phi3 = df.select(render_turns(turns, PHI3).alias("t")).first().t
    assert phi3 == "<|system|>\nsys<|end|>\n<|user|>\nusr<|end|>\n<|assistant|>\nLBL<|end|>\n<|endoftext|>"
    arr = F.array(*[F.struct(F.lit(r).alias("role"), c.alias("content")) for r, c in turns])
    assert df.select(render_messages(arr, CHATML).alias("t")).first().t == chatml


def test_conversations(spark):
    # Made-up chat turns for the test.
    rows = [(1, 2, "assistant", "hi"), (1, 1, "user", "hello"), (1, 1, "user", "hello"), (1, None, "user", "x"),
            (2, 1, "user", None)]
    out = {r.conv_id: (r.n_turns, r.text) for r in render_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert out[1] == (2, "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n")
    assert out[2] == (1, "<|im_start|>user\n<|im_end|>\n")


def test_tokens_and_padding(spark):
    texts = [(0, "a b  c\td\ne"), (1, " x "), (2, None), (3, " ".join(["w"] * 600))]
    df = spark.createDataFrame(texts, "position long, text string")
    tok = {r.position: r for r in tokenize(df).collect()}
    assert (tok[0].n_tokens, tok[1].n_tokens, tok[2].n_tokens, tok[3].n_tokens) == (5, 1, 0, 600)
    assert tok[3].kept == 512 and tok[3].truncated and len(tok[3].input_ids) == 512
    assert len(set(tok[3].input_ids)) == 1
    assert df.select(token_count(F.lit("  ")).alias("n")).first().n == 0
    fed = pad_batches(assign_batches(tokenize(df), epochs=2)).collect()
    assert len(fed) == 8
    for r in fed:
        assert sum(r.attention_mask) == r.kept and len(r.input_ids) == len(r.attention_mask)
    by_batch = {}
    for r in fed:
        by_batch.setdefault((r.epoch, r.batch), set()).add(len(r.input_ids))
    assert all(len(v) == 1 for v in by_batch.values())
    for e in (0, 1):
        assert sorted(r.seq for r in fed if r.epoch == e) == [0, 1, 2, 3]


def test_padded_feed_equals_window_padding(spark):
    texts = [(i, " ".join(["t%d" % (j % 5) for j in range(i * 7 % 23)])) for i in range(11)]
    tokens = tokenize(spark.createDataFrame(texts, "position long, text string"))
    a = {(r.position, r.epoch): (r.seq, r.input_ids, r.attention_mask)
         for r in pad_batches(assign_batches(tokens, epochs=2)).collect()}
    b = {(r.position, r.epoch): (r.seq, r.input_ids, r.attention_mask) for r in padded_feed(tokens, epochs=2).collect()}
    assert a == b and len(a) == 22


def test_tokenizer_file_tokens(spark, scratch):
    import os

    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import WhitespaceSplit

    vocab = {"[UNK]": 0, "a": 1, "b": 2, "c": 3}
    tokenizer = Tokenizer(WordLevel(vocab, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = WhitespaceSplit()
    os.makedirs(scratch, exist_ok=True)
    path = os.path.join(scratch, "tokenizer.json")
    tokenizer.save(path)
    df = spark.createDataFrame([(0, "a b c a"), (1, None), (2, "c zz " * 3)], "position long, text string")
    got = {r.position: (r.n_tokens, r.kept, r.truncated, r.input_ids)
           for r in tokenize(df, max_len=4, tokenizer_file=path).collect()}
    assert got[0] == (4, 4, False, [1, 2, 3, 1])
    assert got[1] == (0, 0, False, [])
    assert got[2] == (6, 4, True, [3, 0, 3, 0])
