"""Quality filtering by weak supervision.

Rules look at one property of a text each and vote to keep it, vote to reject it, or
abstain. No rule decides alone: expectation-maximisation over all documents estimates how
often each rule votes either way on good and on bad texts, and a document is kept when the
votes make it more likely good than bad.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm.words import IS_SPACE, SMALL_SLICE, as_bytes, find_words, fresh_name, shingles, slices, stored
from ledgerprep.sources.tables import read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_lower", "n_exclaims", "n_stops", "n_symbol_ends"]
SYMBOLS = b"#*$%&|<>"
MIN_WORDS, MAX_REPEATED = 50, 0.5
EM_STEPS = 200


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[edges[1:]] - sums[edges[:-1]]


def _repeats(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each key, how often its text has it."""
    _, place, n = np.unique(keys + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93),
                            return_inverse=True, return_counts=True)
    return n[place]


def text_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each text."""
    w = find_words(texts)
    size, owner, data = len(texts), w.text_of, w.data

    def among(chars: bytes) -> np.ndarray:
        return _per_text(np.isin(data, np.frombuffer(chars, np.uint8)), w.edges)

    breaks = np.zeros(len(data), bool)
    breaks[w.edges[1:] - 1] = True
    ends = np.flatnonzero(breaks | (data == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    worded = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[worded], ends[worded]
    line_owner = np.searchsorted(w.edges, starts, side="right") - 1
    line_times = _repeats(w.spans.hash(starts, ends), line_owner)

    triples = shingles(w.hash, 3)
    inside = owner[2:] == owner[:len(triples)] if len(triples) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    twice = at[_repeats(triples[at], owner[at]) > 1]
    repeated = np.zeros(len(owner), bool)
    for k in range(3):
        repeated[twice + k] = True

    last = data[w.end - 1] if len(owner) else np.zeros(0, np.uint8)
    lines = np.bincount(line_owner, minlength=size)
    return {
        "n_words": np.diff(w.first),
        "word_chars": _per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80), w.edges),
        "n_symbols": among(SYMBOLS),
        "n_dup_lines": lines - np.round(np.bincount(line_owner, 1 / line_times, size)).astype(np.int64),
        "n_repeat_words": np.bincount(owner[repeated], minlength=size),
        "n_lines": lines,
        "n_upper": _per_text((data >= 65) & (data <= 90), w.edges),
        "n_lower": _per_text((data >= 97) & (data <= 122), w.edges),
        "n_exclaims": among(b"!"),
        "n_stops": np.bincount(owner[np.isin(last, np.frombuffer(b".?!", np.uint8))], minlength=size),
        "n_symbol_ends": np.bincount(owner[np.isin(last, np.frombuffer(SYMBOLS, np.uint8))], minlength=size),
    }


def _counts_udf():
    kind = pa.struct([(c, pa.int64()) for c in COUNTS])

    def count(texts: pa.Array) -> pa.Array:
        parts = [text_counts(group) for group in slices(as_bytes(texts), SMALL_SLICE)]
        if not parts:
            return pa.array([], kind)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in COUNTS], COUNTS)

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, ", ".join(f"{c}: bigint" for c in COUNTS).join(["struct<", ">"])).asNondeterministic()


def rule_votes(c: Column) -> list[Column]:
    """Votes of all rules on a struct of ``COUNTS``: 1 keeps, -1 rejects, 0 abstains.

    Each kind of junk is looked at in more than one way (symbols by word, by character and
    at word ends; shouting by capitals and by exclamation marks), so that one rule firing
    alone can be told from several that agree.
    """
    words = F.greatest(c["n_words"], F.lit(1)).cast("double")
    letters = F.greatest(c["n_upper"] + c["n_lower"], F.lit(1))
    per_word = c["word_chars"] / words
    stops = c["n_stops"] / words
    repeated = c["n_repeat_words"] / words

    def vote(reject: Column, keep: Column | None = None) -> Column:
        out = F.when(reject, -1)
        return (out if keep is None else out.when(keep, 1)).otherwise(0)

    return [
        vote(c["n_symbols"] > 0.1 * words),
        vote(c["n_symbols"] > 0.02 * c["word_chars"]),
        vote(c["n_symbol_ends"] > 0.05 * words),
        vote(c["n_upper"] > 0.5 * letters),
        vote(c["n_exclaims"] > 0.2 * words),
        vote(c["n_dup_lines"] > 0.5 * c["n_lines"]),
        vote(repeated > 0.5, (repeated < 0.1) & (c["n_words"] >= MIN_WORDS)),
        vote((per_word < 2.5) | (per_word > 12), (per_word >= 3.5) & (per_word <= 8)),
        vote((c["n_words"] >= MIN_WORDS) & (stops < 0.005), (stops > 0.02) & (stops < 0.4)),
    ]


def estimate(votes: np.ndarray, times: np.ndarray, steps: int = EM_STEPS) -> np.ndarray:
    """Probability that a document is good, for each row of ``votes`` seen ``times`` times.

    Starts from the majority of votes and alternates between the rules' vote rates on good
    and bad documents and the documents' probabilities. A rule's vote is never taken as
    evidence against its own meaning, and at least half of all documents are assumed good,
    so a text that no rule votes to reject is kept. No rows give no probabilities.
    """
    total = votes.sum(1)
    good = np.where((votes == -1).any(1) & (total < votes.shape[1] // 2), 0.1, 0.9)
    for _ in range(steps):
        share = np.clip((good * times).sum() / max(times.sum(), 1), 0.5, 0.99)
        odds = np.full(len(votes), np.log(share / (1 - share)))
        for rule in votes.T:
            for v in (-1, 1):
                hit = rule == v
                on_good = ((good * times)[hit].sum() + 0.1) / ((good * times).sum() + 1)
                on_bad = (((1 - good) * times)[hit].sum() + 0.1) / (((1 - good) * times).sum() + 1)
                step = np.log(on_good / on_bad)
                odds[hit] += max(step, 0) if v == 1 else min(step, 0)
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def _pattern(votes: list[Column]) -> Column:
    return reduce(lambda a, b: a * 3 + b, [v + 1 for v in votes])


def learn_rules(counts: DataFrame, column: str) -> dict[int, float]:
    """Vote pattern to probability of being good, learned from every row of ``counts``.

    There are at most ``3 ** rules`` patterns (19,683), so their counts fit the driver.
    """
    rules = rule_votes(F.col(column))
    rows = counts.groupBy(_pattern(rules).alias("p")).count().collect()
    keys = np.array([r["p"] for r in rows], np.int64)
    votes = np.stack([keys // 3 ** k % 3 - 1 for k in reversed(range(len(rules)))], 1)
    chance = estimate(votes, np.array([r["count"] for r in rows], float))
    return dict(zip(keys.tolist(), chance.tolist(), strict=True))


def add_verdict(counts: DataFrame, column: str, learned: dict[int, float], quality: str) -> DataFrame:
    """Append ``quality``: the posterior probability that the row's text is good."""
    table = [learned.get(k, 0.0) for k in range(3 ** len(rule_votes(F.col(column))))]
    return counts.withColumn(quality, F.element_at(F.lit(table), (_pattern(rule_votes(F.col(column))) + 1).cast("int")))


def base_failed(c: Column) -> Column:
    """Too short, or mostly made of repeated three-word phrases."""
    return (c["n_words"] < MIN_WORDS) | (c["n_repeat_words"] > MAX_REPEATED * c["n_words"])


def judge_quality(df: DataFrame, text: str = "text") -> tuple[DataFrame, str, str]:
    """``df`` with a struct of counts and a posterior quality; returns it and the two names.

    Null and empty texts count as zero words and fail the base rule. Equal texts get equal
    verdicts. Existing columns are kept, whatever their names.
    """
    counts, quality = fresh_name(df, "text_counts"), fresh_name(df, "quality_probability")
    counted = df.withColumn(counts, _counts_udf()(F.col(text)))
    learned = learn_rules(counted.select(counts), counts)
    return add_verdict(counted, counts, learned, quality), counts, quality


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rule and are more likely good than bad, unchanged."""
    judged, counts, quality = judge_quality(docs)
    return judged.where(~base_failed(F.col(counts)) & (F.col(quality) >= 0.5)).select(docs.columns)


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = stored(docs.select("doc_id", _counts_udf()(F.col("text")).alias("c")), "quality")
    judged = add_verdict(counted, "c", learn_rules(counted, "c"), "quality")
    failed = base_failed(F.col("c"))
    return judged.select("doc_id", *[F.col("c")[name].alias(name) for name in COUNTS[:5]],
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
