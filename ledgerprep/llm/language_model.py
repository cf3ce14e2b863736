"""A hierarchical Pitman-Yor language model over a whole corpus.

Words are dishes in restaurants. Every frequent word has a restaurant for the words that
follow it, and all of them share one parent, the restaurant of words without context. The
other words are one dish and one context together; within them, a word's share follows its count.

The tables of all restaurants are drawn by Gibbs sampling. Given one random number per
restaurant, the tables of different pairs of words are independent, so each sweep draws every
pair anew in parallel, from the exact distribution given the rest. The parent's probabilities
are those of the sweep before. Draws are seeded by pair and do not depend on partitions.
A pair that occurs once has one table and never moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerprep.llm.words import ASCII_LOWER, Words, as_bytes, find_words, mix, slices, stored, without_old_shuffles
from ledgerprep.sources.tables import read_table

DISCOUNT, PARENT_DISCOUNT = 0.75, 0.7
STRENGTH, PARENT_STRENGTH = 5.0, 20.0
BURN_IN, SAMPLES = 4, 4
EXACT_CUSTOMERS = 256        # customers whose tables are drawn exactly; later ones arrive in groups
OWN_WORDS = (1 << 18) - 1    # most words with a restaurant of their own
FREQUENT_PAIRS = 1 << 22     # most pairs of words that every task holds (64 MB)
ID_BITS = 20
AT_ONCE = 1 << 21            # numbers that a task works on together
COUNTED_AT_ONCE = 1 << 22    # tokens that a task counts before it passes the counts on
END = np.uint64(0x5BD1E995A3C59AC3)
WORD_KEY = np.uint64(1 << 63)   # marks keys that are words, not pairs
TOKENS, KNOWN, BASE, SCORE = 1, 2, 3, 4   # what a text's own entries hold, in the key's upper bits


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text index of every token: the words in lower case (A-Z), then an end."""
    w: Words = find_words([t.translate(ASCII_LOWER) for t in texts])
    words = np.full(len(w.hash) + len(texts), END, np.uint64)
    words[np.arange(len(w.hash)) + w.text_of] = w.hash
    return words, np.repeat(np.arange(len(texts)), np.diff(w.first) + 1)


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted ``values``, and whether it is there."""
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    # Searching in ascending order stays in the processor's cache, which is several times faster.
    order = np.argsort(wanted)
    ascending = wanted[order]
    near = np.minimum(np.searchsorted(values, ascending), len(values) - 1)
    place, there = np.empty(len(wanted), np.int64), np.empty(len(wanted), bool)
    place[order], there[order] = near, values[near] == ascending
    return place, there


def _dishes(own: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dish of each token (0 for words without a restaurant), and the pair it forms with the token before.

    A text's first token follows an end.
    """
    place, there = _find(own, np.append(words, END))
    dish = np.where(there, place + 1, 0)
    before = np.concatenate([dish[-1:], dish[:-2]])
    return dish[:-1], (before << ID_BITS) | dish[:-1]


def _counts(values: Iterator[np.ndarray], name: str) -> Iterator[pa.RecordBatch]:
    """Distinct values and how often each occurs, summed over many texts at once."""
    held, size = [], 0

    def summed():
        found, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=[name, "n"])

    for part in values:
        held.append(part)
        size += len(part)
        if size > COUNTED_AT_ONCE:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


@cache
def _seatings(discount: float) -> np.ndarray:
    """Logarithm of the weight of all ways to seat c customers at t tables, at [c, t] (generalised Stirling numbers)."""
    ways = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
    ways[1, 1] = 0
    tables = np.arange(EXACT_CUSTOMERS + 1)
    for c in range(1, EXACT_CUSTOMERS):
        joined = ways[c, :c + 1] + np.log(np.maximum(c - discount * tables[:c + 1], 1e-300))
        ways[c + 1, 1:c + 2] = np.logaddexp(np.append(joined[1:], -np.inf), ways[c, :c + 1])
    return ways


def draw_tables(customers: np.ndarray, weight: np.ndarray, discount: float, luck: np.ndarray) -> np.ndarray:
    """Tables that the ``customers`` of each dish take, when each table has ``weight``.

    ``luck`` is a random number from 0 to 1 for each dish. Up to ``EXACT_CUSTOMERS`` customers
    are seated by the exact distribution. Later ones arrive in groups of a sixteenth of those
    present, with the chance of a new table that the exact distribution tends to.
    """
    first = np.minimum(customers, EXACT_CUSTOMERS)
    log_weight = np.log(weight * (first / np.maximum(customers, 1)) ** discount + 1e-300)
    tables, ways = first.astype(float).clip(max=1), _seatings(discount)
    order = np.argsort(first.astype(np.uint16), kind="stable")   # NumPy sorts short integers fastest
    sizes, starts = np.unique(first[order], return_index=True)
    for c, lo, hi in zip(sizes, starts, np.append(starts, len(order))[1:], strict=True):
        step = max(1, AT_ONCE // max(c, 1))
        for at in (order[i:min(i + step, hi)] for i in range(lo, hi if c > 1 else lo, step)):
            chance = ways[c, 1:c + 1] + log_weight[at, None] * np.arange(1, c + 1)
            chance = np.cumsum(np.exp(chance - chance.max(1, keepdims=True)), axis=1)
            tables[at] = 1 + (chance[:, :-1] < luck[at, None] * chance[:, -1:]).sum(1)
    seated, on, turn = EXACT_CUSTOMERS, np.flatnonzero(customers > EXACT_CUSTOMERS), 0
    while len(on):
        coming = np.minimum(seated // 16, customers[on] - seated)
        new = weight[on] * (seated / customers[on]) ** discount
        turn += 1
        tables[on] += np.floor(coming * new / (new + seated - discount * tables[on]) + (luck[on] + turn * 0.618034) % 1)
        seated += seated // 16
        on = on[customers[on] > seated]
    return tables


class Sample(NamedTuple):
    """One state of the sampler, an entry per dish or context.

    ``fresh`` and ``prior`` gave the weights of new tables when it was drawn. ``room`` is the weight
    that each restaurant then gives its parent, and ``chance`` the parent's probability of each dish.
    """

    turn: int
    fresh: np.ndarray
    prior: np.ndarray
    room: np.ndarray
    chance: np.ndarray


def _tables(pairs: np.ndarray, n: np.ndarray, turn: int, fresh: np.ndarray, prior: np.ndarray) -> np.ndarray:
    luck = (mix(mix(pairs.view(np.uint64)) + np.uint64(turn)) >> np.uint64(11)) / 2.0 ** 53
    return draw_tables(n, fresh[pairs >> ID_BITS] * prior[pairs & ((1 << ID_BITS) - 1)], DISCOUNT, luck)


def _mass(pairs: np.ndarray, n: np.ndarray, samples: list[tuple]) -> np.ndarray:
    """What is left of each pair's customers after the discount, as the mean of the samples."""
    return n - DISCOUNT * sum(_tables(pairs, n, *s) for s in samples) / len(samples)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs and their counts, many at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size > AT_ONCE // 8:
            yield tuple(np.concatenate([b[c].to_numpy() for b in held]) for c in ("pair", "n"))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate([b[c].to_numpy() for b in held]) for c in ("pair", "n"))


class Sizes(NamedTuple):
    """Tokens and distinct words learned from, and those of them without a restaurant of their own."""

    customers: int
    vocabulary: int
    rare_customers: int
    rare_words: int


class Model(NamedTuple):
    """What was learned: counts of all words and pairs, and states of the sampler.

    ``own`` holds the words with a restaurant, sorted; dish and context 0 stands for all others.
    ``totals`` are the customers of each restaurant.
    """

    words: DataFrame
    pairs: DataFrame
    own: np.ndarray
    totals: np.ndarray
    samples: list[Sample]


def _most_frequent(table: DataFrame, most: int) -> pa.Table:
    """The rows with the highest ``n``, ``most`` at most.

    The least count is read from a histogram of counts in steps of a sixteenth of an octave.
    """
    step = F.floor(F.log2("n") * 16)
    least, rows = 0, 0
    for bar in sorted(table.groupBy(step.alias("step")).count().collect(), reverse=True):
        rows += bar["count"]
        if rows > most:
            least = bar["step"] + 1
            break
    return table.where(step >= least).toArrow()


def _per_dish(parts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``tables`` by context and of ``guests`` by dish."""
    sums = parts.groupBy("dish").agg(F.sum("tables").alias("tables"), F.sum("guests").alias("guests")).toArrow()
    out = np.zeros((2, size))
    out[:, sums["dish"].to_numpy()] = sums["tables"].to_numpy(), sums["guests"].to_numpy()
    return out[0], out[1]


def fit_model(texts: DataFrame, text: str = "text") -> tuple[Model, Sizes]:
    """The model learned from all ``texts``, and their sizes."""
    context = texts.sparkSession.sparkContext
    texts = texts.select(F.col(text).alias("text"))

    def hashes(batches):
        return (tokens(group)[0] for batch in batches for group in slices(as_bytes(batch["text"])))

    with without_old_shuffles(texts.sparkSession):
        words = stored(texts.mapInArrow(lambda batches: _counts(hashes(batches), "word"), "word long, n long")
                       .groupBy("word").agg(F.sum("n").alias("n")), "vocabulary")
    customers, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(words, OWN_WORDS)
    own = top["word"].to_numpy().view(np.uint64)
    order = np.argsort(own)
    own, totals = own[order], top["n"].to_numpy()[order]
    sizes = Sizes(customers, vocabulary, customers - int(totals.sum()), vocabulary - len(own))
    # Every token is followed by another one, so a word has as many customers in its restaurant as it occurs.
    totals = np.append(sizes.rare_customers, totals)
    shared = context.broadcast(own)
    with without_old_shuffles(texts.sparkSession):
        pairs = stored(texts.mapInArrow(lambda batches: _counts((_dishes(shared.value, w)[1] for w in hashes(batches)), "pair"), "pair long, n long")
                       .groupBy("pair").agg(F.sum("n").alias("n")), "word-pairs")
    shared.destroy()

    size, sums = len(totals), "dish long, tables double, guests double"
    one, none = F.lit(1.0).alias("tables"), F.lit(0.0).alias("guests")
    before, dish = F.shiftright("pair", ID_BITS).alias("dish"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("dish")
    least = _per_dish(pairs.select(before, one, none).union(pairs.select(dish, none, one)), size)
    draw = np.random.default_rng(7)
    tables, guests = least
    above = np.minimum(guests, 1)
    chance, samples = np.full(size, 1 / size), []
    for turn in range(BURN_IN + SAMPLES):
        fresh, prior = DISCOUNT * draw.gamma(STRENGTH / DISCOUNT + tables), chance
        state = context.broadcast((turn, fresh, prior))

        def seat(batches):
            for pair, n in _bundles(batches):
                more = _tables(pair, n, *state.value) - 1
                both = [np.bincount(at, more, size) for at in (pair >> ID_BITS, pair & ((1 << ID_BITS) - 1))]
                at = np.flatnonzero(both[0] + both[1])
                yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(b[at]) for b in both)], names=["dish", "tables", "guests"])

        tables, guests = (a + b for a, b in zip(least, _per_dish(pairs.where("n > 1").mapInArrow(seat, sums), size), strict=True))
        state.destroy()
        spread = PARENT_DISCOUNT * draw.gamma(PARENT_STRENGTH / PARENT_DISCOUNT + above.sum()) / size
        above = draw_tables(guests.astype(np.int64), np.full(size, spread), PARENT_DISCOUNT, draw.random(size))
        left = PARENT_STRENGTH + PARENT_DISCOUNT * above.sum()
        chance = (guests - PARENT_DISCOUNT * above + left / size) / (PARENT_STRENGTH + guests.sum())
        if turn >= BURN_IN:
            samples.append(Sample(turn, fresh, prior, STRENGTH + DISCOUNT * tables, chance))
    return Model(words, pairs, own, totals, samples), sizes


def pair_masses(model: Model) -> DataFrame:
    """Every pair (``key``) with its customers after the discount (``value``)."""
    draws = model.pairs.sparkSession.sparkContext.broadcast([s[:3] for s in model.samples])

    def discounted(batches):
        for pair, n in _bundles(batches):
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(_mass(pair, n, draws.value))], names=["key", "value"])

    once = model.pairs.where("n = 1").select(F.col("pair").alias("key"), F.lit(1 - DISCOUNT).alias("value"))
    return once.union(model.pairs.where("n > 1").mapInArrow(discounted, "key long, value double"))


def score_texts(docs: DataFrame, model: Model, sizes: Sizes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, tokens, known tokens, and the base and model log10 probabilities of every text.

    A probability is the mean of those that the samples predict. Null and empty texts consist of
    their end only. Every row gets a result of its own, also where several have the same ``key``.
    Frequent words and pairs are at hand in every task; the others are looked up by one join,
    in a table that leaves the frequent pairs out.
    """
    norm = float(np.log10(sizes.customers + 0.5 * (sizes.vocabulary + 1)))
    rare_norm = float(np.log10(sizes.rare_customers + 0.5 * (sizes.rare_words + 1)))
    top = _most_frequent(model.pairs, FREQUENT_PAIRS).sort_by("pair")
    frequent, n = (top[c].to_numpy() for c in ("pair", "n"))
    others = model._replace(pairs=model.pairs.where(F.col("n") < int(n.min()))) if len(n) else model
    rooms, chances = (np.stack([s[i] for s in model.samples], axis=1) for i in (3, 4))
    head = docs.sparkSession.sparkContext.broadcast(
        (model.own, model.totals, rooms, chances, frequent, _mass(frequent, n, [s[:3] for s in model.samples])))

    def score(batches):
        own, totals, rooms, chances, frequent, masses = head.value
        base, full = np.log10(totals + 0.5) - norm, np.log10(STRENGTH + totals)
        for batch in batches:
            rows, done = batch["row"].to_numpy(), 0
            for group in slices(as_bytes(batch["text"])):
                words, owner = tokens(group)
                dish, pair = _dishes(own, words)
                before, size = pair >> ID_BITS, len(group)
                parent = np.einsum("ij,ij->i", rooms[before], chances[dish]) / rooms.shape[1]
                at, hit = _find(frequent, pair)
                sure = np.where(hit, np.log10(np.where(hit, masses[at] if len(masses) else 0, 0) + parent), 0) - full[before]
                rare, open_ = np.flatnonzero(dish == 0), np.flatnonzero(~hit)
                sums = [np.bincount(owner, minlength=size), np.bincount(owner, dish > 0, size),
                        np.bincount(owner, np.where(dish > 0, base[dish], 0), size), np.bincount(owner, sure, size)]
                here = rows[done:done + size]
                whose = np.concatenate([np.tile(np.arange(size), 4), owner[rare], owner[open_]])
                keys = np.concatenate([*((kind << 60) | here for kind in (TOKENS, KNOWN, BASE, SCORE)),
                                       (words[rare] | WORD_KEY).view(np.int64), pair[open_]])
                # Single precision is enough for one token and takes half the room in the shuffle. Only sums name the text.
                values = np.concatenate([*sums, np.zeros(len(rare)), parent[open_].astype(np.float32)])
                doc = batch["doc"].slice(done, size)
                names = pa.concat_arrays([*[doc] * 4, pa.nulls(len(rare) + len(open_), doc.type)])
                yield pa.RecordBatch.from_arrays([pa.array(here[whose]), names, pa.array(values), pa.array(keys)],
                                                 names=["row", "doc", "x", "key"])
                done += size

    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("long").alias("doc"),
                        F.col(text).alias("text")).mapInArrow(score, "row long, doc long, x double, key long")
    rare_words = model.words.select(F.col("word").bitwiseOR(F.lit(-1 << 63)).alias("key"), F.col("n").cast("double").alias("value"))
    found = parts.join(pair_masses(others).union(rare_words), "key", "left")
    kind, value, x = F.shiftright("key", 60), F.coalesce("value", F.lit(0.0)), F.col("x")
    word = F.col("key") < 0

    def total(of: int, otherwise):
        return F.sum(F.when(kind == of, x).otherwise(otherwise))

    return found.groupBy("row").agg(
        F.max("doc").alias("doc"),
        total(TOKENS, 0.0).cast("long").alias("n_tokens"),
        total(KNOWN, F.when(word & F.col("value").isNotNull(), 1.0).otherwise(0.0)).cast("long").alias("n_known"),
        total(BASE, F.when(word, F.log10(value + 0.5) - norm).otherwise(0.0)).alias("base_score"),
        total(SCORE, F.when(word, F.log10(value + 0.5) - rare_norm).when(kind == 0, F.log10(value + x)).otherwise(0.0)).alias("score"),
    ).select(F.col("doc").alias(key), "n_tokens", "n_known", "base_score", "score")


def run_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from the documents not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model, sizes = fit_model(docs.where(~held_out))
    return score_texts(docs, model, sizes).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(sizes.customers).cast("long").alias("train_tokens"), "base_score", "score")
