"""Language identification by cross-parsing.

For every language, a suffix automaton of labelled text knows all its substrings. A text is
cut into phrases, each the longest piece that occurs in that language's sample. A text falls
into few long phrases in its own language and many short ones in others, so the language
that needs the fewest phrases, normalised by sample size, is the prediction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerprep.llm.words import fresh_name
from ledgerprep.sources.tables import read_table

SAMPLE_DOCS = 64        # labelled documents per language whose text is learned
PIECES = 8              # pieces taken from each of them, spread evenly from its start to its end
PIECE_CHARS = 80        # characters of a piece
LETTERS = 62            # symbols for letters; rarer ones share symbols
ALPHABET = LETTERS + 2  # and one each for gaps and for letters of no sample
LANE = 256              # symbols parsed in a row; parts of a text are parsed side by side
UNKNOWN = "und"


def suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``symbols``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = clone
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = clone
                    p = link[p]
        last = new
    return moves


def parse_table(moves: list[dict[int, int]]) -> np.ndarray:
    """The automaton as one array: where a symbol leads, times two, plus one for a new phrase.

    A symbol that does not continue the phrase starts the next one from the root.
    """
    table = np.zeros((len(moves), ALPHABET), np.int32)
    table[:] = [(moves[0].get(c, 0) * ALPHABET) << 1 | 1 for c in range(ALPHABET)]
    for state, out in enumerate(moves):
        for c, target in out.items():
            table[state, c] = (target * ALPHABET) << 1
    return table.ravel()


class LanguageModel:
    """Parse tables of all learned languages and the symbols of letters."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters, times = np.unique([ord(c) for s in samples.values() for c in s.lower() if c.isalpha()],
                                   return_counts=True)
        ranked = letters[np.lexsort((letters, -times))].astype(np.int64)
        self.letters = dict(zip(ranked.tolist(), (2 + np.arange(len(ranked)) % LETTERS).tolist(), strict=True))
        self.tables, self.weights = [], []
        for language in self.languages:
            symbols, _, _ = self.symbols([samples[language]])
            self.tables.append(parse_table(suffix_automaton(symbols.tolist())))
            self.weights.append(np.log2(len(symbols) + 2))

    def symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all texts with runs of non-letters as one gap, sizes, and letter counts."""
        lowered = [t.lower() for t in texts]
        points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
        known, place = np.unique(points, return_inverse=True)
        codes = np.array([self.letters.get(int(p), 1) if chr(p).isalpha() else 0 for p in known], np.int32)
        symbols = codes[place] if len(points) else np.zeros(0, np.int32)
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in lowered])
        keep = (symbols > 0) | (np.concatenate([[1], symbols[:-1]]) > 0)
        letters = np.bincount(owner[symbols > 0], minlength=len(texts))
        return symbols[keep], np.bincount(owner[keep], minlength=len(texts)), letters

    def phrases(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Phrases each text needs in each language (texts by languages)."""
        lanes = -(-sizes // LANE)
        owner = np.repeat(np.arange(len(sizes)), lanes)
        first = np.cumsum(sizes) - sizes
        part = np.arange(len(owner)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        start = first[owner] + part * LANE
        length = np.minimum(LANE, first[owner] + sizes[owner] - start)
        order = np.argsort(-length, kind="stable")
        start, length, owner = start[order], length[order], owner[order]
        active = np.searchsorted(-length, -np.arange(LANE), side="left")
        out = np.zeros((len(sizes), len(self.tables)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(owner), np.int32)
            count = np.ones(len(owner), np.int64)
            for step in range(LANE):
                n = active[step]
                if not n:
                    break
                move = table[state[:n] + symbols[start[:n] + step]]
                count[:n] += move & 1
                state[:n] = move >> 1
            out[:, k] = np.bincount(owner, count, len(sizes))
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text; ``und`` with score 0 where there is no letter."""
        symbols, sizes, letters = self.symbols(texts)
        if not self.tables:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        cost = self.phrases(symbols, sizes) * self.weights
        ranked = np.sort(cost, 1)
        best = cost.argmin(1)
        score = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(self.tables) > 1 else np.ones(len(texts))
        named = [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)]
        return named, np.where(letters > 0, np.clip(score, 0, 1), 0.0)


def learn_languages(labelled: DataFrame, key: str, text: str, language: str) -> LanguageModel:
    """Fit on a bounded sample: ``PIECES`` pieces of each of ``SAMPLE_DOCS`` documents per language.

    The documents are drawn by a hash of ``key``; rows without language or text are not drawn.
    Pieces come from all over a text, so a header that many texts share is not taken for the language.
    """
    order = Window.partitionBy("language").orderBy("draw", "key")
    drawn = (labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
             .select(F.col(language).alias("language"), F.col(key).alias("key"), F.xxhash64(key).alias("draw"))
             .withColumn("n", F.row_number().over(order)).where(f"n <= {SAMPLE_DOCS}"))
    keys = [r["key"] for r in drawn.select("key").collect()]
    apart = (F.length(text) - PIECE_CHARS) / (PIECES - 1)
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)),
                         lambda i: F.substring(F.col(text), F.floor(i * apart).cast("int") + 1, F.lit(PIECE_CHARS)))
    sample = F.when(F.length(text) > PIECES * PIECE_CHARS, F.array_join(pieces, "\n")).otherwise(F.col(text))
    rows = (labelled.where(F.col(key).isin(keys)).where(F.col(language).isNotNull())
            .select(F.col(language).alias("l"), sample.alias("t")).collect())
    samples: dict[str, list[str]] = {}
    for r in sorted(rows):
        samples.setdefault(r["l"], []).append(r["t"] or "")
    return LanguageModel({k: "\n".join(v) for k, v in samples.items()})


def add_language(df: DataFrame, model: LanguageModel, text: str = "text") -> tuple[DataFrame, str]:
    """``df`` with a struct (lang, score) of the predicted language of ``text``, and its name.

    Null, empty and letterless texts get ``und`` and score 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        values, names, scores, i = texts.to_pylist(), [], [], 0
        while i < len(values):
            j, size = i, 0
            while j < len(values) and (j == i or size + len(values[j] or "") <= 1 << 21):
                size += len(values[j] or "")
                j += 1
            n, s = shared.value.predict([v or "" for v in values[i:j]])
            names += n
            scores.append(s)
            i = j
        score = np.concatenate(scores) if scores else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                          ["lang", "score"])

    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    name = fresh_name(df, "language")
    found = F.arrow_udf(predict, "struct<lang: string, score: double>").asNondeterministic()
    return df.withColumn(name, found(F.col(text))), name


def run_language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the two thirds not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_languages(docs.where(~held_out), "doc_id", "text", "lang")
    found, name = add_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col(name)["lang"].alias("lang_pred"),
                        F.col(name)["score"].alias("score"))
