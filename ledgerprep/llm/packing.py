"""Packing texts into training sequences by minimum bin slack.

Documents are cut where a sequence is full; what is left of each one waits in a pool. A
sequence takes the longest waiting piece and the set of others that fills it best, found by
dynamic programming over sums held as the bits of one integer. Tokens are looked up by
word, so that each distinct word is encoded once. Every task packs what it reads, without a
shuffle, and holds only a few megabytes of tokens at a time.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerprep.llm.tokens import load_tokenizer
from ledgerprep.llm.words import as_bytes, slices
from ledgerprep.sources.tables import read_table

SPACE = re.compile(rb"[\x20\x09-\x0D]")
# A plain word: Latin letters, then ASCII marks other than the apostrophe.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")
SEQUENCE = 4096
END_ID = 2
POOL_TOKENS = 1 << 21     # tokens that wait in a task before sequences are filled from them
TEXT_BYTES = 1 << 20      # bytes of one text that are encoded at a time
KNOWN_WORDS = 1 << 20     # distinct words whose tokens a worker remembers
PLACES = {"start": "long", "length": "long", "ids": "binary", "doc_tokens": "long", "sequence_id": "long", "offset": "long"}


def _parts(text: bytes) -> Iterator[bytes]:
    """``text`` cut at white space into parts of about ``TEXT_BYTES``."""
    at = 0
    while at < len(text):
        gap = SPACE.search(text, at + TEXT_BYTES)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end


class WordTokens:
    """Token ids of texts, for tokenizers whose tokens never cross white space."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        # Words are encoded many at a time, with a token between them that cannot join its neighbours.
        added = self.tokenizer.get_added_tokens_decoder()
        self.between, token = next((i, t) for i, t in added.items() if t.special)
        self.mark = token.content
        self.model = self.tokenizer.model
        self.forms = self._forms([t.content for t in added.values()])
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[bytes, bytes] = {}      # the token ids of each known word, 4 bytes each
        self.pieces: dict[str, bytes] = {}     # and of the pieces that plain words are made of

    def _forms(self, added: list[str]) -> dict[int, str]:
        """The form in which the tokenizer's model gets each letter and mark of a plain word.

        Empty if the tokenizer does not cut plain words into their letters and their marks.
        """
        normalizer, cutter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or cutter is None or any(PLAIN.fullmatch(a) for a in added):
            return {}

        def pieces(text: str) -> list[str]:
            return [piece for piece, _ in cutter.pre_tokenize_str(normalizer.normalize_str(text))]

        characters = [chr(c) for c in range(33, 256) if PLAIN.fullmatch(chr(c))]
        forms = {ord(c): "".join(pieces(c)) for c in characters}
        whole = "".join(sorted(characters, key=lambda c: not c.isalpha()))
        halves = [half.translate(forms) for half in PLAIN.fullmatch(whole).groups()]
        return forms if pieces(whole) == halves else {}

    def _piece(self, text: str) -> bytes:
        """Ids of letters or marks that the model gets in one piece."""
        form = text.translate(self.forms)
        found = self.pieces.get(form)
        if found is None:
            found = self.pieces[form] = array("I", [t.id for t in self.model.tokenize(form)]).tobytes()
        return found

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: set[bytes]) -> None:
        new = words - self.ids.keys()
        if len(self.ids) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        mark, others = self.mark.encode(), []
        for word in new:
            plain = PLAIN.fullmatch(word.decode()) if self.forms else None
            if plain:
                self.ids[word] = self._piece(plain[1]) + self._piece(plain[2])
            elif mark in word:
                self.ids[word] = self._ids(word.decode()).tobytes()
            else:
                others.append(word)
        for at in range(0, len(others), 1024):
            part = others[at:at + 1024]
            ids = self._ids(mark.join(part).decode())
            marks = np.flatnonzero(ids == self.between)
            ends = np.append(marks, len(ids)).tolist()
            data = ids.tobytes()
            for word, start, end in zip(part, [0, *(marks + 1).tolist()], ends, strict=True):
                self.ids[word] = data[4 * start:4 * end]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each text."""
        split = [t.split() for t in texts]
        self._learn(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(self.ids.__getitem__, words)), np.uint32) for words in split]


@lru_cache(maxsize=2)
def _word_tokens(path: str) -> WordTokens:
    """Kept by the worker process from task to task."""
    return WordTokens(path)


def encoded_texts(words: WordTokens, texts: list[bytes]) -> Iterator[np.ndarray]:
    """Ids of each text, encoding about ``TEXT_BYTES`` at a time."""
    for group in slices(texts, TEXT_BYTES):
        if len(group) > 1:
            yield from words.encode(group)
        else:
            yield np.concatenate([np.zeros(0, np.uint32), *(words.encode([part])[0] for part in _parts(group[0]))])


class Piece(NamedTuple):
    """Consecutive tokens of one document; ``start`` of its tokens come before."""

    key: object
    start: int
    ids: np.ndarray
    total: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def best_fill(counts: np.ndarray, room: int) -> Counter:
    """How many pieces of each length to take so that their sum comes closest to ``room``, not above.

    ``counts[n]`` says how many pieces of length ``n`` there are. Bit ``s`` of ``sums`` tells that
    some choice adds up to ``s``; the sums before each step lead back to the choice.
    """
    within, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, take = min(int(counts[length]), room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & within
            left, take = left - take, take * 2
        if sums >> room:
            break
    best, chosen = sums.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> best & 1:
            chosen[length] += take
            best -= length * take
    return chosen


class Pool:
    """Waiting pieces shorter than a sequence."""

    def __init__(self, sequence: int):
        self.sequence, self.tokens = sequence, 0
        self.counts = np.zeros(sequence, np.int64)
        self.waiting: dict[int, list[Piece]] = defaultdict(list)

    def add(self, piece: Piece) -> None:
        if len(piece.ids):
            self._change(len(piece.ids), 1)
            self.waiting[len(piece.ids)].append(piece)

    def take(self, length: int) -> Piece:
        self._change(length, -1)
        return self.waiting[length].pop()

    def _change(self, length: int, by: int) -> None:
        self.counts[length] += by
        self.tokens += by * length

    def longest(self) -> int:
        return int(np.flatnonzero(self.counts)[-1])

    def full_sequences(self) -> Iterator[list[Piece]]:
        """Sequences without padding, as long as there are tokens for one.

        Where no choice of pieces fits exactly, more pieces are cut to close the gap.
        """
        while self.tokens >= self.sequence:
            found = [self.take(self.longest())]
            room = self.sequence - len(found[0].ids)
            found += [self.take(n) for n, k in best_fill(self.counts, room).items() for _ in range(k)]
            gap = self.sequence - sum(len(p.ids) for p in found)
            while gap:
                head, rest = self.take(self.longest()).cut(gap)
                found.append(head)
                self.add(rest)
                gap -= len(head.ids)
            yield found

    def last_sequences(self) -> Iterator[list[Piece]]:
        """The rest, cut into sequences whose lengths are powers of two, which need no padding."""
        rest = [self.take(self.longest()) for _ in range(int(self.counts.sum()))]
        left = sum(len(p.ids) for p in rest)
        while left:
            room = size = 1 << (left.bit_length() - 1)
            found = []
            while room:
                head, tail = rest.pop(0).cut(room)
                found.append(head)
                room -= len(head.ids)
                if len(tail.ids):
                    rest.insert(0, tail)
            left -= size
            yield found


def _packed(path: str, sequence: int, end_id: int):
    def sequences(batches, pool: Pool) -> Iterator[list[Piece]]:
        words, end = _word_tokens(path), np.array([end_id], np.uint32)
        for batch in batches:
            for key, found in zip(batch[0].to_pylist(), encoded_texts(words, as_bytes(batch[1])), strict=True):
                ids = np.append(found, end)
                rest = Piece(key, 0, ids, len(ids))
                while len(rest.ids) >= sequence:
                    full, rest = rest.cut(sequence)
                    yield [full]
                pool.add(rest)
                if pool.tokens >= POOL_TOKENS:
                    yield from pool.full_sequences()
        yield from pool.full_sequences()
        yield from pool.last_sequences()

    def pack(batches):
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field(0).type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 3]
        rows, held = [], 0
        for number, pieces in enumerate(sequences(chain([first], batches), Pool(sequence)), TaskContext.get().partitionId() << 40):
            offset = 0
            for p in pieces:
                rows.append((p.key, p.start, len(p.ids), p.ids.astype("<u4").tobytes(), p.total, number, offset))
                offset += len(p.ids)
            held += offset
            if held >= POOL_TOKENS:
                yield _batch(rows, types)
                rows, held = [], 0
        if rows:
            yield _batch(rows, types)

    return pack


def _batch(rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["key", *PLACES])


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Sequences of ``sequence`` tokens made of all ``docs``, one row per piece of a document.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers; ``start`` of
    the document's ``doc_tokens`` tokens come before them. A document ends with ``end_id``.
    ``sequence_id`` and ``offset`` place the piece. Each task's last tokens form shorter
    sequences, whose lengths are powers of two, so nothing is padded. Null and empty texts are a
    single end token; repeated rows are packed each on its own; an empty table gives no rows.
    The tokenizer must not have tokens that cross white space.
    """
    out = T.StructType().add("key", docs.schema[key].dataType)
    for name, kind in PLACES.items():
        out = out.add(name, kind)
    packed = docs.select(F.col(key), F.col(text)).mapInArrow(_packed(tokenizer_file, sequence, end_id), out)
    return packed.withColumnRenamed("key", key)


def run_packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, data_dir, "documents"), path)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
