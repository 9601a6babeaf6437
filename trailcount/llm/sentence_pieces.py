"""SentencePiece encoding and decoding with a unigram model.

The vocabulary's pieces lie in a double-array trie over UTF-8 bytes, in which a space stands for the
white-space marker. The best segmentation maximizes the sum of the pieces' log scores
(Viterbi). A byte that is no piece itself is covered by its byte piece, so any text can be
encoded, and decoding gives it back exactly.

No piece has a space after another character, so a text's words (with the spaces before them) are
encoded independently. A task encodes the new words of a batch at once, column by column, and
remembers them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.tables import utf8_texts

MARKER = "▁"
_WORD = re.compile(rb" *[^ ]+| +")
_REMEMBERED_WORDS = 500_000


@dataclass(frozen=True)
class Piece:
    text: bytes
    score: float
    is_byte: bool = False


def read_pieces(model_file: str) -> list[Piece]:
    """The pieces of a SentencePiece file by id, with log scores.

    A file made by byte-pair encoding has merge ranks for scores; Zipf's law turns the piece of rank r
    into one with a probability in proportion to 1 / (r + 3). Control pieces have no text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    given = np.array([model.get_score(i) for i in ids])
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    if (given[normal] == np.round(given[normal])).all():
        mass = np.log(sum(1 / (3 - given[i]) for i in normal))
        given[normal] = -np.log(3 - given[normal]) - mass
    worst = given[normal].min() - 10
    pieces = [Piece(b"", 0.0)] * len(ids)
    for i in normal:
        pieces[i] = Piece(model.id_to_piece(i).replace(MARKER, " ").encode(), float(given[i]))
    for i in ids:
        if model.is_byte(i):
            pieces[i] = Piece(bytes([int(model.id_to_piece(i)[3:5], 16)]), float(worst), True)
    return pieces


class DoubleArray:
    """A trie in two arrays: the child of node s by byte c is t = base[s] + c, if check[t] is s."""

    def __init__(self, keys: dict[bytes, int]):
        tree: list[dict[int, int]] = [{}]
        ends = {0: -1}
        for key, value in keys.items():
            at = 0
            for c in key:
                if c not in tree[at]:
                    tree[at][c] = len(tree)
                    tree.append({})
                at = tree[at][c]
            ends[at] = value
        size = 256 * 4 + 4 * len(tree)
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        used = bytearray(size)
        used[0], free = 1, 1
        waiting = [(0, 0)]
        while waiting:
            node, slot = waiting.pop()
            children = sorted(tree[node])
            if not children:
                continue
            while used[free]:
                free += 1
            base = max(1, free - children[0])
            while any(used[base + c] for c in children):
                base += 1
            self.base[slot] = base
            for c in children:
                child = tree[node][c]
                used[base + c] = 1
                self.check[base + c], self.value[base + c] = slot, ends.get(child, -1)
                waiting.append((child, base + c))

    def matches(self, text: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every key at every start: (start, length, value); ``end`` is where each start's word ends."""
        start = np.arange(len(text))
        node = np.zeros(len(text), np.int32)
        found, length = [], 0
        while len(start):
            child = self.base[node] + text[start + length]
            alive = (self.check[child] == node) & (self.base[node] > 0)
            start, node, length = start[alive], child[alive], length + 1
            hit = self.value[node] >= 0
            found.append((start[hit], np.full(hit.sum(), length), self.value[node[hit]]))
            more = start + length < end[start]
            start, node = start[more], node[more]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class UnigramCodec:
    """Encoder and decoder for a list of pieces."""

    def __init__(self, pieces: list[Piece]):
        if any(b" " in p.text.lstrip(b" ") for p in pieces):
            raise ValueError("a piece has a space after another character")
        keys = {p.text: i for i, p in enumerate(pieces) if p.is_byte}
        keys |= {p.text: i for i, p in enumerate(pieces) if p.text and not p.is_byte}
        if any(bytes([b]) not in keys for b in range(256)):
            raise ValueError("the vocabulary cannot cover every byte")
        self._trie = DoubleArray(keys)
        self._scores = np.array([p.score for p in pieces])
        self._texts = [p.text for p in pieces]
        self._known: dict[bytes, bytes] = {}

    def _segment(self, words: list[bytes]) -> list[bytes]:
        """The best pieces of each word, as packed 32-bit ids."""
        text = np.frombuffer(b"".join(words), np.uint8).astype(np.int32)
        size = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(size)
        begins = ends - size
        word = np.repeat(np.arange(len(words)), size)
        start, length, piece = self._trie.matches(text, ends[word])
        column = start - begins[word[start]]
        order = np.argsort(column, kind="stable")
        start, length, piece, column = (x[order] for x in (start, length, piece, column))
        # A place is a byte's index plus its word's, so that each word has a place for its end too.
        source = start + word[start]
        target, score = source + length, self._scores[piece]
        best = np.full(len(text) + len(words), -np.inf)
        best[begins + np.arange(len(words))] = 0
        back = np.zeros(len(best), np.int64)
        cuts = np.searchsorted(column, np.arange(size.max() + 1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            # The edges of one column all end in different places.
            total = best[source[a:b]] + score[a:b]
            better = total > best[target[a:b]]
            best[target[a:b][better]] = total[better]
            back[target[a:b][better]] = np.arange(a, b)[better]
        at, active = ends + np.arange(len(words)), np.arange(len(words))
        taken, owner = [], []
        while len(active):
            edge = back[at]
            taken.append(piece[edge])
            owner.append(active)
            at = source[edge]
            more = at > (begins + np.arange(len(words)))[active]
            at, active = at[more], active[more]
        owners, ids = np.concatenate(owner[::-1]), np.concatenate(taken[::-1]).astype("<i4")
        ids = ids[np.argsort(owners, kind="stable")].tobytes()
        cut = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(words)))]).tolist()
        return [ids[4 * a:4 * b] for a, b in zip(cut[:-1], cut[1:], strict=True)]

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of UTF-8 texts. A space is put before each text that is not empty."""
        words = [_WORD.findall(b" " + t) if t else [] for t in texts]
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        known = self._known
        new = list({w for doc in words for w in doc if w not in known})
        for part in range(0, len(new), 50_000):
            some = new[part:part + 50_000]
            known.update(zip(some, self._segment(some), strict=True))
        return [np.frombuffer(b"".join([known[w] for w in doc]), "<i4") for doc in words]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ids, without the space put before it."""
        texts = self._texts
        return b"".join([texts[i] for i in ids.tolist()])[1:]


def encode_documents(docs: DataFrame, pieces: list[Piece], row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode every text: (id, ids, restored), the last whether decoding gave the text back.

    Null texts are empty and have no ids. Row ids may be missing or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = UnigramCodec(shared.value)
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                some = batch.slice(part, 1000)
                texts = list(utf8_texts(some.column("text")))
                ids = codec.encode(texts)
                restored = [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]
                offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                     pa.array(restored)], names=["id", "ids", "restored"])

    return rows.mapInArrow(encode_all, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, "
                                       "restored boolean").withColumnRenamed("id", row_id)
