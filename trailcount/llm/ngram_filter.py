"""Language-model scoring with a log-frequency Bloom filter of bigram counts.

Counting: tasks name the words of the training texts, add up words and word pairs
before the shuffle, and send them to buckets by name.  A bucket turns its pairs
into one slice of the filter: a pair whose count has level q (a logarithmic
scale) is inserted q times, once under each level up to its own.

Scoring: the slices are broadcast, and a pair's level is found by asking for
level 1, 2, ... until one is missing.  The probability of a word w after h is

    p(w | h) = l(h) c(h w) / c(h)  +  (1 - l(h)) p(w),   l(h) = c(h) / (c(h) + c(h)^b)

where p(w) is the add-half word distribution with one place for unknown words and
c(h)^b estimates how many different words follow h. The exponent b is solved from
the whole corpus, so that the estimates add up to its number of different pairs.

A model larger than ``segment_bytes`` is broadcast in several segments, one pass
over the texts for each, so no broadcast exceeds that size.

The text's end is a word of its own; it also stands before the first word. Null
texts are empty, so they hold only the end. Repeated rows count and are scored
each on its own; ids may be null or repeated. An empty training table gives a
model in which every word is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcount.llm.tables import saved, text_parts, utf8_texts
from trailcount.llm.text_names import U, mix, word_names

END = U(0x5851F42D4C957F2D)
PROBES = 8
BITS_PER_ENTRY = PROBES / np.log(2)
LEVEL_BASE = 1.5
_FLUSH_WORDS = 1_500_000
_LOOKUP_BYTES = 2 << 20
_PARTS = "is_pair boolean, bucket int, names binary, counts binary"
_SLICES = ("is_pair boolean, bucket int, names binary, counts binary, n long, total long, "
           "sizes array<long>, n_bytes long")


def level_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


#: The smallest count of each level; level 0 is an absent pair. So the counts read back for the pairs after a
#: word never add up to more than the word's own count, and its probabilities to no more than one.
LEVEL_COUNTS = np.concatenate([[0.0], np.ceil(LEVEL_BASE ** np.arange(0, 109) - 1e-9)])


def with_end(text: bytes) -> np.ndarray:
    return np.append(word_names(text), END)


def pair_names(words: np.ndarray) -> np.ndarray:
    """The name of each word together with the one before it."""
    return mix(np.roll(words, 1) * U(3) + mix(words))


def _summed(names: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    if counts is None:
        return np.unique(names, return_counts=True)
    order = np.argsort(names)
    names, counts = names[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    return names[first], np.add.reduceat(counts, first)


def _bucket(names: np.ndarray, bits: int) -> np.ndarray:
    return (names >> U(64 - bits)).astype(np.int64)


def _count_parts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []
    n_held = 0

    def flush() -> pa.RecordBatch:
        rows = {"is_pair": [], "bucket": [], "names": [], "counts": []}
        for is_pair, all_names in ((False, held), (True, [pair_names(w) for w in held])):
            names, counts = _summed(np.concatenate(all_names))
            cut = np.searchsorted(_bucket(names, bits), np.arange((1 << bits) + 1))
            for b in np.flatnonzero(np.diff(cut)):
                rows["is_pair"].append(is_pair)
                rows["bucket"].append(b)
                rows["names"].append(names[cut[b]:cut[b + 1]].tobytes())
                rows["counts"].append(counts[cut[b]:cut[b + 1]].astype(np.uint32).tobytes())
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(rows["is_pair"], pa.bool_()), pa.array(rows["bucket"], pa.int32()),
             pa.array(rows["names"], pa.binary()), pa.array(rows["counts"], pa.binary())],
            names=list(rows))

    for batch in batches:
        for text in utf8_texts(batch.column(0)):
            held.append(with_end(text))
            n_held += len(held[-1])
            if n_held >= _FLUSH_WORDS:
                yield flush()
                n_held = 0
    if held:
        yield flush()


def _first_and_step(names: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a pair's probes under a level start, and how far apart they lie."""
    first = mix(names + U(level * 0x632BE59BD9B4E019 & (1 << 64) - 1))
    return first, (first * U(0x9E3779B97F4A7C15)) | U(1)


def _slot(place: np.ndarray, n_slots: int | np.ndarray) -> np.ndarray:
    """A 64-bit place scaled down to fewer than 2^32 slots."""
    return ((place >> U(32)) * np.asarray(n_slots, U)) >> U(32)


def filter_slice(names: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one bucket: every pair under each level up to its own."""
    levels = level_of(counts)
    n_slots = max(64, int(np.ceil(levels.sum() * BITS_PER_ENTRY / 8)) * 8)
    bits = np.zeros(n_slots, bool)
    for level in range(1, int(levels.max()) + 1):
        names, levels = names[levels >= level], levels[levels >= level]
        place, step = _first_and_step(names, level)
        for _ in range(PROBES):
            bits[_slot(place, n_slots)] = True
            place += step
    return np.packbits(bits, bitorder="little")


def _merge_bucket(parts: pa.Table) -> pa.Table:
    """One bucket's sums: the words with their counts, or the pairs as a slice of the filter."""
    def joined(column: str, dtype) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_py(), dtype) for x in parts[column]])

    names, counts = _summed(joined("names", U), joined("counts", np.uint32).astype(np.int64))
    is_pair = parts["is_pair"][0].as_py()
    if is_pair:
        first, second, sizes = filter_slice(names, counts).tobytes(), b"", []
    else:
        first, second = names.tobytes(), counts.astype(np.float64).tobytes()
        sizes = np.bincount(np.log2(counts).astype(np.int64), minlength=1).tolist()
    return pa.Table.from_arrays(
        [pa.array([is_pair]), pa.array([parts["bucket"][0].as_py()], pa.int32()), pa.array([first], pa.binary()),
         pa.array([second], pa.binary()), pa.array([len(names)], pa.int64()),
         pa.array([int(counts.sum())], pa.int64()), pa.array([sizes], pa.list_(pa.int64())),
         pa.array([len(first) + len(second)], pa.int64())],
        names=[f.split(" ")[0] for f in _SLICES.split(", ")])


def _followers_exponent(sizes: np.ndarray, n_pairs: int) -> float:
    """b with the sum of c^b over all words equal to the number of different pairs.

    ``sizes`` counts the words by the power of two below their count.
    """
    counts = np.maximum(1.0, 1.44 * 2.0 ** np.arange(len(sizes)) * (np.arange(len(sizes)) > 0))
    low, high = 0.0, 1.0
    for _ in range(40):
        mid = (low + high) / 2
        low, high = (mid, high) if (sizes * counts ** mid).sum() < n_pairs else (low, mid)
    return (low + high) / 2


@dataclass(frozen=True)
class Segment:
    """The words and filter slices of a range of buckets, as broadcast to the tasks."""

    first: int
    end: int
    words: np.ndarray
    counts: np.ndarray
    bits: np.ndarray
    starts: np.ndarray
    n_slots: np.ndarray

    def word_counts(self, names: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(names))
        at = np.minimum(np.searchsorted(self.words, names), len(self.words) - 1)
        return np.where(self.words[at] == names, self.counts[at], 0.0)

    def pair_levels(self, names: np.ndarray, bucket_bits: int) -> np.ndarray:
        """Each pair's level: how many levels in a row the filter holds it under."""
        levels = np.zeros(len(names), np.int64)
        bucket = _bucket(names, bucket_bits)
        rows = np.flatnonzero((bucket >= self.first) & (bucket < self.end))
        rows = rows[self.n_slots[bucket[rows] - self.first] > 0]
        level = 1
        while len(rows):
            place, step = _first_and_step(names[rows], level)
            start, n_slots = self.starts[bucket[rows] - self.first], self.n_slots[bucket[rows] - self.first]
            for _ in range(PROBES):
                slot = _slot(place, n_slots)
                byte = self.bits[start + (slot >> U(3)).astype(np.int64)]
                held = (byte >> (slot & U(7)).astype(np.uint8)) & 1 == 1
                if not held.all():
                    rows, place, step, start, n_slots = (x[held] for x in (rows, place, step, start, n_slots))
                place = place + step
            levels[rows] = level
            level += 1
        return levels


@dataclass(frozen=True)
class BigramModel:
    """Corpus totals, and the table of words and filter slices by bucket."""

    slices: DataFrame
    n_words: np.ndarray  # by bucket, like the next
    filter_bytes: np.ndarray
    bucket_bits: int
    segments: list[tuple[int, int]]
    train_tokens: int
    vocabulary: int
    exponent: float

    def load(self, first: int, end: int) -> Segment:
        """Read a range of buckets, one of Spark's partitions at a time, straight into the segment's arrays."""
        n_words, sizes = self.n_words[first:end], self.filter_bytes[first:end]
        word_starts, starts = np.cumsum(n_words) - n_words, np.cumsum(sizes) - sizes
        words, counts, bits = np.empty(n_words.sum(), U), np.empty(n_words.sum()), np.empty(sizes.sum(), np.uint8)
        for row in self.slices.where(F.col("bucket").between(first, end - 1)).select(
                "is_pair", "bucket", "names", "counts").toLocalIterator():
            b = row.bucket - first
            if row.is_pair:
                bits[starts[b]:starts[b] + sizes[b]] = np.frombuffer(row.names, np.uint8)
            else:
                at = slice(word_starts[b], word_starts[b] + n_words[b])
                words[at], counts[at] = np.frombuffer(row.names, U), np.frombuffer(row.counts, np.float64)
        return Segment(first, end, words, counts, bits, starts, sizes * 8)


def train(docs: DataFrame, text: str = "text", segment_bytes: int = 256 << 20) -> BigramModel:
    """Count words and pairs over all rows of ``docs`` and build the filter's slices."""
    texts = docs.select(F.col(text).cast("string"))
    bits = max(4, int(4 * texts.rdd.getNumPartitions() - 1).bit_length())
    parts = texts.mapInArrow(lambda batches: _count_parts(batches, bits), _PARTS)
    slices = saved(parts.groupBy("is_pair", "bucket").applyInArrow(_merge_bucket, _SLICES), "bigram-filter")
    sizes = slices.select("is_pair", "bucket", "n", "total", "sizes", "n_bytes").collect()
    held, n_words, filter_bytes = np.zeros((3, 1 << bits), np.int64)
    by_size = np.zeros(64)
    for row in sizes:
        held[row.bucket] += row.n_bytes
        by_size[: len(row.sizes)] += row.sizes
        if row.is_pair:
            filter_bytes[row.bucket] = row.n_bytes
        else:
            n_words[row.bucket] = row.n
    segments, first = [], 0
    for b in range(1, len(held) + 1):
        if b == len(held) or held[first:b + 1].sum() > segment_bytes:
            segments.append((first, b))
            first = b
    return BigramModel(slices, n_words, filter_bytes, bits, segments, sum(r.total for r in sizes if not r.is_pair),
                       sum(r.n for r in sizes if not r.is_pair),
                       _followers_exponent(by_size, sum(r.n for r in sizes if r.is_pair)))


def _lookup(batch: pa.RecordBatch, segment: Segment, bucket_bits: int) -> tuple[list[int], np.ndarray]:
    """For all words of a batch in order: their counts, and the levels of their pairs."""
    words = [with_end(t) for t in utf8_texts(batch.column("text"))]
    names, word = np.unique(np.concatenate(words), return_inverse=True)
    pairs, pair = np.unique(np.concatenate([pair_names(w) for w in words]), return_inverse=True)
    return [len(w) for w in words], np.stack(
        [segment.word_counts(names)[word], segment.pair_levels(pairs, bucket_bits).astype(np.float64)[pair]])


def score(docs: DataFrame, model: BigramModel, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and

    - ``n_tokens``, ``n_known``: its words with the end, and those seen in training;
    - ``base_score``: log10 probability under the add-half word distribution;
    - ``score``: log10 probability under the bigram model.
    """
    spark: SparkSession = docs.sparkSession
    bits, tokens, exponent = model.bucket_bits, model.train_tokens, model.exponent
    whole = tokens + 0.5 * (model.vocabulary + 1)
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def finish(n_words: list[int], found: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum(n_words)
        starts = ends - n_words
        count, level = found
        base = (count + 0.5) / whole
        before = np.roll(count, 1)
        before[starts] = count[ends - 1]
        known = np.maximum(before, 1.0)
        weight = np.where(before > 0, known / (known + known ** exponent), 0.0)
        seen = np.minimum(LEVEL_COUNTS[level.astype(np.int64)], np.minimum(known, np.maximum(count, 0.0)))
        p = weight * seen / known + (1 - weight) * base
        return [np.asarray(n_words, np.int64), np.add.reduceat((count > 0).astype(np.int64), starts),
                np.add.reduceat(np.log10(base), starts), np.add.reduceat(np.log10(p), starts)]

    for k, (first, end) in enumerate(model.segments):
        shared = spark.sparkContext.broadcast(model.load(first, end))
        last = k == len(model.segments) - 1

        def look_up(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in text_parts(batches, "text", _LOOKUP_BYTES):
                n_words, found = _lookup(batch, shared.value, bits)
                if "found" in batch.schema.names:
                    found = found + np.concatenate(
                        [np.frombuffer(x.as_py(), np.float64).reshape(2, -1) for x in batch.column("found")], axis=1)
                if last:
                    values = [pa.array(x) for x in finish(n_words, found)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), *values], names=["id", "n_tokens", "n_known", "base_score", "score"])
                else:
                    cut = np.cumsum(n_words)[:-1]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), batch.column("text"),
                         pa.array([x.tobytes() for x in np.split(found, cut, axis=1)], pa.binary())],
                        names=["id", "text", "found"])

        if last:
            rows = rows.mapInArrow(
                look_up, f"id {id_type}, n_tokens long, n_known long, base_score double, score double")
        else:
            rows = saved(rows.mapInArrow(look_up, f"id {id_type}, text string, found binary"), "scoring-pass")
    return rows.withColumnRenamed("id", row_id)


def score_held_out(docs: DataFrame, row_id: str = "doc_id", text: str = "text", folds: int = 5,
                   held_out: int = 1) -> DataFrame:
    """Score all rows with a model of those outside the held-out fold.

    A row's fold is the CRC-32 of its id's text modulo ``folds``; a missing id counts as an empty text.
    """
    fold = F.crc32(F.coalesce(F.col(row_id).cast("string"), F.lit("")).cast("binary")) % folds
    model = train(docs.where(fold != held_out), text)
    scored = score(docs, model, row_id, text)
    return scored.select(row_id, (fold == held_out).alias("held_out"), "n_tokens", "n_known",
                         F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score")
