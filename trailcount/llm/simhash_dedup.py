"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A fingerprint's 64 bits are the majority bits of the XXH64 values (seed 42) of the
text's word shingles. Fingerprints are linked when at most ``max_distance`` (4) bits differ.

Finding the links without comparing all pairs: the bits are cut into three segments. Of four
differing bits, some two segments hold two at most. So either one of these two is equal
and the other differs in up to two bits, or both differ in one. A segment is decoded with the
perfect (23, 12) Golay code: its own nearest codeword and those of its one-bit neighbours, one or six
in all. Words that differ in up to two bits share one of these codewords. Each
fingerprint gets about 64 keys, made of two segments; those that share a key are compared.

Equal fingerprints are joined to one node first, so copies cost nothing here. A key shared by very
many fingerprints is split into blocks, and each pair of blocks is compared on its own.
Within a group the comparison returns a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.components import connected_components
from trailcount.llm.tables import KeyFilter, join_counted, row_name, saved, utf8_texts

U = np.uint64
SEED = 42
MAX_DISTANCE = 4
BLOCK = 16_384
#: Widths of the three segments, each within the 23 bits of a Golay word.
SEGMENTS = (22, 21, 21)
#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority bits of the shingles' hashes; 0 for a text without words.

    A text with fewer words than a shingle is one shingle. A-Z count as a-z.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), U, n)
    set_in = np.zeros(64, np.int64)
    for part in range(0, n, 65_536):
        block = hashes[part:part + 65_536].astype("<u8").view(np.uint8)
        set_in += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_in > n, bitorder="little").view("<u8")[0])


def _remainders(words: np.ndarray) -> np.ndarray:
    """Each 23-bit word's remainder by the generator polynomial."""
    r = words.copy()
    for bit in range(22, 10, -1):
        r ^= np.where((r >> bit) & 1, _GENERATOR << (bit - 11), 0)
    return r


class Golay:
    """Nearest codewords of 23-bit words. Any word is within three bits of exactly one."""

    def __init__(self):
        errors = np.array([sum(1 << i for i in at) for n in range(4) for at in combinations(range(23), n)], np.int64)
        self._error_of = np.zeros(2048, np.int64)
        self._error_of[_remainders(errors)] = errors
        self._low, self._high = _remainders(np.arange(1 << 12)), _remainders(np.arange(1 << 11) << 12)

    def nearest(self, words: np.ndarray) -> np.ndarray:
        """The index (12 bits) of each word's nearest codeword."""
        remainder = self._low[words & 0xFFF] ^ self._high[words >> 12]
        return (words ^ self._error_of[remainder]) >> 11

    def around(self, words: np.ndarray) -> np.ndarray:
        """The nearest codewords of each word and of its 23 one-bit neighbours, as a row; -1 fills up repeats."""
        flips = np.concatenate([[0], 1 << np.arange(23)])
        found = np.sort(self.nearest(words[:, None] ^ flips), axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        return np.sort(found, axis=1)[:, ::-1][:, :6]


def fuzzy_keys(prints: np.ndarray, golay: Golay) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints: (row, key). Any two within four bits share at least one."""
    words, shift = [], 0
    for width in SEGMENTS:
        words.append(((prints >> U(shift)) & U((1 << width) - 1)).astype(np.int64))
        shift += width
    near, around = [golay.nearest(w) for w in words], [golay.around(w) for w in words]
    rows, keys = [], []
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        for form, (one, many) in enumerate(((words[i], around[j]), (words[j], around[i]),
                                            (near[i], around[j]), (near[j], around[i]))):
            # The last two forms meet each other, as (codeword of i, codeword of j).
            pair = (one[:, None] << 12) | many if form < 3 else (many << 12) | one[:, None]
            row, at = np.nonzero(many >= 0)
            rows.append(row)
            keys.append(pair[row, at] | ((4 * kind + min(form, 2)) << 40))
    return np.concatenate(rows), np.concatenate(keys)


def spanning_links(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group that links of ``max_distance`` bits connect."""
    left = np.unique(prints)
    a, b = [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            here = queue.pop()
            near = np.bitwise_count(left ^ here) <= max_distance
            if near.any():
                found, left = left[near], left[~near]
                a.append(np.full(len(found), here))
                b.append(found)
                queue.extend(found)
    return (np.concatenate(a), np.concatenate(b)) if a else (np.empty(0, U), np.empty(0, U))


def _link_groups(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal (key, part); batches come sorted by them."""
    held = np.empty((3, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        cut = np.flatnonzero(np.concatenate([[True], (rows[:2, 1:] != rows[:2, :-1]).any(0), [True]]))
        prints = rows[2].view(U)
        size = np.diff(cut)
        pairs = cut[:-1][size == 2]
        close = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance
        found = [(prints[pairs[close]], prints[pairs[close] + 1])]
        found += [spanning_links(prints[s:s + n], max_distance)
                  for s, n in zip(cut[:-1][size > 2], size[size > 2], strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found, strict=True)], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
        last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(0))
        cut = last[-1] + 1 if len(last) else 0
        held = rows[:, cut:]
        if cut:
            yield links(np.ascontiguousarray(rows[:, :cut]))
    if held.shape[1] > 1:
        yield links(np.ascontiguousarray(held))


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect different fingerprints within ``max_distance`` bits.

    ``prints`` has one column ``print`` of distinct 64-bit values. The links connect everything that
    comparing all pairs would connect.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = Golay()
        for batch in batches:
            values = batch.column(0).to_numpy()
            for part in range(0, len(values), 4096):
                some = values[part:part + 4096]
                row, key = fuzzy_keys(some.view(U), golay)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(some[row])], names=["key", "print"])

    keys = prints.select("print").mapInArrow(keys_of, "key long, print long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block).cast("long")
    own = F.pmod(F.xxhash64("print"), blocks)
    parts = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    # A merge join: a few megabytes of keys can grow to hundreds as the hash table of a broadcast.
    groups = keys.join(shared.hint("merge"), "key").select("key", F.explode(parts).alias("part"), "print")
    return (groups.repartition("key", "part").sortWithinPartitions("key", "part")
            .mapInArrow(lambda batches: _link_groups(batches, max_distance), "a long, b long"))


def _members(docs: DataFrame, row_id: str, text: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(id, hash, print, component, component_id) for each row, the component named by its smallest fingerprint."""
    def prints_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in utf8_texts(batch.column("text"))], U)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("hash"), pa.array(found.view(np.int64))],
                                             names=["id", "hash", "print"])

    rows = docs.select(F.col(row_id).alias("id"), F.xxhash64(text).alias("hash"),
                       F.col(text).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = saved(rows.mapInArrow(prints_of, f"id {id_type}, hash long, print long"), "fingerprints")
    prints = saved(found.groupBy("print").agg(F.min("id").alias("least"), F.count("*").alias("docs")),
                   "distinct-fingerprints")
    component = connected_components(link_fingerprints(prints, max_distance))
    members = saved(prints.join(component.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print")), "fingerprint-components")
    least = saved(members.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("n")),
                  "components-by-size")
    named = saved(join_counted(members, least, ["component"], members.count()).select(
        "print", "component", "component_id", F.col("docs").alias("n")), "named-fingerprints")
    return join_counted(found, named, ["print"], found.count())


def simhash_groups(docs: DataFrame, row_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                   max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    Returns a row for each row of ``docs``: the id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id in the group. Null texts are empty; all texts without words are
    alike. A missing id takes part; a group of missing ids only has a null ``component_id``. Repeated
    rows are repeated in the result.
    """
    return _members(docs, row_id, text, shingle_words, max_distance).select(
        F.col("id").alias(row_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, row_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                           max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of repeated rows one stays. Among rows without an id, and among different texts with one id,
    the smallest text hash stays. All columns are returned as they are.
    """
    groups = saved(_members(docs, row_id, text, shingle_words, max_distance).select(
        F.struct("id", F.col("hash").alias("text")).alias("doc"), "component"), "simhash-groups")
    order = F.struct(F.col("doc.id").isNull(), "doc.id", "doc.text")
    first = saved(groups.groupBy("component").agg(F.min_by("doc", order).alias("first"), F.count("*").alias("n")).where(
        "n > 1"), "first-of-groups")
    several = saved(join_counted(groups, first, ["component"], groups.count()).groupBy("doc").agg(
        F.min(F.when(F.col("doc") == F.col("first"), 0).otherwise(1)).alias("rank")), "simhash-copies")
    rows = docs.select(F.struct("*").alias("row"), row_name(row_id, text).alias("doc"))
    maybe, alone = KeyFilter(several, "doc").split(rows, F.col("doc"))
    kept = (maybe.join(several, "doc", "left").where(F.coalesce("rank", F.lit(0)) == 0)
            .dropDuplicates(["doc"]))
    return kept.select("row.*").unionByName(alone.select("row.*"))
