"""Harmonic packing of tokenized documents into training sequences.

Harmonic packing sorts pieces into classes by the reciprocal of their share of a
sequence: class k holds pieces of up to 1/k of the capacity, and k of them fill a bin.
Documents may be cut, so pieces are cut to be exactly 1/k: whole sequences first, then one
piece for each binary digit of the rest. A bin of k such pieces has no padding.

Every task fills its own bins while it reads; it holds fewer than k pieces of each class.
At its end it lines up what is left by size. These pieces fill whole sequences again, and the
last ones add up to at most one sequence of each smaller power of two, which needs no padding either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.byte_pairs import BytePairs
from trailcount.llm.tables import utf8_texts

CAPACITY = 1024
END_ID = 0
_FLUSH_IDS = 1_000_000


def cut_lengths(n_ids: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, then the rest's binary digits from the largest."""
    whole, rest = divmod(n_ids, capacity)
    return [capacity] * whole + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def line_up(sizes: list[int], capacity: int) -> list[int]:
    """Numbers of pieces in each sequence, for power-of-two sizes in falling order.

    Every sequence but the last few is full; those have one power of two each, all different.
    """
    room = sum(sizes)
    counts, n, filled = [], 0, 0
    target = min(capacity, 1 << room.bit_length() - 1) if room else 0
    for size in sizes:
        n, filled = n + 1, filled + size
        if filled == target:
            room -= filled
            counts.append(n)
            n, filled, target = 0, 0, min(capacity, 1 << room.bit_length() - 1) if room else 0
    return counts


def pack(docs: DataFrame, tokenizer_dir: str, row_id: str = "doc_id", text: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Pack all rows of ``docs`` into sequences of at most ``capacity`` ids, a power of two.

    A document is its text's ids followed by one id 0; a null or empty text is that id alone.
    Returns a row for each piece: the document's id, ``start`` (its ids before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit values), ``doc_tokens`` (all its ids), ``sequence_id`` and
    ``offset`` in the sequence, without gaps from 0. Ids may be missing or repeated: each row
    is packed on its own.
    """
    if capacity & capacity - 1 or capacity < 1:
        raise ValueError("capacity must be a power of two")
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BytePairs.load(tokenizer_dir)
        sequence = TaskContext.get().partitionId() << 40
        waiting: dict[int, list] = {}
        ready: list[tuple] = []
        n_ready = 0

        def close(pieces: list) -> int:
            nonlocal sequence
            offset = 0
            for doc, start, ids, n in pieces:
                ready.append((doc, start, len(ids), ids.tobytes(), n, sequence, offset))
                offset += len(ids)
            sequence += 1
            return offset

        def emit() -> pa.RecordBatch:
            types = [id_array_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*ready, strict=True), types, strict=True)],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            ready.clear()
            return batch

        for batch in batches:
            id_array_type = batch.column("id").type
            for doc, value in zip(batch.column("id").to_pylist(), utf8_texts(batch.column("text")), strict=True):
                ids = np.append(tokenizer.encode(value.decode()), np.uint32(END_ID)).astype("<u4")
                start = 0
                for length in cut_lengths(len(ids), capacity):
                    bin_ = waiting.setdefault(length, [])
                    bin_.append((doc, start, ids[start:start + length].copy(), len(ids)))
                    start += length
                    if len(bin_) == capacity // length:
                        n_ready += close(waiting.pop(length))
                if n_ready >= _FLUSH_IDS:
                    yield emit()
                    n_ready = 0
        rest = [piece for length in sorted(waiting, reverse=True) for piece in waiting[length]]
        at = 0
        for n in line_up([len(p[2]) for p in rest], capacity):
            close(rest[at:at + n])
            at += n
        if ready:
            yield emit()

    return rows.mapInArrow(fill, f"id {id_type}, start long, length long, ids binary, doc_tokens long, "
                                 "sequence_id long, offset long").withColumnRenamed("id", row_id)


def packing_digest(docs: DataFrame, tokenizer_dir: str, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The packing's pieces with a CRC-32 of their ids instead of the ids."""
    return pack(docs, tokenizer_dir, row_id, text).select(
        row_id, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
