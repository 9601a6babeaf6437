"""Repeated passages across and within documents, by prefix doubling over byte positions.

Two positions have equal ranks at length h when the h bytes from there are equal; the pair of
ranks at p and p + h then ranks the 2h bytes from p. Ranks here are 64-bit names of the strings, so
every task gives equal strings equal ranks, and Spark's shuffles only bring equal
ranks together. A position whose rank is unique drops out before the next length.

Ranking every byte of a corpus at short lengths would shuffle many times its size, so the first
round takes half the wanted length and samples: each window of ``min_bytes`` is
represented by its half-length string with the smallest name, its anchor. Equal windows have
equal anchors, and one anchor serves a run of neighbouring starts. Then

1. runs whose anchor occurs once cannot repeat and drop out;
2. a run whose whole content occurs again is repeated at each of its starts;
3. only for the other runs, and one run of each content that shares their anchor, are
   the ranks at full length formed from pairs of half-length ranks and compared.

Equal ranks are counted before they are shuffled, and the starts of very frequent ones stay where they
are, so a passage that very many documents share does not meet in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.tables import KeyFilter, discard, join_counted, row_name, saved, utf8_texts
from trailcount.llm.text_names import U, Names, mix, word_bounds

MIN_BYTES = 400
_PLACE = U(0xFFFFFFFF)


def sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each window of ``width`` values."""
    n, step = len(values) - width + 1, 1
    least = values
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return np.minimum(least[:n], least[width - step:width - step + n])


def anchored_runs(text: bytes, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Runs of starts with one anchor: first start, number of starts, anchor rank, content rank."""
    half = (min_bytes + 1) // 2
    names = Names(text)
    ranks = names.all_of_length(half)
    # The leftmost of the smallest, judged by 32 bits of the name.
    chosen = sliding_smallest((ranks & ~_PLACE) | np.arange(len(ranks), dtype=U), min_bytes - half + 1)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    n = np.diff(np.append(first, len(chosen)))
    content = mix(names.of(first, first + n - 1 + min_bytes) + n.astype(U))
    return first, n, ranks[(chosen[first] & _PLACE).astype(np.int64)], content


def full_ranks(ranks: np.ndarray, starts: np.ndarray, min_bytes: int) -> np.ndarray:
    """Ranks at ``min_bytes`` from the pairs of half-length ranks."""
    return mix(ranks[starts] * U(3) + ranks[starts + min_bytes - (min_bytes + 1) // 2])


def _runs(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(utf8_texts(batch.column("text"))):
            if len(text) >= min_bytes:
                found.append(anchored_runs(text, min_bytes))
                rows.append(np.full(len(found[-1][0]), row))
        if found:
            first, n, anchor, content = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(np.concatenate(rows))), pa.array(first), pa.array(n),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))],
                names=["doc", "start", "n", "anchor", "content"])


def _ranked(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Full-length ranks of the runs to settle, by start."""
    for batch in batches:
        rows = []
        for row, (text, runs) in enumerate(zip(utf8_texts(batch.column("text")), batch.column("runs").to_pylist(),
                                               strict=True)):
            half = Names(text).all_of_length((min_bytes + 1) // 2)
            for run in runs:
                ranks = full_ranks(half, run["start"] + np.arange(run["n"]), min_bytes)
                rows.append((row, run["anchor"], run["start"], run["open"], ranks.view(np.int64)))
        if rows:
            row, anchor, start, unsettled, ranks = zip(*rows, strict=True)
            ends = np.cumsum([0, *map(len, ranks)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), batch.column("doc").take(pa.array(row)), pa.array(start, pa.int64()),
                 pa.array(unsettled, pa.bool_()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ranks)))],
                names=["anchor", "doc", "start", "open", "ranks"])


def _repeated_by_rank(ranked: DataFrame) -> DataFrame:
    """(doc, start, n): for each open run with repeated ranks, the starts from the first such rank to the last."""
    repeated = saved(ranked.select("anchor", F.explode("ranks").alias("rank")).groupBy("anchor", "rank").agg(
        F.count("*").alias("n")).where("n > 1"), "repeated-ranks")
    starts = ranked.where("open").select("doc", "start", "anchor", F.posexplode("ranks").alias("offset", "rank"))
    likely = KeyFilter(repeated, "rank").split(starts, F.col("rank"))[0]
    n_repeated = repeated.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    first, last = F.min("offset"), F.max("offset")
    return join_counted(likely, repeated, ["anchor", "rank"], n_repeated).groupBy("doc", "start").agg(
        first.alias("first"), last.alias("last")).select(
        "doc", (F.col("start") + F.col("first")).alias("start"),
        (F.col("last") - F.col("first") + 1).cast("long").alias("n"))


def repeated_spans(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                   min_bytes: int = MIN_BYTES) -> DataFrame:
    """Where strings of ``min_bytes`` bytes that occur more than once start, by document.

    Returns (doc, spans): the document's id and text hash, and an array of (start, n): n
    neighbouring starts. The first and the last one repeat; strings that start between them may be new as a
    whole, but each of their bytes lies in a repeated one. Texts are UTF-8 bytes; a null or short text has none.
    No string crosses documents. Occurrences may overlap. Repeated rows are copies of each other.
    """
    rows = docs.select(row_name(row_id, text).alias("doc"), F.col(text).cast("string").alias("text"))
    doc_type = rows.schema["doc"].dataType.simpleString()
    runs = saved(rows.mapInArrow(lambda b: _runs(b, min_bytes),
                                 f"doc {doc_type}, start long, n long, anchor long, content long"), "anchored-runs")
    twice = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    live = saved(KeyFilter(twice, "anchor").split(runs, F.col("anchor"))[0], "repeated-anchors")
    discard(runs)

    contents = saved(live.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "start", "n")).alias("run")), "run-contents")
    anchors = saved(contents.groupBy("anchor").agg(F.count("*").alias("n"), F.min("copies").alias("least")).where(
        "n > 1 and least = 1").select("anchor", "n"), "mixed-anchors")
    unsettled = join_counted(contents, anchors, ["anchor"], contents.count()).groupBy("run.doc").agg(
        F.collect_list(F.struct("run.start", "run.n", "anchor", (F.col("copies") == 1).alias("open"))).alias("runs"))
    unsettled = saved(unsettled, "unsettled-runs")
    ranked = saved(KeyFilter(unsettled, "doc").split(rows, F.col("doc"))[0].dropDuplicates(["doc"]).join(
        unsettled, "doc").mapInArrow(
        lambda b: _ranked(b, min_bytes), f"anchor long, doc {doc_type}, start long, open boolean, ranks array<long>"),
        "full-ranks")
    whole = join_counted(live.withColumnRenamed("n", "starts"), contents.where("copies > 1").select(
        "anchor", "content", F.col("copies").alias("n")), ["anchor", "content"], live.count())
    spans = saved(whole.select("doc", "start", F.col("starts").alias("n")).unionByName(_repeated_by_rank(ranked)).groupBy(
        "doc").agg(F.collect_set(F.struct("start", "n")).alias("spans")), "repeated-spans")
    discard(live, contents, anchors, unsettled, ranked)
    return spans


def covered(n_bytes: int, spans: list[dict], min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal stretches of bytes that the spans' strings cover."""
    change = np.zeros(n_bytes + 1, np.int64)
    np.add.at(change, [s["start"] for s in spans], 1)
    np.add.at(change, [s["start"] + s["n"] - 1 + min_bytes for s in spans], -1)
    inside = np.concatenate([[False], np.cumsum(change) > 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _kept(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b"".join(text[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(text)], strict=True))


def whole_characters(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches less the characters that they cover in part only."""
    def inner(at: int) -> bool:
        return at < len(text) and text[at] & 0xC0 == 0x80

    cut = []
    for a, b in zip(starts.tolist(), ends.tolist(), strict=True):
        while inner(a):
            a += 1
        while b > a and inner(b):
            b -= 1
        cut.append((a, max(a, b)))
    return tuple(np.array(x, np.int64) for x in zip(*cut, strict=True)) if cut else (starts, ends)


def with_enough_words(text: bytes, starts: np.ndarray, ends: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The stretches that hold at least ``min_words`` whole words."""
    word_starts, word_ends = word_bounds(text)
    enough = np.searchsorted(word_ends, ends, side="right") - np.searchsorted(word_starts, starts) >= min_words
    return starts[enough], ends[enough]


def _apply(docs: DataFrame, spans: DataFrame, row_id: str, text: str, result: str,
           cut: Callable[[bytes, list[dict]], tuple]) -> tuple[DataFrame, DataFrame]:
    """``docs`` as (row, cut) for the texts with repeats, and as (row) for the others."""
    rows = docs.select(F.struct("*").alias("row"), row_name(row_id, text).alias("doc"),
                       F.col(text).cast("string").alias("text"))
    some, others = KeyFilter(spans, "doc").split(rows, F.col("doc"))
    joined = some.join(spans, "doc", "left").select("row", "text", "spans")
    row_type = joined.schema["row"].dataType.simpleString()
    fields = [f.strip().split(" ")[0] for f in result.split(",")]

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [cut(t, s or []) for t, s in zip(utf8_texts(batch.column("text")),
                                                         batch.column("spans").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), *(pa.array(x) for x in zip(*found, strict=True))], names=["row", *fields])

    return joined.mapInArrow(cut_all, f"row {row_type}, {result}"), others


def removal_digest(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                   min_bytes: int = MIN_BYTES) -> DataFrame:
    """What removing every repeated byte leaves of each document.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed stretches) and
    ``kept_sha256`` of the remaining bytes. All occurrences go, the first one too.
    """
    def digest(value: bytes, spans: list[dict]) -> tuple:
        starts, ends = covered(len(value), spans, min_bytes)
        return (len(value), int((ends - starts).sum()), len(starts),
                hashlib.sha256(_kept(value, starts, ends)).hexdigest())

    narrow = docs.select(row_id, text)
    cut, others = _apply(narrow, repeated_spans(docs, row_id, text, min_bytes), row_id, text,
                         "n_bytes long, n_removed long, n_spans long, kept_sha256 string", digest)
    value = F.coalesce("text", F.lit(""))
    none = F.lit(0).cast("long")
    return cut.select(F.col("row")[row_id].alias(row_id), "n_bytes", "n_removed", "n_spans", "kept_sha256").unionByName(
        others.select(F.col("row")[row_id].alias(row_id), F.octet_length(value).cast("long").alias("n_bytes"),
                      none.alias("n_removed"), none.alias("n_spans"), F.sha2(value, 256).alias("kept_sha256")))


def without_repeats(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                    min_bytes: int = MIN_BYTES, min_words: int = 0) -> DataFrame:
    """``docs`` with the repeated bytes cut out of their texts and all other columns as they are.

    Stretches with fewer than ``min_words`` words stay. Characters covered in part stay, so texts remain valid.
    Every row is returned, though its text may be empty.
    """
    def rest(value: bytes, spans: list[dict]) -> tuple:
        found = with_enough_words(value, *covered(len(value), spans, min_bytes), min_words)
        return (_kept(value, *whole_characters(value, *found)).decode(),)

    cut, others = _apply(docs, repeated_spans(docs, row_id, text, min_bytes), row_id, text, "kept string", rest)
    new = F.when(F.col("row")[text].isNotNull(), F.col("kept"))
    return cut.select(*(new.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns)).unionByName(
        others.select("row.*"))
