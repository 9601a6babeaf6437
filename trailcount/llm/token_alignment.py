"""Which tokens of two tokenizers cover the same bytes, and how often across a corpus.

Both tokenizers cut one text, so their tokens overlap. Every token points to the overlapping token that
reaches farthest to the right. Following these pointers from any token leads to the one where both
tokenizers end together, and all tokens that end up there form a group: the smallest stretch that both
cover with whole tokens. The pointers of a whole batch of texts are jumped at once (each points to where its
target points), so a chain of any length takes a logarithmic number of array operations.

Every token of a group is linked with all of the other tokenizer's in it. Only different pairs of ids and
their numbers are kept, never all links. How many documents hold a pair tells which id of the one vocabulary
corresponds best to an id of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.byte_pairs import BytePairs
from trailcount.llm.tables import saved, text_parts, utf8_texts

PIECE_MODEL = "piece_bpe_32k.model"
#: Pairs with their counts that every task gets; the others are joined by a shuffle.
MAX_SHARED_PAIRS = 1 << 20
_PART_BYTES = 1 << 20


class PieceIds:
    """Ids and token bytes of a SentencePiece model, read once by each Python worker."""

    _loaded: dict[str, PieceIds] = {}

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i)
                            else piece.replace("▁", " ").encode()
                            for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.vocab_size())))]

    @classmethod
    def load(cls, path: str) -> PieceIds:
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text, num_threads=1), np.int64)


def group_of_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each token's group, from 0, for two lists of token ends over the same bytes."""
    n = len(ends_a)
    reach = np.searchsorted(ends_a, ends_b)
    # A token's last byte lies in one token of the other list; of two that end together, B's is the last.
    to = np.concatenate([n + np.searchsorted(ends_b, ends_a),
                         np.where(ends_a[reach] > ends_b, reach, n + np.arange(len(ends_b)))])
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            break
        to = farther
    number = np.cumsum(to[n:] == n + np.arange(len(ends_b))) - 1
    groups = number[to - n]
    return groups[:n], groups[n:]


def _counted_ids(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's different ids, and how many of its tokens have them."""
    keys, n = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, n


def linked_pairs(group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray,
                 doc_of_group: np.ndarray) -> tuple[np.ndarray, ...]:
    """(doc, a, b, n): each document's different pairs of linked ids, and the number of links between them."""
    group, a, n_a = _counted_ids(group_a, ids_a)
    other, b, n_b = _counted_ids(group_b, ids_b)
    first = np.searchsorted(other, np.arange(len(doc_of_group) + 1))
    size = np.diff(first)[group]
    left = np.repeat(np.arange(len(group)), size)
    right = np.arange(len(left)) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first[group], size)
    order = np.lexsort((a[left] << 32 | b[right], doc_of_group[group[left]]))
    left, right = left[order], right[order]
    doc, a, b, n = doc_of_group[group[left]], a[left], b[right], n_a[left] * n_b[right]
    new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    return doc[new], a[new], b[new], np.add.reduceat(n, new)


class _Writer:
    """Writes groups as text: ids joined by commas, ``|`` between the tokenizers and ``;`` between groups."""

    def __init__(self, vocabulary: int):
        self._texts = [f"{i}{mark}" for i in range(vocabulary) for mark in ",|;"]

    def write(self, group_a: np.ndarray, ids_a: np.ndarray, group_b: np.ndarray, ids_b: np.ndarray,
              n_tokens: np.ndarray) -> list[str]:
        """The text of each document; ``n_tokens`` has their tokens of both kinds."""
        n_a, n_b = np.bincount(group_a), np.bincount(group_b)
        start = np.cumsum(n_a + n_b) - n_a - n_b
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        last_a, last_b = np.cumsum(n_a) - 1, np.cumsum(n_b) - 1
        marked_a, marked_b = ids_a * 3, ids_b * 3
        marked_a[last_a] += 1
        marked_b[last_b] += 2
        codes[np.arange(len(ids_a)) - (last_a + 1 - n_a)[group_a] + start[group_a]] = marked_a
        codes[np.arange(len(ids_b)) - (last_b + 1 - n_b)[group_b] + (start + n_a)[group_b]] = marked_b
        ends = np.cumsum(n_tokens)
        return ["".join(map(self._texts.__getitem__, codes[e - n:e].tolist()))[:-1]
                for e, n in zip(ends.tolist(), n_tokens.tolist(), strict=True)]


def align(docs: DataFrame, tokenizer_dir: str, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The token groups of each row of ``docs`` under two tokenizers.

    A is ``byte_bpe_50k``, given a space and the text; B is ``piece_bpe_32k``, which puts that space there itself. Strings of
    special tokens are plain text. Columns: ``id``; ``n_a`` and ``n_b``, the tokens; ``n_groups``; ``groups``, as
    ``a1,a2|b1;a3|b2,b3``; and ``pairs``, an array of (a, b, n): the different pairs of linked ids with their
    number of links. Texts that are null or empty, or that a tokenizer does not give back byte by
    byte, have no tokens. A document's different pairs are held at once.
    """
    rows = docs.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])

    def align_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = BytePairs.load(tokenizer_dir), PieceIds.load(os.path.join(tokenizer_dir, PIECE_MODEL))
        bytes_a, bytes_b = first.token_bytes, second.token_bytes
        size_a, size_b = (np.fromiter(map(len, x), np.int64, len(x)) for x in (bytes_a, bytes_b))
        writer = _Writer(max(len(bytes_a), len(bytes_b)))
        for batch in text_parts(batches, "text", _PART_BYTES):
            n = batch.num_rows
            n_a, n_b, n_groups, n_pairs = np.zeros((4, n), np.int64)
            groups, ids_a, ids_b = [""] * n, [], []
            for row, value in enumerate(utf8_texts(batch.column("text"))):
                if not value:
                    continue
                whole = b" " + value
                a, b = first.encode_plain(whole.decode()).astype(np.int64), second.encode(value.decode())
                if (b"".join(map(bytes_a.__getitem__, a.tolist())) == whole
                        == b"".join(map(bytes_b.__getitem__, b.tolist()))):
                    ids_a.append(a)
                    ids_b.append(b)
                    n_a[row], n_b[row] = len(a), len(b)
            found = pa.array([], pair)
            if ids_a:
                a, b = np.concatenate(ids_a), np.concatenate(ids_b)
                group_a, group_b = group_of_tokens(np.cumsum(size_a[a]), np.cumsum(size_b[b]))
                held = np.flatnonzero(n_a)
                doc_of_group = np.empty(group_a[-1] + 1, np.int64)
                doc_of_group[group_a] = np.repeat(np.arange(n), n_a)
                n_groups = np.bincount(doc_of_group, minlength=n)
                for row, value in zip(held, writer.write(group_a, a, group_b, b, (n_a + n_b)[held]), strict=True):
                    groups[row] = value
                doc, a, b, links = linked_pairs(group_a, a, group_b, b, doc_of_group)
                n_pairs = np.bincount(doc, minlength=n)
                found = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(links)],
                                                   fields=list(pair))
            pairs = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_pairs)), pa.int32()), found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups), pairs],
                names=["id", "n_a", "n_b", "n_groups", "groups", "pairs"])

    return rows.mapInArrow(align_all, f"id {id_type}, n_a long, n_b long, n_groups long, groups string, "
                                      "pairs array<struct<a:int,b:int,n:bigint>>")


def corresponding_ids(pairs: DataFrame) -> DataFrame:
    """(a, b, docs, best): how many documents link two ids, and whether no other b is linked with a in more.

    ``pairs`` has a row for each document and pair.
    """
    counts = saved(pairs.groupBy("a", "b").agg(F.count("*").alias("docs")), "linked-ids")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return saved(counts.join(most, "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("best")),
                 "corresponding-ids")


def _shared_from(counts: DataFrame, max_pairs: int) -> int:
    """The smallest power of two that at most ``max_pairs`` pairs have as many documents as."""
    power = F.floor(F.log2("docs")).cast("int").alias("power")
    n, least = 0, 1 << 62
    for row in sorted(counts.groupBy(power).count().collect(), reverse=True):
        n += row["count"]
        if n > max_pairs:
            break
        least = 1 << row.power
    return least


def alignment_digest(docs: DataFrame, tokenizer_dir: str, row_id: str = "doc_id", text: str = "text",
                     max_shared_pairs: int = MAX_SHARED_PAIRS) -> DataFrame:
    """How well each document's links agree with those of the whole corpus.

    Columns: the id; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``: the links whose pair is linked in as many
    documents as any of its A id; ``count_sum``: these documents, added up over all links; and ``groups_sha256``, the hash
    of the groups' text, empty without tokens. Each row of ``docs`` counts as a document, repeated ones too.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = saved(align(docs, tokenizer_dir, row_id, text).select(
        F.monotonically_increasing_id().alias("row"), "id", "n_a", "n_b", "n_groups", digest, "pairs"), "aligned-tokens")
    pairs = aligned.select("row", F.inline("pairs"))
    counts = corresponding_ids(pairs)
    least = _shared_from(counts, max_shared_pairs)
    often, seldom = counts.where(F.col("docs") >= least), counts.where(F.col("docs") < least)
    links = pairs.join(F.broadcast(often), ["a", "b"])
    if least > 1:
        links = links.unionByName(pairs.join(F.broadcast(often.select("a", "b")), ["a", "b"], "left_anti").join(
            seldom, ["a", "b"]))
    links = links.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    return aligned.drop("pairs").join(links, "row", "left").select(
        F.col("id").alias(row_id), "n_a", "n_b", "n_groups",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")), "groups_sha256")
