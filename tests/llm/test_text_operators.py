"""Operators on texts against plain readings of the same rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.llm.conftest import words
from trailcount.llm import line_dedup, ngram_filter, packing, repeated_text, sentence_pieces, simhash_dedup


def _fold(doc_id) -> int:
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 5


def _words(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), None]


def test_scores_follow_the_counts_of_the_training_rows(odd_docs, odd_texts):
    train = Counter(w for i, t in odd_texts if _fold(i) != 1 for w in _words(t))
    total = sum(train.values())
    rows = ngram_filter.score_held_out(odd_docs).collect()
    expected = Counter()
    for i, t in odd_texts:
        known = [train[w] for w in _words(t)]
        base = sum(np.log10((c + 0.5) / (total + 0.5 * (len(train) + 1))) for c in known)
        expected[i, _fold(i) == 1, len(known), sum(c > 0 for c in known), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                   for r in rows) == expected
    assert all(r.score <= 0 for r in rows)
    assert sum(r.score for r in rows if not r.held_out) > sum(r.base_score for r in rows if not r.held_out)


def test_several_segments_give_the_scores_of_one(odd_docs):
    whole = ngram_filter.score(odd_docs, ngram_filter.train(odd_docs))
    model = ngram_filter.train(odd_docs, segment_bytes=4000)
    assert len(model.segments) > 1
    a, b = (sorted((r.n_tokens, r.n_known, round(r.score, 9)) for r in x.collect())
            for x in (whole, ngram_filter.score(odd_docs, model)))
    assert a == b


def test_probabilities_after_a_word_add_up_to_at_most_one(spark):
    # 4 and 5 share a level of the filter, as do 6 and 7. "zz" is new, so the word after it has its base probability.
    followers = {"b": 4, "c": 5, "d": 6, "e": 7, "a": 1}
    text = " ".join(f"a {w}" for w, n in followers.items() for _ in range(n))
    model = ngram_filter.train(spark.createDataFrame([(0, text)], "doc_id long, text string"))
    words = [*followers, "zz"]
    tries = ["", *words, "zz a", *(f"zz {w} zz" for w in words), *(f"zz a {w} zz" for w in words)]
    rows = ngram_filter.score(spark.createDataFrame([*enumerate(tries)], "doc_id long, text string"), model).collect()
    score, base = ({tries[r.doc_id]: r[c] for r in rows} for c in ("score", "base_score"))
    of_word = {w: base[w] - base[""] for w in words}
    after_a = [score[f"zz a {w} zz"] - score[f"zz {w} zz"] + of_word[w] - of_word["a"] for w in words]
    after_a.append(score["zz a"] - score["zz"] + base[""] - of_word["a"])
    assert 0.8 < sum(10 ** p for p in after_a) <= 1 + 1e-9


def test_filter_keeps_every_level():
    names = np.arange(1, 3000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    counts = np.arange(1, 3000) % 50 + 1
    bits = ngram_filter.filter_slice(names, counts)
    segment = ngram_filter.Segment(0, 16, np.empty(0, np.uint64), np.empty(0), np.tile(bits, 16),
                                   np.arange(16) * len(bits), np.full(16, len(bits) * 8))
    levels = segment.pair_levels(names, 4)
    assert (levels >= ngram_filter.level_of(counts)).all()
    assert (levels == ngram_filter.level_of(counts)).mean() > 0.98
    assert (segment.pair_levels(names + np.uint64(1), 4) > 0).mean() < 0.02


def _plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(odd_docs, odd_texts):
    prints = [_plain_fingerprint(t) for _, t in odd_texts]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    ids = defaultdict(list)
    for (i, _), g in zip(odd_texts, group, strict=True):
        ids[g].append(i)
    least = {g: min((i for i in v if i is not None), default=None) for g, v in ids.items()}
    expected = Counter((i, f"{p:016x}", least[g]) for (i, _), p, g in zip(odd_texts, prints, group, strict=True))
    rows = simhash_dedup.simhash_groups(odd_docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows) == expected
    kept = simhash_dedup.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(least)


def test_close_fingerprints_share_a_key_and_large_groups_stay_whole(spark):
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 4000, dtype=np.uint64)
    changed = prints.copy()
    for _ in range(4):
        changed ^= np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64)
    golay = simhash_dedup.Golay()
    keys = [set(zip(*(x.tolist() for x in simhash_dedup.fuzzy_keys(p, golay)), strict=True))
            for p in (prints, changed)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(len(prints)))
    chain = [0]
    for bit in range(60):
        chain.append(chain[-1] | 1 << bit)
    table = spark.createDataFrame([(p,) for p in chain], "print long")
    links = simhash_dedup.link_fingerprints(table, block=8)
    component = simhash_dedup.connected_components(links).collect()
    assert {r.component for r in component} == {0} and len(component) == len(chain)


def _plain_repeats(texts: list[bytes], size: int) -> list[tuple]:
    count = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    found = []
    for t in texts:
        gone = np.zeros(len(t) + 2, int)
        for i in range(len(t) - size + 1):
            if count[t[i:i + size]] > 1:
                gone[i + 1:i + size + 1] = 1
        kept = bytes(b for b, g in zip(t, gone[1:], strict=False) if not g)
        found.append((len(t), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    return found


@pytest.mark.parametrize("size", [400, 57])
def test_repeated_bytes_equal_a_count_of_all_strings(odd_docs, odd_texts, size):
    expected = _plain_repeats([(t or "").encode() for _, t in odd_texts], size)
    rows = repeated_text.removal_digest(odd_docs, min_bytes=size).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows) == Counter(
        (i, *e) for (i, _), e in zip(odd_texts, expected, strict=True))
    assert sum(r.n_removed for r in rows) > 0


def test_no_task_holds_all_documents_that_share_a_passage(spark, monkeypatch):
    rng, n = random.Random(3), 400
    passage = words(rng, 90)[:450]
    docs = spark.createDataFrame([(i, f"{words(rng, 60)} {passage} {words(rng, 60)}") for i in range(n)],
                                 "doc_id long, text string").repartition(8)
    frame = type(docs)
    whole = frame.mapInArrow

    def in_small_tasks(df, function, schema):
        def checked(batches):
            def counted():
                rows = 0
                for batch in batches:
                    rows += batch.num_rows
                    assert rows < n / 2, "one task reads the rows of half of the documents"
                    yield batch
            return function(counted())
        return whole(df, checked, schema)

    monkeypatch.setattr(frame, "mapInArrow", in_small_tasks)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spans = repeated_text.repeated_spans(docs).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spans) == n
    assert all(sum(s.n for s in r.spans) >= 51 for r in spans)


def test_cut_texts_keep_their_rows_and_whole_characters(odd_docs):
    cut = repeated_text.without_repeats(odd_docs)
    assert cut.columns == odd_docs.columns
    assert cut.count() == odd_docs.count()
    assert cut.where("text is null").count() == odd_docs.where("text is null").count()
    text = "éa".encode()
    assert [x.tolist() for x in repeated_text.whole_characters(text, np.array([1]), np.array([3]))] == [[2], [3]]


def test_later_line_passages_go_and_first_ones_stay(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\ny"), (3, "b\nc\nd\ne"), (4, "a\nb"), (5, None), (6, ""),
            (7, "\n\n\n\n"), (8, "q\nq\nq\nq\nq"), (1, "a\nb\nc\nd"), (9, "\n\n\n\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.row.doc_id, r.text, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect())
    assert got == Counter([(1, "a\nb\nc\nd", 0)] * 2 + [
        (2, "x\ny", 3), (3, "e", 3), (4, "a\nb", 0), (5, None, 0), (6, "", 0), (7, "\n\n\n\n", 0), (8, "q", 4),
        (9, "\n\n\n\n", 0)])


def test_packing_holds_every_id_once(odd_docs, odd_texts):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    expected = Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in odd_texts)
    pieces, sequences, held = packing.pack(odd_docs, folder).collect(), defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        held[p.doc_id, p.doc_tokens].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and int(ends[-1]).bit_count() == 1
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in expected.items())
    for (i, ids), n in expected.items():
        assert n > 1 or i in (None, 30) or [x for _, part in sorted(held[i, len(ids)]) for x in part] == list(ids)


def test_white_space_too_long_for_the_fast_tokenizer():
    assert len(packing.BytePairs.load(os.environ["TOKENIZER_DIR"]).encode(" " * 1_500_000 + "x")) > 1000


def test_pieces_restore_every_text_and_score_best(odd_docs, spark):
    pieces = sentence_pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(
        [(90, " ▁ two  spaces "), (91, "\x00 naïve 👩‍👧 ▁x")], "doc_id long, text string"))
    rows = sentence_pieces.encode_documents(docs, pieces).collect()
    assert len(rows) == docs.count() and all(r.restored for r in rows)
    codec = sentence_pieces.UnigramCodec(pieces)
    score = {p.text: p.score for p in pieces if p.text and p.is_byte} | {
        p.text: p.score for p in pieces if p.text and not p.is_byte}
    text = b" internationalization"
    best = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[a] + score.get(text[a:end], -np.inf) for a in range(end))
    assert sum(pieces[i].score for i in codec.encode([text[1:]])[0]) == pytest.approx(best[-1])


def test_empty_tables(no_docs):
    pieces = sentence_pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for result in (ngram_filter.score_held_out(no_docs), simhash_dedup.simhash_groups(no_docs),
                   simhash_dedup.keep_one_of_each_group(no_docs), repeated_text.removal_digest(no_docs),
                   repeated_text.without_repeats(no_docs), line_dedup.without_repeated_lines(no_docs),
                   packing.pack(no_docs, os.environ["TOKENIZER_DIR"]), sentence_pieces.encode_documents(no_docs, pieces)):
        assert result.count() == 0


def test_shared_passages_go_by_their_words(spark):
    rng = random.Random(8)
    long_, short = words(rng, 51), " ".join(w * 3 for w in words(rng, 40).split())
    own = [words(rng, 80) for _ in range(5)]
    texts = [f"{own[0]} | {long_} | {own[1]}", f"{long_} | {own[2]}", f"{own[3]} | {short} | x", f"{own[4]} | {short} | y"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    cut = {r.doc_id: r.text for r in repeated_text.without_repeats(docs, min_bytes=200, min_words=51).collect()}
    assert len(short) > 400 and cut[2] == texts[2] and cut[3] == texts[3]
    assert all(w not in " ".join([cut[0], cut[1]]) for w in [long_[:60], long_[-60:]])
    assert own[0] in cut[0] and own[1] in cut[0] and own[2] in cut[1]
