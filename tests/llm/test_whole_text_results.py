"""Repeated lines, token counts and piece scores of whole texts against plain searches."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from trailcount.llm import line_dedup, sentence_pieces
from trailcount.llm.token_totals import count_tokens


def without_covered_lines(docs):
    """Each text without the lines of windows that an earlier document or place holds too, and their number."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        lines = [] if text is None else text.split("\n")
        gone = set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if any(line.strip(" ") for line in window):
                if window in seen:
                    gone |= {at, at + 1, at + 2}
                seen.add(window)
        result[doc_id] = (text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone))
    return result


def test_repeated_lines_equal_a_plain_search(spark):
    rng = random.Random(11)
    texts = ["\n".join(rng.choices(["a", "b", "c", "", "  ", "ü\r", "$1"], k=rng.randrange(12))) for _ in range(300)]
    texts += [None, "", "\n".join(str(rng.randrange(150)) for _ in range(60_000)), "one line " * 20_000]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    table = spark.createDataFrame([(i, t, 1, "d", "l", "g", "k", 2) for i, t in docs],
                                  "doc_id long, text string, at int, doc string, lines string, gone string, kept string, n int")
    got = line_dedup.without_repeated_lines(table).collect()
    want = without_covered_lines([(i, t) for i, t in docs if t is not None]) | {i: (None, 0) for i, t in docs if t is None}
    assert len(got) == len(docs) and {r.row.doc_id: (r.text, r.n_removed) for r in got} == want
    assert sum(n > 0 for _, n in want.values()) > 100


def test_token_counts_of_whole_texts(odd_docs, odd_texts, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    want = Counter((i, None if t is None else len(tokenizer.encode(t, add_special_tokens=False).ids), 1) for i, t in odd_texts)
    got = count_tokens(odd_docs, folder, ["text", "source"]).collect()
    assert Counter((r.row.doc_id, *r.tokens) for r in got) == want
    assert count_tokens(no_docs, folder, ["text"]).count() == 0


def test_no_other_pieces_score_higher(odd_texts):
    pieces = sentence_pieces.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    score = {p.text: p.score for p in pieces if p.is_byte} | {p.text: p.score for p in pieces if p.text and not p.is_byte}
    longest = max(map(len, score))
    codec = sentence_pieces.UnigramCodec(pieces)
    texts = [t.encode() for _, t in odd_texts if t] + ["naïve 👩‍👧  ▁x\x00".encode()]
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        spaced = b" " + text
        best = [0.0]
        for end in range(1, len(spaced) + 1):
            best.append(max(best[a] + score[spaced[a:end]] for a in range(max(0, end - longest), end) if spaced[a:end] in score))
        assert sum(pieces[i].score for i in ids) == pytest.approx(best[-1])
