"""The dataset manifest, the alignment of two tokenizers and the URL filter against plain versions."""

import hashlib
import itertools
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from trailcount.llm import merkle_manifest, token_alignment, url_filter
from trailcount.llm.url_filter import Rule


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over a list of hashes, and each one's siblings up to it."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place - place % 3
            proofs[i] += [h for k, h in enumerate(nodes[first:first + 3], first) if k != place]
            at[i] = place // 3
        nodes = [sha(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def row_hash(row, columns):
    return sha(*("-" if row[c] is None else f"{len(str(row[c]).encode())}:{row[c]}" for c in columns))


def test_manifest_against_plain_trees(spark, odd_docs, no_docs):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "é"]), "en", 5, f"text {i}\n") for i in range(900)]
    rows += [(None, None, None, None, None), (None, "a", "en", 1, "x"), (7, "a", "en", 5, "again"), (5000, "alone", "", 0, "")]
    rows += [rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string").repartition(5)
    docs = docs.withColumns({"copy": F.when(F.col("doc_id") % 2 == 0, "lost").otherwise(F.col("text")), "tree": F.lit("x")})
    columns = merkle_manifest.DOCUMENT_COLUMNS
    by_source = defaultdict(list)
    for r in docs.collect():
        by_source[r.source].append((r.doc_id, row_hash(r, columns), r.copy != r.text))
    subroots, proofs = {}, {}
    for source, leaves in by_source.items():
        leaves.sort(key=lambda x: (x[0] is not None, x[0], x[1]))
        subroots[source], proofs[source] = tree([h for _, h, _ in leaves])
    order = sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))
    root, above = tree([subroots[s] for s in order])
    want = Counter((i, leaf, subroots[s], root, sha(*proof, *above[order.index(s)]), not damaged)
                   for s, leaves in by_source.items()
                   for (i, leaf, damaged), proof in zip(leaves, proofs[s], strict=True))
    found = merkle_manifest.verify_received(docs, {"text": "copy"}).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == want
    assert all((r.folded_root == r.root) == r.verified for r in found)
    assert merkle_manifest.verify_received(odd_docs, {}).where("verified").count() == odd_docs.count()
    assert merkle_manifest.verify_received(no_docs, {}).count() == 0


def plain_alignment(texts, folder):
    """Each text's (n_a, n_b, groups, links), by comparing the offsets of all tokens."""
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = sorted(ByteLevel.alphabet())
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    byte_of = {chr(b): b for b in shown} | dict(zip([c for c in characters if ord(c) > 255],
                                                    [b for b in range(256) if b not in shown], strict=True))
    results = []
    for text in texts:
        encoded = first.encode(" " + text, add_special_tokens=False) if text else None
        a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)] if text else []
        pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)] if text else []
        b = [(i, bytes([int(p[3:5], 16)]) if len(p) == 6 and p.startswith("<0x") else p.replace("▁", " ").encode())
             for i, p in pieces]
        if not text or b"".join(x for _, x in b) != (" " + text).encode():
            results.append((0, 0, [], []))
            continue
        ends_a, ends_b = ([*itertools.accumulate(len(x) for _, x in side)] for side in (a, b))
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [([i for (i, _), e in zip(a, ends_a) if low < e <= high], [i for (i, _), e in zip(b, ends_b) if low < e <= high])
                  for low, high in zip([0, *cuts], cuts)]
        results.append((len(a), len(b), groups, [(x, y) for g, h in groups for x in g for y in h]))
    return results


def test_alignment_against_all_links(spark, odd_docs, odd_texts, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    extra = ["<|endoftext|> <s>", "naïve 中文字符 😀 test", "  two  spaces ", "aaaaaaaaaaaaaaaaaaaaaaa", "<0x41>", "a\x00b"]
    docs = odd_docs.select("doc_id", "text", "n", "row").unionByName(
        spark.createDataFrame([(100 + i, t, 1, "r") for i, t in enumerate(extra)], "doc_id long, text string, n long, row string"))
    rows = [*odd_texts, *((100 + i, t) for i, t in enumerate(extra))]
    found = plain_alignment([t for _, t in rows], folder)
    counts = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = Counter()
    for (i, _), (n_a, n_b, groups, links) in zip(rows, found, strict=True):
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want[i, n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[0]] for p in links),
             sum(counts[p] for p in links), sha(text) if text else ""] += 1
    for shared in (1 << 20, 20):
        got = token_alignment.alignment_digest(docs, folder, max_shared_pairs=shared)
        assert Counter(map(tuple, got.collect())) == want
    assert token_alignment.alignment_digest(no_docs, folder).count() == 0


RULES = [Rule("com", "/", "allow"), Rule("bad.com", "/x/", "block"), Rule("ok.bad.com", "/x/", "allow"), Rule("org", "/x/", "block")]


def test_urls_against_a_plain_search(spark):
    rng = random.Random(4)
    hosts = ["a.net", "b.net", "bad.com", "WWW.Bad.com", "ok.bad.com", "c.org", "notbad.com"]
    urls = [f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}/{rng.choice('xy')}/{i}" for i in range(150)]
    links = {u: rng.choice(urls) for u in urls if rng.random() < 0.6}
    forms = ['<LINK href="{}" rel="canonical">', "<meta http-equiv=refresh content='0; URL={}'>"]
    rows = [(i, u, "<p>text</p>" + rng.choice(forms).format(links[u]) if u in links else None) for i, u in enumerate(urls)]
    odd = [None, "", "no address", "http://", "://a.net", "http://a.net?x=/x/", "http://org/x/#://bad.com/x/"]
    rows += [(1000 + i, u, f'<link rel="canonical" href="{urls[0]}">') for i, u in enumerate(odd[:3])]
    rows += [(1000 + i, u, '<link rel="canonical" href="http://[bad">') for i, u in enumerate(odd[3:], 3)] + [rows[0], rows[0]]

    def plain(url):
        rest = (url or "").partition("://")[2]
        whole = rest.partition("#")[0].partition("?")[0]
        host, slash, path = whole.partition("/")
        host, path = host.lower(), slash + path
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        return host, path, max(fits, key=lambda r: len(r.name), default=None)

    near = defaultdict(set)
    for u, v in links.items():
        a, b = plain(u)[:2], plain(v)[:2]
        near[a].add((b, plain(v)[2]))
        near[b].add((a, plain(u)[2]))

    def linked_with_blocked(start):
        seen, queue = {start}, [start]
        while queue:
            for node, rule in near[queue.pop()]:
                if rule and rule.verdict == "block":
                    return True
                if node not in seen:
                    seen.add(node)
                    queue.append(node)
        return False

    want = Counter()
    for i, u, _ in rows:
        host, path, rule = plain(u)
        verdict = rule.verdict if rule else "block" if linked_with_blocked((host, path)) else "allow"
        want[i, host, path, rule and rule.name, verdict] += 1
    table = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("n", F.lit(1)).repartition(3)
    assert Counter(map(tuple, url_filter.judge(table, RULES).collect())) == want
    assert url_filter.judge(table.limit(0), RULES).count() == 0


def test_relative_and_escaped_links():
    html = '<link rel="stylesheet canonical" href="../b?x=1&amp;y=2"><link rel=stylesheet href=/c><meta name="a" content="0;url=/d">'
    assert url_filter.other_addresses("http://a.net/x/y/", html) == ["http://a.net/x/b?x=1&y=2"]
