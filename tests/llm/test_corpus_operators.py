"""Corpus operators on small made-up rows, against brute force, round trips and known answers."""

from __future__ import annotations

import os
import random
import uuid

import numpy as np
import pytest

from encore.llm import byte_bpe, digest_index, language_model, lattice_dedup, license_scan, packing
from encore.llm.common import tokenizer_file
from encore.llm.html_text import extract, main_text
from encore.llm.linking import colliding, connected_components, similar_groups
from encore.llm.order_minhash import aligned_share, near_duplicates, shingles
from encore.llm.toxicity import document_toxicity
from oracle import assert_same, run_sql

SCHEMA = "doc_id long, text string, node string, row string, key string"
#: Made-up texts: null, empty, white space, a repeated row, other alphabets and one very long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "Same text."), (4, "Same text."), (None, "Same text."),
       (5, "Ünï¢ødé 日本語 Σίσυφος İstanbul é don't 12,345 <|endoftext|>  two  spaces"), (6, "word " * 30_000), (7, "x" * 5000)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame([(i, t, "n", "r", "k") for i, t in ODD], SCHEMA)


def _words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(count)]


def test_packing_keeps_every_id_once(spark, odd_docs):
    from tokenizers import Tokenizer
    vocabulary = tokenizer_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(odd_docs.where("doc_id <> 4"), vocabulary, max_tokens=512, max_segments=4).collect()
    for doc_id, text in ODD:
        if doc_id not in (None, 4):
            own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
            ids = np.frombuffer(b"".join(p.tokens for p in own), "<u4").tolist()
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences: dict[int, list] = {}
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 512 and ends[-1] & (ends[-1] - 1) == 0 and len(parts) <= 4


def test_packing_limits_loss_tokens():
    packer = packing.Packer(0, 64, 8, 16)
    for i in range(40):
        packer.add(i, bytes(4 * 20), 12)  # 12 prompt tokens and 8 that bear loss
    packer.finish()
    loss: dict[int, int] = {}
    for _, start, length, _, _, sequence, _ in packer.out:
        loss[sequence] = loss.get(sequence, 0) + max(0, start + length - max(start, 12))
    assert max(loss.values()) <= 16 and sum(loss.values()) == 40 * 8


def test_byte_bpe_round_trip():
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for _, text in [*ODD, (0, "a \x1c\x1f b c  d \r\n\r\n  e'll  'S")]:
        ids = bpe.encode(text or "")
        assert np.frombuffer(ids, "<u4").tolist() == bpe.encoding.encode_ordinary(text or "")
        assert bpe.decode(ids) == (text or "").encode()


def test_byte_bpe_of_very_long_runs():
    bpe = byte_bpe.ByteBpe(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    for run in (" " * 3000, " \n\t" * 1000, "\u3000 " * 800):
        for text in (run, run + "word", "word" + run + "5 more", run + "\x1c"):
            assert np.frombuffer(bpe.encode(text), "<u4").tolist() == bpe.encoding.encode_ordinary(text)
    for text in (" " * 1_000_000 + "end", "x" * 1_000_000, "\n" * 1_000_000):
        assert bpe.decode(bpe.encode(text)) == text.encode()


def test_byte_bpe_digests(spark, odd_docs):
    import hashlib
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.ByteBpe(ranks)
    got = odd_docs.select("doc_id", byte_bpe.round_trip(odd_docs["text"], ranks).alias("found")).select("doc_id", "found.*").collect()
    want = []
    for doc_id, text in ODD:
        ids = bpe.encode(text or "")
        want.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert odd_docs.limit(0).select(byte_bpe.round_trip(odd_docs["text"], ranks)).count() == 0


def test_page_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>Title &amp; more</h1><p>First, with
      <b>bold</b> text.<p>Second<br>line &lt;tag&gt;<section id="comments"><p>Great, thanks, all!</p></section></article>
      <aside>Ads</aside><footer>&copy;</footer></body>"""
    assert main_text(page) == "Title & more\n\nFirst, with bold text.\n\nSecond line <tag>"
    assert main_text("") == "" and main_text("<p") == ""
    plain = "<body><div id=menu><a href=a>One</a></div><div><p>" + "Long text, more. " * 20 + "</p><p>End.</p></div></body>"
    assert main_text(plain).endswith("\n\nEnd.") and "One" not in main_text(plain)


def test_page_text_after_unclosed_and_inside_marked_elements():
    article = "".join(f"<p>Paragraph {i} of the article, with some more words." for i in range(5))
    expected = "\n\n".join(f"Paragraph {i} of the article, with some more words." for i in range(5))
    assert main_text(f'<body><div><p class="ad">Buy{article}</div></body>') == expected
    assert main_text(f'<body><ul><li class="promo">Buy<li>{article}</ul></body>') == expected
    assert main_text(f"<head><title>T</title><body><div>{article}</div></body>") == expected
    assert main_text(f'<body><div class="content no-sidebar">{article}<div class="share">Share</div></div></body>') == expected


@pytest.mark.parametrize("comments", [1, 40, 100])
def test_page_text_without_comments(comments):
    article = "".join(f"<p>Paragraph {i} of the article, with some more words.</p>" for i in range(3))
    expected = "\n\n".join(f"Paragraph {i} of the article, with some more words." for i in range(3))
    replies = "<p>I agree with all of this, thanks, and have more to say about it, too.</p>" * comments
    for tag in ("div", "article"):
        assert main_text(f'<body><{tag}>{article}</{tag}><div id="comments">{replies}</div></body>') == expected
        assert main_text(f'<body><{tag}>{article}<section class="post-comments">{replies}</section></{tag}></body>') == expected


def test_page_text_in_a_form_and_in_short_sections():
    article = "<p>First paragraph of the article, with some more words.</p>" * 4
    expected = "\n\n".join(["First paragraph of the article, with some more words."] * 4)
    assert main_text(f'<body><form id="page"><div>{article}</div><button>Send</button></form></body>') == expected
    assert main_text(f'<body><div>{article}</div><form>Your name <input></form></body>') == expected
    assert main_text(f'<body><div><div>{article}</div><div><p>The end.</p></div></div></body>') == expected + "\n\nThe end."
    assert main_text(f'<body class="x"><div class="post no-comments">{article}</div></body>') == expected


def test_page_columns_stay(spark):
    got = extract(spark.createDataFrame([(1, None, "old")], "page_id long, html string, text string")).collect()
    assert [r.asDict() for r in got] == [{"page_id": 1, "text": ""}]


def test_license_places(spark):
    texts = ["CC BY, cc-by! " + "w " * 70 + "General\nPublic (License)", "all rights, reservedK", None,
             "Permission is hereby granted, free of charge, to any person getting a copy of this software"]
    got = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [
        (77, 3, 0, 74, "cc-by,gpl"), (3, 0, None, None, ""), (0, 0, None, None, ""), (16, 0, None, None, "")]
    assert got[3].labels == "mit-grant" and 0.8 <= got[3].score < 1


def test_exact_copies_agree_with_sql(spark, sf0001):
    assert_same(digest_index.exact_copies(spark, sf0001), run_sql(sf0001, digest_index.EXACT_COPIES_SQL))


def test_digest_index_appends_once(spark, odd_docs):
    index = f"test_index_{uuid.uuid4().hex[:8]}"
    for parts in (1, 7, 3):  # a batch that runs again keeps and adds the same
        first = digest_index.deduplicate(odd_docs.repartition(parts), index, "first").collect()
        assert sum(r.kept for r in first) == 6
    later = spark.createDataFrame([(9, "Same text."), (10, "New.")], "doc_id long, text string")
    assert {r.doc_id: (r.keep_id, r.kept) for r in digest_index.deduplicate(later, index, "later").collect()} == {
        9: (4, False), 10: (10, True)}


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(100, 101), (102, 100)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100: 100, 101: 100, 102: 100}


def test_crowded_bucket_is_compared_in_full(spark):
    from pyspark.sql import functions as F
    # One key for all: a large linked group, many that resemble nothing, and one more similar pair.
    family, lonely = 2000, 300
    sets = {i: [*range(20), 1000 + i] for i in range(family)}
    sets |= {family + i: [100_000 + 50 * i + j for j in range(21)] for i in range(lonely)}
    sets |= {9000: [*range(500, 520)], 9001: [*range(500, 521)]}
    held = spark.createDataFrame(list(sets.items()), "node long, values array<long>")

    def similar(pairs):
        both = (pairs.join(held.select(F.col("node").alias("a"), F.col("values").alias("one")), "a")
                .join(held.select(F.col("node").alias("b"), F.col("values").alias("other")), "b"))
        return both.where(F.size(F.array_intersect("one", "other")) >= 0.8 * F.size(F.array_union("one", "other"))).select("a", "b")

    members = colliding(held.select(F.lit(1).cast("long").alias("key"), "node"))
    groups = similar_groups(members, similar, lambda nodes: held.join(nodes, "node", "left_semi"), 0.8)
    assert {r.node: r.component for r in groups.collect()} == {i: 0 for i in range(family)} | {9000: 9000, 9001: 9000}


def test_near_duplicates(spark, odd_docs):
    words = _words(1, 200)
    edited = words[:50] + ["changed"] + words[51:]
    moved = words[100:] + words[:100]
    own, close, far = (shingles(" ".join(text)) for text in (words, edited, moved))
    assert aligned_share(own, close) > 0.9 and aligned_share(own, far) == 0
    rows = [(20, " ".join(words)), (21, " ".join(edited)), (22, " ".join(moved)), (23, " ".join(_words(2, 200)))]
    docs = odd_docs.unionByName(spark.createDataFrame([(i, t, "n", "r", "k") for i, t in rows], SCHEMA))
    got = near_duplicates(docs).collect()
    assert len(got) == len(ODD) + len(rows)
    assert {r.doc_id: r.class_id for r in got if r.doc_id and r.doc_id >= 20} == {20: 20, 21: 20, 22: 22, 23: 23}
    assert sum(r.kept for r in got if r.class_id == 4) == 1
    assert all(r.kept for r in got if r.doc_id in (1, 2, 3))


def test_short_near_duplicates(spark):
    rows = []
    for i, count in enumerate([8, 9, 11, 12, 40, 66, 67, 68, 75]):
        words = _words(50 + i, count + 1)
        rows += [(2 * i, " ".join(words[:-1])), (2 * i + 1, " ".join(words))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(len(rows))}


def test_lattice_links(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((60, 64))
    vectors = np.concatenate([base, base[:30] + 0.1 * rng.standard_normal((30, 64)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 64), (202, [float("nan")] * 64), (203, [None, 1.0])]
    got = {r.vec_id: r for r in lattice_dedup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum()
    assert all(got[i].kept and got[i].n_links == 0 for i in (200, 201, 202, 203))


def test_language_model_beats_single_words(spark):
    rng = random.Random(5)
    texts = [" ".join(w for _ in range(30) for w in rng.choice((("red", "car"), ("blue", "sky"), ("old", "town")))) for _ in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "never seen")], "doc_id long, text string")
    from pyspark.sql import functions as F
    got = language_model.score_texts(docs, F.col("doc_id") % 10 == 0, F.col("doc_id") % 10 == 1).collect()
    assert len(got) == 62 and all(r.score < 0 and np.isfinite(r.base_score) for r in got)
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_toxicity_of_held_out_documents(spark, sf001):
    scores = document_toxicity(spark, sf001).where("held_out")
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("toxic is not null")
    rows = scores.join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)
