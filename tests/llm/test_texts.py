"""Tokens, sequences, pages and toxicity (all texts here are made up for the tests)."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.llm import packing, page_text, subword_codec, token_counts, toxicity, word_encoder

TEXTS = [None, "", " ", "  two  spaces ", "a\n b\t c", "it's. a 'll. x", "<|endoftext|> in <|endoftext|>. text",
         "é. Σ ΑΣ İ á 漢字🙂", "A\x1cb \x85 c", "word " * 3000, "x" * 5000, "Ein Satz. Noch einer! " * 700]


@pytest.mark.parametrize("batch", [60, 1_000_000])
def test_counts_and_ids_equal_the_library(tokenizers, monkeypatch, batch):
    monkeypatch.setattr(word_encoder, "BATCH_CHARS", batch)
    texts = [t or "" for t in TEXTS]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizers, name)
        want = [e.ids for e in word_encoder.load_tokenizer(path).encode_batch(texts, add_special_tokens=False)]
        if name.startswith("byte"):
            assert word_encoder.count_tokens(texts, path) == list(map(len, want))
        else:
            assert [np.frombuffer(i, "<u4").tolist() for i in word_encoder.token_ids(texts, path)] == want


def test_token_count_rows(documents, tokenizers):
    rows = token_counts.count_tokens(documents(enumerate(TEXTS)), os.path.join(tokenizers, "byte_bpe_50k.json")).collect()
    assert [tuple(r) for r in rows[:2]] == [(0, 0, 0, False), (1, 0, 0, False)]
    assert rows[9]["over_limit"] and rows[9]["n_bytes"] == 15000


def test_pieces_equal_the_library_and_decode(documents, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rows = documents(enumerate(TEXTS)).select("text", subword_codec.encode(F.col("text"), path).alias("ids")).withColumn(
        "back", subword_codec.decode(F.col("ids"), path)).collect()
    for r in rows:
        assert r["back"] == r["text"]
        assert r["ids"] is None if r["text"] is None else r["ids"] == library.encode(r["text"])


def test_sequences_hold_every_token_once(documents, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = documents([*enumerate(TEXTS), (3, TEXTS[3])]).coalesce(2)
    pieces = packing.pack_documents(docs, path, length=256).collect()
    filled, ids = {}, {}
    for p in pieces:
        assert p["offset"] == filled.get(p["sequence_id"], 0)
        filled[p["sequence_id"]] = p["offset"] + p["length"]
        assert p["ids_crc32"] == zlib.crc32(np.array(p["ids"], "<u4")) and len(p["ids"]) == p["length"]
        ids.setdefault(p["doc_id"], []).append((p["start"], p["ids"], p["doc_tokens"]))
    assert max(filled.values()) <= 256
    tokenizer = word_encoder.load_tokenizer(path)
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        times = 2 if i == 3 else 1
        assert sum(len(part) for _, part, _ in ids[i]) == times * len(want)
        for start, part, total in ids[i]:
            assert part == want[start:start + len(part)] and total == len(want)
    padding = sum(256 - n for n in filled.values() if n & (n - 1))
    assert padding <= 0.05 * sum(filled.values())


def test_cuts_have_the_least_cost():
    rng = np.random.default_rng(3)
    for _ in range(50):
        ends = np.unique(np.r_[np.cumsum(rng.integers(1, 8, 12)), 0])[1:]
        penalty = rng.integers(0, 5, len(ends))
        at, best = [0, *ends], [0]
        for j in range(1, len(at)):
            best.append(min(best[i] + penalty[j - 1] + 10 - (at[j] - at[i]) for i in range(j) if at[j] - at[i] <= 10))
        cuts = packing.best_cuts(ends, penalty, 10)
        cost = sum(10 - (b - a) + penalty[list(ends).index(b)] for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == ends[-1] and cost == best[-1]


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li>Menu</li></ul></nav>
<div class="cookie-notice"><p>{notice}</p></div><div class="post-{n}"><h1>Head &amp; line</h1><p>First <b>bold</b> text,<br>of
the  page.<p>Second.<form><p>Form</p></form></div><div id="comments"><p>Reader comment</p></div><footer>Foot</footer></body>"""


def test_pages_without_text_or_with_clashing_columns(spark):
    schema = "page_id long, url string, html string, text string, part int, path string, host string"
    long = "<p>" + "word &amp; " * 50_000 + "</p>"
    pages = spark.createDataFrame([(1, "https://a.example.com", long, "x", 1, "y", "z")], schema)
    assert page_text.extract_text(pages).first()["text"] == " ".join(["word &"] * 50_000)
    assert page_text.extract_text(pages.limit(0)).collect() == []


def test_pages_of_a_host_agree(spark):
    rows = [(i, f"https://a.example.com/{i}", PAGE.format(n=i, notice="x")) for i in range(5)]
    # The aside of this page is longer than its article.
    rows.append((5, "https://A.example.com:80/5", PAGE.format(n=5, notice="x").replace(
        "<footer>", "<div class='more'><p>" + "Other things. " * 30 + "</p></div><footer>")))
    rows += [(6, None, None), (7, "no url", ""), (8, "https://b.example.com", "plain &lt;text"), (0, *rows[0][1:])]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Head & line\nFirst bold text, of the page.\nSecond."
    assert sorted((r["page_id"], r["text"]) for r in got) == [
        (0, text), *[(i, text) for i in range(6)], (6, ""), (7, ""), (8, "plain <text")]
    assert all(r["n_chars"] == len(r["text"]) for r in got)


LONG = "A sentence of the made-up article. " * 9


@pytest.mark.parametrize("body", [
    "<article><h1>Head</h1><p>Lead</p><div class='entry-content'><p>{0}</p></div></article>",
    "<main><h1>Head</h1><p>Lead</p><div class='text'><div><p>{0}</p></div></div></main>",
    "<section class='intro'><h1>Head</h1><p>Lead</p></section><section class='body'><p>{0}</p></section>",
    "<div id='page'><div class='intro'><h1>Head</h1><p>Lead</p></div><div class='body'><p>{0}</p></div></div>"
    "<div class='more'><p>Other things</p></div>",
    "<div><div class='top'><h1>Head</h1><p>Lead</p></div><div class='body'><p>{0}</p></div></div><ul><li><a>Other things</a></ul>",
])
def test_articles_in_several_containers_are_whole(spark, body):
    rows = [(i, f"https://a.example.com/{i}", f"<body>{body.format(LONG)}</body>") for i in range(3)]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in got] == [f"Head\nLead\n{LONG.strip()}"] * 3


@pytest.mark.parametrize("page,text", [
    ("<div class='content-sidebar-wrap'><article><p>{0}</p></article></div>", "{0}"),
    ("<div class='sidebar-layout'><article><p>{0}</p></article></div><div class='end'><p>End</p></div>", "{0}"),
    ("<main><div class='header-layout'><p>{0}</p></div></main>", "{0}"),
    ("<div class='has-sidebar'><div><p>{0}</p></div><div class='sidebar'><p>Side</p></div></div>", "{0}"),
    ("<div class='no-sidebar with-banner'><p>{0}</p></div>", "{0}"),
    ("<form><div class='sidebar-right'><h1>Head</h1><p>{0}</p><div class='comments'><p>{0}{0}</p></div></div></form>", "Head\n{0}"),
    ("<div class='sidebar-layout'><div class='widget-area'><p>{0}</p></div><nav><a>Menu</a></nav></div>", "{0}"),
    ("<article><p>{0}</p><section id='related-work'><h2>Related work</h2><p>Others</p></section></article>", "{0} Related work Others"),
    ("<article><p>{0}</p><p class='alert'>Mind this</p><p class='ad'>Buy</p></article>", "{0} Mind this"),
    ("<main><h1>Head</h1><article><p>{0}</p></article></main>", "Head {0}"),
    ("<header><h1>Site</h1></header><article><header><h1>Head</h1><p>Lead</p></header><p>{0}</p></article>", "Head Lead {0}"),
    # Noise stays noise, however long it is.
    ("<div class='post'><p>Short</p></div><div id='comments'><article class='comment-body'><p>{0}</p></article></div>", "Short"),
    ("<article><p>Short</p></article><div class='sidebar'><p>{0}</p></div>", "Short"),
    ("<div class='cookie-notice'><p>{0}</p></div><div id='app'></div>", ""),
    ("<div class='header-with-search'><p>Search</p></div><div class='post'><p>{0}</p></div>", "{0}"),
])
def test_wrappers_named_after_noise_are_read(page, text):
    got = page_text.main_text(f"<body>{page.format(LONG)}</body>", None)
    assert " ".join(got.split()) == " ".join(text.format(LONG).split())


def test_toxicity_is_learned_and_held_out(spark, documents):
    words = ["thing", "house", "walks", "green", "slow", "river"]
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1500):
        text = list(rng.choice(words, 30))
        if i % 4 == 0:
            text[5:5] = ["you", str(rng.choice(["idiot", "moron", "loser"]))]
        rows.append((i, " ".join(text)))
    rows += [(9000, None), (9001, ""), (9002, "you id1ot")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1500)], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(documents(rows), labels).collect()}
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got.values())
    held = [i for i in range(1500) if got[i]["held_out"]]
    assert held == [i for i in range(1500) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([got[i]["predicted"] == (i % 4 == 0) for i in held]) > 0.95
    assert toxicity.drop_toxic(documents(rows), labels).columns == ["doc_id", "text", "score", "key"]


@pytest.mark.parametrize("text,insults,disguised", [
    ("you idiots and losers, morons!", 3, 0), ("ihr Versager, ihr Dummköpfe", 2, 0), ("you @sshole", 0, 1), ("$cum", 0, 1),
    ("you idiot! $cum!", 1, 1), ("st00pid 1diot", 0, 1), ("the 4th house at 5pm!", 0, 0)])
def test_forms_and_disguises_of_insults(text, insults, disguised):
    got = dict(zip(toxicity.FEATURES, toxicity.describe(text)))
    assert (got["insults"], got["disguised"]) == (insults, disguised)


def test_toxic_words_of_another_language_are_learned_from_labels(spark, documents):
    dice = np.random.default_rng(8)
    syllables = ["ka", "to", "mi", "ru", "lo", "ne", "pi", "su"]
    rows = []
    for i in range(1500):
        words = ["".join(dice.choice(syllables, 3)) for _ in range(60)]
        if i % 4 == 0:
            for at in dice.integers(0, 60, 4):
                words[at] = "zwork" + dice.choice(syllables)
        rows.append((i, " ".join(words)))
    copies = [(1500 + i, "same copied words again " + rows[0][1]) for i in range(40)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0 or i >= 1500)) for i in range(1540)], "doc_id long, toxic int")
    learned = toxicity.fit(documents(rows + copies), labels).beginnings
    assert learned and all(b.startswith("zwo") for b in learned)
    got = [r for r in toxicity.score_toxicity(documents(rows), labels).collect() if r["held_out"]]
    assert len(got) > 200 and all(r["predicted"] == (r["doc_id"] % 4 == 0) for r in got)


def test_toxicity_without_usable_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r["score"] for r in toxicity.score_toxicity(documents([(1, "a"), (1, "a")]), none).collect()] == [0.0, 0.0]
