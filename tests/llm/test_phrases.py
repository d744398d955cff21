"""Phrases against a plain count (all texts are made up for the tests)."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mercato.llm import phrases as P


def plainly(rows, top, threshold, max_words):
    found, total = {}, Counter()
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= threshold}
        scored = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 2 * b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in frequent.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up_rows():
    dice = np.random.default_rng(5)
    vocabulary = ["a", "B", "New", "york", "é", "Ü", "漢字", "x-y", "\x00", "\x85", "of", "the"]
    weights = 1 / np.arange(1, len(vocabulary) + 1)
    rows = []
    for i in range(300):
        words = dice.choice(vocabulary, dice.integers(0, 40), p=weights / weights.sum())
        signs = dice.choice([" ", "  ", "\t", ". ", ",", "\n", " ; "], len(words), p=[.7, .05, .05, .05, .05, .05, .05])
        rows.append((["en", "de", None, "und"][i % 4 if i < 200 else 0], "".join(w + s for w, s in zip(words, signs))))
    return rows + [("en", None), ("en", ""), ("fr", "..."), (None, " "), ("de", "w" * 5000), rows[0], rows[0], ("en", "the end " * 2000)]


@pytest.mark.parametrize("shards, max_words, block", [(1, 3, 1 << 23), (2, 3, 100), (3, 4, 1000)])
def test_equals_a_plain_count(spark, monkeypatch, shards, max_words, block):
    monkeypatch.setattr(P, "BLOCK", block)
    rows = made_up_rows()
    docs = spark.createDataFrame([(r[0], r[1], 1, "x") for r in rows], "lang string, text string, n int, size string").repartition(5)
    got = P.mine_phrases(docs, top=40, threshold=7, max_words=max_words, shards=shards)
    want = plainly(rows, 40, 7, max_words)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 80


def test_crowded_places_change_no_count(spark, monkeypatch):
    rows = made_up_rows()
    frequent = np.zeros(1 << P.FILTER_BITS, np.uint8)
    texts = pa.array([t or "" for lang, t in rows if lang == "en"])
    counts = {}
    for size, start, phrases, _, n in P.count_active(texts, 1, frequent, 0, 1, 3):
        assert not start.any()
        counts |= dict(zip(phrases.to_pylist(), n.tolist()))
    assert counts["the end the"] == 1999 and counts["the end"] >= 2000


def test_phrases_start_no_earlier_than_their_parts():
    texts = pa.array(["one two three"])
    places = {}
    for _, _, phrases, slots, _ in P.count_active(texts, 1, np.zeros(1 << P.FILTER_BITS, np.uint8), 0, 1, 3):
        places |= dict(zip(phrases.to_pylist(), slots.tolist()))
    frequent = np.full(1 << P.FILTER_BITS, P.NEVER, np.uint8)
    # "two" is frequent from the third scan on; the places of both pairs were taken earlier, by other phrases.
    for phrase, since in {"one": 1, "two": 2, "three": 1, "one two": 1, "two three": 1}.items():
        frequent[places[phrase]] = since
    starts = {p: s for _, start, phrases, _, _ in P.count_active(texts, 1, frequent, 2, 2, 3)
              for p, s in zip(phrases.to_pylist(), start.tolist())}
    assert starts == {"one two": 2, "two three": 2, "one two three": 2}


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")
    assert P.mine_phrases(docs).collect() == []
    assert P.mine_phrases(docs.limit(0)).collect() == []
