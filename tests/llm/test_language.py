"""Languages by rank-order profiles (all texts are made up for the tests)."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from mercato.llm import language as L

TEXTS = ["", "  ", "12 .,", "a", "Ab ab, ABC! x1y", "é漢字 🙂 ñandú", "naïve café", "aaa " * 300, "́", "no-where"]


def plain_ngrams(text):
    words = re.findall(r"[^\W\d_́]́*(?:[^\W\d_́]́*)*", text.lower())
    padded = [f" {w} " for w in words]
    return Counter(w[i:i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) + 1 - n) if w[i:i + n] != " ")


def decoded(gram):
    return "".join(chr(c) for c in ((int(gram) >> 42), (int(gram) >> 21) & 0x1FFFFF, int(gram) & 0x1FFFFF) if c)


@pytest.mark.parametrize("block", [3, 1 << 18])
def test_ngrams_equal_a_plain_count(monkeypatch, block):
    monkeypatch.setattr(L, "BLOCK", block)
    for text in TEXTS:
        grams, n = L.ngrams(text)
        assert {decoded(g): int(c) for g, c in zip(grams, n)} == ({} if text == "́" else plain_ngrams(text)), text
        assert (np.diff(grams) > 0).all()


def test_nearest_profile_and_ties():
    profiles = {"b": L.ngrams("abc")[0], "a": L.ngrams("abc")[0], "c": L.ngrams("xyz")[0]}
    known = L.Profiles(profiles, 500)
    assert known.compare("abc") == ("a", 1.0)
    assert known.compare("xyz")[0] == "c"
    assert known.compare(None) == known.compare("12!") == ("und", 0.0)
    assert L.Profiles({}, 500).compare("abc") == ("und", 0.0)


def test_distance_equals_a_plain_sum():
    size, learned = 6, {lang: L.ngrams(text)[0][:6] for lang, text in (("a", "abba"), ("b", "cab bac"))}
    for text in ("ab", "cab", "a b c", "bbba"):
        top = [g for g, _ in sorted(plain_ngrams(text).items(), key=lambda x: (-x[1], x[0]))][:size]
        distance = {}
        for lang, grams in learned.items():
            ranks = {decoded(g): i for i, g in enumerate(grams)}
            distance[lang] = sum(abs(i - ranks[g]) if g in ranks else size for i, g in enumerate(top))
        best = min(distance, key=lambda lang: (distance[lang], lang))
        assert L.Profiles(learned, size).compare(text) == (best, pytest.approx(1 - distance[best] / (len(top) * size)))


def test_held_out_texts_of_made_up_languages(spark):
    dice = np.random.default_rng(3)
    syllables = {"one": ["ka", "to", "mi", "ru"], "two": ["sch", "ein", "ung", "ka"], "three": ["eau", "que", "mi", "ent"]}
    rows = [(i, " ".join("".join(dice.choice(syllables[lang], 3)) for _ in range(25)), lang, 0.5, "x")
            for i, lang in enumerate(["one", "two", "three"] * 60)]
    odd = [(1000, None, "one", 0.5, "x"), (1001, "", "two", 0.5, "x"), (None, "katomi", "one", 0.5, "x"), (1002, "42", None, 0.5, "x"), rows[0]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double, gram string")
    got = L.identify_languages(docs).collect()
    truth = {r[0]: r[2] for r in rows}
    assert len(got) == len(rows) + len(odd)
    assert all(r["lang_pred"] == truth[r["doc_id"]] and 0 < r["score"] <= 1 for r in got if r["doc_id"] in truth)
    assert {(r["lang_pred"], r["score"]) for r in got if r["doc_id"] in (1000, 1001, 1002)} == {("und", 0.0)}
    assert 20 < sum(r["held_out"] for r in got) < 60
    assert L.identify_languages(docs.limit(0)).collect() == []
