"""Rearranged texts against a plain version, and back (all texts are made up for the tests)."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mercato.llm import fill_in_middle as M

ODD = [None, "", "a", "é漢🙂", "with <P> inside", "<S>", "ends with <", "P> begins", "<", "M>", "\x00\n ", "🙂" * 50, "a<b<S<M"]
TEXTS = ODD + [f"text {i} " + "aß漢🙂"[i % 4] * i for i in range(120)] + ["long é " * 4000]


def plainly(key, text):
    text = text or ""
    digest = sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted([h[0] % (n + 1), h[1] % (n + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_equals_a_plain_version_and_comes_back(monkeypatch, block):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3]), (3, TEXTS[3])]
    monkeypatch.setattr(M, "BLOCK", block)
    draws = np.array([[int(sha256(f"1:{'' if k is None else k}".encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
                      for k, _ in rows])
    texts = pa.array(["skipped", *(t or "" for _, t in rows)])[1:]
    got = M.arrange(texts, draws, 10, 20)
    assert list(zip(*(got[c].to_pylist() for c in got))) == [plainly(*r) for r in rows]
    assert M.gather(got["output"], got["form"]).to_pylist() == texts.to_pylist()


def test_rows(documents):
    rows = [*enumerate(TEXTS), (None, "no id"), (3, TEXTS[3])]
    out = M.fill_in_middle(documents(rows)).withColumn("back", M.restored(F.col("output"), F.col("form"))).collect()
    assert [tuple(r)[1:6] for r in out] == [plainly(*r) for r in rows]
    assert [r["back"] for r in out] == [t or "" for _, t in rows]
    assert {r["form"] for r in out} == {"plain", "psm", "spm"}


def test_empty_table(documents):
    assert M.fill_in_middle(documents([(1, "x")]).limit(0)).collect() == []
