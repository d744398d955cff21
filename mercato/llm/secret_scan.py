"""Secrets in texts, code and configuration, found by the names that they are given to.

Three patterns are always reported: values after words such as ``password`` or ``token``,
access key ids, and long hexadecimal strings. Beyond these, a text is read as a series of
assignments: names with string literals, in the notations of common languages and
configuration files. A name assigned from another name takes over its literal. A literal
counts as a secret if the names that reach it are sensitive and it looks like a value made
by a machine rather than a word, a placeholder or a reference.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = {
    "assign": re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A),
    "access": re.compile(r"(AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(r"([0-9a-f]{32,})"),
}
SHORTEST = {"assign": 8, "access": 16, "hex": 32}
NAMED = "named"

# How strongly a part of a name speaks for a secret.
SENSITIVE = {"password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3, "credential": 3,
             "credentials": 3, "private": 1, "access": 1, "auth": 2, "bearer": 3, "signing": 1, "encryption": 1, "key": 1,
             "passwort": 3, "contraseña": 3, "basic": 3, "clave": 2, "connection": 1, "dsn": 2, "salt": 2, "webhook": 2}
HARMLESS = {"public", "name", "id", "path", "file", "url", "length", "type", "field", "label", "count", "primary", "foreign"}
NEEDED = 5.0
# A type between a name and its value: after a colon any, after a blank only those that cannot be the name itself.
_ONE = r"[&*]{0,2}(?:'\w{1,40}[ \t]+)?(?:(?:mut|dyn)[ \t]+)?(?:\[\w{0,20}\])?[^\W\d][\w.:]{0,80}(?:[<\[][^\n=;(){}\"]{0,80}[>\]])?[?!]?(?:\[\])?"
_TYPE = (rf"(?:[?!]?[ \t]{{0,20}}:[ \t]{{0,20}}({_ONE}(?:[ \t]{{0,9}}\|[ \t]{{0,9}}{_ONE}){{0,4}})"
         r"|[ \t]{1,20}(?:\*?string|\[\w{0,20}\](?:byte|string)|(?i:n?(?:var)?char2?)\(\w{1,9}\))|\[\w{0,20}\])"
         r"(?=[ \t]{0,20}:?=[ \t]{0,20}[\"']|[ \t]{1,20}:?=[ \t])")
ASSIGNMENT = re.compile(
    rf"([^\W\d][\w.-]{{0,80}})(?:{_TYPE}|[\"'\]]{{0,2}})[ \t]{{0,20}}(?::=|=>|[:=])[ \t]{{0,20}}"
    r"(?:\"((?:[^\"\\\n]|\\.)*+)\"|'((?:[^'\\\n]|\\.)*+)'|([^\s\"',;(){}\[\]<>]++))")
# More of a literal that is put together from several, as in "abc" + "def".
CONTINUED = re.compile(r"[ \t]*(?:[+.]|\\?\n)?[ \t]*(?:\"((?:[^\"\\\n]|\\.)++)\"|'((?:[^'\\\n]|\\.)++)')")
# Other notations, each with a text that must occur for it to be looked for: the first group is a name, the last one its value.
NOTATIONS = [
    ("</", re.compile(r"<([^\W\d][\w:.-]{0,80})(?:\s[^<>]{0,200})?>\s*([^<>\s]{8,})\s*</\1\s*>")),
    ("value=", re.compile(r"(?:key|name)=[\"']([^\"'\n]{1,80})[\"']\s+value=[\"']([^\"'\n]+)[\"']")),
    ("uthorization", re.compile(r"[Aa]uthorization[\"']?\s{0,9}[:=]\s{0,9}[\"']?(Bearer|bearer|Basic|basic|[Tt]oken)\s+([^\s\"',;]{8,})")),
    ("--", re.compile(r"(?<![\w-])--([A-Za-z][\w-]{1,60})[ \t]+[\"']?([^\s\"'-][^\s\"']{7,})")),
    (":", re.compile(r"(?m)^([ \t]*+)([^\W\d][\w.-]{0,80}):[ \t]*[|>][+-]?[ \t]*\n((?:\1[ \t]+\S[^\n]*(?:\n|\Z))+)")),
]
# Names whose values may have blanks; those of the second kind may be plain words.
SPOKEN, WORDS = {"password", "passwd", "pwd", "passwort", "contraseña"}, {"passphrase"}
PARTS = re.compile(r"[^\W\d_]+?(?=[A-Z][a-z]|[\W\d_]|$)|[^\W\d_]+")
PLACEHOLDER = re.compile(r"(?i)^(?:\$\{.*|<.*|%\(?.*|\{\{.*|x+|\*+|.*(?:example|changeme|placeholder|your[_-]).*|none|null|true|false)$")


def name_score(name: str) -> float:
    parts = [p.lower() for p in PARTS.findall(name)]
    if HARMLESS & set(parts):
        return 0
    return max(sum(SENSITIVE.get(p, 0) for p in parts), SENSITIVE.get("".join(parts), 0))


def value_score(value: str) -> float:
    """Higher for long literals of mixed characters, 0 for words, placeholders and sentences."""
    if len(value) < 8 or " " in value or PLACEHOLDER.match(value):
        return 0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w]"))
    return entropy * min(1.0, kinds / 2)


def is_secret(name: str, value: str, quoted: bool = False) -> bool:
    """Whether the name is sensitive and the value looks like one that it would have."""
    score = name_score(name)
    if score < 2:
        return False
    if quoted and " " in value.strip() and len(value) <= 64:
        parts = {p.lower() for p in PARTS.findall(name)}
        return bool(parts & WORDS or parts & SPOKEN and re.search(r"\d|[^\w\s.,;:!?'-]", value) and not PLACEHOLDER.match(value))
    return value_score(value) > 0 and score + value_score(value) >= NEEDED


def is_call(text: str, end: int) -> bool:
    """Whether a value that ends at ``end`` is the name of a function that is called there."""
    return text[end:end + 1] == "(" and (text[end - 1].isalnum() or text[end - 1] == "_")


def named_secrets(text: str) -> list[tuple[int, int]]:
    """Literals that reach a sensitive name, by position."""
    literals: dict[str, list[tuple[int, int]]] = {}
    found = set()
    for needed, notation in NOTATIONS:
        for m in notation.finditer(text) if needed in text else ():
            name, value, start = m[m.lastindex - 1], m[m.lastindex], m.start(m.lastindex)
            if is_secret(name, "".join(value.split())) and not is_call(text, m.end(m.lastindex)):
                found.add((start + len(value) - len(value.lstrip()), start + len(value.rstrip())))
    for m in ASSIGNMENT.finditer(text):
        # What looks like a type can be the name after all, as in ``else: token = "..."``.
        name = m[2] if m[2] and m[2][0].islower() and name_score(m[2]) > name_score(m[1]) else m[1]
        group = m.lastindex
        places = literals.get(m[5]) if group == 5 else None  # a name that holds a literal, or a bare value
        if places is None:
            if group == 5 and is_call(text, m.end(5)):
                continue
            places = [m.span(group)]
            more = CONTINUED.match(text, m.end()) if group < 5 else None
            while more:
                places.append(more.span(more.lastindex))
                more = CONTINUED.match(text, more.end())
        literals[name] = places
        if is_secret(name, "".join(text[a:b] for a, b in places), group < 5):
            found.update(places)
    return sorted(found)


def find_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """Spans of the fixed patterns and all spans, as (start, rank of the kind, end, kind)."""
    base = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(BASE.items())
            for m in pattern.finditer(text) if len(m[1]) >= SHORTEST[kind]]
    base.sort()
    more = []
    if any(sign in text for sign in ("=", ":", "</", "--")):
        ends = []
        for _, _, end, _ in base:
            ends.append(max(end, ends[-1] if ends else 0))
        for start, end in named_secrets(text):
            before = bisect_right(base, (start, len(BASE)))
            if not before or ends[before - 1] < end:
                more.append((start, len(BASE), end, NAMED))
    return base, sorted(base + more)


SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: ``base``, the spans of the fixed patterns, and ``spans``, all that were found.

    Positions count characters from 0, the end exclusive. A null or empty text has none.
    Repeated rows give repeated results, and other columns are ignored.
    """
    @F.pandas_udf(f"base {SPANS}, spans {SPANS}")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("start", "rank", "end", "kind")
        for texts in batches:
            rows = [[[dict(zip(names, s)) for s in spans] for spans in find_spans(t)] for t in texts]
            yield pd.DataFrame(rows, columns=["base", "spans"])

    out = docs.select(F.col(key).alias("key"), scan(F.coalesce(F.col(text), F.lit(""))).alias("found"))
    return out.select(F.col("key").alias(key), "found.*")


def mask(text: str, mark: str = "[secret]") -> str:
    """``text`` with the value of every found span, or run of overlapping spans, replaced by ``mark``.

    Functions that are called for a value stay, as in ``token = read_token(path)``.
    """
    out, at = [], 0
    for start, _, end, kind in find_spans(text)[1]:
        if kind == "assign":
            start = BASE[kind].match(text, start).start(1)
            if is_call(text, end):
                continue
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_secrets(text: Column) -> Column:
    """The text with its secrets replaced; null for a null text."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if t is None else mask(t) for t in texts], dtype=object)

    return run(text)
