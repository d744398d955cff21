"""Finding personal data in texts by weak supervision, with DataFrame functions only.

Four kinds have exact definitions and are always reported: e-mail addresses, IP
addresses, payment card numbers with a valid check digit, and international telephone
numbers. Further candidates (other long numbers, and pairs of capitalised words that may
be names) are judged by labelers: one knows layouts, one looks up lists (card issuers,
given names), one reads the words before. Labelers vote yes, no or nothing. Expectation
maximisation over the counts of all vote patterns in the corpus estimates how reliable
each labeler is, and its posteriors train the logistic classifier that decides.

There are at most a few hundred vote patterns at any corpus size, so they are the only
thing that reaches the driver. A null or empty text has no spans. Rows are treated one by
one: repeated rows give repeated results, and columns besides the id and text are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.scratch import materialize

# A run of characters is entered at its first character, or where the previous match
# ended: any other start inside the run would fail in the same way, only more slowly.
_WORD, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
BASE_KINDS = {
    "email": rf"(?:(?<!{_WORD})|\G){_WORD}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9])++",
}
# A text without this character cannot hold the kind.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

NUMBER = r"(?<![\p{L}0-9_.@+-])(?:\((?=[0-9]{2,5}\)))?[0-9](?:(?:\) |[ ()-])?[0-9]){6,18}+(?![\p{L}0-9_@])"
# Titles and other words before a name, which are no part of it.
TITLES = "mr|mrs|ms|miss|dr|prof|professor|herr|herrn|frau|don|doña|sr|sra|señor|señora|mme|monsieur|madame"
BEFORE_NAMES = "name|contact|dear|signed|author|von|nombre|nom|hello|liebe|lieber|estimado|estimada|querido|querida|cher|chère"
_NO_TITLE = rf"(?!(?iu:{TITLES}|{BEFORE_NAMES})(?![\p{{L}}0-9_]))"

# Number layouts: grouped card, national identity number, national telephone number.
LAYOUTS = r"^([0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}|\([0-9]{3}\) ?[0-9]{3}[ -][0-9]{4})$"
# First digits of the card numbers of large issuers.
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
NUMBER_WORDS = (r"(?iu)(card|visa|tel|phone|call|mobile|fax|ssn|social security|passport|account|karte|telefon|konto|"
                r"tarjeta|teléfono|cuenta|carte|téléphone|compte)\W{0,4}(no|nr|number|num)?\W{0,4}$")
OTHER_NUMBER_WORDS = r"(?iu)(order|invoice|isbn|issn|version|page|item|sku|part|case|ticket|build|total)\W{0,4}(no|nr|number)?\W{0,4}$"
# Frequent given names in English, Spanish, French and German.
GIVEN_NAMES = ["Anna", "Carlos", "Carmen", "Claire", "Daniel", "David", "Elena", "Emily", "Emma", "Hans", "Isabel",
               "James", "Jean", "John", "José", "Juan", "Julia", "Karl", "Laura", "Lucas", "Luis", "Maria", "María",
               "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sophie", "Thomas", "William"]
# A capitalised word before a given name and a surname is no part of the name either.
_GIVEN = f"(?:{'|'.join(GIVEN_NAMES)})"
_NO_WORD = rf"(?!(?!{_GIVEN} )\p{{Lu}}\p{{Ll}}++ {_GIVEN} \p{{Lu}}\p{{Ll}})"
# The pair comes first, so that the lists are tried only where there is one.
NAME = (rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}}\p{{Ll}})(?<![\p{{L}}0-9_]){_NO_TITLE}{_NO_WORD}\p{{Lu}}\p{{Ll}}++ "
        rf"{_NO_TITLE}\p{{Lu}}\p{{Ll}}++(?![\p{{L}}0-9_])")
NAME_WORDS = rf"(?iu)(\b({TITLES})\.? |({BEFORE_NAMES}|de parte de)\W{{1,3}})$"
SENTENCE_START = r"(^|[.!?:\n]\s*)$"
CONTEXT_CHARS = 40


def _running(lengths: Column) -> Column:
    """Start and end of each match, from (characters before it since the last match, its characters)."""
    step = F.aggregate(
        lengths, F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("out")),
        lambda acc, x: F.struct(
            (acc["at"] + x["gap"] + x["size"]).alias("at"),
            F.concat(acc["out"], F.array(F.struct((acc["at"] + x["gap"]).alias("start"),
                                                  (acc["at"] + x["gap"] + x["size"]).alias("end")))).alias("out")))
    return step["out"]


BLOCK = 256


def _positions(lengths: Column) -> Column:
    """:func:`_running` by blocks, so that a text with very many matches costs no quadratic copying."""
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.size(lengths) / BLOCK).cast("int") - 1)),
                         lambda b: F.slice(lengths, b * BLOCK + 1, BLOCK))
    totals = F.transform(blocks, lambda b: F.struct(
        F.lit(0).alias("gap"), F.aggregate(b, F.lit(0), lambda t, x: t + x["gap"] + x["size"]).alias("size")))
    moved = F.zip_with(blocks, _running(totals), lambda b, at: F.transform(
        _running(b), lambda s: F.struct((s["start"] + at["start"]).alias("start"), (s["end"] + at["start"]).alias("end"))))
    return F.flatten(moved)


def search(text: Column, pattern: str, needs: str | None = None) -> tuple[Column, Column]:
    """All leftmost, non-overlapping matches and the texts between them: the two passes over the text."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needs:
        there = F.contains(text, F.lit(needs))
        between = F.when(there, between).otherwise(F.array(F.lit("")))
        found = F.when(there, found).otherwise(F.expr("cast(array() as array<string>)"))
    return between, found


def matches(between: Column, found: Column) -> Column:
    """What :func:`search` found: start, end (code points), value and the text just before."""
    gaps = F.slice(between, 1, F.size(found))
    lengths = F.zip_with(gaps, found, lambda g, m: F.struct(F.length(g).alias("gap"), F.length(m).alias("size")))
    texts = F.zip_with(gaps, found, lambda g, m: F.struct(m.alias("value"), F.right(g, F.lit(CONTEXT_CHARS)).alias("before")))
    out = F.zip_with(_positions(lengths), texts, lambda p, t: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), t["value"].alias("value"), t["before"].alias("before")))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")
    return F.when(F.size(found) > 0, out).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind")))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, "+").when(no, "-").otherwise("?")


def _number_votes(m: Column) -> Column:
    digits, value, before = _digits(m["value"]), m["value"], m["before"]
    card_long = F.length(digits).between(13, 19)
    return F.concat(F.lit("n"), _vote(value.rlike(LAYOUTS), ~card_long & value.rlike("^[0-9]+$")),
                    _vote(card_long & digits.rlike(ISSUERS), card_long & ~digits.rlike(ISSUERS)),
                    _vote(before.rlike(NUMBER_WORDS), before.rlike(OTHER_NUMBER_WORDS)))


def _name_votes(m: Column) -> Column:
    first = F.split_part(m["value"], F.lit(" "), F.lit(1))
    return F.concat(F.lit("p"), _vote(F.lit(False), m["before"].rlike(SENTENCE_START)),
                    _vote(first.isin(GIVEN_NAMES), ~first.isin(GIVEN_NAMES)),
                    _vote(m["before"].rlike(NAME_WORDS), F.lit(False)))


def _judged(found: Column, kind: str, rank: int, votes) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"),
                                                 m["end"].alias("end"), F.lit(kind).alias("kind"), votes(m).alias("votes")))


def reliabilities(counts: dict[str, int], steps: int = 50) -> tuple[dict[str, float], dict[tuple[str, int], float]]:
    """Expectation maximisation over vote patterns.

    Returns the probability that each pattern marks personal data, and for each kind and
    labeler how often its votes are right. A labeler is taken to do better than chance.
    """
    right = {(p[0], i): 0.8 for p in counts for i in range(3)}
    prior = {p[0]: 0.3 for p in counts}
    post: dict[str, float] = {}
    for _ in range(steps):
        for p in counts:
            yes, no = prior[p[0]], 1 - prior[p[0]]
            for i, v in enumerate(p[1:]):
                r = right[p[0], i]
                yes *= {"+": r, "-": 1 - r, "?": 1}[v]
                no *= {"+": 1 - r, "-": r, "?": 1}[v]
            post[p] = yes / (yes + no)
        for kind in prior:
            own = {p: n for p, n in counts.items() if p[0] == kind}
            prior[kind] = (1 + sum(n * post[p] for p, n in own.items())) / (4 + sum(own.values()))
            for i in range(3):
                ok = sum(n * (post[p] if p[i + 1] == "+" else 1 - post[p]) for p, n in own.items() if p[i + 1] != "?")
                cast = sum(n for p, n in own.items() if p[i + 1] != "?")
                right[kind, i] = min(0.99, max(0.55, (8 + ok) / (10 + cast)))
    return post, right


def train_classifier(counts: dict[str, int], post: dict[str, float], steps: int = 300, rate: float = 1.0,
                     decay: float = 1e-3) -> set[str]:
    """Logistic regression on the votes, with the posteriors as soft labels; the patterns it accepts."""
    features = {p: [p[0], *(f"{p[0]}{i}{v}" for i, v in enumerate(p[1:]) if v != "?")] for p in counts}
    weight = dict.fromkeys((f for fs in features.values() for f in fs), 0.0)
    total = sum(counts.values()) or 1

    def chance(fs: list[str]) -> float:
        return 1 / (1 + math.exp(-sum(weight.get(f, 0.0) for f in fs)))

    for _ in range(steps):
        slope = {f: -decay * w for f, w in weight.items()}
        for p, fs in features.items():
            miss = counts[p] / total * (post[p] - chance(fs))
            for f in fs:
                slope[f] += miss
        weight = {f: w + rate * slope[f] for f, w in weight.items()}
    return {p for p in counts if chance(features[p]) >= 0.5}


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row: the spans of personal data, those of the exact kinds apart from the judged ones."""
    body = F.coalesce(F.col(text), F.lit(""))
    patterns = BASE_KINDS | {"number": NUMBER, "name": NAME}
    # Searching is a step of its own, so that what follows reads its results and does not search again.
    searched = docs.select(F.col(key).alias("key"), *[c.alias(f"{k}_{part}") for k, p in patterns.items()
                           for part, c in zip(("between", "found"), search(body, p, NEEDS.get(k)))])
    placed = searched.select(F.col("key").alias(key), *[
        matches(F.col(f"{k}_between"), F.col(f"{k}_found")).alias(k) for k in patterns])

    def valid(kind: str) -> Column:
        return F.filter(kind, lambda m: _valid(kind, m["value"])).alias(kind)

    part_of_phone = r"\+[0-9][ ().0-9-]*$"
    other = F.filter("number", lambda m: ~m["before"].rlike(part_of_phone) & ~_valid("card", m["value"]))
    exact = placed.select(F.col(key), *map(valid, BASE_KINDS), other.alias("number"), "name")
    base = F.concat(*[_spans(F.col(k), k, i) for i, k in enumerate(BASE_KINDS)])
    judged = F.concat(_judged(F.col("number"), "number", 4, _number_votes), _judged(F.col("name"), "name", 5, _name_votes))
    found = materialize(exact.select(F.col(key), base.alias("base"), judged.alias("judged")))

    counts = {r["votes"]: r["count"] for r in found.select(F.explode("judged.votes").alias("votes"))
              .groupBy("votes").count().collect()}
    post, _ = reliabilities(counts)
    accepted = sorted(train_classifier(counts, post))
    kept = F.filter("judged", lambda s: s["votes"].isin(accepted)) if accepted else F.slice("judged", 1, 0)
    more = F.transform(kept, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rank", "end", "kind")]))
    return found.select(F.col(key), F.array_sort("base").alias("base"), F.array_sort(F.concat("base", more)).alias("spans"))
