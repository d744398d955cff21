"""Spans in texts against plain regular expressions (all personal data and secrets here are made up)."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from mercato.llm import personal_data, secret_scan, spans


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
}
SECRETS = {
    "assign": (r"(?ai:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
               lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def expected(text: str | None, kinds: dict) -> tuple:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if valid(m)]
    joined = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))
    return (*[sum(f[3] == k for f in found) for k in kinds], hashlib.sha256(joined.encode()).hexdigest()), joined


def random_texts(parts: list[str], n: int) -> list[str]:
    rng = random.Random(4)
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(n)]


PERSONAL_TEXTS = [
    None, "", " ", "Write to ann.b@mail.example.com, or call +1 (017) 555-7713!", "a@b.c_d@e.f@g.h", "😀é 10.0.0.255 256.1.1.1",
    "4539 1488 0343 6467 and 4539148803436468", "1.2.3.4.5.6.7.8.9", "x" * 50_000 + "@", "9" * 20_000, "+1" + " 2" * 9, "a@b" + ".c" * 9000,
    *random_texts(["a", "_", "@", ".", "1", "23", "255", " ", "-", "+", "(", ")", "4539148803436467", "b.c", "\n", "é", "😀"], 400)]
SECRET_TEXTS = [
    None, "", 'Password = "hunter2hunter2" token:short', "AKIA" + "A1" * 8, "AKIA123", "0123456789abcdef" * 2 + "g" + "a" * 31,
    "API_KEY='abcd+/12==' apikey : x.y.z.w.v", "toKen=ſecret=12345678", "a" * 60_000,
    *random_texts(["token", "Secret", "api_key", "=", ":", " ", '"', "'", "abcdef01", "AKIA", "B2B2B2", "\n", "é", ".", "0" * 16], 400)]


@pytest.mark.parametrize("kinds,texts,job", [
    (PERSONAL, PERSONAL_TEXTS, personal_data.find_personal_data), (SECRETS, SECRET_TEXTS, secret_scan.find_secrets)],
    ids=["personal", "secrets"])
def test_fixed_kinds_equal_the_plain_patterns(spark, documents, kinds, texts, job):
    rows = spans.digest(job(documents(enumerate(texts))), list(kinds)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want, joined = expected(texts[r["doc_id"]], kinds)
        assert tuple(r)[1:-1] == want, repr(texts[r["doc_id"]])[:200]
        assert set(filter(None, joined.split(","))) <= set(r["spans"].split(","))


def test_empty_tables(documents):
    empty = documents([])
    assert personal_data.find_personal_data(empty).count() == 0
    assert secret_scan.find_secrets(empty).count() == 0


def test_long_numbers_with_telling_words_are_added(documents):
    texts = [f"My phone number: 555-0{i:02d}-4567. Order number 98765{i:02d}43." for i in range(40)]
    rows = personal_data.find_personal_data(documents(enumerate(texts))).collect()
    found = [{texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]} for r in rows]
    assert all(f"555-0{r['doc_id']:02d}-4567" in f for r, f in zip(rows, found))
    assert not any(v.startswith("98765") for f in found for v in f)


def test_names_after_titles_and_area_codes_are_candidates(documents):
    # Names and numbers are made up for the test.
    told = ["Mr John Smith", "Dear Maria Lopez", "Herr Hans Weber", "Thanks Mrs Emma Stone", "Yesterday Peter Brown"]
    texts = [f"we saw {told[i % 5]} here, phone: (980) 555-62{i:02d}. It was in Green Valley then." for i in range(40)]
    for r in personal_data.find_personal_data(documents(enumerate(texts))).collect():
        i = r["doc_id"]
        found = {texts[i][s["start"]:s["end"]] for s in r["spans"]}
        assert found == {" ".join(told[i % 5].split()[-2:]), f"(980) 555-62{i:02d}"}


@pytest.mark.parametrize("line", [
    'client_secret: str = "{}"', 'client_secret: Union[str, None] = "{}"', 'client_secret: str | None = "{}"',
    "const dbPassword: string = '{}';", 'let token: &str = "{}";', "static TOKEN: &'static str = \"{}\";",
    'var apiSecret string = "{}"', 'apiSecret []byte = "{}"', 'String dbPassword = "{}";', 'const string dbPassword = "{}";',
    'char api_secret[] = "{}";', "DECLARE @password varchar(50) = '{}'", 'else: token = "{}"', 'seed = "{}"\nclient_secret: str = seed',
    'user: admin, password = "{}"', 'config["password"] = "{}"', '"password": "{}"'])
def test_secrets_in_typed_declarations(line):
    value = "Zx81kQ9-aa_77Tq"  # made up for the test
    assert secret_scan.mask(line.format(value)) == line.format("[secret]")
    assert value not in secret_scan.mask(f'client_secret: Optional[str] = "{value}"')


@pytest.mark.parametrize("line", [
    "<password>{}</password>", '<add key="ApiSecret" value="{}"/>', "Authorization: Bearer {}", "login --password {} --user ann",
    "'Authorization': 'Basic {}'"])
def test_secrets_in_other_notations(line):
    value = "Zx81kQ9-aa_77Tq"  # made up for the test
    assert secret_scan.mask(line.format(value)) == line.format("[secret]")


def test_secrets_in_parts_blocks_and_with_blanks():
    # All values are made up for the test.
    assert secret_scan.mask('client_secret = "Zx81k" + "Q9-aa_77Tq"') == 'client_secret = "[secret]" + "[secret]"'
    block = "a: 1\nprivate_key: |\n  Zx81kQ9aa77TqLmN\n  8rTq0PzYw3\nnext: 2\n"
    assert secret_scan.mask(block) == "a: 1\nprivate_key: |\n  [secret]\nnext: 2\n"
    assert secret_scan.mask('db_password = "my dog is 7 years!"') == 'db_password = "[secret]"'
    assert secret_scan.mask('passphrase: "correct horse battery"') == 'passphrase: "[secret]"'


@pytest.mark.parametrize("text", [
    'secret := os.Getenv("X")', "token = read_access_token(path)", "<p>password</p>", "use --password to log in --verbose now",
    'password: "please enter it again"', "notes: |\n  some text here\n  and more\n", "x -- secret things happen"])
def test_calls_and_prose_stay(text):
    assert secret_scan.mask(text) == text


def test_masking_rows_with_nulls_and_repeats(documents):
    rows = documents([(1, None), (2, "password=hunter2hunter2"), (2, "password=hunter2hunter2"), (3, "")])
    assert [r[0] for r in rows.select(secret_scan.mask_secrets(rows["text"])).collect()] == [None, "password=[secret]", "password=[secret]", ""]


def test_literals_reach_sensitive_names():
    text = 'seed = "Zx81kQ9-aa_77Tq"\nclient_secret = seed\npublic_key = "abcDEF12345ghiJKL"\nprivateKey: \'abcDEF12345ghiJKL\''
    named = [text[a:b] for a, _, b, k in secret_scan.find_spans(text)[1] if k == secret_scan.NAMED]
    assert named == ["Zx81kQ9-aa_77Tq", "abcDEF12345ghiJKL"] and text.index(named[1]) < text.rindex(named[1])
    assert secret_scan.mask('password = "hunter2hunter2"') == 'password = "[secret]"'
    assert secret_scan.mask("nothing here") == "nothing here"
