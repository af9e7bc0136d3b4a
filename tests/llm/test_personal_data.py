"""Plain matches against the bare patterns, disguises against known spans. All data is made up for the tests."""

import hashlib
import random
import re

import pytest

from tillwise.llm import jobs, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plainly(text):
    found = {}
    for kind, pattern in PATTERNS.items():
        found[kind] = []
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found[kind].append(m.span())
    return found


def test_plain_matches_equal_the_patterns():
    rng = random.Random(5)
    for alphabet in ("ab@. _1", "01.", "0123456789 -", "+12() .-x", "a@b.c+1 -é"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 45)))
            assert personal_data.find_plain(text) == plainly(text), text


@pytest.mark.parametrize("text, kind, piece", [
    ("mail ann (dot) lee (at) example [dot] com now", "email", "ann (dot) lee (at) example [dot] com"),
    ("ann.lee at example dot com, thanks", "email", "ann.lee at example dot com"),
    ("İ ann (dot) lee@example.com", "email", "ann (dot) lee@example.com"),
    ("an аnn@exаmple.com x", "email", "аnn@exаmple.com"),
    ("a​nn@exam​ple.com", "email", "a​nn@exam​ple.com"),
    ("juan arroba ejemplo punto es", "email", "juan arroba ejemplo punto es"),
    ("one nine two dot one six eight dot one dot two", "ip", "one nine two dot one six eight dot one dot two"),
    ("see l92.168.O.1 here", "ip", "l92.168.O.1"),
    ("call plus one five five five one two three four five six", "phone",
     "plus one five five five one two three four five six"),
    ("４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),
    ("pay 4111 1111 1111 one one one one", "card", "4111 1111 1111 one one one one"),
])
def test_disguised_data_maps_back_to_the_source(text, kind, piece):
    hidden = [(k, text[start:end]) for k, start, end, disguised in personal_data.find(text) if disguised]
    assert hidden == [(kind, piece)]


@pytest.mark.parametrize("text", [
    None, "", "Look at example.com for more.", "Look at this dot on the map.", "We meet at noon. Then we go.",
    "One of two or three; four at six.", "Il est au point de partir.", "x" * 50_000, "1" * 50_000, " " * 50_000])
def test_prose_and_long_runs_have_no_personal_data(text):
    assert personal_data.find(text) == []


def test_plain_matches_stay_beside_disguised_ones():
    text = "10.0.0.1 and 10 dot 0 dot 0 dot 2; ann@example.com, ann at example dot com"
    found = personal_data.find(text)
    assert [(k, text[s:e], hidden) for k, s, e, hidden in found] == [
        ("email", "ann@example.com", False), ("email", "ann at example dot com", True),
        ("ip", "10.0.0.1", False), ("ip", "10 dot 0 dot 0 dot 2", True)]


def test_report_over_a_table(spark, scratch_dir):
    rows = [(1, "ann@example.com, bob at example dot com", 7), (2, None, 8), (2, None, 8), (None, "+1 555 123 4567", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, spans long").write.parquet(f"{scratch_dir}/documents.parquet")
    got = sorted((tuple(r) for r in jobs.personal_data_spans(spark, scratch_dir).collect()), key=repr)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got == sorted([
        (1, 1, 0, 0, 0, sha("email:0:15"), "email:0:15,email:17:39"), (2, 0, 0, 0, 0, sha(""), ""),
        (2, 0, 0, 0, 0, sha(""), ""), (None, 0, 0, 0, 1, sha("phone:0:15"), "phone:0:15")], key=repr)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_in_documents(empty).count() == 0
