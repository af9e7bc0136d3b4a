"""Personal data in texts: addresses, card and phone numbers, written plainly or in disguise.

Plain matches are found in the text as it stands. Disguised ones are found
after a cascade of transducers has rewritten the text: look-alike characters to
ASCII, words for digits and "at" / "dot" to what they stand for, and letters
that pose as digits. Every transducer records which piece of its input each
rewritten piece came from, so a span of the normalised text is projected back
through the cascade to characters of the source.

A disguised match counts only if it holds a rewritten piece. It may not overlap
a plain match, except that an e-mail address may extend one ("ann (dot)
lee@example.com"). A bare " at " stands for @ only before a domain whose last
dot is disguised too and ends in a common top-level domain, since prose is full
of "look at example.com".

Defined results: null text counts as empty; offsets are code points, with the
end exclusive; long runs of any character take linear time; repeated rows each
give a row; extra columns are ignored.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, which keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int]


def emails(text: str) -> list[Span]:
    """Leftmost addresses, found from each @ outwards."""
    spans, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            spans.append((start, end))
        at = text.find("@", at + 1)
    return spans


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in match if c not in " -"] if len(match) < 40 else []
    doubled = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + doubled) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(c.isdigit() for c in match) <= 15


def find_plain(text: str) -> dict[str, list[Span]]:
    """Spans of each kind; a match that fails its check is passed over whole."""
    found = {"email": emails(text)}
    for kind, pattern, valid in (("ip", _IP, _is_ip), ("card", _CARD, _is_card), ("phone", _PHONE, _is_phone)):
        found[kind] = [m.span() for m in pattern.finditer(text) if valid(m.group())]
    return found


# -- the transducers ---------------------------------------------------------

# Letters of other scripts that look like the ASCII letter below them, and look-alike punctuation.
_LIKE_LETTERS = ("АВЕЅІЈКМНОРСТУХаеѕіјорсухһԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧοιν" "‐‑‒–—−․。",
                 "ABESIJKMHOPCTYXaesijopcyxhdqw" "ABEZHIKMNOPTYXoiv" "------..")
_INVISIBLE = "­​‌‍⁠﻿"
_STYLES = ("<wide>", "<narrow>", "<small>", "<font>", "<circle>", "<noBreak>")

_DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve") for digit, word in enumerate(words.split())}
_COMMON_DOMAINS = "com org net edu gov info biz io eu uk us ca au ch de fr es nl pl pt se ru cn jp br mx"


@cache
def _ascii_forms() -> dict[str, str]:
    """Characters that stand for one ASCII character; invisible ones stand for none."""
    forms = dict(zip(*_LIKE_LETTERS)) | dict.fromkeys(_INVISIBLE, "")
    for char in map(chr, range(0x80, 0x20000)):
        digit = unicodedata.decimal(char, None)
        plain = str(digit) if digit is not None else unicodedata.normalize("NFKC", char)
        if len(plain) == 1 and plain.isascii() and (
                digit is not None or unicodedata.decomposition(char).startswith(_STYLES)):
            forms.setdefault(char, plain)
    return forms


def _either(words) -> str:
    return "|".join(sorted(map(re.escape, words), key=len, reverse=True))


Writer = Callable[[re.Match], tuple[int, str]]  # where in the match the replaced piece starts, and what replaces it


@cache
def _cascade() -> list[tuple[re.Pattern, Writer]]:
    """The patterns in the order they are applied to lower-cased text.

    Each begins with a plain set of characters, by which the search skips most of a text.
    """
    forms = _ascii_forms()
    styled = "\U0001d400-\U0001d7ff\U0001f100-\U0001f1ff"
    letters = re.compile(f"[{re.escape(''.join(c for c in forms if c < chr(0x10000)))}{styled}]")

    blank, gap = r"\s{1,3}", r"\s{0,3}"
    dot_word, digit = "dot|punkt|point|punto", f"(?:{_either(_DIGIT_WORDS)})"
    dot = rf"(?:{gap}[\[({{<]{gap}(?:{dot_word}|\.){gap}[\])}}>]{gap}|{blank}(?:{dot_word}){blank})"
    domain = rf"[a-z0-9-]+(?:(?:{dot}|\.)[a-z0-9-]+)*?{dot}(?:{_either(_COMMON_DOMAINS.split())})\b"
    opened = r"(?:(?<=\s)\s{0,2}[\[({<]|(?<=[\[({<]))" + gap
    item = rf"(?:{digit}\b|[0-9]{{1,4}}(?![0-9]))"
    words = re.compile(
        r"[\s(\[{<&:]"
        rf"(?:(?P<number>(?:plus{blank})?{digit}\b(?:(?:{dot}|[\s-]{{1,3}}){item})*|plus{blank}(?=[0-9]))"
        rf"|(?P<at>{opened}(?:at|arroba|arobase|@){gap}[\])}}>]{gap}|(?<=&)\#64;"
        rf"|(?<=\s)\s{{0,2}}(?:at|arroba|arobase){blank}(?={domain}))"
        rf"|(?P<dot>{opened}(?:{dot_word}|\.){gap}[\])}}>]{gap}|(?<=&)\#46;|(?<=\s)\s{{0,2}}(?:{dot_word}){blank}))")
    parts = re.compile(rf"({digit})\b|([0-9]+)|(plus)|({dot_word}|\.)")

    def word(match: re.Match) -> tuple[int, str]:
        if match["number"]:
            return match.start("number"), "".join(
                _DIGIT_WORDS[d] if d else n or ("+" if plus else ".")
                for d, n, plus, _ in parts.findall(match["number"]))
        return match.start(), "@" if match["at"] else "."

    def number(match: re.Match) -> tuple[int, str]:
        found, before = match.group(), match.string[max(0, match.start() - 2):match.start()]
        posing = re.search("[0-9]", found) or (len(found) == 1 and re.fullmatch(r"[0-9oil]\.", before))
        return match.start(), found.translate(_POSING_DIGITS) if posing else found

    # A whole word of digits and of letters that pose as digits.
    mixed = re.compile(r"[0-9oil](?<![^\W_].)[0-9oil]*+(?![^\W_])")
    return [(letters, lambda m: (m.start(), forms.get(m.group(), m.group()))), (words, word), (mixed, number)]


_POSING_DIGITS = str.maketrans("oil", "011")

Edit = tuple[int, int, int, int]  # start and end of what was written, start and end of what it stands for


def rewrite(text: str, pattern: re.Pattern, written: Writer) -> tuple[str, list[Edit]]:
    """The text with every match replaced, and the edits in order."""
    pieces, edits, done, size = [], [], 0, 0
    for match in pattern.finditer(text):
        start, new = written(match)
        end = match.end()
        if new != text[start:end]:
            size += start - done
            pieces += (text[done:start], new)
            edits.append((size, size + len(new), start, end))
            size, done = size + len(new), end
    return ("".join([*pieces, text[done:]]), edits) if edits else (text, edits)


def project(span: Span, edits: list[Edit]) -> tuple[Span, bool]:
    """What a span of rewritten text stands for, and whether it holds an edited piece."""
    def before(position: int) -> int:
        return bisect_right(edits, position, key=lambda e: e[0]) - 1

    first, last = before(span[0]), before(span[1] - 1)
    start, end = span
    if first >= 0:
        new_start, new_end, old_start, old_end = edits[first]
        start = old_start if start < new_end else old_end + start - new_end
    if last >= 0:
        _, new_end, _, old_end = edits[last]
        end = old_end + max(0, end - new_end)
    return (start, end), last > first or (first >= 0 and span[0] < edits[first][1])


def find_disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that only the normalised text shows."""
    # The one letter that gets longer in lower case is replaced, so that offsets stay. The first
    # character lets a word at the start of the text have one before it.
    layers, normalised = [], "\n" + text.replace("İ", "I").lower()
    for pattern, written in _cascade():
        normalised, edits = rewrite(normalised, pattern, written)
        if edits:
            layers.append(edits)
    if not layers:
        return {}
    found: dict[str, list[Span]] = {}
    for kind, spans in find_plain(normalised).items():
        for span in spans:
            disguised = False
            for edits in reversed(layers):
                span, edited = project(span, edits)
                disguised |= edited
            if disguised:
                start, end = _trimmed(text, (max(0, span[0] - 1), span[1] - 1))
                over = [(k, s) for k, spans in plain.items() for s in _overlapping(spans, start, end)]
                if all(kind == "email" == k and start <= s[0] and s[1] <= end and s != (start, end) for k, s in over):
                    found.setdefault(kind, []).append((start, end))
    return found


def _overlapping(spans: list[Span], start: int, end: int) -> Iterator[Span]:
    """Those of the ordered spans that share a character with start to end."""
    i = bisect_left(spans, (end,)) - 1
    while i >= 0 and spans[i][1] > start:
        yield spans[i]
        i -= 1


def _trimmed(text: str, span: Span) -> Span:
    """The span without white space at its ends, which belongs to no identifier."""
    start, end = span
    while end > start and text[end - 1].isspace():
        end -= 1
    while end > start and text[start].isspace():
        start += 1
    return start, end


def find(text: str | None) -> list[tuple[str, int, int, bool]]:
    """``kind``, ``start``, ``end`` and whether it is disguised, of all personal data, by kind and start."""
    text = text or ""
    plain = find_plain(text)
    disguised = find_disguised(text, plain)
    return [(kind, *span, hidden) for kind in KINDS for span, hidden in sorted(
        [(s, False) for s in plain[kind]] + [(s, True) for s in disguised.get(kind, ())])]


def find_in_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (``kind``, ``start``, ``end``, ``disguised``) of every document."""
    fields = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "disguised"), s)) for s in find(text.as_py())]
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(fields))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        per_batch, "doc_id long, spans array<struct<kind:string, start:long, end:long, disguised:boolean>>")
