"""Personal data in texts, also where it is disguised.

Four kinds are found: e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers. Each text is searched twice: as it
stands, and after transducers have undone common disguises:

* homoglyphs: full-width forms, digits of other scripts, Cyrillic and Greek
  letters that look Latin, and invisible characters between letters;
* "at" and "dot" in brackets, or as plain words between the parts of an
  address;
* digits spelled out, also among numerals, and "dot" between numbers. The
  text is searched before and after this step, so that a number followed by
  a word like "one" is found too.

Every character of the normalised text remembers which source characters it
came from, so what is found there is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from bisect import bisect, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")

_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
# Cyrillic and Greek letters and the Latin letters that they look like.
_LOOKALIKES = dict(zip("аеорсухіјѕԁԛԝАВЕКМНОРСТХІЈЅαονρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwABEKMHOPCTXIJSaovpABEZHIKMNOPTYX", strict=True))
_INVISIBLE = "­​‌‍⁠﻿"

_ODD = re.compile(f"[{''.join(_LOOKALIKES)}{_INVISIBLE}！-～]|(?![0-9])\\d")
_DIGIT = "|".join(_DIGITS)
_GAP = r"[\s().-]++"
_NUMBERS = re.compile(rf"\b(?:plus[\s-]++)?(?:{_DIGIT}|[0-9]++)\b(?:(?:\s++dot\s++|{_GAP})(?:{_DIGIT}|[0-9]++)\b)*", re.I)
_NUMBER_PART = re.compile(rf"plus|dot|{_DIGIT}|[0-9]+", re.I)
_BRACKETED = re.compile(r"\s{0,3}(?:\(\s?(at|dot)\s?\)|\[\s?(at|dot)\s?\]|\{\s?(at|dot)\s?\}|<\s?(at|dot)\s?>)\s{0,3}", re.I)
_PLAIN = re.compile(r"(?<= )(?:at|dot)(?= )", re.I)
# Endings that tell an address from a sentence, also with a plain "." before them.
_ENDINGS = "com net org edu gov info io co uk de fr es eu"
# After "dot" as a word any two letters may be a country's ending. Those that are English words too count only where the clause ends.
_WORDS = "am an as at be by do go he if in is it me my no of on or so to up us we"
# Words that point at a dot: "look at the dot in ..." names no host.
_POINTERS = "a an any each every her his its my no our some that the their this which your"
_PLAIN_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?:@| at (?!(?:{_POINTERS.replace(' ', '|')}) dot ))[A-Za-z0-9-]+(?:(?: dot |\.)[A-Za-z0-9-]+)*"
    rf"(?:(?: dot |\.)(?:{_ENDINGS.replace(' ', '|')})"
    rf"| dot (?:(?!(?:{_WORDS.replace(' ', '|')})\b)[a-z]{{2}}|[a-z]{{2}}(?=\s*(?:[.,;:!?)]|\Z))))\b", re.I
)
# Every text that the transducers below can change in a way that matters has one of these.
_SIGNS = re.compile(
    rf"\bdot\b|[(\[{{<]\s?at\s?[)\]}}>]| at [a-z0-9-]++\.|\b(?:{_DIGIT}|plus){_GAP}(?:{_DIGIT}|[0-9])|[0-9]{_GAP}(?:{_DIGIT})\b", re.I
)

Span = tuple[int, int, str]
Places = tuple[array, array]  # where the source of each character starts and ends


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_plain(text: str) -> list[Span]:
    """(start, end, kind) of everything that is written openly, ends exclusive.

    Matches of one kind don't overlap; a match that fails its test (parts
    over 255, wrong length or check digit) is dropped as a whole.
    """
    if not _ANY.search(text):
        return []
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, done, "email"))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part) < 4 or len(part.lstrip("0")) < 4 for part in m[0].split(".")) and all(int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            spans.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((*m.span(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((*m.span(), "phone"))
    return spans


def _rewrite(text: str, source: Places, edits: list[tuple[int, int, str]]) -> tuple[str, Places]:
    """Replace (start, end, new) stretches; each new character comes from the whole stretch."""
    if not edits:
        return text, source
    parts, starts, ends, done = [], array("q"), array("q"), 0
    for start, end, new in edits:
        parts += (text[done:start], new)
        starts += source[0][done:start] + source[0][start : start + 1] * len(new)
        ends += source[1][done:start] + source[1][end - 1 : end] * len(new)
        done = end
    return "".join([*parts, text[done:]]), (starts + source[0][done:], ends + source[1][done:])


def _plain_letter(c: str) -> str:
    if c in _INVISIBLE:
        return ""
    if "！" <= c <= "～":  # full-width forms stand in the order of ASCII
        return chr(ord(c) - 0xFEE0)
    return _LOOKALIKES.get(c) or str(unicodedata.digit(c, c))


def normalise(text: str) -> tuple[str, Places]:
    """The text with plain letters and addresses, and the source range of each of its characters."""
    source = array("q", range(len(text))), array("q", range(1, len(text) + 1))
    text, source = _rewrite(text, source, [(m.start(), m.end(), _plain_letter(m[0])) for m in _ODD.finditer(text)])
    signs = {"at": "@", "dot": "."}
    text, source = _rewrite(text, source, [(m.start(), m.end(), signs[next(filter(None, m.groups())).lower()]) for m in _BRACKETED.finditer(text)])
    edits = []
    for address in _PLAIN_ADDRESS.finditer(text):
        edits += [(m.start() - 1, m.end() + 1, signs[m[0].lower()]) for m in _PLAIN.finditer(text, *address.span())]
    return _rewrite(text, source, edits)


def write_numerals(text: str, source: Places) -> tuple[str, Places]:
    """Numbers in words as numerals. Single digits are joined; other gaps stay, as openly written numbers may have them."""
    edits = []
    for run in _NUMBERS.finditer(text):
        parts = list(_NUMBER_PART.finditer(text, *run.span()))
        if len(parts) == 1 or all(part[0].isdecimal() for part in parts):
            continue
        new = [{"plus": "+", "dot": "."}.get(part[0].lower()) or _DIGITS.get(part[0].lower(), part[0]) for part in parts]
        for k, part in enumerate(parts):
            edits.append((*part.span(), new[k]))
            if k + 1 < len(parts):
                gap = text[part.end() : parts[k + 1].start()]
                digits = len(new[k]) == len(new[k + 1]) == 1 and not gap.replace("-", "").strip()
                if digits or new[k] in "+." or new[k + 1] == ".":
                    edits.append((part.end(), parts[k + 1].start(), ""))
    return _rewrite(text, source, edits)


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Spans of the source text that only show after normalising, none over a plain one of its kind."""
    if not (_ODD.search(text) or _SIGNS.search(text)):
        return []
    clear = normalise(text)
    spans: list[Span] = []
    known = {kind: sorted((a, b) for a, b, k in plain if k == kind) for kind in KINDS}
    for clear, (starts, ends) in (clear, write_numerals(*clear)):
        for start, end, kind in find_plain(clear):
            low, high, taken = starts[start], ends[end - 1], known[kind]
            next_one = bisect(taken, (low, low))
            if (next_one == 0 or taken[next_one - 1][1] <= low) and (next_one == len(taken) or taken[next_one][0] >= high):
                insort(taken, (low, high))
                spans.append((low, high, kind))
    return spans


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("disguised", pa.bool_())])
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            plain = find_plain(text)
            found = [(*s, False) for s in plain] + [(*s, True) for s in find_disguised(text, plain)]
            found.sort(key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
            rows.append([dict(zip(("start", "end", "kind", "disguised"), s)) for s in found])
        yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans (start, end, kind, disguised) of each document, in code points, by start.

    Documents are searched whole and on their own, without a shuffle. A
    null or empty text has no spans; repeated rows each get theirs.
    """
    schema = "doc_id long, spans array<struct<start: bigint, end: bigint, kind: string, disguised: boolean>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{path}/documents.parquet"))
    plain = F.filter("spans", lambda s: ~s.disguised)
    return found.select(
        "doc_id",
        *[F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
