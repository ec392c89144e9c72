"""Personal data in texts, found by anchor expansion.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs,
digits, URL schemes and words that announce an account.  At each anchor a local
parser expands to both sides, fixes the borders and validates the value.

Kinds always found: ``email``, ``ip`` (four numbers up to 255), ``card`` (14 to 19
digits with a valid Luhn sum) and ``phone`` (international, 10 to 15 digits).
Kinds that need a cue: ``login`` (user details inside a URL), ``iban`` (valid
checksum) and ``account`` (a number after a word for "account").
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone", "login", "iban", "account")
BASE_KINDS = KINDS[:4]
ACCOUNT_CUES = ("account", "acct", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9]+")
_ADDRESS = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/?#@:]+:[^\s/?#@]+@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"iban[ :#]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])", re.I)
_ACCOUNT = re.compile(r"[a-z]+(?: (?:number|no|nr|num|id)\.?)?[ :#]{1,3}([0-9](?:[ -]?[0-9]){7,17})(?![0-9])", re.I | re.A)


class Span(NamedTuple):
    """A finding; start and end count code points, the end is exclusive."""

    start: int
    end: int
    kind: str


def luhn(digits: str) -> bool:
    """Whether the digits have a valid Luhn check sum."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _valid_iban(value: str) -> bool:
    value = value.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+0123456789":
        automaton.add_word(sign, (1, "digit" if sign.isdigit() else sign))
    automaton.add_word("://", (3, "scheme"))
    for cue in ("iban", *ACCOUNT_CUES):
        for form in (cue, cue.capitalize(), cue.upper()):
            automaton.add_word(form, (len(cue), "iban" if cue == "iban" else "account"))
    automaton.make_automaton()
    return automaton


class PersonalDataFinder:
    """Finds the spans of one text after another."""

    def __init__(self) -> None:
        self.anchors = _anchors()

    def find(self, text: str) -> list[Span]:
        """All spans, by start and then by the order of ``KINDS``.

        Spans of one kind never overlap: each begins at the leftmost place after the
        one before it and reaches as far as it can; what fails its check is passed over.
        """
        found: list[Span] = []
        past = dict.fromkeys(KINDS, 0)
        for last, (length, anchor) in self.anchors.iter(text):
            at = last + 1 - length
            if anchor == "digit":
                if at >= past["card"]:
                    self._card(text, at, past, found)
                if at >= past["ip"]:
                    self._address(text, at, past, found)
            elif anchor == "@":
                self._email(text, at, past, found)
            elif anchor == "+":
                match = _PHONE.match(text, at)
                if match and 10 <= sum(map(str.isdigit, match[0])) <= 15:
                    found.append(Span(at, match.end(), "phone"))
            else:
                self._cued(text, at, anchor, past, found)
        return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))

    @staticmethod
    def _card(text: str, at: int, past: dict[str, int], found: list[Span]) -> None:
        match = _DIGITS.match(text, at)
        if match:
            past["card"] = match.end()
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(at, match.end(), "card"))

    @staticmethod
    def _address(text: str, at: int, past: dict[str, int], found: list[Span]) -> None:
        run = _NUMBERS.match(text, at)
        match = _ADDRESS.match(text, at) if text.startswith(".", run.end()) else None
        past["ip"] = match.end() if match else run.end()
        if match and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            found.append(Span(at, match.end(), "ip"))

    @staticmethod
    def _email(text: str, at: int, past: dict[str, int], found: list[Span]) -> None:
        start = at
        while start > past["email"] and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            past["email"] = match.end()
            found.append(Span(start, match.end(), "email"))

    @staticmethod
    def _cued(text: str, at: int, anchor: str, past: dict[str, int], found: list[Span]) -> None:
        kind, parser, group = {"scheme": ("login", _LOGIN, 0), "iban": ("iban", _IBAN, 1),
                               "account": ("account", _ACCOUNT, 1)}[anchor]
        match = parser.match(text, at)
        if match and match.start(group) >= past[kind] and (kind != "iban" or _valid_iban(match[1])):
            past[kind] = match.end()
            found.append(Span(match.start(group), match.end(group), kind))


SPANS = "array<struct<start:long,end:long,kind:string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    finder = PersonalDataFinder()
    for batch in batches:
        spans = [[s._asdict() for s in finder.find(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS)], ["doc_id", "spans"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """The personal data of every text: doc_id and spans (start, end, kind).

    One row for each row of ``documents``, repeated rows included.  A null or
    empty text has an empty list.  Other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_found, f"doc_id {kind}, spans {SPANS}")
