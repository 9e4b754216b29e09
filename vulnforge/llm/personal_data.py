"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Kinds: ``email``, ``ip``, ``card`` (Luhn), ``phone`` and ``iban`` (mod-97).
The first four are reported whenever their pattern and checks hold; an IBAN
needs its checksum and country length.  The score starts from what the
checks prove and rises when a word that names the kind stands within
``CONTEXT_CHARS`` characters before the span.

A missing text counts as empty and has no spans; repeated rows give repeated
results; other columns of the input are ignored.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnforge.llm.spans import SPAN_TYPE, digest_columns
from vulnforge.llm.texts import map_texts, read_table

KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 60
CONTEXT_GAIN = 0.3
START_SCORES = {"email": 0.7, "ip": 0.5, "card": 0.6, "phone": 0.5, "iban": 0.7}
CONTEXT_WORDS = {
    "email": re.compile(r"(?i)e-?mail|contact|correo|courriel"),
    "ip": re.compile(r"(?i)\bip\b|address|host|server"),
    "card": re.compile(r"(?i)card|visa|credit|debit|karte|carte|tarjeta"),
    "phone": re.compile(r"(?i)phone|call|tel\b|mobile|fax"),
    "iban": re.compile(r"(?i)iban|account|bank|konto|compte|cuenta"),
}
# Lengths of account numbers (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BI": 27, "BR": 29, "BY": 28,
    "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18,
    "FK": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22,
    "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18,
    "NO": 15, "OM": 23, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24, "SC": 31,
    "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28, "TL": 23, "TN": 24, "TR": 26, "UA": 29,
    "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN_HEAD = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")


@cache
def _iban_of(length: int) -> re.Pattern[str]:
    """Exactly so many characters, with or without a space after every fourth."""
    groups, rest = divmod(length - 4, 4)
    last = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return re.compile(rf"[A-Z0-9]{{4}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{last}(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    turned = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in turned)) % 97 == 1


def emails(text: str) -> list[tuple[int, int]]:
    """Every address; the part before each @ is read backwards, so long runs stay linear."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            found.append((start, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    return found


def ip_addresses(text: str) -> list[tuple[int, int]]:
    """Each run of dotted numbers, read four numbers at a time."""
    found = []
    for run in _DOTTED.finditer(text):
        at, parts = run.start(), run[0].split(".")
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found.append((at, end))
            at = end + 1
    return found


def cards(text: str) -> list[tuple[int, int]]:
    found = []
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(m.span())
    return found


def phones(text: str) -> list[tuple[int, int]]:
    if "+" not in text:
        return []
    return [m.span() for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]


def accounts(text: str) -> list[tuple[int, int]]:
    """Account numbers of their country's length, whatever stands behind them."""
    found, free = [], 0
    for head in _IBAN_HEAD.finditer(text):
        length = IBAN_LENGTHS.get(head[0][:2])
        match = _iban_of(length).match(text, head.start()) if length and head.start() >= free else None
        if match and mod97(match[0].replace(" ", "")):
            found.append(match.span())
            free = match.end()
    return found


FINDERS = {"email": emails, "ip": ip_addresses, "card": cards, "phone": phones, "iban": accounts}


def find_personal_data(text: str) -> list[tuple[str, int, int, str, float, bool]]:
    """(kind, start, end, value, score, base) of every span, by start, then kind in the order of ``FINDERS``."""
    found = []
    for rank, (kind, finder) in enumerate(FINDERS.items()):
        for start, end in finder(text):
            named = CONTEXT_WORDS[kind].search(text, max(0, start - CONTEXT_CHARS), start)
            score = START_SCORES[kind] + (CONTEXT_GAIN if named else 0.0)
            found.append((start, rank, kind, end, score))
    return [(kind, start, end, text[start:end], score, kind in KINDS) for start, _, kind, end, score in sorted(found)]


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, the array of spans with value and score, for every document."""
    return map_texts(docs, "doc_id", "text", lambda t: (find_personal_data(t),), f"found {SPAN_TYPE}")


def personal_data_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document, and the score of each span in the same order."""
    found = personal_data(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *digest_columns("found", KINDS), F.col("found.score").alias("scores"))
