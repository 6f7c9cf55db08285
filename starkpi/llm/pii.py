"""Personal data in texts: patterns propose spans, checks confirm them, context adjusts the score.

Everything is one Spark projection per row: no shuffle, no Python worker. Each kind has a pattern,
a validity check (address parts, digit counts, the Luhn and mod-97 checksums) and a base score that
rises when a word naming the kind stands shortly before the match. E-mail addresses, IP addresses,
payment cards and phone numbers are always reported once they are valid; account numbers and
national identity numbers are reported only if their score reaches ``min_score``.

Defined results: a NULL text counts as empty; an empty text has no spans; rows are independent, so
repeated rows give repeated results; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.llm.spans import bind, find_spans, no_spans

BASE_KINDS = ["email", "ip", "card", "phone"]

# Java patterns. The guards before the first character only stop the engine from retrying inside a
# run that has already failed, so that long runs stay linear; they do not change what matches.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
# A whole run of digits with single blanks or hyphens between them, holding 12 to 19 digits.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[A-Z0-9]{1,3})?+(?![A-Za-z0-9])"
NATIONAL_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"

IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
VALID_IP = rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"

# Words that name a kind when they stand within CONTEXT_CHARS characters before a match, or before the
# list that it belongs to.
CONTEXT_CHARS = 40
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": "address|server|host|client",
    "card": "card|visa|credit|debit|payment",
    "phone": "phone|call|mobile|tel|fax",
    "iban": "iban|account|bank|transfer",
    "national_id": "ssn|social security|national id|identity number",
}
CONTEXT_BONUS = 0.3


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _mod_97(hit: Column) -> Column:
    """Remainder of an account number read as digits, its first four characters moved to the end."""
    plain = F.regexp_replace(hit, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step)


def _scored(kind: str, base: float, valid, least: float = 0.0):
    """A scoring rule: NULL unless valid and at least ``least`` after the context bonus."""

    def score(hit: Column, before: Column) -> Column:
        near = F.lower(F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(CONTEXT[kind])
        value = F.when(near, F.lit(round(base + CONTEXT_BONUS, 2))).otherwise(F.lit(base))
        return F.when(valid(hit) & (value >= least), value)

    return score


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "pii", min_score: float = 0.6) -> DataFrame:
    """``docs`` with an array of scored spans, sorted by start and then by kind, in column ``into``."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))

    def phone(hit: Column) -> Column:
        return bind(F.length(_digits(hit)), lambda n: (n >= 9) & (n <= 15))

    rules = [
        ("email", EMAIL, "@", _scored("email", 0.7, lambda hit: F.lit(True))),
        ("ip", IP, ".", _scored("ip", 0.6, lambda hit: hit.rlike(VALID_IP))),
        ("card", CARD, "", _scored("card", 0.7, lambda hit: F.call_function("luhn_check", _digits(hit)))),
        ("phone", PHONE, "+", _scored("phone", 0.6, phone)),
        ("iban", IBAN, "", _scored("iban", 0.7, lambda hit: _mod_97(hit) == 1, min_score)),
        ("national_id", NATIONAL_ID, "-", _scored("national_id", 0.4, lambda hit: F.lit(True), min_score)),
    ]
    found = [
        F.when(body.contains(sign), find_spans(body, pattern, kind, rank, score)).otherwise(no_spans())
        if sign
        else find_spans(body, pattern, kind, rank, score)
        for rank, (kind, pattern, sign, score) in enumerate(rules)
    ]
    return docs.withColumn(into, F.sort_array(F.concat(*found)))
