"""Secrets in texts: single credentials, and weak parts that only count when they belong together.

Assigned secrets, access identifiers and long hexadecimal strings are reported by themselves. Three
weak signs are collected too: bare 40-character keys, short assigned passwords, and endpoints. They
are reported only when complementary parts stand in the same scope, a stretch of ``scope``
characters: a weak secret needs an access identifier or an endpoint near it, an endpoint needs both
an identifier and a secret. Parts are matched by an interval join inside each document: the sorted
parts are swept once forwards and once backwards, each part seeing the nearest part of every role.

Defined results: a NULL text counts as empty; an empty text has no spans; rows are independent, so
repeated rows give repeated results; other columns are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.llm.spans import bind, find_spans, scan

BASE_KINDS = ["assign", "access", "hex"]
SCOPE_CHARS = 300

NAMES = "password|passwd|secret|token|api_?key"
ASSIGN = rf"""(?i:{NAMES})["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]++"""
ASSIGN_VALUE = rf"""^(?i:{NAMES})["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)$"""
ACCESS = "AKIA[A-Z0-9]{14,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{16,}+"
BARE_KEY = "(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"
ENDPOINT = r"(?<![A-Za-z])(?:https?|jdbc:[a-z]++|postgres|mysql|redis|amqp)://[^\x20\x09-\x0D\"'<>]++"

# What each kind contributes to a credential.
IDENTIFIERS = ["access"]
SECRETS = ["assign", "hex", "short_assign", "bare_key"]
ENDPOINTS = ["endpoint"]


def _value(hit: Column) -> Column:
    return F.length(F.regexp_extract(hit, ASSIGN_VALUE, 1))


def _nearest(parts: Column, backwards: bool) -> Column:
    """For each part in order, the edge of the last part of each role met before it."""
    far = F.lit(1 << 30) if backwards else F.lit(-(1 << 30))
    edge = "start" if backwards else "end"

    def step(seen: Column, part: Column) -> Column:
        role = lambda kinds, old: F.when(part["kind"].isin(kinds), part[edge]).otherwise(old)
        now = F.struct(
            role(IDENTIFIERS, seen["id"]).alias("id"),
            role(SECRETS, seen["secret"]).alias("secret"),
            role(ENDPOINTS, seen["endpoint"]).alias("endpoint"),
        )
        return F.struct(now.alias("carry"), F.array(seen).alias("out"))

    nothing = F.struct(far.alias("id"), far.alias("secret"), far.alias("endpoint"))
    return scan(F.reverse(parts) if backwards else parts, nothing, step, "struct<id:int,secret:int,endpoint:int>")


def _linked(parts: Column, scope: int) -> Column:
    """The parts that stand by themselves, and the weak ones whose complements are in scope."""

    def keep(joined: Column) -> Column:
        part, before, after = joined["part"], joined["before"], joined["after"]
        near = lambda role: (part["start"] - before[role] <= scope) | (after[role] - part["end"] <= scope)
        return (
            part["kind"].isin(BASE_KINDS)
            | (part["kind"].isin(SECRETS) & (near("id") | near("endpoint")))
            | (part["kind"].isin(ENDPOINTS) & near("id") & near("secret"))
        )

    joined = F.zip_with(
        parts,
        F.zip_with(
            _nearest(parts, False),
            F.reverse(_nearest(parts, True)),
            lambda before, after: F.struct(before.alias("before"), after.alias("after")),
        ),
        lambda part, near: F.struct(part.alias("part"), near["before"].alias("before"), near["after"].alias("after")),
    )
    return F.transform(F.filter(joined, keep), lambda row: row["part"])


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets", scope: int = SCOPE_CHARS) -> DataFrame:
    """``docs`` with an array of secret spans, sorted by start and then by kind, in column ``into``."""
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    always = lambda value: lambda hit, before: F.lit(value)
    found = [
        find_spans(body, ASSIGN, "assign", 0, lambda hit, before: F.when(_value(hit) >= 12, F.lit(0.9))),
        find_spans(body, ACCESS, "access", 1, always(0.9)),
        find_spans(body, HEX, "hex", 2, always(0.6)),
        find_spans(body, ASSIGN, "short_assign", 3, lambda hit, before: F.when(_value(hit).between(6, 11), F.lit(0.4))),
        find_spans(body, BARE_KEY, "bare_key", 4, always(0.4)),
        find_spans(body, ENDPOINT, "endpoint", 5, always(0.2)),
    ]
    parts = F.sort_array(F.concat(*found))
    return docs.withColumn(into, bind(parts, lambda p: F.when(F.size(p) == 0, p).otherwise(_linked(p, scope))))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``; overlapping spans are replaced once.

    Texts without secrets, NULL ones included, stay as they are.
    """
    spans = "_secret_spans"

    body = F.col(f"`{text}`")

    def step(pos: Column, span: Column) -> Column:
        piece = F.substring(body, pos + 1, span["start"] - pos)
        return F.struct(
            F.greatest(pos, span["end"]).alias("carry"),
            F.when(span["start"] >= pos, F.array(piece, F.lit(mark))).otherwise(F.array().cast("array<string>")).alias("out"),
        )

    end = F.array_max(F.transform(spans, lambda span: span["end"]))
    redacted = F.concat(F.array_join(scan(F.col(spans), F.lit(0), step, "string"), ""), F.substring(body, end + 1, F.length(body)))
    found = find_secrets(docs, text, spans)
    return found.withColumn(text, F.when(F.size(spans) > 0, redacted).otherwise(body)).drop(spans)
