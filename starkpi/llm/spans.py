"""Find every match of a pattern in a text together with its place, inside one projection.

Spark's regular expression functions return matched strings without positions. Here the text is
also split at the same matches, so the lengths of pieces and matches add up to exact offsets in
code points. The result is an array of spans ``(start, rank, end, kind, score)`` that sorts by
start, then by the rank of the kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What stands between the members of a list: no words but "and" or "or".
LIST_GAP = r"(?i)^[^\p{L}]{0,20}+(?:(?:and|or|und|oder|et|ou|y|o)(?!\p{L})[^\p{L}]{0,20}+)?$"

SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"
SPAN_TYPE = f"array<{SPAN}>"

BLOCK_ITEMS = 64


def no_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(SPAN_TYPE)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body).getItem(0)


def scan(items: Column, carry: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """What a pass over ``items`` puts out, as an array of ``kind``.

    ``step(carry, item)`` returns a struct of the next ``carry`` and the array ``out`` of what the item adds.
    Appending to an array copies it, so results are gathered in short blocks that are joined at the end:
    the time grows with the number of items, not with its square.
    """
    def one(state: Column, item: Column) -> Column:
        return bind(
            step(state["carry"], item),
            lambda new: F.struct(new["carry"].alias("carry"), F.concat(state["out"], new["out"]).alias("out")),
        )

    def blocks(items: Column) -> Column:
        def block(state: Column, number: Column) -> Column:
            start = F.struct(state["carry"].alias("carry"), F.array().cast(f"array<{kind}>").alias("out"))
            return bind(
                F.aggregate(F.slice(items, number * BLOCK_ITEMS + 1, F.lit(BLOCK_ITEMS)), start, one),
                lambda done: F.struct(done["carry"].alias("carry"), F.concat(state["out"], F.array(done["out"])).alias("out")),
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK_ITEMS).cast("int")),
            F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("out")),
            block,
            lambda state: F.flatten(state["out"]),
        )

    return bind(items, blocks)


def find_spans(
    text: Column,
    pattern: str,
    kind: str,
    rank: int,
    score: Callable[[Column, Column], Column],
) -> Column:
    """Spans of the leftmost non-overlapping matches of ``pattern`` that get a score.

    ``score(hit, before)`` sees the matched string and the text between the previous match and
    this one; members of a list all see the text before its first one. Matches for which it returns
    NULL are dropped. Texts without a match cost one scan.
    """

    def step(carry: Column, pair: Column) -> Column:
        start = carry["pos"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.when(pair["gap"].rlike(LIST_GAP), carry["before"]).otherwise(pair["gap"])
        span = lambda value: F.array(
            F.struct(
                start.alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                value.cast("double").alias("score"),
            )
        ).cast(SPAN_TYPE)
        return bind(
            before,
            lambda text: F.struct(
                F.struct(end.alias("pos"), text.alias("before")).alias("carry"),
                bind(score(pair["hit"], text), lambda s: F.when(s.isNull(), no_spans()).otherwise(span(s))).alias("out"),
            ),
        )

    # The text after the last match has no hit.
    pairs = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")),
    )
    matched = F.filter(pairs, lambda pair: pair["hit"].isNotNull())
    found = scan(matched, F.struct(F.lit(0).alias("pos"), F.lit("").alias("before")), step, SPAN)
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    """The spans whose kind is listed."""
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
