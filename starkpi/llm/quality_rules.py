"""Quality rules: a table of thresholds compiled into one Spark projection over text statistics.

The statistics (word and line counts, symbols, repeated lines and word windows, stop words) are
computed by built-in functions inside each row; the rule table then becomes one boolean column.
There is no shuffle, no Python worker, and no text is cut short.

Defined results: a NULL or empty text has zero words and fails the length rule; ratios with a zero
denominator are zero; the share of stop words is NULL, and passes, for texts in a language without a
list; repeated rows give repeated results; other columns are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkpi.llm.spans import bind

WORD = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5

# Frequent function words of the listed languages. Words of a text are compared in lower
# case and without the punctuation at their edges.
STOP_WORD_LANGUAGES = ["en", "es", "fr", "de"]
PUNCTUATION = ".,;:!?\"'()[]{}…„“”‚‘’«»‹›¿¡-–—*_/"
STOP_WORDS = (
    "the of and to in is that for it as was with be by on are this from "
    "de la el que en los se del las un por con una su para al es y "
    "le les des et une du est dans pour au ce sur par pas plus ne "
    "der die und das den von zu mit sich dem ist im ein eine nicht auf als auch des für"
).split()

# (statistic, least, most): a text is kept while every listed statistic lies within its bounds.
RULES: list[tuple[str, float | None, float | None]] = [
    ("n_words", 10, None),
    ("mean_word_chars", 2, 12),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.03, None),
    ("duplicate_line_share", None, 0.5),
    ("repeat_word_share", None, 0.2),
]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more.

    Windows are compared by a 64-bit hash of their five words. Most texts repeat none, which one
    distinct count shows; only the others sort their windows to find the places.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))),
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = bind(
            placed,
            lambda p: F.sort_array(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda x, i: F.struct(
                                x["i"].alias("i"),
                                (
                                    F.coalesce(F.get(p, i - 1)["h"] == x["h"], F.lit(False))
                                    | F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        step = lambda state, i: F.struct(
            (i + WINDOW_WORDS).alias("end"),
            (state["n"] + F.least(F.lit(WINDOW_WORDS), i + WINDOW_WORDS - state["end"])).alias("n"),
        )
        return F.aggregate(
            starts, F.struct(F.lit(-(1 << 20)).alias("end"), F.lit(0).alias("n")), step, lambda state: state["n"]
        )

    count = bind(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    )
    return F.when(F.size(words) < WINDOW_WORDS, F.lit(0)).otherwise(count)


def text_statistics(docs: DataFrame, text: str = "text", into: str = "stats", lang: str | None = None) -> DataFrame:
    """``docs`` with a struct of counts and ratios of each text in column ``into``.

    ``lang`` names a column with language codes. Texts without a code are taken to be in a listed language.
    """
    listed = F.lit(True) if lang is None else F.coalesce(F.lower(F.col(f"`{lang}`")).isin(STOP_WORD_LANGUAGES), F.lit(True))
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(WORD))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("long"), lambda n, word: n + F.length(word)).alias("word_chars"),
            F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda word: F.lower(F.btrim(word, F.lit(PUNCTUATION))).isin(STOP_WORDS))).alias("n_stop_words"),
            bind(
                lines,
                lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")),
            ).alias("lines"),
        )

    def ratios(c: Column) -> Column:
        share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
        return F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            c["lines"]["repeated"].cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            share(c["word_chars"], c["n_words"]).alias("mean_word_chars"),
            share(c["n_symbols"], c["n_words"]).alias("symbols_per_word"),
            F.when(listed, share(c["n_stop_words"], c["n_words"])).alias("stop_word_share"),
            share(c["lines"]["repeated"], c["lines"]["n"]).alias("duplicate_line_share"),
            share(c["n_repeat_words"], c["n_words"]).alias("repeat_word_share"),
        )

    words = F.regexp_extract_all(body, F.lit(WORD), F.lit(0))
    return docs.withColumn(into, bind(bind(words, counts), ratios))


def passes(stats: Column, rules: list[tuple[str, float | None, float | None]] | None = None) -> Column:
    """One boolean: whether the statistics keep every bound of the rule table."""
    bounds = [
        check
        for name, least, most in (RULES if rules is None else rules)
        for check in (
            [] if least is None else [stats[name] >= least],
            [] if most is None else [stats[name] <= most],
        )
        for check in check
    ]
    return reduce(lambda a, b: a & F.coalesce(b, F.lit(True)), bounds, F.lit(True))
