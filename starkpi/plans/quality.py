"""Validation jobs over the star and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starkpi.operators import quality as qc
from starkpi.schema import FOREIGN_KEYS, MAX_LENGTHS, PRIMARY_KEYS, TABLES, declared_columns
from starkpi.star import Star


def check_primary_key(star: Star) -> DataFrame:
    """Declared key values that are NULL or repeated, per table."""
    return qc.primary_key_violations(star)


def check_not_null(star: Star) -> DataFrame:
    """NULL counts of every declared column (all 27 listed, zero when clean)."""
    return qc.null_violations(star)


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact key values missing from their dimension, with their row counts."""
    return qc.orphans(star)


def check_types(star: Star) -> DataFrame:
    """Stored text values longer than their declared length."""
    return qc.length_violations(star)


def data_quality_report(star: Star) -> DataFrame:
    """Violations per table and rule in one validation pass."""
    return qc.quality_report(star)


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS row_count "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) - COUNT({c}) AS null_count FROM {t}"
    for t in TABLES
    for c in declared_columns(t)
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS fk_column, CAST(f.{c} AS BIGINT) AS key_value, COUNT(*) AS row_count "
    f"FROM fact_sales f WHERE f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {c} FROM {d} WHERE {c} IS NOT NULL) "
    f"GROUP BY f.{c}"
    for c, d in FOREIGN_KEYS.items()
)

CHECK_TYPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({PRIMARY_KEYS[t]} AS VARCHAR) AS key_value, "
    f"CAST(length({c}) AS INTEGER) AS actual_length, {n} AS max_length FROM {t} WHERE length({c}) > {n}"
    for t, limits in MAX_LENGTHS.items()
    for c, n in limits.items()
)


def _report_sql() -> str:
    parts = []
    for t in TABLES:
        k = PRIMARY_KEYS[t]
        nulls = " + ".join(f"(COUNT(*) - COUNT({c}))" for c in declared_columns(t))
        lengths = " + ".join(
            f"COUNT(CASE WHEN length({c}) > {n} THEN 1 END)" for c, n in MAX_LENGTHS.get(t, {}).items()
        ) or "0"
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS rule, CAST(COALESCE((SELECT SUM(n) FROM "
            f"(SELECT COUNT(*) AS n FROM {t} GROUP BY {k} HAVING {k} IS NULL OR COUNT(*) > 1)), 0) AS BIGINT) AS violations"
        )
        parts.append(f"SELECT '{t}', 'not_null', CAST({nulls} AS BIGINT) FROM {t}")
        if t == "fact_sales":
            fk = " + ".join(
                f"(SELECT COUNT(*) FROM fact_sales f WHERE f.{c} IS NOT NULL AND f.{c} NOT IN "
                f"(SELECT {c} FROM {d} WHERE {c} IS NOT NULL))"
                for c, d in FOREIGN_KEYS.items()
            )
            parts.append(f"SELECT '{t}', 'foreign_key', CAST({fk} AS BIGINT)")
        else:
            parts.append(f"SELECT '{t}', 'foreign_key', CAST(0 AS BIGINT)")
        parts.append(f"SELECT '{t}', 'length', CAST({lengths} AS BIGINT) FROM {t}")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_REPORT_SQL = _report_sql()
