"""Disagreements between reports and exports, against a plain comparison of the collected tables."""

from __future__ import annotations

from starkpi.operators.joins import sales_model
from starkpi.plans import cross_check, kpis, reports
from tests.compare import assert_same_rows, rows_of_spark


def test_cross_check(odd_star):
    model, expected = sales_model(odd_star), []
    for pair, report, export, groups, measures in cross_check.PAIRS:
        key = lambda row: tuple(None if row[c] is None else str(row[c]) for c in groups) + (None,) * (2 - len(groups))
        left = {key(r): r for r in getattr(reports, report)(odd_star).collect()}
        right = {key(r): r for r in getattr(kpis, export)(model).collect()}
        for group in left.keys() | right.keys():
            for measure, (a, b) in measures.items():
                x, y = left[group][a] if group in left else None, right[group][b] if group in right else None
                if x != y or (group in left) != (group in right):
                    expected.append((pair, *group, measure, x, y))
    found = rows_of_spark(cross_check.kpi_cross_check(odd_star))
    assert expected
    assert_same_rows(found, expected)
