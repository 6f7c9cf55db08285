"""Query plans: reports, KPI exports, dashboard visuals and analyses over the star.

Each query is a function from a ``Star`` (or DataFrames) to a lazy DataFrame. Queries with
an exactly stated result carry a reference SQL text (a module constant ending in ``_SQL``)
written for DuckDB over the same four tables; the tests run both and compare.
"""
