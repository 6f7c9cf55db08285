"""Basket mining against brute-force counts over the same orders."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

from starkpi.operators.baskets import pair_affinity
from starkpi.operators.graph import connected_components
from starkpi.plans import baskets
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark


def _baskets(duck):
    rows = duck.execute(
        "SELECT order_id, product_id FROM fact_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL"
    ).fetchall()
    out = defaultdict(set)
    for o, p in rows:
        out[o].add(p)
    return [frozenset(s) for s in out.values()]


def _apriori(bs, min_count):
    level = {frozenset([i]): c for i, c in Counter(i for b in bs for i in b).items() if c >= min_count}
    found = dict(level)
    k = 1
    while level:
        items = sorted({i for s in level for i in s})
        cands = set()
        for s in level:
            for i in items:
                if i not in s:
                    c = s | {i}
                    if all(c - {x} in level for x in c):
                        cands.add(c)
        counts = Counter()
        for b in bs:
            if len(b) > k:
                for c in cands:
                    if c <= b:
                        counts[c] += 1
        level = {c: n for c, n in counts.items() if n >= min_count}
        found.update(level)
        k += 1
    return found


def test_frequent_itemsets_match_apriori(star, duck):
    bs = _baskets(duck)
    expected = _apriori(bs, math.ceil(0.001 * len(bs) - 1e-9))
    got = {tuple(r["items"]): (r.item_count, r.support) for r in baskets.frequent_itemsets(star).collect()}
    assert got == {tuple(sorted(s)): (len(s), n) for s, n in expected.items()}
    for items in got:
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert sub in got


def test_pair_affinity_matches_sql(star, duck):
    assert_same_rows(rows_of_spark(baskets.product_pair_affinity(star)), rows_of_duck(duck, baskets.PRODUCT_PAIR_AFFINITY_SQL))


def test_pair_affinity_on_odd_rows(odd_star, odd_duck):
    assert_same_rows(rows_of_spark(baskets.product_pair_affinity(odd_star)), rows_of_duck(odd_duck, baskets.PRODUCT_PAIR_AFFINITY_SQL))


def test_components_match_union_find(star, duck):
    nodes = {r[0] for r in duck.execute("SELECT DISTINCT product_id FROM fact_sales WHERE order_id IS NOT NULL AND product_id IS NOT NULL").fetchall()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b, *_ in duck.execute(baskets.PRODUCT_PAIR_AFFINITY_SQL).fetchall():
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.product_id: (r.component_id, r.component_size) for r in baskets.co_purchase_components(star).collect()}
    assert got == expected


def test_components_of_a_chain(spark):
    # Made-up graph: a chain 5-4-3-2-1 plus an isolated node 9.
    nodes = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 9)], "id long")
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1)], "src long, dst long")
    got = {r.id: (r.component_id, r.component_size) for r in connected_components(nodes, edges).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 9: (9, 1)}


def test_components_of_a_long_chain(spark):
    # Made-up graph: one chain of 1,000 nodes.
    nodes = spark.range(1, 1001)
    edges = spark.range(1, 1000).selectExpr("id AS src", "id + 1 AS dst")
    got = connected_components(nodes, edges).select("component_id", "component_size").distinct().collect()
    assert [tuple(r) for r in got] == [(1, 1000)]


def test_pairs_of_wide_orders(spark):
    # Made-up orders: twenty equal ones of 25 products, whose itemsets of every size number 2**25.
    fact = spark.range(20 * 25).selectExpr("CAST(id % 20 AS STRING) AS order_id", "id DIV 20 AS product_id")
    rows = pair_affinity(fact, 20).collect()
    assert len(rows) == 300 and {r.pair_orders for r in rows} == {20}
