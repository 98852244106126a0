"""Frequent product sets and identity clusters, checked against brute force.

The baskets and customer records are made up for these tests; emails carry
outer spaces, full-width spaces and mixed case on purpose.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from uriage.operators import baskets as B
from uriage.operators import identity as I


def test_frequent_itemsets_match_enumeration(spark):
    rng = random.Random(3)
    products = [f"p{i}" for i in range(8)]
    rows = []
    for cust in range(60):
        for day in range(1, 4):
            picked = rng.sample(products, rng.randint(1, 4))
            if rng.random() < 0.5:
                picked += ["p0", "p1"]
            rows += [(f"c{cust}", p, dt.datetime(2024, 1, day, 10)) for p in picked]
    clean = spark.createDataFrame(rows, "customer_id string, product_id string, sale_date timestamp_ntz")
    table = B.baskets(clean)
    n = table.count()
    min_count = 20
    got = {tuple(r.items): r.support for r in B.frequent_itemsets(table, min_count, n).collect()}
    sets = Counter()
    by_basket = {}
    for c, p, d in rows:
        by_basket.setdefault((c, d.date()), set()).add(p)
    for items in by_basket.values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                sets[combo] += 1
    assert n == len(by_basket)
    assert got == {k: v for k, v in sets.items() if v >= min_count}
    pairs = {(r.product_a, r.product_b): (r.support, r.lift) for r in B.frequent_pairs(B.frequent_itemsets(table, min_count, n), n).collect()}
    for (a, b), (s, lift) in pairs.items():
        assert s == sets[(a, b)]
        assert abs(lift - s * n / (sets[(a,)] * sets[(b,)])) < 1e-9


def test_identity_clusters_are_connected_components(spark):
    rows = [
        ("c5", " Ann@Example.com"),
        ("c2", "ann@example.com　"),
        ("c2", "bob@x.jp"),
        ("c9", "BOB@x.jp "),
        ("c7", "carol@x.jp"),
        ("c1", None),
        ("c3", "dave@x.jp"),
        ("c4", "dave@x.jp"),
        ("c4", "erin@x.jp"),
        ("c8", "erin@x.jp"),
    ]
    customers = spark.createDataFrame(rows, "customer_id string, email string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in I.identity_clusters(customers).collect()}
    expected_groups = [["c2", "c5", "c9"], ["c7"], ["c1"], ["c3", "c4", "c8"]]
    expected = {m: (min(g), len(g)) for g in expected_groups for m in g}
    assert got == expected
