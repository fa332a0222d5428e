"""Test graph and market basket operators against brute force, and customer matching against known duplicates."""

from collections import Counter
from datetime import date
from itertools import combinations, pairwise
from random import Random

import pytest

from tests.support.compare import assert_rows
from tidewake.analytics.identity import duplicate_customers
from tidewake.operators import baskets
from tidewake.operators.graph import connected_components, resolve_chains
from tidewake.operators.tables import from_records
from tidewake.plans import customers
from tidewake.shop import ROW_SCHEMAS


def test_resolve_chains_follows_long_chains_and_returns_null_for_cycles(spark):
    successors = {**dict(pairwise(range(21))), 30: 5, 40: 41, 41: 42, 42: 40, 43: 40}

    def follow_chain(start: int) -> tuple:
        path = [start]
        while path[-1] in successors and len(path) <= len(successors):
            path.append(successors[path[-1]])
        return (None, None) if path[-1] in successors else (path[-1], len(path) - 1)

    chains_df = resolve_chains(
        from_records(spark, successors.items(), "node BIGINT, next BIGINT")
    )
    assert_rows(
        chains_df,
        [(node, target, *follow_chain(node)) for node, target in successors.items()],
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(40), 40)),
        *[(150, leaf) for leaf in range(100, 150)],
        *[rng.sample(range(200, 260), 2) for _ in range(40)],
    ]
    components: list[set] = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    edges_df = from_records(
        spark, [(max(edge), min(edge)) for edge in edges], "high BIGINT, low BIGINT"
    )
    assert_rows(
        connected_components(edges_df),
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize("masked, min_baskets", [(63, 3), (2, 3), (63, 1)])
def test_frequent_pairs_with_large_baskets(spark, monkeypatch, masked, min_baskets):
    monkeypatch.setattr(baskets, "TILE_SIZE", 4)
    monkeypatch.setattr(baskets, "MASKED_BASKETS", masked)
    rng = Random(2)
    input_baskets = [
        rng.choices(range(30), k=size)
        for size in [80, 40, 25, 12, 9, *rng.choices(range(1, 5), k=60)]
    ]
    product_counts = Counter(
        product for basket in input_baskets for product in set(basket)
    )
    pair_counts = Counter(
        pair
        for basket in input_baskets
        for pair in combinations(sorted(set(basket)), 2)
    )
    rows = [
        (basket_id, product)
        for basket_id, basket in enumerate(input_baskets)
        for product in basket
    ]
    assert_rows(
        baskets.frequent_pairs(
            from_records(spark, rows, "basket BIGINT, product INT"), min_baskets
        ),
        [
            (a, b, count, product_counts[a], product_counts[b], len(input_baskets))
            for (a, b), count in pair_counts.items()
            if count >= min_baskets
        ],
    )


def test_duplicate_customers_matches_spelling_variants_but_not_distinct_people(spark):
    # All names and places are fictional.
    customer_rows = [
        (1, "Zoë Marlow", "Eastwick", "North", "Arden"),
        (2, " MARLOW,  zoe ", "EASTWICK", "north", "Arden"),
        (3, "Zoe Marlowe", "Eastwick", None, None),
        (4, "Zoë Marlow", "Eastwik", "North", "Arden"),
        (5, "Zoë Marlow", "Westport", "North", "Arden"),
        (6, "Ivo Marlow", "Eastwick", "North", "Arden"),
        (7, "Kit Vance", "Midvale", "North", "Arden"),
        (8, "Kit Vance", "Midvale", "South", "Arden"),
        (9, None, "Eastwick", "North", "Arden"),
        (10, " ", "Eastwick", "North", "Arden"),
    ]
    schema = "customer_id BIGINT, customer_name STRING, city STRING, state STRING, country STRING"
    customers_df = from_records(spark, customer_rows, schema).selectExpr(
        "*", "DATE'2024-01-01' AS registration_date"
    )
    matches_df = duplicate_customers(customers_df)
    actual_df = matches_df.selectExpr(
        "customer_id", "person_id", "group_size", "similarity = 1"
    )
    assert_rows(
        actual_df,
        [(1, 1, 4, True), (2, 1, 4, True), (3, 1, 4, False), (4, 1, 4, False)],
    )


def test_duplicate_customers_tolerates_typos_and_nulls_but_not_conflicting_dates(spark):
    # All customers are fictional.
    day = date(2024, 1, 1)
    long_name = " ".join(f"name{n}" for n in range(40))
    pairs = [
        [("Ana Roux", "Paris", day), ("Ana Roux", "Pariz", day)],
        [(long_name, "Lyon", day), (long_name.replace("name7", "nmae7"), "Lyon", day)],
        [("Kate Jones", "Lyon", day), ("Cate Jones", "Lyon", day)],
        [("Ivo Brandt", "Lyon", day), ("Ivo Brandt", None, day)],
        [("Lea Stein", "Lyon", day), ("Lea Stein", "Lyon", None)],
        [("Max Weil", None, day), ("Max Weill", None, day)],
        [("Sam Holt", "Lyon", day), ("Sam Holt", "Lyon", date(2023, 5, 5))],
    ]
    customer_rows = [
        (n, name, city, None, "France", registration_date)
        for n, (name, city, registration_date) in enumerate(sum(pairs, []))
    ]
    matches_df = duplicate_customers(
        from_records(spark, customer_rows, ROW_SCHEMAS["customers"])
    )
    assert_rows(
        matches_df.select("customer_id", "person_id"),
        [(n, n - n % 2) for n in range(12)],
    )


def test_duplicate_matching_detects_known_customer_id_changes(spark, shop):
    matches_df = customers.customer_duplicate_matching(spark, shop.folder)
    person_ids = dict(matches_df.select("customer_id", "person_id").collect())
    id_changes = [
        row[:2] for row in shop.duck.sql(customers.CUSTOMER_KEY_LINEAGE_SQL).fetchall()
    ]
    assert (
        sum(
            person_ids.get(old, old) == person_ids.get(new, new)
            for old, new in id_changes
        )
        >= 0.7 * len(id_changes)
        > 0
    )
    assert len(person_ids.keys() & set(sum(id_changes, ()))) >= 0.8 * len(person_ids)
