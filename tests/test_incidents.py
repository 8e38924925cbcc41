from __future__ import annotations

import random

from feedvitals.operators.components import with_connected_components
from feedvitals.operators.incidents import group_outages_into_incidents
from tests.tables import at, make_df, collect_sorted_rows


def test_connected_components_handles_chains_of_any_length(spark):
    nodes = random.Random(5).sample(range(300), 300)
    long_chain = nodes[:200]
    short_chain = nodes[200:203]
    star = nodes[203:299]
    edges = [
        *zip(long_chain, long_chain[1:]),
        *zip(short_chain[1:], short_chain),
        *[(star[0], leaf) for leaf in star],
    ]

    nodes_df = spark.range(300).selectExpr("id", "id AS node")
    components_df = with_connected_components(
        nodes_df, spark.createDataFrame(edges, "node long, other long")
    )
    # A plan size estimate that compounds across iterations would stall query planning for longer chains.
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 2**63
    )
    node_labels = collect_sorted_rows(components_df)
    actual_components = {
        frozenset(node for node, node_label in node_labels if node_label == label)
        for _, label in node_labels
    }
    assert actual_components == set(
        map(frozenset, [long_chain, short_chain, star, nodes[299:]])
    )


def test_groups_outages_transitively_by_shared_collector_or_host(spark):
    # The URLs are synthetic.
    registry_rows = [
        ("a", "https://one.example/a", 1),
        ("b", "https://two.example/b", 1),
        ("c", "https://TWO.example", 2),
        ("d", None, 2),
        ("e", None, 3),
    ]
    outages = [
        ("a", at("10:00"), at("10:05")),
        ("b", at("10:10"), at("12:00")),
        ("c", at("10:20"), at("10:25")),
        ("d", at("10:30"), at("10:35")),
        ("e", at("10:30"), at("10:35")),
        ("a", at("10:25"), at("10:30")),
    ]
    outages_df = spark.createDataFrame(
        outages, "feed_type string, start_utc timestamp_ntz, end_utc timestamp_ntz"
    )
    shared_incident = (at("10:00"), "a", at("12:00"), 4)
    assert collect_sorted_rows(
        group_outages_into_incidents(
            outages_df, make_df(spark, "feed_registry", registry_rows)
        )
    ) == [
        ("a", at("10:00"), *shared_incident),
        ("a", at("10:25"), at("10:25"), "a", at("10:30"), 1),
        ("b", at("10:10"), *shared_incident),
        ("c", at("10:20"), *shared_incident),
        ("d", at("10:30"), *shared_incident),
        ("e", at("10:30"), at("10:30"), "e", at("10:35"), 1),
    ]
