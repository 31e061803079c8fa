"""Tests for price histories and linking relistings of the same property."""

import random
from datetime import date

import pyarrow as pa

from homefeed.operators.components import merge_connected_components
from homefeed.plans.lifecycle import link_relistings, build_price_history
from tests.support import feed, collect_sorted_rows


def test_reverting_to_earlier_price_starts_new_version(spark, any_route):
    prices = [5, 5, None, 5, 4, 0, 4, 5, 5, 5, 5]
    snapshots = (
        {"listing_key": "7", "list_price": price, "export_month": date(2024, month, 1)}
        for month, price in enumerate(prices, start=1)
    )
    assert collect_sorted_rows(build_price_history(feed(spark, *snapshots))) == [
        ("7", 1, 5.0, date(2024, 1, 1), date(2024, 5, 1), None, 3),
        ("7", 2, 4.0, date(2024, 5, 1), date(2024, 8, 1), -1.0, 2),
        ("7", 3, 5.0, date(2024, 8, 1), None, 1.0, 4),
    ]


def test_path_star_and_cycle_graphs_each_form_one_component(spark):
    cycle_nodes = random.Random(2).sample(range(1000, 1200), 200)
    components = [
        list(range(300)),
        cycle_nodes,
        list(range(2000, 2100)),
        [3000],
        [3001],
    ]
    edges = [
        *zip(range(299), range(1, 300)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
    ]
    edges += [(2099, leaf) for leaf in range(2000, 2099)] + [(3000, 3000), (1, 0)]
    nodes = [node for component in components for node in component]
    merged = merge_connected_components(
        spark.createDataFrame(pa.table({"node": nodes, "name": nodes})),
        "name",
        spark.createDataFrame(pa.table(dict(zip("ab", map(list, zip(*edges)))))),
    )
    nodes_by_component = {}
    for node, component_id in collect_sorted_rows(merged):
        nodes_by_component.setdefault(component_id, []).append(node)
    assert list(nodes_by_component.values()) == list(map(sorted, components))


def test_links_listings_by_parcel_or_address_ignoring_placeholders(spark, any_route):
    # Addresses and parcel numbers are synthetic.
    listings = {
        "c": ("12-3", "1 Elm St", "90001", 10),
        "b": ("12-3", "1 Elm Street", "90001", -5),
        "a": (None, " 1 ELM STREET ", "90001-1234", None),
        "d": ("99", "1 elm street", "90001", 7),
        "e": ("0000-000", "1 Elm St", "90002", 1),
        "f": ("0000-000", " ", "90001", 2),
        "g": ("", " ", "90001", 3),
        **{f"h{i}": (f"5{i}", "Unknown", "90009", 1) for i in range(10)},
    }
    columns = ("parcel_number", "unparsed_address", "postal_code", "days_on_market")
    records = feed(
        spark,
        *({"listing_key": k, **dict(zip(columns, v))} for k, v in listings.items()),
    )
    assert collect_sorted_rows(link_relistings(records)) == [
        *((key, "a", 4, 17.0) for key in "abcd"),
        ("e", "e", 1, 1.0),
        ("f", "f", 1, 2.0),
        ("g", "g", 1, 3.0),
        *((f"h{i}", "h0", 10, 10.0) for i in range(10)),
    ]
