"""Tests for cross-sectional operators on groups too large for a single task."""

import numpy as np
import pytest

from barloom.operators import market, peers
from barloom.queries import market_sql
from barloom.sources.tables import load
from tests.builders import make_bars, random_walk, collect_rows, table
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "operator, sql",
    [
        (peers.top_correlated_peers, market_sql.TOP_CORRELATED_PEERS),
        (peers.correlation_clusters, market_sql.CORRELATION_CLUSTERS),
    ],
    ids=["peers", "clusters"],
)
def test_tiled_peer_groups_match_reference_sql(spark, medium_data, operator, sql):
    tables = load(spark, medium_data, "price_bars"), load(
        spark, medium_data, "instruments"
    )
    assert_same_rows(operator(*tables, tile_symbols=3), run_sql(sql, medium_data))


def test_peer_ranking_breaks_ties_by_name_and_excludes_constant_returns(spark):
    tied_closes = random_walk(30, seed=1)
    constant_return_in_overlap = [
        *(2.0**i for i in range(30)),
        *random_walk(60, seed=2),
    ]
    closes = {
        "a": random_walk(30, seed=3),
        "d": tied_closes,
        "b": tied_closes,
        "c": constant_return_in_overlap,
    }
    instruments = table(
        spark, "symbol string, peer_group string", [(s, "g") for s in closes]
    )
    result = peers.top_correlated_peers(
        make_bars(spark, closes), instruments, min_days=20, tile_symbols=2
    )
    assert collect_rows(result.filter("symbol in ('a', 'c')"), "rank", "peer") == [
        (1, "b"),
        (2, "d"),
    ]


@pytest.mark.parametrize("operator", [market.market_breadth, market.volatility_ranking])
def test_sliced_results_match_unsliced_for_large_asset_class(spark, request, operator):
    closes = {
        f"s{i}": random_walk(24, seed=i) if i % 2 else np.ones(24) for i in range(200)
    }
    instruments = table(
        spark, "symbol string, asset_class string", [("s1", " Fund "), ("s3", "")]
    )
    unsliced = operator(make_bars(spark, closes), instruments).toArrow()
    assert set(unsliced["asset_class"].to_pylist()) == {"fund", "unknown"}
    request.getfixturevalue("sliced")
    assert_same_rows(operator(make_bars(spark, closes), instruments), unsliced)
