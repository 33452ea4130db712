"""Tests for fitted models against brute-force references and data with known structure."""

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from barloom.models import neighbors
from barloom.models.anomalies import score_anomalies
from barloom.models.factors import return_factors
from barloom.models.garch import garch_fit
from barloom.models.macro_factors import FACTORS, fit_macro_factor_model
from barloom.models.neighbors import similar_instruments
from barloom.models.regimes import REGIMES, volatility_regimes
from barloom.models.seasonal_clusters import seasonality_clusters
from barloom.models.trends import trend_change_points
from barloom.sources.tables import load
from tests.builders import make_bars, day, random_walk, collect_rows, table


@pytest.fixture(scope="module")
def stored(spark, medium_data):
    return load(spark, medium_data, "price_bars")


def compute_returns(closes: pd.Series) -> pd.Series:
    return (closes / closes.groupby("symbol").shift().replace(0, np.nan) - 1).dropna()


def get_period_closes(bars, period=None) -> pd.Series:
    bars_pdf = bars.select("symbol", "ts", "close").toPandas().sort_values("ts")
    periods = bars_pdf["ts"].dt.to_period(period) if period else bars_pdf["ts"]
    return bars_pdf.groupby(["symbol", periods])["close"].last()


def test_garch_fit_matches_exhaustive_grid_search(spark, either_layout):
    rng = np.random.default_rng(5)
    variance = 1.0
    returns = []
    for _ in range(400):
        returns.append(rng.normal(0, variance**0.5))
        variance = 0.05 + 0.2 * returns[-1] ** 2 + 0.75 * variance
    garch_closes = 100 * np.cumprod(1 + np.array(returns) / 100)
    anomalous_closes = [*random_walk(80, seed=6), 0.0, -5.0, *random_walk(80, seed=7)]
    closes = {
        "clustered": garch_closes,
        "odd": anomalous_closes,
        "flat": [1] * 150,
        "short": anomalous_closes[:90],
    }
    bars = make_bars(spark, closes)
    fits = garch_fit(bars).orderBy("symbol").collect()
    assert [row.symbol for row in fits] == ["clustered", "odd"]

    alpha, beta = np.array(
        [(a / 50, b / 50) for a in range(50) for b in range(50 - a)]
    ).T
    for row in fits:
        x = compute_returns(get_period_closes(bars))[row.symbol].to_numpy()
        sq_residuals = (x - x.mean()) ** 2
        variances = [np.full(len(alpha), sq_residuals.mean())]
        for sq_residual in sq_residuals[:-1]:
            omega = variances[0] * (1 - alpha - beta)
            variances.append(omega + alpha * sq_residual + beta * variances[-1])
        loss = (np.log(variances) + sq_residuals[:, None] / variances).mean(axis=0)
        (grid_idx,) = np.flatnonzero((alpha == row.alpha) & (beta == row.beta))
        assert (row.n, row.base_variance) == pytest.approx(
            (len(x), sq_residuals.mean())
        )
        assert (row.loss, row.latest_vol) == pytest.approx(
            (loss[grid_idx], variances[-1][grid_idx] ** 0.5)
        )
        assert row.loss == pytest.approx(loss.min())


def test_trend_phase_error_matches_greedy_binary_segmentation(spark, small_data):
    def compute_sse(y):
        x = np.arange(len(y))
        return np.sum((y - np.polyval(np.polyfit(x, y, 1), x)) ** 2)

    bars = load(spark, small_data, "price_bars")
    closes = get_period_closes(bars, "D")
    log_closes = np.log(closes[closes > 0]).groupby("symbol")
    series = {symbol: y.to_numpy() for symbol, y in log_closes if len(y) >= 20}
    result = trend_change_points(bars).orderBy("phase_no").toPandas().groupby("symbol")
    assert set(result.groups) == set(series)
    for symbol, y in series.items():
        expected_segments, phases = [y], result.get_group(symbol)
        while len(expected_segments) < min(len(y) // 40, 5):
            _, i, split = min(
                (
                    compute_sse(segment[:split])
                    + compute_sse(segment[split:])
                    - compute_sse(segment),
                    i,
                    split,
                )
                for i, segment in enumerate(expected_segments)
                for split in range(20, len(segment) - 19)
            )
            expected_segments[i : i + 1] = np.split(expected_segments[i], [split])
        actual_segments = np.split(y, phases["days"].cumsum().to_numpy()[:-1])
        assert (len(actual_segments), phases["days"].sum()) == (
            len(expected_segments),
            len(y),
        )
        assert phases["days"].min() >= 20
        assert phases["squared_error"].tolist() == pytest.approx(
            list(map(compute_sse, actual_segments)), abs=1e-9
        )
        assert phases["squared_error"].sum() == pytest.approx(
            sum(map(compute_sse, expected_segments)), abs=1e-9
        )


def test_regime_centroids_are_near_optimal(spark, small_data, either_layout):
    bars = load(spark, small_data, "price_bars")
    result = volatility_regimes(bars).orderBy("symbol", "ts").toPandas()
    excess = []
    for _, closes in get_period_closes(bars).groupby("symbol"):
        ratio = closes / closes.shift().replace(0, np.nan)
        volatility = (
            np.log(ratio.where(ratio > 0)).rolling(20).apply(pd.Series.std) * 252**0.5
        )
        log_volatility = np.log(volatility[volatility > 1e-6])
        excess.extend((log_volatility - log_volatility.mean()).clip(-1, 1))
    np.testing.assert_allclose(result["excess"], excess, atol=1e-8)

    centroids = result.groupby("regime")["centre"].first().sort_values()
    distances = np.abs(result["excess"].to_numpy()[:, None] - centroids.to_numpy())
    assert tuple(centroids.index) == REGIMES
    assert (centroids.to_numpy()[distances.argmin(axis=1)] == result["centre"]).all()
    prefix_sums = np.append(0, np.sort(excess).cumsum())
    n = len(excess)
    i, j = np.array(np.triu_indices(n - 1, k=1)) + 1
    between_ss = sum(
        (prefix_sums[b] - prefix_sums[a]) ** 2 / (b - a)
        for a, b in ((0, i), (i, j), (j, n))
    )
    assert np.sum(distances.min(axis=1) ** 2) <= 1.001 * (
        np.sum(np.square(excess)) - between_ss.max()
    )


def test_seasonal_clusters_match_reference_k_means(stored):
    returns = compute_returns(get_period_closes(stored)).reset_index()
    monthly_means = (
        returns.groupby(["symbol", returns["ts"].dt.month])["close"].mean().unstack()
    )
    norms = np.sqrt((monthly_means**2).sum(axis=1))
    is_eligible = (monthly_means.count(axis=1) >= 6) & (norms > 1e-9)
    profiles = monthly_means[is_eligible].fillna(0).div(norms[is_eligible], axis=0)

    def compute_centroid_distances(labels):
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    labels = profiles.to_numpy().argmax(axis=1) // 2
    for _ in range(100):
        centroids = profiles.groupby(labels).mean().to_numpy()
        labels = np.linalg.norm(
            profiles.to_numpy()[:, None] - centroids, axis=2
        ).argmin(axis=1)
    result = seasonality_clusters(stored).toPandas().set_index("symbol").sort_index()
    assert (
        result["months"].to_dict() == monthly_means[is_eligible].count(axis=1).to_dict()
    )
    assert set(result["cluster_no"]) <= set(range(6))
    np.testing.assert_allclose(
        result["distance"], compute_centroid_distances(result["cluster_no"]), atol=1e-12
    )
    assert np.sum(result["distance"] ** 2) <= 1.001 * np.sum(
        compute_centroid_distances(labels) ** 2
    )


def test_return_factors_match_full_svd(stored):
    returns = compute_returns(get_period_closes(stored, "D")).unstack("symbol")
    eligible = returns.loc[:, (returns.count() >= 60) & (returns.nunique() > 1)].dropna(
        how="all"
    )
    vectors = (
        ((eligible - eligible.mean()) / eligible.std())
        .fillna(0)
        .sort_index()
        .to_numpy()
        .T
    )
    result = return_factors(stored).toPandas()
    scores = result.pivot(
        index="trade_date", columns="factor", values="score"
    ).to_numpy()
    explained_ratios = result.groupby("factor")["explained"].first()
    np.testing.assert_allclose(scores.T @ scores, np.eye(3), atol=1e-9)
    explained_ss = ((vectors @ scores) ** 2).sum(axis=0)
    np.testing.assert_allclose(explained_ratios, explained_ss / np.sum(vectors**2))
    svd_ratios = np.linalg.svd(vectors, compute_uv=False)[:3] ** 2 / np.sum(vectors**2)
    np.testing.assert_allclose(explained_ratios, svd_ratios, rtol=1e-3)


def compute_recall(bars, **options) -> float:
    """Validate each neighbor row and return recall@5 against the exact nearest neighbors."""
    closes = get_period_closes(bars, "M").unstack("symbol").resample("M").asfreq()
    vectors = np.log(closes.where(closes > 0)).diff().fillna(0)
    vectors = vectors.loc[:, (vectors != 0).sum() >= 3]
    vectors /= np.linalg.norm(vectors, axis=0)
    similarities = (vectors.T @ vectors).mask(np.eye(vectors.shape[1], dtype=bool))
    result = (
        similar_instruments(bars, **options)
        .orderBy("rank")
        .toPandas()
        .groupby("symbol")
    )
    assert set(result.groups) == set(similarities)
    hits = []
    for symbol, rows in result:
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert rows["neighbor"].is_unique
        assert rows["similarity"].is_monotonic_decreasing
        np.testing.assert_allclose(
            rows["similarity"], similarities[symbol][rows["neighbor"]], atol=1e-9
        )
        hits.extend(rows["similarity"] >= similarities[symbol].nlargest(5).min() - 1e-9)
    return np.mean(hits)


def test_neighbor_search_reaches_full_recall_on_small_universe(stored):
    assert compute_recall(stored) == 1


def test_neighbor_search_converges_after_few_probes_on_clustered_data(
    spark, monkeypatch
):
    search_spy = Mock(wraps=neighbors._search)
    monkeypatch.setattr(neighbors, "_search", search_spy)
    closes = {
        f"s{i}": np.multiply(
            random_walk(14, seed=i % 40), random_walk(14, seed=40 + i, step=0.002)
        )
        for i in range(1600)
    }
    assert compute_recall(make_bars(spark, closes, step_days=31)) >= 0.9
    _, index, probes, *_ = search_spy.call_args.args
    assert probes.stop <= len(index.centroids) / 3


def test_index_maintains_recall_with_uncorrelated_and_duplicate_series(spark):
    closes = {f"s{i}": random_walk(14, seed=i if i % 3 else 0) for i in range(900)}
    assert (
        compute_recall(make_bars(spark, closes, step_days=31), task_symbols=120) >= 0.9
    )


def test_macro_factor_model_returns_nulls_for_collinear_series(spark):
    levels = random_walk(80, seed=8)
    observations = [
        (series, day(i).date(), i**0.5 if series == "real_yield" else level, day(i))
        for series in FACTORS.values()
        for i, level in enumerate(levels)
    ]
    bars = make_bars(spark, {"A": random_walk(80, seed=9)})
    fits = fit_macro_factor_model(bars, table(spark, "macro_series", observations))
    assert collect_rows(fits) == [("A", 79, None, None, None, None, None)]


def test_injected_price_anomalies_score_above_all_normal_bars(spark, either_layout):
    # Synthetic anomalies: open, high, low and close multipliers, keyed by bar index.
    multipliers = {
        50: (10, 10, 10, 10),
        120: (1, 1, 1, 0),
        200: (1, 10, 1, 1),
        270: (-1, 1, 1, 1),
    }
    multipliers |= dict.fromkeys((160, 161, 162), (-0.4, -0.4, -0.4, -0.4))
    rng, rows = np.random.default_rng(10), []
    for symbol, step in {"quiet": 0.001, "usual": 0.01, "wild": 0.03}.items():
        closes = random_walk(301, seed=len(rows), step=step)
        for i, open_close in enumerate(zip(closes, closes[1:])):
            wick = 1 + step * rng.random()
            prices = np.array(
                [
                    open_close[0],
                    max(open_close) * wick,
                    min(open_close) / wick,
                    open_close[1],
                ]
            )
            volume = int(rng.lognormal(10, 0.4))
            rows.append((symbol, day(i), *prices * multipliers.get(i, 1), None, volume))
    rows += [("flat", day(i), 0, 0, 0, 0, None, 0) for i in range(5)]
    scores = score_anomalies(table(spark, "price_bars", rows)).toPandas()
    is_injected = scores["ts"].isin([day(i) for i in multipliers])
    assert len(scores) == len(rows)
    assert np.isfinite(scores["score"]).all()
    assert scores["score"][is_injected].min() > scores["score"][~is_injected].max()
    assert (scores["is_anomaly"] == is_injected).all()


@pytest.mark.parametrize(
    "model",
    [
        garch_fit,
        trend_change_points,
        volatility_regimes,
        seasonality_clusters,
        return_factors,
        similar_instruments,
    ],
)
def test_insufficient_history_returns_no_rows(spark, model):
    assert model(make_bars(spark, {"A": [1, 2]})).collect() == []
