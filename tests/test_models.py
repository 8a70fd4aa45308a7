"""Test fitted models against brute-force solutions, known synthetic effects and holdout data."""

from datetime import datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meritgrid.models import day_clusters
from meritgrid.models.gas_cost import fit_median_line
from meritgrid.models.price_estimates import estimate_prices, is_holdout_day
from meritgrid.plans import marts, models
from meritgrid.schemas import FUEL_COLUMNS, FUELS
from tests.support import (
    HOUR,
    make_data_dir,
    demand,
    make_generation_row,
    make_hourly_timestamps,
    price,
    rows,
    run_sql,
)


def query_observed_hours(data_dir, condition):
    sql = f"SELECT * REPLACE (price::DOUBLE AS price) FROM ({marts.OBSERVED_HOURS_SQL}) WHERE {condition}"
    return run_sql(sql, data_dir).to_pandas()


def make_data_dir_from_history(path, history, **tables):
    """Create a data directory from ``(timestamp, grid_id, fuels, demand_mw, price)`` tuples."""
    return make_data_dir(
        path,
        raw_generation=[
            make_generation_row(ts, grid_id, **fuels)
            for ts, grid_id, fuels, _, _ in history
        ],
        raw_demand=[
            demand(ts, demand_mw, grid_id)
            for ts, grid_id, _, demand_mw, _ in history
            if demand_mw is not None
        ],
        raw_price=[
            price(ts, price_value, grid_id)
            for ts, grid_id, _, _, price_value in history
        ],
        **tables,
    )


@pytest.mark.parametrize("seed", range(20))
def test_median_line_minimizes_mean_absolute_error(seed):
    rng = np.random.default_rng(seed)
    x = np.append(rng.integers(0, 3 + seed * 5, 40) / 100, [0, 0.01])
    y = np.round(20 + 90 * x * (seed % 3) + rng.standard_cauchy(42) * (seed % 4))
    slopes = [
        (i, (y[j] - y[i]) / (x[j] - x[i]))
        for i, j in combinations(range(len(x)), 2)
        if x[i] != x[j]
    ]
    best_mae = min(np.abs(y - y[i] - slope * (x - x[i])).mean() for i, slope in slopes)
    intercept, slope = fit_median_line(x, y)
    assert np.abs(y - intercept - slope * x).mean() <= best_mae + 1e-7


def test_calibration_ignores_spikes_and_skips_grids_that_cannot_be_fitted(
    spark, tmp_path
):
    history = []
    for i, ts in enumerate(make_hourly_timestamps(100)):
        varying_mix = {"gas": i, "hydro": 100 - i}
        history.append((ts, 1, varying_mix, None, 2000 if i % 20 == 0 else 10 + i))
        history.append((ts, 2, {"gas": 1, "wind": 2}, None, i))
        history.append((ts, 3, varying_mix if i else {}, None, i))
    (fit,) = rows(
        models.calibrate_gas_cost(spark, make_data_dir_from_history(tmp_path, history))
    )
    assert fit == pytest.approx((1, 100, 10, 110, 97.5), abs=1e-4)


@pytest.mark.parametrize("tables", ["larger_sample_dir", "awkward_dir"])
def test_regression_matches_numpy_least_squares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_pdf = query_observed_hours(
        data_dir, "price IS NOT NULL AND total_mw > 0 AND demand_mw > 0"
    )
    fits = {
        fit[0]: fit[1:] for fit in rows(models.price_share_regression(spark, data_dir))
    }
    hours_by_grid = {
        grid_id: grid_pdf
        for grid_id, grid_pdf in valid_pdf.groupby("grid_id")
        if len(grid_pdf) >= 100
    }
    assert hours_by_grid and set(fits) == set(hours_by_grid)
    for grid_id, grid_pdf in hours_by_grid.items():
        shares = 100 * grid_pdf[["nuclear_mw", "gas_mw"]].div(grid_pdf.total_mw, axis=0)
        design_matrix = np.column_stack(
            [np.ones(len(grid_pdf)), shares, grid_pdf.demand_mw / 1000]
        )
        coefficients, rss, rank, _ = np.linalg.lstsq(design_matrix, grid_pdf.price)
        if rank < 4:
            assert fits[grid_id] == (len(grid_pdf), *[None] * 5)
        else:
            r_squared = 1 - rss[0] / len(grid_pdf) / grid_pdf.price.var(ddof=0)
            assert fits[grid_id] == pytest.approx(
                (len(grid_pdf), *coefficients, r_squared), rel=1e-7
            )


def test_regression_returns_nulls_when_rank_deficient(spark, tmp_path):
    history = []
    for i, ts in enumerate(make_hourly_timestamps(100), start=1):
        varying_mix = {"nuclear": 900 + i * i % 71, "gas": i, "hydro": 300}
        history.append((ts, 1, {"gas": i, "hydro": 300}, 1000 + i % 7, i))
        history.append((ts, 2, {"nuclear": 900, "gas": i}, 1000 + i % 7, i))
        history.append((ts, 3, varying_mix, 1000, i))
        history.append((ts, 4, varying_mix, 1000 + i % 7, "25.8"))
    *degenerate_fits, constant_price_fit = rows(
        models.price_share_regression(
            spark, make_data_dir_from_history(tmp_path, history)
        )
    )
    assert degenerate_fits == [(grid_id, 100, *[None] * 5) for grid_id in (1, 2, 3)]
    assert constant_price_fit == pytest.approx((4, 100, 25.8, 0, 0, 0, None))


def test_price_estimates_beat_median_baseline_without_holdout_leakage(
    spark, larger_sample_dir
):
    fact_df = marts.fact_grid_demand(spark, larger_sample_dir)
    fact_pdf = fact_df.toPandas().astype({"price": float})
    train_mask = fact_pdf.price.notna() & (fact_pdf.datetime.dt.day % 5 != 0)
    estimates_pdf = (
        estimate_prices(fact_df)
        .toPandas()
        .astype({"price": float})
        .sort_values(["grid_id", "datetime"])
    )
    assert (
        len(estimates_pdf) == (~train_mask).sum()
        and np.isfinite(estimates_pdf.estimated_price).all()
    )
    assert (
        estimates_pdf.role
        == np.where(estimates_pdf.price.isna(), "missing", "held_out")
    ).all()
    baseline_mae = (
        (estimates_pdf.price - fact_pdf.price[train_mask].median()).abs().mean()
    )
    assert (
        estimates_pdf.price - estimates_pdf.estimated_price
    ).abs().mean() < 0.5 * baseline_mae

    perturbed_df = fact_df.withColumn(
        "price", F.when(is_holdout_day(), -F.col("price")).otherwise(F.col("price"))
    )
    perturbed_estimates = rows(
        estimate_prices(perturbed_df), "grid_id", "datetime", "estimated_price"
    )
    assert [
        estimate for *_, estimate in perturbed_estimates
    ] == estimates_pdf.estimated_price.tolist()


def test_price_estimate_falls_back_to_global_median(spark, tmp_path):
    history = [
        (ts, 1, {"gas": 5, "wind": 5}, 10, price_value)
        for ts, price_value in zip(
            make_hourly_timestamps(3), (10, 30, 900), strict=True
        )
    ]
    history.append((datetime(2025, 8, 1), 2, {}, None, None))
    estimates_df = models.estimate_missing_prices(
        spark, make_data_dir_from_history(tmp_path, history)
    )
    assert rows(estimates_df, "grid_id", "role", "estimated_price") == [
        (2, "missing", 30)
    ]


def test_unpriced_hours_cost_is_imputed_from_priced_hours_with_same_mix(
    spark, tmp_path
):
    wind_mix = {"nuclear": 100, "wind": 900}
    gas_mix = {"nuclear": 200, "gas": 800}
    priced = [(wind_mix, 1000, 15), (gas_mix, 1000, 65)] * 3
    unpriced = [
        (wind_mix, 1000, None),
        (gas_mix, 1000, None),
        (gas_mix, 0, None),
        (gas_mix, None, None),
    ]
    timestamps = make_hourly_timestamps(10, datetime(2025, 4, 30, 18))
    history = [
        (ts, 1, *values)
        for ts, values in zip(timestamps, priced + unpriced, strict=True)
    ]
    pair_cost = 100 * (95 - 15) + 200 * (95 - 65)
    costs_df = models.unpriced_hours_cost(
        spark, make_data_dir_from_history(tmp_path, history)
    )
    assert rows(costs_df) == [(1, 2025, 6, 3 * pair_cost, 2, pair_cost)]


def test_surplus_classifier_auc_exceeds_threshold(spark, larger_sample_dir):
    scored_pdf = models.surplus_price_classifier(spark, larger_sample_dir).toPandas()
    assert (
        scored_pdf.probability.between(0, 1).all()
        and (scored_pdf.datetime.dt.year >= 2024).all()
    )
    n_positive = scored_pdf.is_surplus.sum()
    n_negative = (~scored_pdf.is_surplus).sum()
    mann_whitney_u = (
        scored_pdf.probability.rank()[scored_pdf.is_surplus].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert mann_whitney_u / (n_positive * n_negative) > 0.93


def test_surplus_classifier_handles_single_class_and_missing_features(spark, tmp_path):
    history = [
        (ts, 1, {"gas": ts.hour, "wind": 5}, 10, 30) for ts in make_hourly_timestamps(9)
    ]
    history.append((datetime(2024, 1, 1), 2, {}, None, -5))
    scored_df = models.surplus_price_classifier(
        spark, make_data_dir_from_history(tmp_path, history)
    )
    assert rows(scored_df, "is_surplus", "probability") == [(True, 0)]


def test_days_are_close_to_their_cluster_centroid(spark, larger_sample_dir):
    hourly_pdf = query_observed_hours(larger_sample_dir, "true")
    by_day = hourly_pdf.groupby(
        ["grid_id", hourly_pdf.datetime.dt.date.rename("mix_date")]
    )
    daily_totals = by_day[list(FUEL_COLUMNS)].sum()[
        (by_day.size() == 24) & (by_day.total_mw.sum() > 0)
    ]
    shares = daily_totals.div(daily_totals.sum(axis=1), axis=0)
    days_pdf = (
        models.mix_day_clusters(spark, larger_sample_dir)
        .toPandas()
        .set_index(["grid_id", "mix_date"])
        .sort_index()
    )
    assert days_pdf.index.equals(shares.index)

    centroids = shares.groupby(days_pdf.cluster_id).mean()
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        days_pdf.squared_distance,
        sq_distances[np.arange(len(days_pdf)), days_pdf.cluster_id],
        rtol=1e-9,
    )
    assert (sq_distances.argmin(axis=1) == days_pdf.cluster_id).mean() > 0.97
    assert (
        days_pdf.squared_distance.sum()
        < 0.3 * ((shares - shares.mean()) ** 2).sum().sum()
    )


def test_cluster_count_does_not_exceed_distinct_mixes(spark, tmp_path):
    history = [
        (ts, 1, {"gas": ts.day, "wind": ts.day * (ts.day % 3)}, None, None)
        for ts in make_hourly_timestamps(24 * 9 - 1)
    ]
    assignments = rows(
        models.mix_day_clusters(spark, make_data_dir_from_history(tmp_path, history)),
        "mix_date",
        "cluster_id",
    )
    assert len(assignments) == 8 and {cluster_id for _, cluster_id in assignments} == {
        0,
        1,
        2,
    }
    assert (
        len({(mix_date.day % 3, cluster_id) for mix_date, cluster_id in assignments})
        == 3
    )


def test_empty_and_missing_clusters_are_reseeded(spark):
    days_df = spark.createDataFrame(pd.DataFrame(np.eye(6), columns=FUELS))
    _, centroids = day_clusters.reseed_empty_clusters(
        days_df, [[0.2] * 6, [9.0] * 6], clusters=3
    )
    assert len({tuple(centroid) for centroid in centroids}) == 3


def test_overlapping_refurbishment_effects_control_for_demand_wind_and_fuel_costs(
    spark, tmp_path
):
    rng, history = np.random.default_rng(5), []
    for year in range(2015, 2025):
        for month in range(1, 13):
            ts, in_first_outage, in_second_outage = (
                datetime(year, month, 1),
                2017 <= year < 2020,
                2019 <= year < 2022,
            )
            # Demand and fuel costs are confounders: both are high during the first refurbishment.
            fuel_cost = 15 * in_first_outage + int(rng.integers(20))
            wind_mw = int(rng.integers(2000))
            demand_mw = 14_000 + 1500 * in_first_outage + int(rng.integers(2000))
            offline_mw = 800 * in_first_outage + (900 + 100) * in_second_outage
            fuels = {
                "nuclear": 10_000 - offline_mw,
                "gas": demand_mw - wind_mw - 10_000 + offline_mw,
                "wind": wind_mw,
            }
            history.append(
                (
                    ts,
                    1,
                    fuels,
                    demand_mw,
                    round(fuel_cost + demand_mw / 1000 + offline_mw / 100, 4),
                )
            )
            history.append((ts + HOUR, 2, {"hydro": 5}, 5, fuel_cost))
            history += [(ts, grid_id, fuels, demand_mw, None) for grid_id in (3, 5)]
    refurbishments = [
        (1, None, "first", 2017, 2020),
        (1, None, "twin a", 2019, 2022),
        (1, None, "twin b", 2019, 2022),
        (1, None, "unstarted", 2030, 2032),
        (3, None, "endless", 2000, 2050),
        (4, None, "unobserved", 2017, 2020),
        (5, None, "unpriced a", 2017, 2020),
        (5, None, "unpriced b", 2019, 2022),
    ]
    effects_df = models.refurbishment_causal_effect(
        spark,
        make_data_dir_from_history(
            tmp_path, history, refurbishments=refurbishments * 2
        ),
    )
    effect_columns = [
        "nuclear_effect_mw",
        "gas_effect_mw",
        "co2_effect_tonnes_per_hour",
        "price_effect",
    ]
    assert rows(
        effects_df, "unit_name", "status", "price_status", "units", *effect_columns
    ) == [
        ("endless", "not_separable", "not_separable", *[None] * 5),
        pytest.approx(("first", "estimated", "estimated", 1, -800, 800, 392, 8)),
        pytest.approx(("twin a", "joint", "joint", 2, -1000, 1000, 490, 10)),
        pytest.approx(("twin b", "joint", "joint", 2, -1000, 1000, 490, 10)),
        ("unobserved", "no_data", "no_data", *[None] * 5),
        pytest.approx(
            ("unpriced a", "estimated", "too_few_prices", 1, -800, 800, 392, None)
        ),
        pytest.approx(
            ("unpriced b", "estimated", "too_few_prices", 1, -1000, 1000, 490, None)
        ),
        ("unstarted", "no_data", "no_data", *[None] * 5),
    ]


def test_refurbishment_effect_weights_months_by_hour_count(spark, tmp_path):
    january_by_year = {2015: (10, 1000), 2016: (10, 1000), 2017: (9, 900), 2018: (1, 0)}
    history = [
        (ts, 1, {"nuclear": nuclear_mw}, 5000, 30)
        for year, (hour_count, nuclear_mw) in january_by_year.items()
        for ts in make_hourly_timestamps(hour_count, datetime(year, 1, 1))
    ]
    data_dir = make_data_dir_from_history(
        tmp_path, history, refurbishments=[(1, None, "unit", 2017, 2019)]
    )
    assert models.refurbishment_causal_effect(
        spark, data_dir
    ).first().nuclear_effect_mw == pytest.approx(810 - 1000)


def test_price_estimates_are_not_capped(spark, tmp_path):
    history = [(ts, 1, {"gas": 5}, 5, 50_000) for ts in make_hourly_timestamps(3)] + [
        (make_hourly_timestamps(1)[0], 2, {"gas": 5}, 5, None)
    ]
    assert rows(
        models.estimate_missing_prices(
            spark, make_data_dir_from_history(tmp_path, history)
        ),
        "estimated_price",
    ) == [(50_000,)]
