"""Queries for daily and seasonal patterns in fuel mix and price."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.operators import mix, prices, profiles
from meritgrid.plans.inputs import (
    DEFAULT_STUDY,
    Study,
    read_generation_hours,
    read_observed_hours,
    priced_hours,
)
from meritgrid.plans.marts import OBSERVED_HOURS_SQL
from meritgrid.schemas import FUEL_COLUMNS

HOURLY_SHARES_SQL = f"""
SELECT *, 100.0 * nuclear_mw::DOUBLE / nullif(total_mw, 0) AS nuclear_share,
       100.0 * gas_mw::DOUBLE / nullif(total_mw, 0) AS gas_share
FROM ({OBSERVED_HOURS_SQL})
"""

MONTH_HOUR_PROFILE_SQL = f"""
SELECT grid_id, month, hour, count(*) AS hours,
       avg(nuclear_share) AS nuclear_share, avg(gas_share) AS gas_share, avg(price) AS avg_price
FROM ({HOURLY_SHARES_SQL}) GROUP BY ALL
"""


def month_hour_profile(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute mean nuclear share, gas share and price by calendar month and hour of day."""
    return profiles.month_hour_profile(priced_hours(spark, data_dir, study))


HEATMAP_CELLS_SQL = f"""
SELECT grid_id, month, hour, unnest(['nuclear_share', 'gas_share', 'avg_price']) AS metric,
       unnest([nuclear_share, gas_share, avg_price]) AS cell_value
FROM ({MONTH_HOUR_PROFILE_SQL})
"""

HEATMAP_MATRIX_SQL = f"""
SELECT grid_id, metric, month, {", ".join(f"max(cell_value) FILTER (hour = {h}) AS h{h:02d}" for h in range(24))}
FROM ({HEATMAP_CELLS_SQL}) GROUP BY ALL
"""


def heatmap_matrix(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Pivot the month-by-hour profile into matrices with 24 hour columns."""
    return profiles.heatmap_matrix(month_hour_profile(spark, data_dir, study))


HEATMAP_EXTREMES_SQL = f"""
SELECT grid_id, metric, extreme, month, hour, cell_value, strftime(make_date(2000, month, 1), '%b') AS month_label,
       printf('%02d:00', hour) AS hour_label, if(metric = 'avg_price', '$/MWh', '%') AS unit
FROM (SELECT *, unnest(['max', 'min']) AS extreme FROM ({HEATMAP_CELLS_SQL}) WHERE cell_value IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY grid_id, metric, extreme ORDER BY round(if(extreme = 'max', -cell_value, cell_value), 10), month, hour
) = 1
"""


def heatmap_extremes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the maximum and minimum cell of each heatmap, with display labels."""
    return profiles.heatmap_extremes(month_hour_profile(spark, data_dir, study))


def _correlations_sql(source_sql: str, price: str) -> str:
    return f"""
SELECT grid_id, pair, count(x + y) AS n,
       CASE WHEN count(DISTINCT round(x + 0 * y, 10)) > 1 AND count(DISTINCT round(y + 0 * x, 10)) > 1
            THEN corr(x, y) END AS r
FROM (
    SELECT grid_id, unnest(['gas_price', 'nuclear_price', 'nuclear_gas']) AS pair,
           unnest([gas_share, nuclear_share, nuclear_share]) AS x, unnest([{price}, {price}, gas_share]) AS y
    FROM ({source_sql})
) GROUP BY ALL
"""


SHARE_CORRELATIONS_SQL = _correlations_sql(MONTH_HOUR_PROFILE_SQL, "avg_price")


def share_correlations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise correlations of gas share, nuclear share and price over the month-by-hour profile."""
    return profiles.share_correlations(month_hour_profile(spark, data_dir, study))


HOURLY_CORRELATIONS_SQL = f"""
SELECT *, CASE WHEN n >= 3 AND 1 - r * r >= 1e-9 THEN r * sqrt((n - 2) / (1 - r * r)) END AS t_stat
FROM ({_correlations_sql(HOURLY_SHARES_SQL, "price::DOUBLE")})
"""


def hourly_correlations(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute pairwise correlations of hourly gas share, nuclear share and price, with t-statistics."""
    return profiles.hourly_correlations(priced_hours(spark, data_dir, study))


_FUEL_MEANS_SQL = ", ".join(f"avg({column}) AS {column}" for column in FUEL_COLUMNS)

MIX_BY_HOUR_SQL = (
    f"SELECT grid_id, hour, {_FUEL_MEANS_SQL} FROM ({OBSERVED_HOURS_SQL}) GROUP BY ALL"
)


def mix_by_hour(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the mean output of each fuel by hour of day."""
    return mix.mix_by_hour(
        mix.aggregate_fuel_totals(read_generation_hours(spark, data_dir, study), "hour")
    )


MIX_BY_MONTH_SQL = f"""
SELECT grid_id, month, strftime(datetime, '%b') AS month_label, {_FUEL_MEANS_SQL}
FROM ({OBSERVED_HOURS_SQL}) GROUP BY ALL
"""


def mix_by_month(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the mean output of each fuel by calendar month."""
    return mix.mix_by_month(
        mix.aggregate_fuel_totals(
            read_generation_hours(spark, data_dir, study), "month"
        )
    )


MIX_TIMELINE_SQL = f"""
SELECT grid_id, year, month, year + (month - 1) / 12 AS period, {_FUEL_MEANS_SQL}
FROM ({OBSERVED_HOURS_SQL}) GROUP BY ALL
"""


def mix_timeline(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the mean output of each fuel as a monthly time series."""
    return mix.mix_timeline(
        mix.aggregate_fuel_totals(
            read_generation_hours(spark, data_dir, study), "year", "month"
        )
    )


STACKED_MIX_LAYERS_SQL = f"""
WITH charts AS (
    SELECT 'hour' AS chart, hour AS bucket, * FROM ({MIX_BY_HOUR_SQL})
    UNION ALL BY NAME SELECT 'month' AS chart, month AS bucket, * FROM ({MIX_BY_MONTH_SQL})
    UNION ALL BY NAME SELECT 'timeline' AS chart, year * 100 + month AS bucket, * FROM ({MIX_TIMELINE_SQL})
), fuels AS (
    SELECT grid_id, chart, bucket, unnest(['Nuclear', 'Gas', 'Hydro', 'Wind', 'Solar', 'Biofuel']) AS fuel_label,
           unnest([{", ".join(FUEL_COLUMNS)}]) AS mean_mw
    FROM charts
), layers AS (
    SELECT *, list_position(if(chart = 'timeline', ['Biofuel', 'Solar', 'Wind', 'Gas', 'Hydro', 'Nuclear'],
                               ['Nuclear', 'Hydro', 'Wind', 'Solar', 'Biofuel', 'Gas']), fuel_label) AS layer_no
    FROM fuels
)
SELECT grid_id, chart, bucket, layer_no, fuel_label, mean_mw,
       coalesce(sum(mean_mw) OVER below, 0) AS lower_mw, lower_mw + mean_mw AS upper_mw
FROM layers
WINDOW below AS (PARTITION BY grid_id, chart, bucket ORDER BY layer_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def stacked_mix_layers(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Reshape the three fuel-mix tables into stacked chart layers with lower and upper bounds."""
    return mix.stacked_mix_layers(read_generation_hours(spark, data_dir, study))


PRICE_DISTRIBUTION_SQL = f"""
SELECT grid_id, hour, count(price) AS n,
       {", ".join(f"quantile_cont(price::DOUBLE, {pct / 100}) AS q{pct}" for pct in (10, 25, 50, 75, 90))},
       avg(price) AS mean_price
FROM ({OBSERVED_HOURS_SQL}) GROUP BY ALL
"""


def price_distribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute exact price percentiles and the mean price by hour of day."""
    return prices.price_distribution(priced_hours(spark, data_dir, study))


def approx_price_distribution(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute approximate price percentiles by hour of day across all grids."""
    return prices.compute_approx_price_distribution(
        priced_hours(spark, data_dir, study)
    )


PRICE_EXTREMES_SQL = f"""
SELECT grid_id, year, count(price) AS priced_hours, count(*) FILTER (price < 0) AS negative_hours,
       count(*) FILTER (price = 0) AS zero_hours, count(*) FILTER (price > 1000) AS spike_hours,
       min(price) AS min_price, max(price) AS max_price,
       first(datetime ORDER BY price DESC, datetime) FILTER (price IS NOT NULL) AS max_price_at
FROM ({OBSERVED_HOURS_SQL}) GROUP BY ALL
"""


def price_extremes(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute annual counts of negative, zero and spike price hours, plus the minimum and maximum price."""
    return prices.price_extremes(priced_hours(spark, data_dir, study))


SURPLUS_BASELOAD_PRICES_SQL = f"""
SELECT grid_id, year, margin > 0 AS surplus, count(*) AS hours, count(*) FILTER (price <= 0) AS nonpositive_hours,
       avg(price) AS avg_price, avg(margin) AS avg_margin_mw
FROM (SELECT *, nuclear_mw::BIGINT + hydro_mw - demand_mw AS margin FROM ({OBSERVED_HOURS_SQL}))
WHERE demand_mw > 0 AND price IS NOT NULL GROUP BY ALL
"""


def surplus_baseload_prices(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare how often prices are zero or negative, grouped by whether nuclear plus hydro output exceeds demand."""
    return prices.surplus_baseload_prices(read_observed_hours(spark, data_dir, study))
