"""Build a small data directory covering as many edge cases as possible. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from meritgrid.datasets import DEMAND, GENERATION, PRICE
from tests.support import (
    HOUR,
    LANDED_AT,
    LandingBuilder,
    csv_line,
    make_data_dir,
    day_xml,
    demand,
    make_generation_row,
    make_hourly_timestamps,
    price,
    record_xml,
    regular_record_xml,
)

BUSY = 1
NO_REACTORS = 2
ONE_HOUR = -3
UNPRICED = 2**60 + 1
CONSTANT = 5
TWIN = 6
REPORTS_ONLY = 7

# The periods span both ends of the analysis range, a year boundary, a leap day and both DST transitions.
PERIOD_START_DATES = [
    "2014-12-31",
    "2015-03-07",
    "2016-02-28",
    "2018-12-31",
    "2019-11-02",
    "2022-06-30",
    "2024-12-31",
]
TIMESTAMPS = [
    ts
    for day in PERIOD_START_DATES
    for ts in make_hourly_timestamps(70, datetime.fromisoformat(day))
]


def _make_raw_tables(rng):
    tables = {"raw_generation": [], "raw_demand": [], "raw_price": []}

    def sample_value(typical, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else typical

    for grid_id in (BUSY, NO_REACTORS, UNPRICED):
        for ts in TIMESTAMPS:
            fuels = {
                "nuclear": (
                    0
                    if grid_id == NO_REACTORS
                    else sample_value(rng.randrange(8000, 13000), 0, -5, 300)
                ),
                "gas": sample_value(rng.randrange(4000), 10_500, 10_600),
                "hydro": rng.randrange(3000, 6000),
                "wind": rng.randrange(3000),
                "solar": rng.randrange(300),
                "biofuel": rng.randrange(50),
            }
            price_dollars = sample_value(
                Decimal(rng.randrange(-100_000, 900_000)) / 10_000,
                None,
                0,
                -200,
                -201,
                1000,
                2000,
                2001,
            )
            row_by_table = {
                "raw_generation": make_generation_row(
                    ts,
                    grid_id,
                    **sample_value(fuels, fuels, {}, {"gas": 7, "wind": -7}),
                ),
                "raw_demand": demand(
                    ts,
                    sample_value(rng.randrange(12_000, 22_000), 0, -9000, 40),
                    grid_id,
                ),
                "raw_price": price(
                    ts, None if grid_id == UNPRICED else price_dollars, grid_id
                ),
            }
            for table, row in row_by_table.items():
                if rng.random() < 0.93:
                    tables[table].append(
                        (
                            *row[:-2],
                            sample_value(ts.year, ts.year - 1),
                            sample_value(ts + HOUR, None),
                        )
                    )

    tables["raw_generation"].append(
        make_generation_row(datetime(2020, 5, 5, 5), ONE_HOUR, nuclear=20_000)
    )
    for grid_id in (CONSTANT, TWIN):
        tables["raw_generation"] += [
            make_generation_row(ts, grid_id, nuclear=11_000, gas=1000, hydro=3333)
            for ts in TIMESTAMPS
        ]
        tables["raw_demand"] += [demand(ts, 15_000, grid_id) for ts in TIMESTAMPS]
        tables["raw_price"] += [price(ts, "25.8", grid_id) for ts in TIMESTAMPS]
    return tables


def _make_report_tables():
    landing = LandingBuilder()
    timestamps = make_hourly_timestamps(8352, datetime(2019, 1, 1))
    day_lines = [
        day_xml(date(2019, 1, 1) + timedelta(n), *map(regular_record_xml, range(1, 25)))
        for n in range(348)
    ]
    irregular_records = [
        record_xml(None, []),
        record_xml(" 25", [("GAS", 1), ("GAS", "+2"), ("gas", "x"), (None, 3)]),
    ]
    landing.add(
        GENERATION,
        ["<Document>", *day_lines, day_xml("2019-12-31", *irregular_records), None],
        2019,
        REPORTS_ONLY,
    )
    landing.add(
        GENERATION,
        [day_lines[0], day_lines[1][:500], day_xml("2019-02-30")],
        2019,
        BUSY,
    )
    landing.add(GENERATION, [], 2020, BUSY)

    landing.add(
        DEMAND,
        [csv_line(ts, 15_000, 14_000 - ts.hour) for ts in timestamps],
        2019,
        BUSY,
        report_id=90,
    )
    landing.add(
        DEMAND,
        [csv_line(ts + 9 * HOUR, 1, 2) for ts in timestamps],
        2020,
        BUSY,
        LANDED_AT - HOUR,
    )
    landing.add(DEMAND, [csv_line(ts, 5, 0) for ts in timestamps], 2019, REPORTS_ONLY)
    landing.add(
        DEMAND,
        [",,,", "", None, "2019-01-01,1,2", '2019-01-01,1,2,"1,000"'],
        2019,
        BUSY,
    )
    landing.add(DEMAND, ["not a report"], name="PUB_Demand_2019.csv.tmp")

    landing.add(
        PRICE,
        [csv_line(ts, "n/a" if ts.hour == 3 else '"1,200.5"') for ts in timestamps],
        2019,
        BUSY,
    )
    landing.add(
        PRICE,
        [csv_line(ts, ts.hour) for ts in [*timestamps, *timestamps[:30]]],
        2019,
        BUSY,
        report_id=91,
    )
    landing.add(
        PRICE,
        [
            csv_line(ts, -300)
            for ts in make_hourly_timestamps(2800, datetime(2025, 1, 1))
        ],
        2025,
        NO_REACTORS,
    )
    landing.add(PRICE, [csv_line(ts, 1) for ts in timestamps[1:]], 2019, REPORTS_ONLY)
    landing.add(PRICE, ["Total,,5"], 2021)
    landing.tables["report_files"] *= 2
    # Orphan line: its report ID exists, but under a different grid ID.
    landing.tables["csv_lines"].append((90, NO_REACTORS, 9000, "broken"))
    return landing.tables


def make_edge_case_data_dir(path):
    hydro_capacities = [
        (BUSY, month, " Month, est.", None if month == 3 else 5000)
        for month in range(1, 12)
    ]
    refurbishments = [
        (BUSY, "St. (A)", "St. (A) Unit 1", 2016, 2019),
        (BUSY, "Other", "St. (A) Unit 1", 2016, 2019),
        (BUSY, "St. (A)", "St. (A) Unit 1", 2024, 2030),
        (BUSY, None, "Ünit 2", 2018, 2020),
        (BUSY, "A", "A A Unit 3", 2022, 2022),
        (BUSY, "a", "A Unit 4", 2023, 2021),
        (UNPRICED, "B", "B Unit 1", 2019, 2020),
        (CONSTANT, "C", "C Unit 1", 2000, 2100),
        (REPORTS_ONLY, "D", "D Unit 1", 2016, 2017),
    ]
    scenario_params = [
        (0, 95, 2015, 2024),
        (35, 70, 2015, 2024),
        (35, 70, 2015, 2024),
        (100, 120, 2010, 2030),
    ]
    scenario_params += [
        (1, 80, 2019, 2019),
        (50, 95, 2021, 2021),
        (50, 95, 2022, 2016),
        (130, 95, 2015, 2018),
    ]
    return make_data_dir(
        path,
        **_make_raw_tables(random.Random(7)),
        **_make_report_tables(),
        grids=[
            (BUSY, "Same"),
            (NO_REACTORS, "Same"),
            (ONE_HOUR, None),
            (REPORTS_ONLY, " Padded "),
            (99, "Idle"),
        ],
        hydro_seasonal_capacity=[
            *hydro_capacities,
            *hydro_capacities[:4],
            (NO_REACTORS, 1, None, 100),
        ],
        refurbishments=[*refurbishments, *refurbishments[2:4]],
        fuel_co2_factors=[
            ("GAS", 443, False, False, True),
            ("wind", 9, False, True, False),
        ],
        cpi_deflators=[
            (2015, Decimal("1.32")),
            (2018, Decimal("1.20")),
            (2024, Decimal("1.00")),
        ],
        scenarios=[
            (scenario_id, *params) for scenario_id, params in enumerate(scenario_params)
        ],
    )
