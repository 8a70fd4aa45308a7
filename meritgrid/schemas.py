"""Explicit schemas for every table that is read, and column groups shared across operators.

Timestamps are timezone-naive and mark the start of a one-hour interval, so MW and MWh are numerically equal. Hourly
tables are unique on grid and hour, so a grid has at most 8,784 rows per year regardless of table size.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FUELS = ("nuclear", "gas", "hydro", "wind", "solar", "biofuel")
FUEL_COLUMNS = tuple(f"{fuel}_mw" for fuel in FUELS)
HOUR_KEY = ["grid_id", "datetime"]
REPORT_KEY = ["report_id", "grid_id"]

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampNTZType()
PRICE_TYPE = DecimalType(10, 4)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_HOUR_KEY_FIELDS = {"grid_id": LONG, "datetime": TIME}
_FUEL_FIELDS = dict.fromkeys(FUEL_COLUMNS, INT)
_LINEAGE_FIELDS = {"source_year": ShortType(), "loaded_at": TIME}

REPORT_FILES = build_schema(
    report_id=LONG, grid_id=LONG, file_name=TEXT, landed_at=TIME
)
REPORT_LINES = build_schema(report_id=LONG, grid_id=LONG, line_no=INT, line_text=TEXT)

RAW_GENERATION = build_schema(**_HOUR_KEY_FIELDS, **_FUEL_FIELDS, **_LINEAGE_FIELDS)
RAW_DEMAND = build_schema(
    **_HOUR_KEY_FIELDS, demand_mw=INT, market_demand_mw=INT, **_LINEAGE_FIELDS
)
RAW_PRICE = build_schema(**_HOUR_KEY_FIELDS, price=PRICE_TYPE, **_LINEAGE_FIELDS)

FACT_GRID_DEMAND = build_schema(
    **_HOUR_KEY_FIELDS, **_FUEL_FIELDS, total_mw=LONG, demand_mw=INT, price=PRICE_TYPE
)
FACT_COUNTERFACTUAL = build_schema(
    **_HOUR_KEY_FIELDS,
    **_FUEL_FIELDS,
    total_mw=LONG,
    demand_mw=INT,
    actual_price=PRICE_TYPE,
    nuclear_gap_mw=LONG,
    hydro_headroom_mw=LONG,
    hydro_fill_mw=LONG,
    gas_fill_mw=LONG,
    import_fill_mw=LONG,
    counterfactual_price=DecimalType(18, 4),
    counterfactual_price_low=DecimalType(18, 4),
    counterfactual_price_high=DecimalType(18, 4),
    price_delta=DecimalType(18, 4),
    cost_delta_dollars=DecimalType(18, 2),
    co2_avoided_kg=LONG,
    co2_avoided_tonnes=DecimalType(18, 2),
)

LOOKUPS = {
    "grids": build_schema(grid_id=LONG, grid_name=TEXT),
    "hydro_seasonal_capacity": build_schema(
        grid_id=LONG, month_no=INT, month_name=TEXT, hydro_seasonal_max_mw=INT
    ),
    "refurbishments": build_schema(
        grid_id=LONG, station=TEXT, unit_name=TEXT, start_year=INT, end_year=INT
    ),
    "fuel_co2_factors": build_schema(
        fuel=TEXT,
        co2_factor_gco2_per_kwh=INT,
        is_nuclear=FLAG,
        is_renewable=FLAG,
        included_in_counterfactual=FLAG,
    ),
    "cpi_deflators": build_schema(cpi_year=INT, cpi=DecimalType(4, 2)),
    "scenarios": build_schema(
        scenario_id=LONG, reduction_pct=INT, gas_cost=INT, first_year=INT, last_year=INT
    ),
}

TABLES = {
    "report_files": REPORT_FILES,
    "xml_lines": REPORT_LINES,
    "csv_lines": REPORT_LINES,
    "raw_generation": RAW_GENERATION,
    "raw_demand": RAW_DEMAND,
    "raw_price": RAW_PRICE,
    **LOOKUPS,
}
