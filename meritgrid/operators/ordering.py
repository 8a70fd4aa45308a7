"""Sort order for displaying results. Operators return unsorted results, since order only matters for presentation."""

from pyspark.sql import DataFrame

# Key columns, in order of sort precedence.
_SORT_KEYS = """
    table_name relation_name scenario_id grid_id dataset source_year report_id line_no record_no chart metric pair
    year month month_no bucket datetime hour mix_date start_hour gap_start layer_no start_year unit_name
""".split()


def sort_by_grid_and_period(df: DataFrame) -> DataFrame:
    """Sort by grid and then chronologically, using whichever standard key columns are present."""
    keys = [name for name in _SORT_KEYS if name in df.columns]
    return df.orderBy(keys) if keys else df
