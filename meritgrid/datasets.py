"""File naming conventions and value columns for the three published datasets."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from meritgrid.schemas import FUEL_COLUMNS, TABLES


@dataclass(frozen=True)
class Dataset:
    """An hourly report type, with files named ``<file_prefix><year>.<file_format>``."""

    name: str
    file_prefix: str
    file_format: str
    value_columns: tuple[str, ...]

    @property
    def lines_table(self) -> str:
        """The name of the table containing the unparsed lines of landed reports."""
        return f"{self.file_format}_lines"

    @property
    def raw_table(self) -> str:
        """The name of the table containing the ingested hourly records."""
        return f"raw_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        """The schema of ``raw_table``."""
        return TABLES[self.raw_table]


GENERATION = Dataset("generation", "PUB_GenOutputbyFuelHourly_", "xml", FUEL_COLUMNS)
DEMAND = Dataset("demand", "PUB_Demand_", "csv", ("demand_mw", "market_demand_mw"))
PRICE = Dataset("price", "PUB_PriceHOEPPredispOR_", "csv", ("price",))

DATASETS = (GENERATION, DEMAND, PRICE)
