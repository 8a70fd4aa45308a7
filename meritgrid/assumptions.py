"""Year ranges and parameters for the counterfactual model."""

from dataclasses import dataclass

REPORT_YEARS = range(2015, 2026)
# The price series ends in April 2025, so the analysis stops at the last year with complete price data.
ANALYSIS_YEARS = range(2015, 2025)


@dataclass(frozen=True)
class Assumptions:
    """Counterfactual model parameters. Every operator that depends on one of these accepts an instance."""

    # Marginal cost of gas generation, in dollars per MWh.
    gas_cost: float = 95
    gas_cost_low: float = 70
    gas_cost_high: float = 120

    # Life-cycle emissions, in kg of CO2 per MWh.
    gas_co2: int = 490
    gas_co2_low: int = 410
    gas_co2_high: int = 650
    nuclear_co2: int = 12

    # Fleet capacities, and the benchmark capacity factor of a well-run nuclear fleet.
    gas_ceiling_mw: int = 10_500
    nuclear_nameplate_mw: int = 13_500
    benchmark_capacity_pct: int = 85

    # Annual emissions of one passenger car.
    car_tonnes_per_year: float = 4.6


DEFAULTS = Assumptions()
