"""Entry points that run the reports on a lake directory."""

from pyspark.sql import DataFrame, SparkSession

from wardhouse.plans.lake import Lake
from wardhouse.plans.reports import (
    case_mix,
    distributions,
    estimates,
    headline,
    providers,
    regions,
    volumes,
)
from wardhouse.plans.schemas import (
    APR_DRG_CODE,
    APR_MDC_CODE,
    DISCHARGE,
    MEDICAL_FACILITY,
    STAR_TABLES,
)
from wardhouse.sources.scratch import new_scratch_path


def top_zip_codes_by_cost(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the top three ZIP codes by medical costs from the stored star schema."""
    return headline.top_zip_codes_by_cost(
        *Lake(spark, lake_dir).stored(DISCHARGE, MEDICAL_FACILITY)
    )


def top_drg_by_charges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the top DRG by total charges, with its descriptions, from the stored star schema."""
    return headline.top_drg_by_charges(
        *Lake(spark, lake_dir).stored(DISCHARGE, APR_DRG_CODE, APR_MDC_CODE)
    )


def most_prevalent_drg_per_facility(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each facility's most frequent DRG from the stored star schema."""
    return headline.most_prevalent_drg_per_facility(
        *Lake(spark, lake_dir).stored(*STAR_TABLES)
    )


def demographic_cube(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write a dashboard cube of volume, mean stay, charges and costs by age group, gender and race."""
    output_path = new_scratch_path(spark, volumes.DEMOGRAPHIC_CUBE.name)
    return volumes.demographic_cube(Lake(spark, lake_dir).discharges, output_path)


def charges_rollup(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return ranked charges by MDC and DRG, with subtotals and a grand total."""
    return volumes.charges_rollup(Lake(spark, lake_dir).discharges)


def procedure_mix_by_facility_kind(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the split between procedure and medical DRGs for each facility type."""
    lake = Lake(spark, lake_dir)
    return volumes.procedure_mix_by_facility_kind(
        lake.discharges, lake.facilities, lake.drg_codes
    )


def top_drgs_per_age_and_gender(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the three most frequent DRGs per age group and gender."""
    lake = Lake(spark, lake_dir)
    return volumes.top_drgs_per_age_and_gender(lake.discharges, lake.drg_codes)


def severity_by_mortality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cross-tabulate severity of illness and risk of mortality per MDC."""
    return volumes.severity_by_mortality(Lake(spark, lake_dir).discharges)


def drg_yearly_growth(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the year-over-year change in each DRG's volume and mean cost."""
    return volumes.drg_yearly_growth(Lake(spark, lake_dir).discharges)


def facility_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute key metrics per facility and year."""
    lake = Lake(spark, lake_dir)
    return providers.facility_scorecard(lake.discharges, lake.facilities)


def costliest_discharges_per_facility(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each facility's three highest-cost discharges."""
    return providers.costliest_discharges_per_facility(Lake(spark, lake_dir).lines)


def infection_rates(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute hospital-acquired infections per 1,000 discharges by facility and year."""
    lake = Lake(spark, lake_dir)
    return providers.infection_rates(lake.discharges, lake.infections)


def case_mix_index(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute each facility's case-mix index and case-mix-adjusted mean cost."""
    return case_mix.case_mix_index(Lake(spark, lake_dir).discharges)


def stay_versus_expected(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare each facility's length of stay with that of similar patients at other facilities."""
    return case_mix.stay_versus_expected(Lake(spark, lake_dir).discharges)


def drg_relative_weights(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute each DRG's relative weight, adjusted for facility price levels."""
    return case_mix.drg_relative_weights(Lake(spark, lake_dir).discharges)


def zip_code_cost_ranking(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank ZIP codes by total cost within each year."""
    lake = Lake(spark, lake_dir)
    return regions.zip_code_cost_ranking(lake.discharges, lake.facilities)


def market_concentration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measure facility market concentration per ZIP area and MDC."""
    lake = Lake(spark, lake_dir)
    return regions.market_concentration(lake.discharges, lake.facilities)


def zip_costs_as_of(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate costs by the facility's ZIP code as of each line's export time."""
    lake = Lake(spark, lake_dir)
    return regions.zip_costs_as_of(
        lake.lines, lake.original(MEDICAL_FACILITY), lake.facility_changes
    )


def stay_percentiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute exact length-of-stay percentiles per DRG and severity."""
    return distributions.stay_percentiles(Lake(spark, lake_dir).discharges)


def cost_outliers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Find discharges that are high-cost outliers for their DRG and severity."""
    return distributions.cost_outliers(Lake(spark, lake_dir).lines)


def drg_price_spread(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Measure the price spread across facilities per DRG and severity."""
    return distributions.drg_price_spread(Lake(spark, lake_dir).discharges)


def cost_concentration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the highest-cost discharges' share of each year's total cost."""
    return distributions.cost_concentration(Lake(spark, lake_dir).discharges)


def rank_discharges_by_charges(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank all discharges globally by charges and write them in rank order."""
    output_path = new_scratch_path(spark, distributions.RANKED_DISCHARGE.name)
    return distributions.rank_discharges_by_charges(
        Lake(spark, lake_dir).lines, output_path
    )


def approx_cost_quantiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate the median and upper cost quantiles per DRG."""
    return estimates.approx_cost_quantiles(Lake(spark, lake_dir).discharges)


def approx_distinct_profiles(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate the number of distinct patient profiles as a measure of re-identification risk."""
    return estimates.approx_distinct_profiles(Lake(spark, lake_dir).discharges)


def frequent_facility_drgs(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return facility-DRG pairs with at least 0.1% of the discharges that have both keys."""
    return estimates.frequent_facility_drgs(Lake(spark, lake_dir).discharges)
