"""The nine data quality rules that the star schema must pass after a refresh."""

from wardhouse.operators.checks import check_length, check_range, check_row_count
from wardhouse.plans.schemas import (
    APR_DRG_CODE,
    APR_MDC_CODE,
    DISCHARGE,
    DRG_WIDTH,
    MDC_WIDTH,
)

# Expected number of codes in each classification, and the maximum plausible amount per stay in dollars.
DRG_COUNT = 334
MDC_COUNT = 26
MAX_AMOUNT = 15_000_000

CHARGES_RULE = check_range("total_charges", 0, MAX_AMOUNT)
COSTS_RULE = check_range("total_costs", 0, MAX_AMOUNT)
DRG_RULE = check_length("apr_drg_code", DRG_WIDTH)
MDC_RULE = check_length("apr_mdc_code", MDC_WIDTH)
DISCHARGE_RULES = (CHARGES_RULE, COSTS_RULE, DRG_RULE, MDC_RULE)

DISCHARGE_SUITE = {DISCHARGE.name: DISCHARGE_RULES}
CODE_TABLE_SUITE = {
    APR_DRG_CODE.name: (
        check_row_count(DRG_COUNT),
        check_length("code", DRG_WIDTH),
        check_length("mdc_code", MDC_WIDTH),
    ),
    APR_MDC_CODE.name: (check_row_count(MDC_COUNT), check_length("code", MDC_WIDTH)),
}
STAR_SUITE = CODE_TABLE_SUITE | DISCHARGE_SUITE
