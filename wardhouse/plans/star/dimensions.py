"""Join keys and output column aliases for joining the three dimensions to the fact table."""

from pyspark.sql import DataFrame

from wardhouse.operators.joins import Dimension

FACILITY_LABELS = {
    "facility_name": "name",
    "facility_description": "description",
    "zip_code": "zip_code",
}
DRG_LABELS = {"drg_description": "description", "drg_type": "type"}
MDC_LABELS = {"mdc_description": "description"}


def facility_dimension(facilities: DataFrame) -> Dimension:
    """Define the facility join on ``facility_id``. IDs are strings, so ``007`` does not match ``7``."""
    return Dimension(facilities, "id", "facility_id", FACILITY_LABELS, large=True)


def drg_dimension(drg_codes: DataFrame) -> Dimension:
    """Define the DRG join on ``apr_drg_code``."""
    return Dimension(drg_codes, "code", "apr_drg_code", DRG_LABELS)


def mdc_dimension(mdc_codes: DataFrame) -> Dimension:
    """Define the MDC join on ``apr_mdc_code``."""
    return Dimension(mdc_codes, "code", "apr_mdc_code", MDC_LABELS)
