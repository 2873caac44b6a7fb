"""Load raw files into the star schema tables.

``source`` is a file, directory or glob pattern. Each load is idempotent: it fully overwrites the
table at ``target``, then reads it back and returns it.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.observed import DistinctValueObserver
from wardhouse.plans.schemas import (
    APR_DRG_CODE,
    APR_MDC_CODE,
    DISCHARGE,
    DISCHARGE_HEADERS,
    MEDICAL_FACILITY,
)
from wardhouse.plans.star.convert import (
    to_discharges,
    to_drg_codes,
    to_facilities,
    to_mdc_codes,
)
from wardhouse.sources.csv_files import rename_headers, scan_csv
from wardhouse.sources.json_files import report_malformed_documents, scan_json
from wardhouse.sources.landing import scan_landed_csv
from wardhouse.sources.tables import Table

# Parquet readers skip underscore-prefixed directories, so the report can be stored under the table path.
REJECTED_FOLDER = "_rejected"

LANDED_DISCHARGE = Table(
    DISCHARGE.name, {"file_id": "bigint", **DISCHARGE.columns}, DISCHARGE.partition_by
)


def _rebalance_for_write(facts: DataFrame) -> DataFrame:
    """Rebalance rows into fewer, evenly sized files. Unlike repartition, this splits skewed severity partitions."""
    return facts.hint("rebalance", *DISCHARGE.partition_by)


def build_discharge(
    spark: SparkSession,
    source: str,
    target: str,
    compact: bool = False,
    labels: DistinctValueObserver | None = None,
    **csv_options: object,
) -> DataFrame:
    """Load the discharge export into the fact table, partitioned by severity.

    By default there is no shuffle, and each input split writes one file per severity. ``compact``
    adds a shuffle to produce fewer, larger files. The ``labels`` observer collects MDC codes and
    descriptions during the write for reuse by ``build_mdc_codes``.
    """
    raw = rename_headers(scan_csv(spark, source, **csv_options))
    with labels.watch(raw) if labels else nullcontext(raw) as df:
        facts = to_discharges(df)
        return DISCHARGE.replace(
            _rebalance_for_write(facts) if compact else facts, target
        )


def build_facility(
    spark: SparkSession, source: str, target: str, **csv_options: object
) -> DataFrame:
    """Load the register into the facility dimension, partitioned by facility type."""
    raw = rename_headers(scan_csv(spark, source, **csv_options))
    return MEDICAL_FACILITY.replace(to_facilities(raw), target)


def build_drg_codes(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load JSON code books into the DRG dimension, reporting malformed ones in ``<target>/_rejected``."""
    documents = scan_json(spark, source)
    drg_codes = APR_DRG_CODE.replace(to_drg_codes(documents), target)
    report_malformed_documents(documents, f"{target}/{REJECTED_FOLDER}")
    return drg_codes


def build_mdc_codes(
    spark: SparkSession,
    source: str,
    target: str,
    labels: DistinctValueObserver | None = None,
    **csv_options: object,
) -> DataFrame:
    """Extract the MDC dimension from the discharge export.

    The export is not rescanned if ``labels`` collected all codes and descriptions during ``build_discharge``.
    """
    raw = labels.take() if labels else None
    if raw is None:
        raw = rename_headers(scan_csv(spark, source, **csv_options))
    return APR_MDC_CODE.replace(to_mdc_codes(raw), target)


def load_discharge_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load the fact table from landing files with different schemas, recording each row's ``file_id``.

    The output is compacted so that many small input files do not produce even more small output files.
    """
    facts = to_discharges(
        scan_landed_csv(spark, source, DISCHARGE_HEADERS), keep=["file_id"]
    )
    return LANDED_DISCHARGE.replace(_rebalance_for_write(facts), target)
