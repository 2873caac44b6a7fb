"""Queries for inspecting and profiling the raw tables before modelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.columnar_json import entry_count, indexed_to_array
from wardhouse.functions.text import to_double, to_int, zero_pad
from wardhouse.operators import profiling
from wardhouse.operators.ranking import top_k
from wardhouse.operators.reshape import with_parsed_document
from wardhouse.plans import schemas
from wardhouse.plans.lake import Lake

# Facility id used when the caller does not specify one.
DEFAULT_FACILITY = "1186"


def dataset_census(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count rows per raw dataset and in total. For the code book, count entries instead."""
    lake = Lake(spark, lake_dir)
    row_count = F.count("*")
    return profiling.count_dataset_rows(
        {
            "facilities": (lake.read(schemas.RAW_FACILITIES), row_count),
            "discharges": (lake.read(schemas.RAW_DISCHARGES), row_count),
            "infections": (lake.read(schemas.RAW_INFECTIONS), row_count),
            "drg_codes": (
                with_parsed_document(lake.read(schemas.DRG_CODE_BOOK)),
                F.sum(entry_count(F.col("document"))),
            ),
        }
    )


def facility_extract(
    spark: SparkSession, lake_dir: str, facility_id: str = DEFAULT_FACILITY
) -> DataFrame:
    """Return all raw discharges for one facility, unmodified. The filter is pushed down to the scan."""
    return (
        Lake(spark, lake_dir)
        .read(schemas.RAW_DISCHARGES)
        .filter(F.col("facility_id") == facility_id)
    )


def facility_preview(
    spark: SparkSession,
    lake_dir: str,
    facility_id: str = DEFAULT_FACILITY,
    rows: int = 50,
) -> DataFrame:
    """Return the first ``rows`` raw discharges for one facility, ordered by batch and line."""
    return top_k(
        facility_extract(spark, lake_dir, facility_id), list(schemas.LINE_KEY), rows
    )


def raw_infection_reports(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the raw infection reports, which are not part of the star schema."""
    return Lake(spark, lake_dir).read(schemas.RAW_INFECTIONS)


def facility_addresses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the register's postal addresses, which the facility dimension omits."""
    register = Lake(spark, lake_dir).read(schemas.RAW_FACILITIES)
    return register.select(
        "facility_id",
        "facility_name",
        "facility_address",
        "facility_zip_code",
        "facility_city",
    )


def renamed_register(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the raw register with columns renamed to match the facility dimension, for comparison."""
    register = Lake(spark, lake_dir).read(schemas.RAW_FACILITIES)
    return register.withColumnsRenamed(
        {name: name.removeprefix("facility_") for name in register.columns}
    )


def facility_spellings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the distinct facility id and name pairs in the raw discharges."""
    return (
        Lake(spark, lake_dir)
        .read(schemas.RAW_DISCHARGES)
        .select("facility_id", "facility_name")
        .distinct()
    )


def _count_raw_values(spark: SparkSession, lake_dir: str, column: str) -> DataFrame:
    raw_df = Lake(spark, lake_dir).read(schemas.RAW_DISCHARGES)
    return raw_df.groupBy(F.col(column).alias("raw_text")).agg(
        F.count("*").alias("discharge_count")
    )


def charge_readings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each distinct raw charge with its frequency and parsed amount."""
    return _count_raw_values(spark, lake_dir, "total_charges").withColumn(
        "total_charges", to_double(F.col("raw_text"))
    )


def stay_readings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each distinct raw length of stay with its frequency and parsed number of days."""
    return _count_raw_values(spark, lake_dir, "length_of_stay").withColumn(
        "days_of_stay", to_int(F.col("raw_text"))
    )


def drg_code_readings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each distinct raw DRG code with its frequency and normalized join key."""
    code = zero_pad(F.col("raw_text"), schemas.DRG_WIDTH)
    return _count_raw_values(spark, lake_dir, "apr_drg_code").withColumn(
        "apr_drg_code", code
    )


def edition_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    """List the column names in each valid code book edition."""
    editions = with_parsed_document(
        Lake(spark, lake_dir).read(schemas.CODE_BOOK_EDITIONS)
    )
    return editions.select(
        "edition_id", F.explode(F.map_keys("document")).alias("column_name")
    )


def edition_outlines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Format each edition as a string of ``code:type`` pairs zipped by position; null if either column is missing."""
    editions = with_parsed_document(
        Lake(spark, lake_dir).read(schemas.CODE_BOOK_EDITIONS)
    )
    codes, types = (
        indexed_to_array(F.col("document")[schemas.CODE_BOOK_FIELDS[name]]).alias(name)
        for name in ("drg", "drg_type")
    )
    return editions.select(
        "edition_id", F.arrays_zip(codes, types).alias("pairs")
    ).selectExpr(
        "edition_id",
        "array_join(transform(pairs, pair -> nvl(pair.drg, '') || ':' || nvl(pair.drg_type, '')), ' ') AS outline",
    )
