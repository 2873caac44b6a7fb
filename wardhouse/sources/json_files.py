"""Read and validate column-oriented JSON files with one document per line."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.columnar_json import is_valid_document
from wardhouse.sources.tables import Table

log = logging.getLogger(__name__)


def scan_json(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Return one row per document, with its ``file_path`` and unparsed ``body``.

    Bodies are parsed later with an explicit map type. Schema inference would require another pass
    and create one struct field for every row of the embedded table.
    """
    lines = spark.read.options(**options).text(path)
    return lines.filter("trim(value) <> ''").selectExpr(
        "_metadata.file_path", "value AS body"
    )


def report_malformed_documents(documents: DataFrame, path: str) -> int:
    """Write rows with a malformed ``body`` to ``path``, log a warning if there are any, and return their count."""
    observation = Observation()
    rejected = documents.filter(~is_valid_document(F.col("body"))).observe(
        observation, F.count("*").alias("rows")
    )
    Table("rejected", dict(documents.dtypes)).write(rejected, path)
    rejected_count = observation.get["rows"]
    if rejected_count:
        log.warning(
            "Skipped %d JSON document(s) that are not sound; they are listed in %s",
            rejected_count,
            path,
        )
    return rejected_count
