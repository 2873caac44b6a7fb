"""Split large multiline CSV files into parts that can be parsed in parallel.

Spark reads a multiline file in a single task because it cannot tell whether a split starts inside a
quoted field. The parity of the preceding quote count determines this, provided that quotes only
enclose fields or are doubled within them. Files with stray quotes and compressed files are not split.
"""

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardhouse.sources import folders
from wardhouse.sources.scratch import (
    materialize_with_metric,
    new_scratch_path,
    scratch_scope,
)

LARGE_FILE_BYTES = 256 << 20
PART_BYTES = 32 << 20
MAX_HEADER_BYTES = 64 << 10

_OPEN_FIELD = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_OPEN_FIELD}"|[^",]*+)'
_HEADER = re.compile(rf"\ufeff?(?:{_FIELD},)*+{_FIELD}\r?")
_SOUND_LINE = rf"\A(?:{_FIELD},)*+(?:{_FIELD}\r?|{_OPEN_FIELD})\z"
_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _read_header(spark: SparkSession, path: str) -> str | None:
    """Return the first line of an uncompressed CSV file if it is a complete record, otherwise ``None``."""
    line, line_feed, _ = (
        folders.read_first_bytes(spark, path, MAX_HEADER_BYTES)
        .decode(errors="replace")
        .partition("\n")
    )
    is_text = path.lower().endswith(".csv") and re.fullmatch(
        r"\ufeff?+[^\x00-\x1f\ufffd]+\r?", line
    )
    return line if line_feed and is_text and _HEADER.fullmatch(line) else None


def _lines(spark: SparkSession, path: str, files: list[str]) -> DataFrame:
    """Read the lines of the given files under ``path``.

    ``flips`` is 1 for lines with an odd number of quotes, which enter or exit a quoted field.
    """
    # Use fixed-size splits, one per task, so that line positions are deterministic across scans.
    session = spark.newSession()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", PART_BYTES)
    lines = session.read.text(path, lineSep="\n").filter(
        F.col("_metadata.file_path").isin(files)
    )
    return lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS flips""",
    )


def _find_split_boundaries(lines: DataFrame) -> DataFrame:
    """Find the first record boundary in each input split.

    ``begins`` is the position where the split's ``part`` starts, or null if the split has no boundary.
    Lines before the boundary belong to ``earlier_part``.
    """
    preceding_window = f"OVER (PARTITION BY file_path ORDER BY split {_EARLIER})"
    return (
        lines.groupBy("file_path", "split")
        .agg(
            F.expr("sum(flips) AS flips"),
            F.expr("min(place) AS first_line"),
            F.expr("min(if(flips = 1, place, NULL)) AS first_flip"),
        )
        .selectExpr(
            "file_path",
            "split",
            "xxhash64(file_path, split) AS part",
            f"if(sum(flips) {preceding_window} % 2 = 1, first_flip + 1, first_line) AS begins",
        )
        .selectExpr(
            "*",
            f"last(if(begins IS NULL, NULL, part), true) {preceding_window} AS earlier_part",
        )
    )


def split_large_files(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Split large files under ``path`` at record boundaries, writing each part to scratch space with its header.

    Returns the ``_metadata.file_path`` of each successfully split file, and the directories containing their parts.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"_metadata.file_size > {LARGE_FILE_BYTES}")
    )
    # Skip partitioned inputs: partition columns inferred from directory names would be missing from the parts.
    large_files = (
        files.select("_metadata.file_path", "path").collect()
        if files.columns[-1] == "content"
        else []
    )
    headers = {
        file.file_path: header
        for file in large_files
        if (header := _read_header(spark, file.path))
    }
    if not headers:
        return [], []

    lines = _lines(spark, path, list(headers))
    target = new_scratch_path(spark, "csv_parts")
    observation = Observation()
    indexed_files = [(file_id, *file) for file_id, file in enumerate(headers.items())]
    metadata = lines.sparkSession.createDataFrame(
        indexed_files, "file int, file_path string, header string"
    )
    with scratch_scope(spark):
        splits, num_splits = materialize_with_metric(
            _find_split_boundaries(lines).join(metadata, "file_path"), F.count("*")
        )
        data_lines = (
            lines.join(F.broadcast(splits), ["file_path", "split"])
            .filter("split > 0 OR place > begins")
            .selectExpr(
                "file",
                "if(place >= begins, part, earlier_part) AS part",
                "split",
                "place",
                "value",
                "flips",
            )
        )
        header_lines = splits.filter("begins IS NOT NULL").selectExpr(
            "file", "part", "-1", "-1", "header", "0"
        )
        in_quoted_field = f"sum(flips) OVER (PARTITION BY file, part ORDER BY split, place {_EARLIER}) % 2 = 1"
        is_malformed = (F.col("split") >= 0) & ~F.col("reopened").rlike(_SOUND_LINE)
        (
            data_lines.union(header_lines)
            .repartition(num_splits, "file", "part")
            .withColumn(
                "reopened",
                F.expr(f"""if({in_quoted_field}, concat('"', value), value)"""),
            )
            .observe(
                observation,
                F.collect_set(F.when(is_malformed, F.col("file"))).alias("files"),
            )
            .sortWithinPartitions("file", "part", "split", "place")
            .select("file", "part", "value")
            .write.partitionBy("file", "part")
            .option("maxRecordsPerFile", 0)
            .text(target, lineSep="\n")
        )
    malformed_ids = set(observation.get["files"])
    part_dirs = {
        file: f"{target}/file={file_id}"
        for file_id, file, _ in indexed_files
        if file_id not in malformed_ids
    }
    return list(part_dirs), list(part_dirs.values())
