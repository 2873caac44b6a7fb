"""Readers for CSV files with headers. All fields are read as strings.

Quotes inside quoted fields are escaped by doubling, and backslashes are literal. Whitespace is not
trimmed. Empty fields and fields missing from a short record are null; extra fields are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.execution import compute_once, first_row_per_partition
from wardhouse.sources.csv_parts import split_large_files
from wardhouse.sources.scratch import materialize, new_scratch_path

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WHOLE_FILE_BYTES = 8 << 20

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
# Read whole lines with Spark's CSV reader because, unlike the text reader, it can skip each file's header.
_LINE_READER_OPTIONS = {
    "sep": "\uffff\ufffe",
    "quote": "",
    "lineSep": "\n",
    "header": True,
}
_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 1 << 40,
    "spark.sql.files.openCostInBytes": 1 << 40,
}


def column_name(header: str) -> str:
    """Convert a header to a snake_case column name: ``APR DRG Code`` becomes ``apr_drg_code``."""
    return header.lower().replace(" ", "_")


def rename_headers(df: DataFrame) -> DataFrame:
    """Rename all columns from CSV headers to snake_case."""
    return df.toDF(*map(column_name, df.columns))


def scan_csv(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """Read a file, directory or glob whose files share the same header. Options are passed to Spark's reader.

    A header mismatch fails the read instead of misaligning columns; use ``scan_mixed_csv`` for mixed
    schemas. Pass ``multiLine=True`` if quoted fields contain line breaks. Large files are then split
    into parts first (see ``csv_parts``), unless additional options change the dialect.
    """
    reader_options = {**DIALECT, "header": True, "enforceSchema": False, **options}
    df = spark.read.options(**reader_options).csv(path)
    if {"lineSep": "\n", **options} != {"lineSep": "\n", "multiLine": True}:
        return df
    split_files, part_dirs = split_large_files(spark, path)
    if not split_files:
        return df
    parts_df = spark.read.options(**reader_options, recursiveFileLookup=True).csv(
        part_dirs, schema=df.schema
    )
    return df.filter(~F.col("_metadata.file_path").isin(split_files)).union(parts_df)


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r")) != ""


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Only the carriage return of a CRLF is stripped."""
    record = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw CSV field. Empty fields become null."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def _parse_header(header: Column) -> Column:
    return F.transform(
        _split_fields(header), lambda field: F.coalesce(unquote_field(field), F.lit(""))
    ).alias("names")


def _read_small_file_lines(files: DataFrame, per_file: Sequence[Column]) -> DataFrame:
    """Explode whole-file rows into lines. Each row includes its header, so this takes one pass and no shuffle."""
    body = F.when(
        F.col("value").startswith("\ufeff"), F.expr("substr(value, 2)")
    ).otherwise(F.col("value"))
    lines = compute_once(
        files.select(
            "_metadata.file_path",
            F.filter(F.split(body, "\n"), _is_non_blank).alias("lines"),
        )
    )
    with_metadata = compute_once(
        lines.select("*", _parse_header(F.get("lines", 0))).select("lines", *per_file)
    )
    return with_metadata.selectExpr(
        "* EXCEPT (lines)", "posexplode(lines) AS (number, text)"
    ).selectExpr(
        "* EXCEPT (number, text)",
        "array(0L, number) AS position",
        "if(number > 0, text, NULL) AS line",
    )


def read_first_lines(
    spark: SparkSession, path: str, condition: str = "true", **options: object
) -> DataFrame:
    """Return the ``file_path`` and first non-blank line (``value``) of each file whose metadata matches ``condition``.

    Each file is read by a separate task, which stops as soon as it finds that line.
    """
    session = spark.newSession()
    for key, value in _TASK_PER_FILE_SETTINGS.items():
        session.conf.set(key, value)
    lines = (
        session.read.options(**options)
        .text(path, lineSep="\n")
        .filter(condition)
        .filter(_is_non_blank(F.col("value")))
    )
    scratch_path = new_scratch_path(spark, "headers")
    first_row_per_partition(lines.select("_metadata.file_path", "value")).hint(
        "rebalance"
    ).write.parquet(scratch_path)
    return spark.read.schema("file_path string, value string").parquet(scratch_path)


def _read_large_file_lines(
    spark: SparkSession,
    path: str,
    per_file: Sequence[Column],
    is_large: str,
    **options: object,
) -> DataFrame:
    """Read large files in parallel splits and join their lines to a header lookup.

    The lookup is small because there are few files relative to the data volume.
    """
    headers = read_first_lines(spark, path, is_large, **options).select(
        "file_path", _parse_header(F.col("value"))
    )
    file_metadata = materialize(
        headers.select(F.xxhash64("file_path").alias("file"), *per_file)
    )
    records = (
        spark.read.options(**_LINE_READER_OPTIONS, **options)
        .csv(path, schema="line string")
        .filter(is_large)
        .selectExpr(
            "xxhash64(_metadata.file_path) AS file",
            "array(_metadata.file_block_start, monotonically_increasing_id()) AS position",
            "line",
        )
    )
    return (
        file_metadata.join(records, "file")
        .unionByName(file_metadata, allowMissingColumns=True)
        .drop("file")
    )


def read_csv_records(
    spark: SparkSession,
    path: str,
    per_file: Sequence[Column],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    **options: object,
) -> DataFrame:
    """Read CSV records of any schema as a ``fields`` array and a ``position`` sort key within each file.

    A record is one line, terminated by LF or CRLF. ``per_file`` columns are computed once per file
    from its ``file_path`` and header ``names``. The header itself produces a row with null
    ``fields``. Files of up to ``whole_file_bytes`` are read whole and larger ones in splits.
    """
    is_large = f"_metadata.file_size > {whole_file_bytes}"
    files = spark.read.options(**options).text(path, wholetext=True)
    lines = _read_small_file_lines(files.filter(f"NOT {is_large}"), per_file)
    if (
        not spark.read.options(**options)
        .format("binaryFile")
        .load(path)
        .filter(is_large)
        .select("path")
        .isEmpty()
    ):
        lines = lines.unionByName(
            _read_large_file_lines(spark, path, per_file, is_large, **options)
        )
    return lines.withColumn("fields", _split_fields(F.col("line"))).drop("line")


def scan_mixed_csv(
    spark: SparkSession,
    path: str,
    headers: Sequence[str],
    per_file: Sequence[Column] = (),
    with_position: bool = False,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the columns named in ``headers`` from CSV files with different schemas. Missing columns are null.

    Spark's reader applies the first file's schema to all files, whereas this resolves column indices
    from each file's own header. See ``read_csv_records`` for the other arguments.
    """
    indices = F.transform(
        F.lit(list(headers)),
        lambda header: (F.array_position("names", header) - 1).cast("int"),
    )
    records = compute_once(
        read_csv_records(
            spark, path, [*per_file, indices.alias("places")], whole_file_bytes
        )
    )
    columns = {
        column_name(name): unquote_field(F.get("fields", F.get("places", i)))
        for i, name in enumerate(headers)
    }
    parsed = (
        records.filter("fields IS NOT NULL")
        .withColumns(columns)
        .drop("places", "fields")
    )
    return parsed if with_position else parsed.drop("position")
