"""Command-line jobs.

Each function is one command: its name, docstring and parameters after ``spark`` are the command's
name, help and arguments. A parameter with a default is an option.
"""

import inspect
from collections.abc import Callable
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.operators.checks import log_report, require_passed
from wardhouse.operators.profiling import count_dataset_rows
from wardhouse.plans import schemas
from wardhouse.plans.code_books import queries as code_book_queries
from wardhouse.plans.code_books import reconcile
from wardhouse.plans.exploration import extracts, raw_data, summaries
from wardhouse.plans.facilities import changes
from wardhouse.plans.facilities import queries as facility_queries
from wardhouse.plans.lake import Lake
from wardhouse.plans.maintenance import incremental, layout
from wardhouse.plans.models import costs, long_stay, mortality
from wardhouse.plans.models import queries as model_queries
from wardhouse.plans.models.training import FIRST_SCORED_YEAR
from wardhouse.plans.quality import cost_reports, gates, integrity, masking
from wardhouse.plans.quality import queries as quality_queries
from wardhouse.plans.reports import queries as report_queries
from wardhouse.plans.reports.distributions import rank_discharges_by_charges
from wardhouse.plans.star import loads, refresh, release, rules, wide
from wardhouse.plans.star import queries as star_queries
from wardhouse.sources import landing
from wardhouse.sources.json_files import report_malformed_documents
from wardhouse.streaming import loads as stream_loads
from wardhouse.streaming import monitors
from wardhouse.streaming.feed import Feed


def _get_module_functions(*modules: object) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = _get_module_functions(
    *(
        star_queries,
        report_queries,
        quality_queries,
        code_book_queries,
        facility_queries,
        model_queries,
    ),
    *(raw_data, summaries, extracts),
)
MODELS = {
    "costs": (costs.train_cost_model, costs.predict_costs),
    "long-stay": (long_stay.train_long_stay_model, long_stay.predict_long_stay),
    "mortality-risk": (mortality.train_risk_model, mortality.impute_mortality_risk),
}
STREAMS = {
    "discharge-load": stream_loads.stream_discharge_load,
    "drop-resent": stream_loads.stream_drop_resent,
    "facility-changes": stream_loads.stream_facility_changes,
    "daily-checks": monitors.stream_daily_checks,
    "prevalent-drg": monitors.stream_prevalent_drg,
}


def _write_or_show(df: DataFrame, output: str | None, rows: int) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(rows, truncate=False)


def _enforce_quality_checks(report_df: DataFrame) -> None:
    require_passed(log_report(report_df))


def build_discharge(
    spark: SparkSession,
    source: str,
    target: str,
    compact: bool = False,
    multiline: bool = False,
) -> None:
    """Load discharge CSV files into the fact table, optionally shuffling them into fewer files."""
    loads.build_discharge(spark, source, target, compact, multiLine=multiline)


def build_facility(
    spark: SparkSession, source: str, target: str, multiline: bool = False
) -> None:
    """Load the facility register CSV files into the facility dimension."""
    loads.build_facility(spark, source, target, multiLine=multiline)


def build_drg_codes(spark: SparkSession, source: str, target: str) -> None:
    """Load JSON code books into the DRG dimension."""
    loads.build_drg_codes(spark, source, target)


def build_mdc_codes(
    spark: SparkSession, source: str, target: str, multiline: bool = False
) -> None:
    """Extract the MDC dimension from discharge CSV files."""
    loads.build_mdc_codes(spark, source, target, multiLine=multiline)


def load_discharge_folder(spark: SparkSession, source: str, target: str) -> None:
    """Load the fact table from CSV files with different schemas."""
    loads.load_discharge_folder(spark, source, target)


def refresh_star(
    spark: SparkSession,
    discharges: str,
    facilities: str,
    code_book: str,
    root: str,
    run_id: str | None = None,
    multiline: bool = False,
) -> None:
    """Rebuild the star schema under ROOT and enforce its quality checks. Reuse a run ID to resume that run."""
    raw_files = refresh.RawFiles(
        discharges, facilities, code_book, {"multiLine": multiline}
    )
    written, report_df = refresh.refresh_star(spark, raw_files, root, run_id)
    refresh.describe_tables(spark, root, written).show()
    _enforce_quality_checks(report_df)


def check_code_tables(spark: SparkSession, root: str) -> None:
    """Validate the DRG and MDC tables under ROOT and fail if any quality check fails."""
    _enforce_quality_checks(refresh.check_star(spark, root, rules.CODE_TABLE_SUITE))


def check_discharge_table(spark: SparkSession, root: str) -> None:
    """Validate the fact table under ROOT and fail if any quality check fails."""
    _enforce_quality_checks(refresh.check_star(spark, root, rules.DISCHARGE_SUITE))


def query(
    spark: SparkSession,
    name: Literal[*QUERIES],
    lake: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a report, audit or model on a lake; show its first rows, or write it to a new Parquet directory."""
    _write_or_show(QUERIES[name](spark, lake), output, rows)


def sql(
    spark: SparkSession,
    lake: str,
    statement: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run Spark SQL against the four star schema tables."""
    for table in schemas.STAR_TABLES:
        Lake(spark, lake).read(table).createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(statement), output, rows)


def preview(
    spark: SparkSession, source: str, where: str = "true", rows: int = 5
) -> None:
    """Show the inferred schema and first rows of raw CSV or JSON files, optionally filtered by a SQL predicate."""
    df = landing.scan_auto(spark, source)
    df.printSchema()
    df.filter(where).show(rows, truncate=False)


def census(spark: SparkSession, sources: list[str]) -> None:
    """Show the row count of each raw CSV or JSON dataset and the overall total."""
    counts_df = count_dataset_rows(
        {
            source: (landing.scan_as_text(spark, source), F.count("*"))
            for source in sources
        }
    )
    counts_df.orderBy("row_count", "dataset").show(len(sources) + 1, truncate=False)


def describe_landing(
    spark: SparkSession, root: str, output: str | None = None, rows: int = 200
) -> None:
    """Infer the schema of every dataset in a landing directory."""
    _write_or_show(
        landing.describe_columns(spark, root).orderBy("dataset", "column_name"),
        output,
        rows,
    )


def publish_wide_table(spark: SparkSession, lake: str, target: str) -> None:
    """Write a denormalised table of the facts joined to all their dimensions."""
    wide.publish_wide_table(*Lake(spark, lake).stored(*schemas.STAR_TABLES), target)


def rank_discharges(spark: SparkSession, lake: str, target: str) -> None:
    """Rank all discharges by charges and write them to files sorted by rank."""
    rank_discharges_by_charges(Lake(spark, lake).lines, target)


def quarantine_discharges(spark: SparkSession, lake: str, root: str) -> None:
    """Write valid discharges and quarantine invalid ones under ROOT, then run quality checks on the valid rows."""
    _enforce_quality_checks(
        gates.quarantine_discharges(
            Lake(spark, lake).read(schemas.RAW_DISCHARGES), root
        ).report
    )


def publish_checked_batches(spark: SparkSession, lake: str, root: str) -> None:
    """Publish only the batches that pass the discharge quality checks under ROOT."""
    gates.publish_checked_batches(Lake(spark, lake).read(schemas.RAW_DISCHARGES), root)


def publish_masked_extract(spark: SparkSession, lake: str, target: str) -> None:
    """Write the discharges with quasi-identifiers masked, and log the row count per masking level."""
    masking.publish_masked_extract(Lake(spark, lake).lines, target)


def reconcile_cost_reports(
    spark: SparkSession,
    source: str,
    lake: str,
    root: str,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Load the cost report files at SOURCE into tables under ROOT, and reconcile them with the lake's discharges."""
    reports = cost_reports.load_cost_reports(spark, source, root)
    _write_or_show(
        cost_reports.reconcile_cost_reports(reports, Lake(spark, lake).discharges),
        output,
        rows,
    )


def append_new_discharges(
    spark: SparkSession, lake: str, target: str, load_run: int
) -> None:
    """Append the raw records that are not yet in the fact table at TARGET."""
    incremental.append_new_discharges(
        Lake(spark, lake).read(schemas.RAW_DISCHARGES), target, load_run
    )


def reload_late_years(
    spark: SparkSession, lake: str, target: str, since: str = "0001-01-01"
) -> None:
    """Rebuild the fact table's year partitions that have records exported since an ISO timestamp."""
    discharges_df = Lake(spark, lake).lines
    is_late = F.col("exported_at") >= F.lit(
        datetime.fromisoformat(since).isoformat()
    ).cast("timestamp_ntz")
    incremental.reload_late_years(
        discharges_df, discharges_df.filter(is_late), target
    ).orderBy("discharge_year").show(200)


def repartition_discharges(
    spark: SparkSession,
    source: str,
    target: str,
    file_row_limit: int = layout.DEFAULT_FILE_ROW_LIMIT,
) -> None:
    """Write a copy of the fact table partitioned by year and severity, in evenly sized files."""
    layout.repartition_discharges(spark, source, target, file_row_limit).show(200)


def upsert_facilities(spark: SparkSession, lake: str, root: str) -> None:
    """Upsert the change feed into the facility dimension under ROOT, initialising it from the register if needed."""
    tables = Lake(spark, lake)
    facility_dim = changes.maintained_facilities(root)
    if not facility_dim.version(spark):
        changes.initialize_from_register(
            tables.original(schemas.MEDICAL_FACILITY), facility_dim.path
        )
    changes.upsert_facilities(tables.facility_changes, facility_dim.path)


def facility_history(spark: SparkSession, lake: str, target: str) -> None:
    """Rebuild the history table containing every version of each facility record."""
    changes.write_facility_history(Lake(spark, lake).facility_changes, target)


def merge_code_books(spark: SparkSession, lake: str, root: str) -> None:
    """Merge the local editions into the DRG dimension under ROOT, initialising it from the master if needed."""
    tables = Lake(spark, lake)
    drg_dim = reconcile.merged_drg_codes(root)
    if not drg_dim.version(spark):
        reconcile.initialize_from_master(
            tables.read(schemas.DRG_CODE_BOOK), drg_dim.path
        )
    editions_df = tables.read(schemas.CODE_BOOK_EDITIONS)
    report_malformed_documents(editions_df, f"{drg_dim.path}/{loads.REJECTED_FOLDER}")
    reconcile.merge_code_books(editions_df, drg_dim.path)


def repair_mdc_labels(spark: SparkSession, lake: str, root: str) -> None:
    """Publish an MDC dimension with one label per code under ROOT."""
    integrity.canonical_mdc_labels(Lake(spark, lake).read(schemas.RAW_DISCHARGES), root)


def release_star(
    spark: SparkSession,
    discharges: str,
    facilities: str,
    feed: str,
    code_book: str,
    editions: str,
    root: str,
) -> None:
    """Atomically publish validated facts and updated dimensions under ROOT from five raw Parquet tables."""
    raw_paths = {
        schemas.RAW_DISCHARGES: discharges,
        schemas.RAW_FACILITIES: facilities,
        schemas.FACILITY_CHANGES: feed,
        schemas.DRG_CODE_BOOK: code_book,
        schemas.CODE_BOOK_EDITIONS: editions,
    }
    release.release_star(spark, raw_paths, root)


def train(
    spark: SparkSession,
    model: Literal[*MODELS],
    lake: str,
    path: str,
    year: int = FIRST_SCORED_YEAR,
) -> None:
    """Train a model on discharges before the given year and save it to a new directory."""
    train_model, _ = MODELS[model]
    train_model(Lake(spark, lake).read(schemas.RAW_DISCHARGES), path, year)


def score(
    spark: SparkSession,
    model: Literal[*MODELS],
    lake: str,
    path: str,
    output: str,
    year: int = FIRST_SCORED_YEAR,
) -> None:
    """Score discharges from the given year onward with a saved model and write them to a new Parquet directory."""
    _, predict = MODELS[model]
    predict(Lake(spark, lake).read(schemas.RAW_DISCHARGES), path, year).write.parquet(
        output
    )


def stream(
    spark: SparkSession,
    job: Literal[*STREAMS],
    folder: str,
    checkpoint: str,
    target: str,
    interval: str | None = None,
    buckets: int = Feed.buckets,
) -> None:
    """Run a streaming job on the raw Parquet files that land in FOLDER, once or on a trigger interval."""
    STREAMS[job](
        spark, Feed(folder, checkpoint, interval=interval, buckets=buckets), target
    ).awaitTermination()


def stream_zip_code_costs(
    spark: SparkSession,
    lake: str,
    folder: str,
    checkpoint: str,
    target: str,
    interval: str | None = None,
    buckets: int = Feed.buckets,
) -> None:
    """Incrementally update the cost totals per ZIP code, using the lake's facility dimension."""
    stream_source = Feed(folder, checkpoint, interval=interval, buckets=buckets)
    monitors.stream_zip_code_costs(
        spark, stream_source, target, Lake(spark, lake).facilities
    ).awaitTermination()


COMMANDS = (
    *(
        refresh_star,
        build_discharge,
        build_facility,
        build_drg_codes,
        build_mdc_codes,
        load_discharge_folder,
    ),
    *(
        check_code_tables,
        check_discharge_table,
        quarantine_discharges,
        publish_checked_batches,
    ),
    *(
        query,
        sql,
        preview,
        census,
        describe_landing,
        publish_wide_table,
        rank_discharges,
    ),
    *(
        publish_masked_extract,
        reconcile_cost_reports,
        append_new_discharges,
        reload_late_years,
        repartition_discharges,
    ),
    *(
        upsert_facilities,
        facility_history,
        merge_code_books,
        repair_mdc_labels,
        release_star,
    ),
    *(train, score, stream, stream_zip_code_costs),
)
