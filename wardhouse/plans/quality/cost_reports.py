"""Load facility cost reports and reconcile them against discharge costs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.functions.money import is_finite, sum_money
from wardhouse.functions.text import to_double, to_int
from wardhouse.operators.execution import filter_without_recompute
from wardhouse.operators.ranking import first_per_group
from wardhouse.session import run_concurrently
from wardhouse.sources.csv_files import column_name
from wardhouse.sources.landing import scan_landed_csv
from wardhouse.sources.scratch import materialize, scratch_scope
from wardhouse.sources.tables import Table

# Column headers of a cost report CSV file.
COST_REPORT_HEADERS = (
    "Facility ID",
    "Report Year",
    "Cost Center",
    "Staffed Beds",
    "Reported Amount",
)

COST_REPORT = Table(
    "cost_report",
    {
        "file_id": "bigint",
        "facility_id": "string",
        "report_year": "int",
        "cost_center": "string",
        "staffed_beds": "int",
        "reported_amount": "double",
    },
)
REJECTED_COST_REPORT = Table(
    "rejected_cost_report",
    {
        "file_id": "bigint",
        "reason": "string",
        **{column_name(header): "string" for header in COST_REPORT_HEADERS},
    },
)


def load_cost_reports(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Overwrite the typed ``COST_REPORT`` table under ``root`` from landed CSV files, and return the stored table.

    Records are deduplicated by facility, year and cost center, keeping the last one in the file with
    the highest ID. Records missing a facility, year or finite amount are written to
    ``REJECTED_COST_REPORT`` with their raw values and a rejection reason.
    """
    typed_columns = {
        "report_year": to_int(F.col("report_year")),
        "staffed_beds": to_int(F.col("staffed_beds")),
        "reported_amount": to_double(F.col("reported_amount")),
    }
    rejection_reason = (
        F.when(F.col("facility_id").isNull(), "no facility id")
        .when(typed_columns["report_year"].isNull(), "no year")
        .when(
            ~is_finite(typed_columns["reported_amount"]).eqNullSafe(True),
            "no finite amount",
        )
    )
    with scratch_scope(spark):
        records = scan_landed_csv(
            spark, source, COST_REPORT_HEADERS, with_position=True
        )
        records = materialize(records.withColumn("reason", rejection_reason))
        latest_records = first_per_group(
            records.filter("reason IS NULL").withColumns(typed_columns),
            ["facility_id", "report_year", "cost_center"],
            [F.desc("file_id"), F.desc("position")],
        )
        outputs = {
            COST_REPORT: latest_records,
            REJECTED_COST_REPORT: records.filter("reason IS NOT NULL"),
        }
        run_concurrently(
            spark,
            [
                partial(table.write, df, table.under(root))
                for table, df in outputs.items()
            ],
        )
    return COST_REPORT.read(spark, COST_REPORT.under(root))


def reconcile_cost_reports(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """Return reported costs, discharge costs and their ratio for each facility and year in either input.

    ``explained_share`` is null if either side has no amount or the reported costs round to zero.
    """
    discharges = filter_without_recompute(
        facts.selectExpr("facility_id", "discharge_year AS report_year", "total_costs"),
        "facility_id IS NOT NULL AND report_year IS NOT NULL",
    )
    # Reported amounts may include fractional cents. Sum those separately so whole-cent totals stay exact.
    sub_cent_total = F.expr("sum(reported_amount - rint(reported_amount * 100) / 100)")
    return (
        reports.unionByName(discharges, allowMissingColumns=True)
        .groupBy("facility_id", "report_year")
        .agg(
            F.count("reported_amount").alias("center_count"),
            F.sum("staffed_beds").alias("staffed_beds"),
            (sum_money("reported_amount") + sub_cent_total).alias("reported_costs"),
            F.expr("count_if(reported_amount IS NULL) AS discharge_count"),
            sum_money("total_costs").alias("discharge_costs"),
        )
        .selectExpr(
            "*",
            "if(abs(reported_costs) >= 0.005, discharge_costs / reported_costs, NULL) AS explained_share",
        )
    )
