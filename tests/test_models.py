"""Tests for model accuracy on held-out years and model behaviour on edge-case input."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, fetch_rows
from tests.lakes import make_discharge, create_dataframe, write_lake
from wardhouse.plans.models import costs, peer_groups, queries
from wardhouse.plans.schemas import MORTALITY_RISKS, RAW_DISCHARGES

DISTINCT_LINES_SQL = "(SELECT DISTINCT * FROM fact)"
KNOWN_RISK_SQL = f"[r FOR r IN {list(MORTALITY_RISKS)} IF lower(r) = lower(trim(apr_risk_of_mortality, ' '))][1]"

parametrize_lakes = pytest.mark.parametrize(
    "lake", ["medium_lake", "odd_lake", "unseen_lake"]
)


@pytest.fixture(scope="module")
def unseen_lake(tmp_path_factory):
    """Create a lake with rows to score but no training data."""
    rows = [
        make_discharge(1, 1, discharge_year="2014"),
        make_discharge(1, 2, discharge_year="2147483647", apr_drg_code=None),
    ]
    return write_lake(tmp_path_factory.mktemp("unseen_lake"), raw_discharges=rows)


@parametrize_lakes
def test_predict_costs_scores_held_out_rows(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    predictions = queries.predict_costs(spark, lake_dir).collect()
    held_out_sql = f"SELECT batch_id, line_no, total_costs FROM {DISTINCT_LINES_SQL} WHERE discharge_year >= 2014 AND costs > 0"
    assert_same_rows(
        [row[:3] for row in predictions], fetch_rows(held_out_sql, lake_dir)
    )
    assert all(0 < row.predicted_costs < math.inf for row in predictions)
    if lake == "medium_lake":
        [(mean_log_cost,)] = fetch_rows(
            f"SELECT avg(ln(costs)) FROM {DISTINCT_LINES_SQL} WHERE discharge_year < 2014 AND costs > 0",
            lake_dir,
        )
        actual, predicted = np.log([row[2:] for row in predictions]).T
        assert np.linalg.norm(actual - predicted) <= 0.5 * np.linalg.norm(
            actual - mean_log_cost
        )


def test_held_out_amounts_do_not_leak_into_cost_predictions(spark, tmp_path):
    def train_and_predict(model_name, held_out_amount):
        training_rows = [
            make_discharge(
                1, line_no, length_of_stay=f"{line_no}", total_costs=f"{line_no}00"
            )
            for line_no in range(1, 9)
        ]
        held_out_row = make_discharge(
            2,
            discharge_year="2014",
            total_costs=held_out_amount,
            total_charges=held_out_amount,
        )
        raw_df = create_dataframe(spark, RAW_DISCHARGES, [*training_rows, held_out_row])
        costs.train_cost_model(raw_df, str(tmp_path / model_name))
        return [
            row.predicted_costs
            for row in costs.predict_costs(raw_df, str(tmp_path / model_name)).collect()
        ]

    assert train_and_predict("cheap", "1") == pytest.approx(
        train_and_predict("dear", "1000000")
    )


@parametrize_lakes
def test_predict_long_stay_scores_held_out_rows(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    predictions = queries.predict_long_stay(spark, lake_dir).collect()
    held_out_sql = """
        SELECT DISTINCT batch_id, line_no, length_of_stay = '120 +' OR days_of_stay > 7
        FROM fact JOIN (SELECT DISTINCT batch_id, line_no, length_of_stay FROM raw_discharges) USING (batch_id, line_no)
        WHERE discharge_year >= 2014 AND (length_of_stay = '120 +' OR days_of_stay >= 0)
    """
    assert_same_rows(
        [row[:3] for row in predictions], fetch_rows(held_out_sql, lake_dir)
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    if lake == "medium_lake":
        positive_probs, negative_probs = (
            np.array([row.probability for row in predictions if row.long_stay == label])
            for label in (True, False)
        )
        assert (positive_probs[:, None] > negative_probs).mean() >= 0.82
        assert np.mean([*positive_probs, *negative_probs]) == pytest.approx(
            len(positive_probs) / len(predictions), abs=0.02
        )


@parametrize_lakes
def test_impute_mortality_risk_scores_unlabelled_and_held_out_rows(
    spark, request, lake
):
    lake_dir = request.getfixturevalue(lake)
    predictions = queries.impute_mortality_risk(spark, lake_dir).collect()
    held_out_sql = f"""
        SELECT batch_id, line_no, {KNOWN_RISK_SQL} AS risk FROM {DISTINCT_LINES_SQL}
        WHERE risk IS NULL OR discharge_year IS NULL OR discharge_year >= 2014
    """
    assert_same_rows(
        [row[:3] for row in predictions], fetch_rows(held_out_sql, lake_dir)
    )
    assert {row.predicted_risk for row in predictions} <= set(MORTALITY_RISKS)
    if lake == "medium_lake":
        actual, predicted = np.array(
            [row[2:] for row in predictions if row.known_risk]
        ).T
        assert (actual == predicted).mean() >= (actual == "Minor").mean() + 0.15


@parametrize_lakes
def test_peer_groups_cluster_facilities_by_case_mix(spark, request, lake):
    lake_dir = request.getfixturevalue(lake)
    result_pdf = (
        queries.facility_peer_groups(spark, lake_dir)
        .toPandas()
        .set_index("facility_id")
        .sort_index()
    )
    facts_pdf = pd.DataFrame(
        fetch_rows("SELECT facility_id, apr_mdc_code FROM fact", lake_dir)
    ).dropna()
    counts = pd.crosstab(facts_pdf[0], facts_pdf[1]).loc[
        lambda table: table.sum(axis=1) >= 30
    ]
    assert result_pdf.discharge_count.to_dict() == counts.sum(axis=1).to_dict()
    if result_pdf.empty:
        return

    case_mix = counts.div(counts.sum(axis=1), axis=0)
    centroids = case_mix.groupby(result_pdf.peer_group).mean()
    assigned_distances = np.linalg.norm(
        case_mix.values - centroids.loc[result_pdf.peer_group].values, axis=1
    )
    min_distances = np.linalg.norm(
        case_mix.values[:, None] - centroids.values, axis=2
    ).min(axis=1)
    assert set(result_pdf.peer_group) <= set(range(6))
    assert result_pdf.centre_distance.values == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert (assigned_distances <= min_distances + 1e-9).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.5 * (
        (case_mix - case_mix.mean()) ** 2
    ).values.sum()


def test_peer_groups_separate_facilities_that_differ_only_in_rare_codes(spark):
    # All facilities share 600 codes. Each of the three facility types has one extra code, rarer than any shared one.
    facts_df = spark.range(12 * 602).selectExpr(
        "string(id % 12) AS facility_id",
        "string(if(id < 12 * 600, id DIV 12, 1000 + id % 3)) AS apr_mdc_code",
    )
    assignments = peer_groups.facility_peer_groups(facts_df, groups=3).collect()
    assert len({(int(row.facility_id) % 3, row.peer_group) for row in assignments}) == 3
    assert (
        len({row.peer_group for row in assignments}) == 3
        and max(row.centre_distance for row in assignments) < 1e-6
    )


def test_billing_scores_are_stable_when_one_discharge_is_added(spark, tmp_path):
    rng = random.Random(4)
    rows = [
        make_discharge(
            facility,
            line_no,
            facility_id=str(facility),
            total_charges=f"{rng.uniform(80, 120) + 5 * facility:.2f}",
        )
        for facility in range(12)
        for line_no in range(29)
    ]

    def compute_scores(lake_name, discharges):
        ranked_df = queries.unusual_billing(
            spark, write_lake(tmp_path / lake_name, raw_discharges=discharges)
        )
        return {row.facility_id: row.anomaly_score for row in ranked_df.collect()}

    extra_row = make_discharge(0, 29, facility_id="0")
    assert compute_scores("after", [*rows, extra_row]) == pytest.approx(
        compute_scores("before", rows), abs=0.25
    )


def test_injected_billing_anomalies_rank_highest(spark, tmp_path):
    # Synthetic facilities: 40 normal, one with only high-cost cases, one with a single long stay, and four anomalous.
    rng = random.Random(9)
    anomalies = {
        "gouger": "markup",
        "padder": "markup_spread",
        "upcoder": "severity",
        "keeper": "stay",
    }
    rows = []
    for facility in [*map(str, range(40)), "specialist", *anomalies]:
        markup = rng.gauss(0.9, 0.1) + 1.5 * (facility == "gouger")
        for _ in range(150):
            drg = 9 if facility == "specialist" else rng.randrange(10)
            severity = rng.randint(1, 3)
            cost = math.exp(rng.gauss(7 + drg / 3 + severity / 20, 0.3))
            extra_markup = 2 * (facility == "padder" and rng.random() < 0.1)
            fields = {
                "facility_id": facility,
                "apr_drg_code": str(drg),
                "apr_severity_of_illness_code": str(severity + (facility == "upcoder")),
                "length_of_stay": str(rng.randint(1, 5) + 6 * (facility == "keeper")),
                "total_costs": f"{cost:.2f}",
                "total_charges": f"{cost * math.exp(rng.gauss(markup, 0.1) + extra_markup):.2f}",
            }
            rows.append(make_discharge(1, len(rows), **fields))
    rows.append(
        make_discharge(
            2,
            facility_id="tiny",
            length_of_stay="60",
            total_charges="25000",
            total_costs="10000",
        )
    )
    facilities = [{"facility_id": "gouger", "facility_name": "Oak General"}] * 2

    lake_dir = write_lake(tmp_path, raw_discharges=rows, raw_facilities=facilities)
    ranked = queries.unusual_billing(spark, lake_dir).orderBy("audit_rank").collect()
    assert [row.audit_rank for row in ranked] == list(range(1, 47))
    expected = {facility: f"high {signal}" for facility, signal in anomalies.items()}
    assert {row.facility_id: row.main_reason for row in ranked[:4]} == expected
    assert [row.facility_id for row in ranked if row.facility_name] == ["gouger"]


@pytest.mark.parametrize("lake", ["odd_lake", "unseen_lake", "empty_lake"])
def test_billing_scores_are_finite_on_edge_case_input(spark, request, lake):
    ranked = queries.unusual_billing(spark, request.getfixturevalue(lake)).collect()
    assert all(0 <= row.anomaly_score < math.inf for row in ranked)
    assert bool(ranked) == (lake != "empty_lake")
