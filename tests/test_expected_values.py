"""Results worked out by hand over the made-up tables of ``expected_values_data``."""

import datetime as dt

import pytest

from clearwatch.__main__ import available_jobs
from tests.expected_values_data import write_tables

AUG16, AUG17, JAN2 = dt.date(2022, 8, 16), dt.date(2022, 8, 17), dt.date(2023, 1, 2)

EXPECTED = {
    "area_by_month": [("2022-08", 29.5), ("2023-01", 2.0)],
    "area_by_state": [(" pa", 0.0, 0.0), ("AC", 6.0, 600 / 26.5), ("Acre", 5.0, 500 / 26.5), ("MT", 1.5, 150 / 26.5), ("PA", 14.0, 1400 / 26.5)],
    "area_by_type": [("corte", 6.0, 600 / 21.5), ("mineração", 15.5, 1550 / 21.5)],
    "date_range": [(AUG16, JAN2)],
    "sorted_state_list": [(3, "AC, MT, PA")],
    "table_row_counts": [("alert_records", 13, True), ("annual_rates", 7, True), ("fire_months", 3, True), ("wh_dim_location", 0, False), ("wh_dim_time", 1, True), ("wh_fact_alerts", 3, True)],
    "fact_stats": [(3, 3.5, 3.5 / 3, 0.0, 2.5)],
    "share_within_year": [
        (2021, "Acre", 50.0, 100 / 3), (2021, "Pará", 100.0, 200 / 3), (2022, "Acre", 1100.5, 50.0), (2022, "Amapá", 0.0, 0.0),
        (2022, "Pará", 1100.5, 50.0), (2022, "Roraima", None, None), (2023, "Pará", 121.0, 100.0),
    ],
    # Equal areas rank by name.
    "annual_state_ranking": [
        (2021, "Acre", 50.0, 2), (2021, "Pará", 100.0, 1), (2022, "Acre", 1100.5, 1), (2022, "Amapá", 0.0, 3),
        (2022, "Pará", 1100.5, 2), (2022, "Roraima", 0.0, 4), (2023, "Pará", 121.0, 1),
    ],
    "semester_area_by_state": [("AC", 2022, 2, 1, 4.0), ("AC", 2023, 1, 1, 2.0), ("MT", 2022, 2, 3, 1.5), ("PA", 2022, 2, 3, 4.0)],
    "region_year_summary": [("Centro-Oeste", 2022, 3, 1.5, 1), ("Norte", 2022, 4, 8.0, 2), ("Norte", 2023, 1, 2.0, 1)],
    "daily_alert_counts_by_state": [(AUG16, "AC", 1, 4.0), (AUG16, "MT", 3, 1.5), (AUG16, "PA", 2, 2.0), (AUG17, "PA", 1, 2.0), (JAN2, "AC", 1, 2.0)],
    "monthly_area_anomalies": [("AC", "2022-08", 4.0, 0.5**0.5, False), ("AC", "2023-01", 2.0, -(0.5**0.5), False), ("MT", "2022-08", 1.5, None, False), ("PA", "2022-08", 4.0, None, False)],
    "cumulative_area_by_state": [("AC", 2022, 4.0, 4.0), ("AC", 2023, 2.0, 6.0), ("MT", 2022, 1.5, 1.5), ("PA", 2022, 4.0, 4.0)],
    "top_states_per_month": [("2022-08", 1, "AC", 4.0), ("2022-08", 2, "PA", 4.0), ("2022-08", 3, "MT", 1.5), ("2023-01", 1, "AC", 2.0)],
    # August 2022 is in the clearing year 2023, for which only Pará has a rate.
    "clearing_year_reconciliation": [("PA", 2023, 4.0, 121.0, 4 / 121)],
    "fires_vs_alerts_by_year": [(2022, 5.0, 7, 9.5)],
    "late_alert_report": [("2022-W34", 11, 10, 0, 6), ("2022-W48", 2, 2, 1, 106)],
    "delivery_batch_summary": [("2022-W34", 11, 1, 1, 6, 4, AUG16, AUG16), ("2022-W48", 2, 2, 0, 2, 0, AUG17, JAN2)],
    "state_code_audit": [(" pa", 1, "PA"), ("Acre", 1, "AC"), (None, 1, None)],
    "cagr_by_state": [("Acre", 2021, 2022, 50.0, 1100.5, 21.01), ("Amapá", 2022, 2022, 0.0, 0.0, None), ("Pará", 2021, 2023, 100.0, 121.0, 0.1), ("Roraima", 2022, 2022, 0.0, 0.0, None)],
    "fact_batch_audit": [("W1", 2, 1.0, 2021, 2022, 0, 2), ("W2", 1, 2.5, 2023, 2023, 1, 1)],
    "describe_area": [(8, 1.4375, (10.34375 / 7) ** 0.5, 0.25, 0.6875, 1.0, 2.0, 4.0)],
}


@pytest.fixture(scope="module")
def folder(spark):
    from clearwatch.session import new_run_dir

    return write_tables(spark, new_run_dir(spark, "expected_values"))


@pytest.mark.parametrize("job", EXPECTED)
def test_job_gives_the_expected_rows(spark, folder, job):
    got = sorted((tuple(r) for r in available_jobs()[job](spark, folder).collect()), key=str)
    assert len(got) == len(EXPECTED[job])
    for row, expected in zip(got, sorted(EXPECTED[job], key=str)):
        assert row == tuple(pytest.approx(v) if isinstance(v, float) else v for v in expected)


def test_current_records_of_corrected_alerts(spark, folder):
    got = {r.uid: r.area_km for r in available_jobs()["dedupe_redelivered_alerts"](spark, folder).collect()}
    assert len(got) == 10 and got["A"] == 1.0 and got["E"] == 0.75
