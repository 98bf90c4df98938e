"""The KPI and report jobs agree with their plain-SQL statements on DuckDB."""

import pytest

from spendlens import jobs
from spendlens.plans import kpis, reports
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    ("monthly_department_spend", kpis.MONTHLY_DEPARTMENT_SPEND_SQL),
    ("monthly_department_spend_local", kpis.MONTHLY_DEPARTMENT_SPEND_LOCAL_SQL),
    ("department_moving_average", kpis.DEPARTMENT_MOVING_AVERAGE_SQL),
    ("monthly_moving_average_local", kpis.MONTHLY_MOVING_AVERAGE_LOCAL_SQL),
    ("department_moving_average_calendar", kpis.DEPARTMENT_MOVING_AVERAGE_CALENDAR_SQL),
    ("top_spenders_by_benefit", kpis.TOP_SPENDERS_BY_BENEFIT_SQL),
    ("top_spenders_by_benefit_local", kpis.TOP_SPENDERS_BY_BENEFIT_LOCAL_SQL),
    ("employee_benefit_totals", kpis.EMPLOYEE_BENEFIT_TOTALS_SQL),
    ("employee_monthly_spend", kpis.EMPLOYEE_MONTHLY_SPEND_SQL),
    ("benefit_monthly_spend", kpis.BENEFIT_MONTHLY_SPEND_SQL),
    ("department_benefit_mix", kpis.DEPARTMENT_BENEFIT_MIX_SQL),
    ("benefit_kind_monthly_spend", kpis.BENEFIT_KIND_MONTHLY_SPEND_SQL),
    ("department_monthly_slice", reports.DEPARTMENT_MONTHLY_SLICE_SQL),
    ("latest_month_spend", reports.LATEST_MONTH_SPEND_SQL),
    ("department_totals", reports.DEPARTMENT_TOTALS_SQL),
    ("panel_extent", reports.PANEL_EXTENT_SQL),
    ("monthly_spend_head", reports.MONTHLY_SPEND_HEAD_SQL),
    ("top_department", reports.TOP_DEPARTMENT_SQL),
    ("first_five_per_benefit", reports.FIRST_FIVE_PER_BENEFIT_SQL),
    ("top_department_trend", reports.TOP_DEPARTMENT_TREND_SQL),
    ("department_monthly_spend_filled", reports.DEPARTMENT_MONTHLY_SPEND_FILLED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_for(path), sql)
