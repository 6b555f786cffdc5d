"""Physical plans: no Python in the hot path, filters and columns pushed
into the scans, and no window or join without a partitioning key."""

from __future__ import annotations

from ledgerflow.plans import  reports, state


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_pushes_the_topic_filter_into_the_scan(spark, sf_small):
    df = state.current_transactions_from(spark, sf_small)
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(file_name), StringContains(file_name,payments.public.transactions/)]" in plan


def test_settlement_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(reports.daily_settlement_totals_job(spark, sf_small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "settled_at" not in scan and "file_name" not in scan


def test_current_state_window_is_partitioned_by_key(spark, sf_small):
    plan = plan_of(state.current_transactions_from(spark, sf_small))
    assert "WindowGroupLimit [transaction_id" in plan or "WindowGroupLimit [transaction_id#" in plan.replace(" ", " ")
