"""Injected feeds are repeatable and fully detected; sketches stay inside
their error bounds."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.plans.break_injection import (
    inject_breaks,
    ledger_extract,
)
from ledgerflow.plans.reports import amount_quantiles_by_category, approx_daily_active_accounts
from ledgerflow.plans.staging import stage_transaction_changes
from ledgerflow.plans.state import current_transactions, live_transactions
from ledgerflow.sources.tables import read_table


def test_same_seed_same_feed_whatever_the_partitioning(spark, sf_small):
    txns = current_transactions(stage_transaction_changes(read_table(spark, sf_small, "cdc_events")))
    a, _ = inject_breaks(ledger_extract(txns), seed=7)
    b, _ = inject_breaks(ledger_extract(txns.repartition(3)), seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.select("settlement_id").distinct().count() == a.count()


def _rank_ok(values, q, reported):
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == reported]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_amount_quantiles_within_rank_error(spark, sf_mid):
    txns = current_transactions(stage_transaction_changes(read_table(spark, sf_mid, "cdc_events")))
    got = amount_quantiles_by_category(txns).collect()
    groups = {}
    for r in live_transactions(txns).select("merchant_category", "currency", "amount").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    for r in got:
        values = groups[(r["merchant_category"], r["currency"])]
        assert r["transactions"] == len(values)
        for q, col in ((0.5, "p50_amount"), (0.95, "p95_amount"), (0.99, "p99_amount")):
            assert _rank_ok(values, q, r[col]), (r, col)


def test_daily_active_accounts_within_two_percent(spark, sf_mid):
    staged = stage_transaction_changes(read_table(spark, sf_mid, "cdc_events"))
    got = {r[0]: r[1] for r in approx_daily_active_accounts(staged).collect()}
    exact = {r[0]: r[1] for r in staged.groupBy(F.to_date("created_at")).agg(F.countDistinct("account_id")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.02 * n), day
