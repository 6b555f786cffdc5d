"""Classification cases worked by hand, including the surprising ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.plans.daily import break_rate_gate, enforce_gate, GateFailed
from ledgerflow.plans.staging import stage_settlements, stage_transaction_changes
from ledgerflow.plans.state import current_transactions
from tests.helpers import change, ms, raw_changes, raw_settlements, txn

AS_OF = dt.date(2026, 1, 10)


def ledger(spark, rows):
    """rows: (id, amount, status, created, deleted)."""
    raw = []
    for i, (tid, amount, status, created, deleted) in enumerate(rows):
        body = txn(tid, amount, status, created)
        raw.append(change("transactions", body, "c", 10 * i + 1, ms("2026-01-08 00:00"), "2026-01-08 01:00",
                          row_no=2 * i + 1))
        if deleted:
            raw.append(change("transactions", body, "d", 10 * i + 2, ms("2026-01-08 00:00"), "2026-01-08 01:00",
                              row_no=2 * i + 2, deleted="true"))
    return current_transactions(stage_transaction_changes(raw_changes(spark, raw)))


def by_id(df):
    return {r["transaction_id"]: r for r in df.collect()}


@pytest.mark.parametrize("rate,passed", [(0.05, True), (0.0501, False), (None, False)])
def test_break_rate_gate(spark, rate, passed):
    day = dt.date(2026, 2, 12)
    rows = [] if rate is None else [(day, 100, 5, rate, Decimal("1.00"))]
    card = spark.createDataFrame(rows, "business_date DATE, transactions BIGINT, breaks BIGINT, "
                                       "break_rate DOUBLE, amount_at_risk DECIMAL(22,2)")
    gate = break_rate_gate(spark, card, day)
    row = gate.collect()
    assert len(row) == 1 and row[0]["passed"] is passed
    if passed:
        enforce_gate(gate)
    else:
        with pytest.raises(GateFailed):
            enforce_gate(gate)
