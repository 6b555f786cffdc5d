"""Late, lost and repeated deliveries, compared with plain Python."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from ledgerflow.plans.refunds import reconcile_refunds
from tests.helpers import raw_settlements

TOPICS = ["payments.public.accounts", "payments.public.transactions"]


def plain_gaps(loaded: dict, waiting: set) -> list[tuple]:
    """Looks at every offset between the least and the greatest."""
    out = []
    for place in sorted({key[:2] for key in [*loaded, *waiting]}):
        mine = {key[2]: load for key, load in loaded.items() if key[:2] == place}
        known = {*mine, *[key[2] for key in waiting if key[:2] == place]}
        kinds = {}
        for offset in range(min(known), max(known) + 1):
            later = [load for other, load in mine.items() if other > offset]
            if offset not in known:
                kinds[offset] = "lost"
            elif offset in mine and later and mine[offset] - min(later) > dt.timedelta(minutes=30):
                kinds[offset] = "late"
        for offset, kind in kinds.items():
            if kinds.get(offset - 1) != kind:
                end = offset
                while kinds.get(end + 1) == kind:
                    end += 1
                filled = max(mine[i] for i in range(offset, end + 1)) if kind == "late" else None
                out.append((*place, offset, end, kind, end - offset + 1, filled))
    return out


def test_refund_outcomes(spark):
    day, late = dt.date(2026, 2, 10), dt.date(2026, 2, 13)
    refunds = [("ok", day, 5), ("none", day, 5), ("soon", late, 5), ("twice", day, 5), ("off", day, 5), (None, day, 5), ("undated", None, None)]
    records = [("ok", 5), ("twice", 5), ("twice", 5), ("off", 6), (None, 5), ("stray", 9), ("undated", 3)]
    found = reconcile_refunds(
        spark.createDataFrame([(i, d, None if a is None else Decimal(a)) for i, d, a in refunds], "transaction_id string, refund_date date, amount decimal(12,2)"),
        spark.createDataFrame([(i, Decimal(a)) for i, a in records], "transaction_id string, amount decimal(12,2)"), dt.date(2026, 2, 12))
    assert {row.transaction_id: (row.record_count, row.refunded_amount, row.outcome) for row in found.collect()} == {
        "ok": (1, 5, "MATCHED"), "none": (0, None, "MISSING_REFUND"), "soon": (0, None, "AWAITING_REFUND"),
        "twice": (2, 10, "DUPLICATE_REFUND"), "off": (1, 6, "AMOUNT_MISMATCH"), None: (1, 5, "MATCHED"),
        "stray": (1, 9, "ORPHAN_REFUND"), "undated": (1, 3, "MATCHED")}
