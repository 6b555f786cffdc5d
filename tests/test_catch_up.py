"""Taking in late records and files, in any order and more than once."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from ledgerflow.streaming.catch_up import Intake, reconcile_all
from ledgerflow.streaming.state import table_stream
from tests.helpers import change, ms, raw_changes, raw_settlements, settlement, ts, txn

TOPIC = "payments.public.transactions"
HEADER = "settlement_id,transaction_id,amount,currency,fee,settled_at,batch_date\r\n"


def record(offset, tid, status, lsn, amount="5.00", op="u"):
    """A broker record, made up for the test."""
    row = txn(tid, amount, status, "2026-02-13T10:00:00Z")
    envelope = {"before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": 0,
                "source": {"table": "transactions", "lsn": lsn, "ts_ms": ms("2026-02-13 10:00")}}
    return (TOPIC, 0, offset, "{}", json.dumps(envelope), ts("2026-02-15 01:00"))


def line(sid, tid, amount):
    return f"{sid},{tid},{amount},USD,0.45,2026-02-14T02:00:00Z,2026-02-13\r\n"


@pytest.mark.parametrize("backwards", [False, True])
def test_everything_is_taken_in_once(spark, backwards):
    loaded = raw_changes(spark, [
        change("transactions", txn("tie", "5.00", "pending", "2026-02-13T10:00:00Z"), "c", 10, ms("2026-02-13 10:00"), "2026-02-13 11:00"),
        change("transactions", txn("old", "5.00", "succeeded", "2026-02-13T10:00:00Z"), "c", 11, ms("2026-02-13 10:00"), "2026-02-13 11:00", row_no=2)])
    settled = raw_settlements(spark, [settlement("s0", "old", "5.00", "2026-02-13")])
    # On one log position the record with the higher offset wins over the other and over the loaded row.
    records = [record(9, "tie", "failed", 10), record(10, "tie", "succeeded", 10), record(3, "new", "succeeded", 12),
               record(4, "gone", "succeeded", 13), record(5, "gone", "succeeded", 14, op="d"), (TOPIC, 0, 6, "{}", None, ts("2026-02-15 01:00")),
               ("heartbeat", 0, 1, "{}", "{}", ts("2026-02-15 01:00"))]
    files = {"good.csv": line("s1", "tie", "5.00") + line("s2", "new", "4.00"), "bad.csv": line("s3", "old", "5,00"), "more.csv": line("s4", "gone", "1")}
    names = sorted(files, reverse=backwards)
    root = tempfile.mkdtemp(prefix="intake-")
    intake, results = Intake(spark, root), []
    for step in range(3):  # two deliveries, then nothing new
        schema = "topic string, kafka_partition int, kafka_offset long, record_key string, record_value string, record_ts timestamp"
        part = (records[::-1] if backwards else records)[slice(None, 3) if step == 0 else slice(3, None)]
        if step < 2:
            spark.createDataFrame(part, schema).coalesce(2).write.mode("append").parquet(f"{root}/broker")
            os.makedirs(f"{root}/files", exist_ok=True)
            for name in names[:1] if step == 0 else names[1:]:
                with open(f"{root}/files/{name}", "w", newline="") as file:
                    file.write(HEADER + files[name])
        intake.take_in(table_stream(spark, f"{root}/broker"), f"{root}/files")
        recon = reconcile_all(intake, loaded, settled, dt.date(2026, 2, 15))
        results.append({row.transaction_id: (row.ledger_status, row.settlement_count, row.break_type) for row in recon.collect()})
    assert results[1] == results[2] == {
        "tie": ("succeeded", 1, "MATCHED"), "new": ("succeeded", 1, "AMOUNT_MISMATCH"),
        "old": ("succeeded", 1, "MATCHED"), "gone": (None, 1, "ORPHAN_SETTLEMENT")}
    assert intake.changes(loaded).count() == 2 + 5 and intake.settlements(settled).count() == 1 + 3
    assert [(row.file_name, row.reason) for row in intake.rejected_files().collect()] == [("bad.csv", "line has 8 fields")]
