"""Column functions: time zones, JSON flags, fees and version keys."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.functions import epoch_ms_to_utc, processor_fee, text_to_utc, version_key
from ledgerflow.plans.staging import stage_transaction_changes
from tests.helpers import change, raw_changes, txn


def test_version_key(spark):
    row = spark.range(1).select(version_key(F.lit(1), F.lit(100)).alias("k")).first()
    assert row["k"] == "195cfbb340df7661148e101e2bd4b42b"


def test_fee_rounds_half_even(spark):
    df = spark.createDataFrame([(Decimal("5.00"),), (Decimal("15.00"),)], "amount DECIMAL(12,2)")
    assert [r[0] for r in df.select(processor_fee("amount")).collect()] == [Decimal("0.44"), Decimal("0.74")]


def test_offsets_convert_to_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(
                text_to_utc(F.lit("2026-02-08T23:30:00-05:00")).alias("a"),
                epoch_ms_to_utc(F.lit(1767933060000)).alias("b"),
            ).first()
            assert row["a"] == dt.datetime(2026, 2, 9, 4, 30)
            assert row["b"] == dt.datetime(2026, 1, 9, 4, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_staging_sample_event_and_delete_flags(spark):
    body = txn("t1", "19.99", "succeeded", "2026-01-08T23:30:00-05:00", account=7, currency="usd",
               updated="2026-01-09T04:31:00Z")
    rows = [
        change("transactions", body, "u", 1002, 1767933060000, "2026-01-09 05:00", row_no=1, deleted="false"),
        change("transactions", body, "d", 1003, 1767933060000, "2026-01-09 05:00", row_no=2, deleted=True),
        change("transactions", body, "u", 1004, 1767933060000, "2026-01-09 05:00", row_no=3),
        change("transactions", body, "d", 1005, 1767933060000, "2026-01-09 05:00", row_no=4, deleted="true"),
        change("transactions", body, "u", 1006, 1767933060000, "2026-01-09 05:00", row_no=5, deleted=None,
               extra={"channel": "web"}),
    ]
    staged = stage_transaction_changes(raw_changes(spark, rows)).orderBy("cdc_lsn").collect()
    assert [r["is_deleted"] for r in staged] == [False, True, False, True, False]
    first = staged[0]
    assert first["currency"] == "USD"
    assert first["amount"] == Decimal("19.99")
    assert first["created_at"] == dt.datetime(2026, 1, 9, 4, 30)
    assert first["created_at"].date() == dt.date(2026, 1, 9)
    assert first["cdc_source_ts"] == dt.datetime(2026, 1, 9, 4, 31)
