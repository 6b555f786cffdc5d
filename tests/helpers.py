"""Builders for small, hand-made inputs in the raw table shapes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

UTC = dt.timezone.utc

RAW_CHANGES_SCHEMA = "record STRING, file_name STRING, file_row_number BIGINT, loaded_at TIMESTAMP"
RAW_SETTLEMENTS_SCHEMA = (
    "settlement_id STRING, transaction_id STRING, amount DECIMAL(12,2), currency STRING, fee DECIMAL(12,2), "
    "settled_at TIMESTAMP, batch_date DATE, file_name STRING, loaded_at TIMESTAMP"
)


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM[:SS]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def change(topic: str, row: dict, op: str, lsn: int, source_ms: int, loaded_at: str,
           file_no: int = 0, row_no: int = 1, deleted=..., extra: dict | None = None) -> tuple:
    """One raw change row (made-up document for the test)."""
    doc = dict(row)
    doc.update({"__op": op, "__table": topic.split(".")[-1], "__lsn": lsn, "__source_ts_ms": source_ms})
    if deleted is not ...:
        doc["__deleted"] = deleted
    doc.update(extra or {})
    name = f"payments.public.{topic}/dt=2026-01-01/hr=00/payments.public.{topic}+0+{file_no:010d}.json"
    return (json.dumps(doc), name, row_no, ts(loaded_at))


def raw_changes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_CHANGES_SCHEMA)


def txn(tid: str, amount: str, status: str, created: str, account: int = 1, currency: str = "USD",
        category: str = "fuel", updated: str | None = None) -> dict:
    return {"transaction_id": tid, "account_id": account, "amount": amount, "currency": currency,
            "status": status, "merchant_category": category, "created_at": created,
            "updated_at": updated or created}


def account(aid: int, tier: str = "standard", status: str = "active", name: str = "A. Person",
            updated: str = "2026-01-01T00:00:00Z") -> dict:
    return {"account_id": aid, "customer_name": name, "email": f"a{aid}@example.com", "country": "US",
            "tier": tier, "status": status, "created_at": "2025-01-01T00:00:00Z", "updated_at": updated}


def settlement(sid: str, tid: str | None, amount: str | None, batch: str, currency: str = "USD",
               loaded_at: str | None = None, file_name: str | None = None) -> tuple:
    b = dt.date.fromisoformat(batch)
    return (sid, tid, None if amount is None else Decimal(amount), currency, Decimal("0.30"),
            dt.datetime.combine(b + dt.timedelta(days=1), dt.time(2), UTC), b,
            file_name or f"dt={batch}/settlements_{batch}_00.csv",
            ts(loaded_at or f"{b + dt.timedelta(days=1)} 03:00"))


def raw_settlements(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_SETTLEMENTS_SCHEMA)


def ms(text: str) -> int:
    return int(ts(text).timestamp() * 1000)
