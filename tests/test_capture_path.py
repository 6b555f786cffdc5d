"""The capture path checked against brute-force Python over the stored
tables: flattened documents, strict CSV loading and the chained stream."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import os
import re
import tempfile
from decimal import Decimal, InvalidOperation

import pytest

from ledgerflow.plans.staging import stage_transaction_changes
from ledgerflow.plans.state import current_transactions, current_transactions_from
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.topics import change_documents
from ledgerflow.streaming.state import table_stream


def expected_document(value: str) -> dict:
    env = json.loads(value)
    image = env["before"] if env["op"] == "d" else env["after"]
    doc = dict(image)
    doc.update({"__op": env["op"], "__table": env["source"]["table"], "__lsn": int(env["source"]["lsn"]),
                "__source_ts_ms": int(env["source"]["ts_ms"]), "__deleted": "true" if env["op"] == "d" else "false"})
    return doc


def test_flattened_documents_match_brute_force(spark, sf_mid):
    records = read_table(spark, sf_mid, "topic_records").collect()
    want = {}
    for r in records:
        if re.fullmatch(r"payments\.public\..*", r["topic"]) and r["record_value"] is not None:
            ts = r["record_ts"].astimezone(dt.timezone.utc)
            want[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = (
                ts.strftime("%Y-%m-%d"), ts.strftime("%H"), expected_document(r["record_value"]))
    got = {(r["topic"], r["kafka_partition"], r["kafka_offset"]): (r["dt"], r["hr"], json.loads(r["document"]))
           for r in change_documents(read_table(spark, sf_mid, "topic_records")).collect()}
    assert got == want


def parse_line(line: str):
    """Brute-force strict parse of one settlement line, None when malformed."""
    fields = next(csv.reader(io.StringIO(line.rstrip("\r"))))
    if len(fields) != 7:
        return None
    v = [f if f != "" else None for f in fields]
    try:
        amount = None if v[2] is None else Decimal(v[2]).quantize(Decimal("0.01"))
        fee = None if v[4] is None else Decimal(v[4]).quantize(Decimal("0.01"))
        settled = None if v[5] is None else dt.datetime.fromisoformat(v[5])
        batch = None if v[6] is None else dt.date.fromisoformat(v[6])
    except (InvalidOperation, ValueError):
        return None
    return (v[0], v[1], amount, v[3], fee, settled, batch)
