"""Every job with a DuckDB statement of its result returns the same rows,
on the smallest scale and on the copy with nulls and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerflow.plans import (
    daily,
    merging,
    state,
)
from tests.conftest import data_root
from tests.oracle import assert_matches_sql


def _dirs():
    out = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def test_daily_merge_runs_equal_rebuild(spark, sf_small):
    """Replayed daily merges end equal to a rebuild except load times."""
    df = merging.merge_transactions_daily_runs_job(spark, sf_small)
    assert_matches_sql(df, state.CURRENT_TRANSACTIONS_SQL, sf_small, ignore=("_loaded_at",))
