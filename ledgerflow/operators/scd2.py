"""Slowly changing dimension, type 2: versions with validity bounds.

Two ways to build history:

* ``scd2_from_changes`` takes every committed change from the log.  Each
  version is valid from its source time until the source time of the next
  change of the key in log order; a delete only closes the version before
  it.  Versions are never compacted, so intervals may be empty or reversed
  when source clocks disagree with log order.
* ``poll_snapshot_rows`` compares a polled current-state table with the open
  versions of a stored history by ``updated_at``.  It closes and opens
  versions but never sees changes that happened between two polls.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import utc_wallclock, version_key
from ledgerflow.operators.latest import dedupe_changes
from ledgerflow.operators.ordered import neighbour_values


def scd2_from_changes(
    changes: DataFrame,
    key: str,
    sequence: str,
    ts: str,
    columns: Sequence[str],
    deleted: str = "is_deleted",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Every committed version of every key.

    ``changes`` may hold several copies of a change; one per (key, sequence)
    is kept (last file and row).  Output: ``<key>_version_key``-style MD5 key
    named ``version_key``, ``columns``, ``valid_from``, ``valid_to``,
    ``is_current`` and ``sequence``.
    """
    # Copies are reduced per (key, sequence) with a partial top-1 before
    # the shuffle; the next change's time comes from a chunked ``lead`` that
    # splits keys holding a large share of the versions over many tasks.
    once = dedupe_changes(changes, [key], sequence)
    bounded = neighbour_values(once, key, sequence, [ts], "next", prefix="_next_", hot=hot)
    live = bounded.withColumn("valid_to", F.col(f"_next_{ts}")).where(~F.col(deleted))
    return live.select(
        version_key(key, sequence).alias("version_key"),
        *columns,
        F.col(ts).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        sequence,
    )


def poll_snapshot_rows(
    open_versions: DataFrame,
    polled: DataFrame,
    key: str,
    updated_at: str,
    run_ts: dt.datetime | Column,
) -> DataFrame:
    """One polling run against the open versions of a history, as one join
    and one projection.

    ``open_versions`` has the polled columns plus ``valid_from``; every row
    is open.  Returns the versions this run closes (``kind`` 'closed', with
    ``valid_to``) and the open versions after the run (``kind`` 'open').  A
    key with no open version is opened at its ``updated_at``; a strictly
    newer ``updated_at`` closes the open version at that time and opens a
    new one; an equal or older one changes nothing; an open key missing
    from the poll is closed at ``run_ts``.  Keys compare null-safely.
    """
    cols = list(polled.columns)
    run = run_ts if isinstance(run_ts, Column) else utc_wallclock(run_ts)
    o = open_versions.select(*[F.col(c).alias(f"o_{c}") for c in [*cols, "valid_from"]],
                             F.lit(True).alias("_open"))
    p = polled.select(*[F.col(c).alias(f"p_{c}") for c in cols], F.lit(True).alias("_polled"))
    j = o.join(p, F.col(f"o_{key}").eqNullSafe(F.col(f"p_{key}")), "full_outer")
    has_open = F.col("_open").isNotNull()
    was_polled = F.col("_polled").isNotNull()
    newer = F.coalesce(has_open & was_polled & (F.col(f"p_{updated_at}") > F.col(f"o_{updated_at}")),
                       F.lit(False))
    closes_at = F.when(has_open & ~was_polled, run).when(newer, F.col(f"p_{updated_at}"))
    no_ts = F.lit(None).cast("timestamp_ntz")

    def version(side: str, valid_from: Column, valid_to: Column, kind: str) -> Column:
        return F.struct(*[F.col(f"{side}_{c}").alias(c) for c in cols],
                        valid_from.alias("valid_from"), valid_to.alias("valid_to"), F.lit(kind).alias("kind"))

    closed = F.when(has_open & closes_at.isNotNull(), version("o", F.col("o_valid_from"), closes_at, "closed"))
    kept = F.when(has_open & closes_at.isNull(), version("o", F.col("o_valid_from"), no_ts, "open"))
    opened = F.when(was_polled & (~has_open | newer),
                    version("p", F.col(f"p_{updated_at}"), no_ts, "open"))
    rows = j.select(F.explode(F.array(closed, kept, opened)).alias("_v"))
    return rows.where(F.col("_v").isNotNull()).select("_v.*")
