"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(key: Column | str, lsn: Column | str) -> Column:
    """Lower-case hex MD5 of ``<key>|<lsn>``; account 1 at LSN 100 gives
    ``195cfbb340df7661148e101e2bd4b42b``.  ``concat`` (not ``concat_ws``)
    keeps a null part null instead of skipping it."""
    k = F.col(key) if isinstance(key, str) else key
    s = F.col(lsn) if isinstance(lsn, str) else lsn
    return F.md5(F.concat(k.cast("string"), F.lit("|"), s.cast("string")))
