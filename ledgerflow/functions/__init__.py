"""Column expressions shared by every job.

All functions return :class:`pyspark.sql.Column` objects built from Spark's
own functions, so they stay inside whole-stage code generation.  Time
conversions never depend on the session time zone.
"""

from ledgerflow.functions.json_fields import field, flag, parse_document
from ledgerflow.functions.money import div0, processor_fee
from ledgerflow.functions.keys import version_key
from ledgerflow.functions.time import (
    as_of_date,
    first_run_after,
    runs_after,
    epoch_ms_to_utc,
    instant_to_utc,
    text_to_utc,
    utc_date,
    utc_hour_start,
    utc_instant,
    utc_micros,
    utc_wallclock,
)

__all__ = [
    "as_of_date",
    "div0",
    "epoch_ms_to_utc",
    "field",
    "first_run_after",
    "flag",
    "instant_to_utc",
    "parse_document",
    "processor_fee",
    "runs_after",
    "text_to_utc",
    "utc_date",
    "utc_hour_start",
    "utc_instant",
    "utc_micros",
    "utc_wallclock",
    "version_key",
]
