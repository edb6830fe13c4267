"""Batch and audit stamps, computed from one explicit ``as_of`` instant."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# How far the partition date of the user view lags behind its batch time.
PARTITION_DATE_LAG_DAYS = 5


def stamp(as_of: dt.datetime | None) -> Column:
    """``as_of`` as written, whatever the machine's time zone; the present if None."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")


def batch_stamps(as_of: dt.datetime | None = None) -> dict[str, Column]:
    """P_DATE (as_of minus five days, 'YYYY-MM-DD') and P_TIME ('HH:MM:SS')."""
    ts = stamp(as_of)
    return {
        "P_DATE": F.date_format(F.date_sub(F.to_date(ts), PARTITION_DATE_LAG_DAYS), "yyyy-MM-dd"),
        "P_TIME": F.date_format(ts, "HH:mm:ss"),
    }


def audit_timestamp(as_of: dt.datetime | None = None) -> Column:
    """The META_UPDATED_AT value of rows written now (or at ``as_of``)."""
    return stamp(as_of).alias("META_UPDATED_AT")
