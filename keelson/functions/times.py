"""Load times and shifted times."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.session import utc_now


def stamp_load_time(load_ts: _dt.datetime | None = None) -> Column:
    """One timestamp for a whole load: the given time, or the clock read once
    on the driver, as a literal that stays the same across Spark actions."""
    return F.lit(load_ts or utc_now()).cast("timestamp")


def shift_time(c: Column, days: int = 0, minutes: int = 0) -> Column:
    """``c`` moved by a day-time interval (negative values move back)."""
    return c + F.make_dt_interval(F.lit(days), F.lit(0), F.lit(minutes))
