"""Time helpers that do not depend on the session time zone.

Posting times are instants.  Calendar days and months are taken in UTC from
the microsecond count, so a session set to another zone gives the same days.

Source shards cover fixed spans: shard s starts at 2019-03-04 00:00:00 UTC
plus (s - 1) times 6.5 days and ends where shard s + 1 starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# First shard start, 2019-03-04 00:00:00 UTC, in microseconds since the epoch,
# and the span of one shard, 6.5 days.
SHARD_EPOCH_MICROS = 1_551_657_600_000_000
SHARD_SPAN_MICROS = 561_600_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def shard_start(shard: Column | str) -> Column:
    """Start instant of a source shard."""
    micros = F.lit(SHARD_EPOCH_MICROS) + (_col(shard).cast("long") - 1) * F.lit(SHARD_SPAN_MICROS)
    return F.timestamp_micros(micros)


def due_shard(ts: Column | str) -> Column:
    """The shard whose span holds a posting time."""
    rel = F.unix_micros(_col(ts)) - F.lit(SHARD_EPOCH_MICROS)
    q = ((rel - F.pmod(rel, F.lit(SHARD_SPAN_MICROS))) / F.lit(SHARD_SPAN_MICROS)).cast("long")
    return (q + 1).cast("int")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
