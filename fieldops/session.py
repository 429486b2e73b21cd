"""Session settings and shared locations used by every job in the package.

All reporting days are UTC days, so every job pins the session time zone to UTC before it
builds a plan. Jobs that persist state (stores, stream checkpoints) write below the shared
folder that the cluster names in ``spark.checkpoint.dir``; they never pick a machine-local
temporary folder themselves.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

UTC = timezone.utc

# Reference instant used when a caller gives no explicit "as of" time.
DEFAULT_AS_OF = datetime(2024, 2, 29, 23, 59, 59, tzinfo=UTC)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC so that dates are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def to_instant(value: datetime | date | str | None, default: datetime = DEFAULT_AS_OF) -> datetime:
    """Normalise an "as of" argument to an aware UTC datetime.

    Naive datetimes and ISO strings are read as UTC wall-clock time; a date means its midnight.
    """
    if value is None:
        return default
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, datetime):
        return value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
    if isinstance(value, date):
        return datetime.combine(value, time(0), tzinfo=UTC)
    raise TypeError(f"not a time: {value!r}")


def to_day(value: date | datetime | str | None, default: date) -> date:
    """Normalise a date argument; datetimes give their UTC date."""
    if value is None:
        return default
    if isinstance(value, str):
        return date.fromisoformat(value[:10])
    if isinstance(value, datetime):
        return to_instant(value).date()
    return value


def day_start(d: date) -> datetime:
    """Midnight UTC at the start of day ``d``."""
    return datetime.combine(d, time(0), tzinfo=UTC)


def day_range(start: date, end: date) -> tuple[datetime, datetime]:
    """Half-open instant range [start 00:00, end + 1 00:00) covering whole UTC days."""
    return day_start(start), day_start(end + timedelta(days=1))


def ts(value: datetime) -> Column:
    """A TimestampType literal for an aware datetime."""
    return F.lit(to_instant(value))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    Read from ``spark.checkpoint.dir``; a job that needs durable storage fails loudly when the
    cluster names none instead of falling back to local disk.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; durable jobs need a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fieldops/{name}-{uuid.uuid4().hex[:12]}"
