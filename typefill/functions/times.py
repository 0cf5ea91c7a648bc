"""Elapsed-time timestamp arithmetic, independent of the session time zone and DST changes."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_microseconds(duration))
