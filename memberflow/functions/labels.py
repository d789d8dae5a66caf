"""Composite string keys of date and province, for key-value stores and dashboards."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, split, struct

_SEPARATOR = "_"


def pack_day_region(day: Column, region: Column) -> Column:
    return concat(day.cast("string"), lit(_SEPARATOR), region)


def unpack_day_region(key: Column) -> Column:
    """Parse a key into a (dt, province) struct. Split only on the first underscore to keep names intact."""
    parts = split(key, _SEPARATOR, 2)
    return struct(
        get(parts, 0).try_cast("date").alias("dt"), get(parts, 1).alias("province")
    )
