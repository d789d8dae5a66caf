"""IP geolocation of events using a range join against the IP range lookup table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, expr, lag, lit, shiftright

from memberflow.errors import DataQualityError
from memberflow.functions.addresses import ip_number
from memberflow.functions.time import DEFAULT_ZONE, event_day
from memberflow.operators.joins import LookupTable
from memberflow.operators.projection import evaluate_once
from memberflow.schemas import DAY_PROVINCE_KEY, UNKNOWN_REGION

# Each range is exploded into every 4,096-address bucket it intersects, which turns the range
# join into a hash join. For non-overlapping ranges this adds at most 2**20 rows in total.
_BUCKET_BITS = 12


def _explode_range_buckets(ranges: DataFrame) -> DataFrame:
    buckets = f"sequence(shiftright(ip_start, {_BUCKET_BITS}), shiftright(ip_end, {_BUCKET_BITS}))"
    return ranges.selectExpr(
        f"explode({buckets}) AS _bucket",
        "ip_start AS _first",
        "ip_end AS _last",
        "region AS _region",
    )


def require_disjoint(ranges: DataFrame) -> None:
    """Raise DataQualityError if any ranges overlap, since that would double-count events."""
    previous_end = lag("_last").over(Window.partitionBy("_bucket").orderBy("_first"))
    overlap = (
        _explode_range_buckets(ranges)
        .withColumn("_before", previous_end)
        .filter("_first <= _before")
        .first()
    )
    if overlap is not None:
        raise DataQualityError(
            f"address ranges overlap at address number {overlap['_first']}"
        )


class RegionIndex:
    """A lookup index over non-overlapping (ip_start, ip_end, region) ranges."""

    def __init__(self, ranges: DataFrame):
        self.table = _explode_range_buckets(ranges)
        self._lookup = LookupTable(self.table, ["_bucket"])

    def match(self, df: DataFrame, address_col: str, output_col: str) -> DataFrame:
        """Left join the region of the numeric IP in `address_col` as `output_col`, null if unmatched."""
        bucketed = df.withColumn("_bucket", shiftright(address_col, _BUCKET_BITS))
        joined = self._lookup.join_to(
            bucketed, "left", expr(f"{address_col} BETWEEN _first AND _last")
        )
        return joined.selectExpr(
            "* EXCEPT (_bucket, _first, _last, _region)", f"_region AS {output_col}"
        )

    def resolve(self, df: DataFrame, output_col: str = "region") -> DataFrame:
        """Add `ip_num` and the region of `ip`. Each is null if it cannot be resolved."""
        return self.match(
            evaluate_once(df, ip_num=ip_number(col("ip"))), "ip_num", output_col
        )

    def locate(self, df: DataFrame, output_col: str = "province") -> DataFrame:
        """Add `ip_num` and the region of `ip`, defaulting to `UNKNOWN_REGION` if unmatched."""
        return self.resolve(df, output_col).withColumn(
            output_col, coalesce(output_col, lit(UNKNOWN_REGION))
        )

    def place(self, events: DataFrame, time_zone: str = DEFAULT_ZONE) -> DataFrame:
        """Add the aggregation keys `dt` (event date) and `province` (region) to each event."""
        return self.locate(events).withColumn("dt", event_day("event_time", time_zone))

    def daily_counts(
        self, events: DataFrame, time_zone: str = DEFAULT_ZONE
    ) -> DataFrame:
        """Count events per day and province, returning (dt, province, cnt)."""
        return (
            self.place(events, time_zone)
            .groupBy(*DAY_PROVINCE_KEY)
            .agg(expr("count(*) AS cnt"))
        )
