"""Lookups against the member table, which grows over time and contains duplicate uids from renewals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from memberflow.functions.text import isin_strings
from memberflow.operators.joins import join_lookup

# Maximum number of uids to push down as an IN filter.
_MAX_LISTED_UIDS = 1000


def member_uids(members: DataFrame) -> DataFrame:
    """Return the distinct member uids, excluding nulls since they never match."""
    return members.filter("uid IS NOT NULL").select("uid").distinct()


def prefilter_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Push a uid filter down to the member source if `df` has few distinct uids; otherwise return all members."""
    uids = [row.uid for row in df.select("uid").distinct().take(_MAX_LISTED_UIDS + 1)]
    return (
        members
        if len(uids) > _MAX_LISTED_UIDS
        else members.filter(isin_strings("uid", uids))
    )


def without_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Return the rows whose uid has no exact match in `members`, preserving duplicates."""
    return join_lookup(df, members.select("uid"), ["uid"], "left_anti")


def with_membership(
    df: DataFrame, members: DataFrame, at: Column | None = None
) -> DataFrame:
    """Add `is_member`: whether the uid is in `members`, as of the timestamp `at` if given.

    A membership with a null `joined_at` is treated as always active.
    """
    if at is None:
        member_lookup = member_uids(members).withColumn("_always", lit(True))
        is_member = col("_always")
    else:
        member_lookup = members.groupBy("uid").agg(
            expr("bool_or(joined_at IS NULL) AS _always"),
            expr("min(joined_at) AS _since"),
        )
        is_member = col("_always") | (col("_since") <= at)
    joined = join_lookup(df, member_lookup, ["uid"], "left")
    return joined.withColumn("is_member", coalesce(is_member, lit(False))).drop(
        "_always", "_since"
    )
