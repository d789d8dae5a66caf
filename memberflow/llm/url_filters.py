"""Point-in-time evaluation of crawled URLs against the blocklists and allowlists active at fetch time.

Each list is a change log of timestamped entries with these columns:

- `kind`: `domain` (a host and its subdomains), `host` (the exact host) or `prefix` (a host and
  leading path segments).
- `pattern`: the value to match, with or without a scheme.
- `action`: `block`, `allow`, or `remove` to delete the pattern from the list.
- `dated_at`: when the entry takes effect. The pattern's next entry supersedes it.
- `expires_at` (optional): when the entry expires, unless superseded earlier.

Host matching ignores case, port, user info and trailing dots. Paths are matched verbatim, ignoring
empty segments, the query and the fragment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    regexp_extract,
    shiftrightunsigned,
    size,
    split,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from memberflow.llm.documents import (
    restore_passthrough_columns,
    pack_passthrough_columns,
)
from memberflow.llm.expressions import indices
from memberflow.operators.joins import join_lookup
from memberflow.operators.ordering import (
    split_skewed_keys,
    with_previous,
    with_running_aggregates,
)
from memberflow.operators.projection import evaluate_once
from memberflow.workspace import WorkingTable, materialize

# Both are ordered from lowest to highest precedence.
KINDS = ("domain", "host", "prefix")
ACTIONS = ("remove", "allow", "block")

# Matches an optional scheme and user info, the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*+)(?::[0-9]*+)?([^?#\s]*+)"

_MAX_VALID_TO = 2**63 - 1


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a change log to (rule, kind, depth, action, valid_from, valid_to), in epoch microseconds.

    A rule's intervals are half-open, [valid_from, valid_to), and never overlap. For entries with the
    same rule and timestamp, precedence is `block`, `allow`, then `remove`, with ties broken by latest
    expiry. Entries with a missing timestamp or host, or an unknown kind or action, are ignored.
    """
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    valid_entries = entries.select(
        "kind",
        "pattern",
        "action",
        _to_epoch_micros(col("dated_at")).alias("valid_from"),
        coalesce(_to_epoch_micros(expires_at), lit(_MAX_VALID_TO)).alias("expiry"),
    ).filter(
        col("kind").isin(*KINDS)
        & col("action").isin(*ACTIONS)
        & isnotnull("valid_from")
    )

    is_prefix = col("kind") == "prefix"
    highest_precedence = F.max(
        struct(_position_in(ACTIONS, "action").alias("strength"), "expiry", "action")
    )
    changes = materialize(
        _with_url_parts(valid_entries, "pattern")
        .filter("size(labels) > 0")
        .groupBy(
            _build_rule_key(
                col("kind"), col("labels"), when(is_prefix, col("segments"))
            ).alias("rule"),
            "kind",
            when(is_prefix, size("segments")).otherwise(size("labels")).alias("depth"),
            "valid_from",
        )
        .agg(highest_precedence.alias("entry"))
        .selectExpr("*", "-valid_from AS newest_first"),
        "list-changes",
    )
    partitioned_changes = split_skewed_keys(changes, "rule", ["newest_first"])
    return (
        with_previous(partitioned_changes, ["rule"], ["newest_first"], ["valid_from"])
        .withColumn("valid_to", least("previous.valid_from", "entry.expiry"))
        .select("rule", "kind", "depth", "entry.action", "valid_from", "valid_to")
        .filter("action != 'remove' AND valid_from < valid_to")
    )


def apply_url_rules(
    captures: DataFrame, entries: DataFrame, url: str = "url", time: str = "fetched_at"
) -> DataFrame:
    """Evaluate each capture against the entries that were active at its fetch time.

    The most specific active matching rule applies: the longest prefix, then the host, then the
    longest domain. The as-of join sorts captures and interval starts into one timeline per rule,
    split into blocks, which avoids joining a capture to a rule's entire history.

    Returns every capture with `blocked` and the applied `rule`, `action` and `listed_at` (null if no
    rule matches), replacing input columns of the same names. Captures missing a host or timestamp
    match nothing. Duplicates are preserved. An empty list blocks nothing; empty `captures` returns no rows.
    """
    spark = captures.sparkSession
    interval_table = WorkingTable(spark, "intervals")
    working_table = WorkingTable(spark, "verdicts")
    intervals = interval_table.write(build_validity_intervals(entries))
    packed_captures = pack_passthrough_columns(
        captures, address=url, fetched=time
    ).withColumn("at", _to_epoch_micros(col("fetched")))

    candidates = _explode_candidate_rules(
        packed_captures.select("address", "at").filter("at IS NOT NULL"), intervals
    )
    probes = join_lookup(
        candidates, intervals.select("rule").distinct(), ["rule"], "left_semi"
    )
    # The tiebreaker sorts an interval start before captures with the same timestamp, and lets tied captures span blocks.
    interval_starts = intervals.selectExpr(
        "rule", "valid_from AS at", "-1L AS tie", "struct(* EXCEPT (rule)) AS started"
    )
    timeline = working_table.write(
        probes.withColumn("tie", shiftrightunsigned(xxhash64("address"), 1))
        .unionByName(interval_starts, True)
        .distinct()
    )

    latest_start = when(isnotnull("started"), struct("at", "started"))
    partitioned_timeline = split_skewed_keys(timeline, "rule", ["at", "tie"])
    active_matches = (
        with_running_aggregates(
            partitioned_timeline, ["rule"], "at", latest=(F.max, latest_start)
        )
        .select("address", "at", "rule", "latest.started.*")
        .filter("address IS NOT NULL AND at < valid_to")
    )
    most_specific = F.max(
        struct(
            _position_in(KINDS, "kind").alias("strength"),
            "depth",
            "rule",
            "action",
            "valid_from",
        )
    )
    best_matches = working_table.write(
        active_matches.groupBy("address", "at")
        .agg(most_specific.alias("winner"))
        .selectExpr(
            "address", "at", "winner.rule", "winner.action", "winner.valid_from"
        )
    )
    interval_table.remove()

    result = join_lookup(
        packed_captures, best_matches, ["address", "at"], "left"
    ).withColumns(
        {
            "blocked": expr("action <=> 'block'"),
            "listed_at": timestamp_micros("valid_from"),
        }
    )
    return restore_passthrough_columns(
        result, captures, "blocked", "rule", "action", "listed_at"
    )


def _to_epoch_micros(timestamp: Column) -> Column:
    return unix_micros(timestamp.try_cast("timestamp"))


def _position_in(values: tuple[str, ...], column: str) -> Column:
    return array_position(lit(list(values)), col(column))


def _with_url_parts(df: DataFrame, column: str) -> DataFrame:
    """Parse a URL column and add its host `labels` and path `segments`."""
    url = coalesce(column, lit(""))
    return evaluate_once(
        df,
        labels=array_remove(
            split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
        ),
        segments=array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), ""),
    )


def _build_rule_key(
    kind: Column, labels: Column, segments: Column | None = None
) -> Column:
    host_key = concat(kind, lit(":"), concat_ws(".", labels))
    return host_key if segments is None else concat_ws("/", host_key, segments)


def _explode_candidate_rules(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per rule key that could match a capture, up to the maximum listed depth for each kind."""
    max_depth_by_kind = dict(intervals.groupBy("kind").max("depth").collect())
    labels = col("labels")
    segments = col("segments")
    domains = transform(
        indices(least(size(labels), lit(max_depth_by_kind.get("domain", 0)))),
        lambda i: _build_rule_key(lit("domain"), F.slice(labels, -i - 1, i + 1)),
    )
    prefixes = transform(
        indices(least(size(segments), lit(max_depth_by_kind.get("prefix", -1))) + 1),
        lambda depth: _build_rule_key(
            lit("prefix"), labels, F.slice(segments, 1, depth)
        ),
    )
    rules = concat(domains, array(_build_rule_key(lit("host"), labels)), prefixes)
    return _with_url_parts(captures, "address").select(
        "address", "at", explode(rules).alias("rule")
    )
