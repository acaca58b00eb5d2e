"""Cache state and sizing metrics derived from the access log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.functions.clock import (
    HOUR,
    floor_time,
    timestamp_ntz_literal,
    period_number,
    seconds_interval,
    to_seconds,
)
from tallywire.functions.text import cache_key
from tallywire.operators.ordered import (
    PreviousNonNull,
    RunningSum,
    with_window_measures,
)
from tallywire.operators.ranking import top_k
from tallywire.operators.skew import is_heavy_hitter_candidate
from tallywire.plans.telemetry.access import (
    deduplicate_found_lookups,
    filter_found_lookups,
)

# Maximum number of cached keys, and their sliding TTL in seconds since the last access.
CAPACITY = 10
TTL = 600

CANDIDATE_TTLS = (60, 300, 600, 1800, 3600, 86400)


def access_struct() -> Column:
    """Build a sortable lookup struct whose maximum is the key's latest access."""
    return F.struct(F.col("ts").alias("last_access"), "seq", "country_code")


def _recency_order() -> list[Column]:
    """Return the most-recently-used sort order. On ties, the smaller key is evicted first."""
    return [F.col("last_access").desc(), F.col("cache_key").desc()]


def _get_latest_access(df: DataFrame, *group_cols: str) -> DataFrame:
    latest = df.groupBy(*group_cols).agg(F.max(access_struct()).alias("latest"))
    return latest.select(*group_cols, "latest.country_code", "latest.last_access")


def _time_bucket(bucket_seconds: int) -> Column:
    return period_number(to_seconds(F.col("ts")), bucket_seconds).alias("slot")


def update_entries(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert the latest accesses into the cache entries, without expiring or evicting keys."""
    access_stats = (
        deduplicate_found_lookups(log, "ts", "cache_key", "country_code")
        .groupBy("cache_key")
        .agg(F.max(access_struct()).alias("latest"), F.count("*").alias("accesses"))
    )
    return access_stats.join(entries, "cache_key", "full").select(
        "cache_key",
        F.coalesce("latest.country_code", "country_code").alias("country_code"),
        F.coalesce("latest.last_access", "last_access").alias("last_access"),
        F.coalesce("accesses", F.lit(0)).alias("accesses"),
    )


def get_unexpired_keys(
    log: DataFrame, ttl: int = TTL, as_of: datetime | None = None
) -> DataFrame:
    """Return the keys that are unexpired at ``as_of``, with their expiry times.

    ``as_of`` defaults to the timestamp of the last found lookup.
    """
    lookups = filter_found_lookups(log)
    ts = F.col("ts")
    as_of_ts = (
        lookups.agg(F.max(ts)).scalar()
        if as_of is None
        else timestamp_ntz_literal(as_of)
    )
    recent_lookups = lookups.filter(
        (ts > as_of_ts - seconds_interval(ttl)) & (ts <= as_of_ts)
    )
    return _get_latest_access(recent_lookups, "cache_key").withColumn(
        "expires_at", F.col("last_access") + seconds_interval(ttl)
    )


def keep_most_recent(entries: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Return the ``capacity`` most recently used entries, with their ``recency_rank``."""
    entry = F.struct(
        "last_access", "cache_key", F.struct(*entries.columns).alias("row")
    )
    return (
        entries.orderBy(*_recency_order())
        .limit(capacity)
        .agg(F.sort_array(F.collect_list(entry), asc=False).alias("kept"))
        .select(F.posexplode("kept").alias("place", "entry"))
        .select((F.col("place") + 1).alias("recency_rank"), "entry.row.*")
    )


def build_hourly_snapshots(
    log: DataFrame, capacity: int = CAPACITY, ttl: int = TTL
) -> DataFrame:
    """Return the most recently used unexpired keys at each hour boundary."""
    ts, as_of = F.col("ts"), F.col("as_of")
    snapshot_times = [
        floor_time(ts, HOUR) + seconds_interval(offset)
        for offset in range(0, ttl + HOUR, HOUR)
    ]
    unexpired_lookups = (
        filter_found_lookups(log)
        .withColumn("as_of", F.explode(F.array(*snapshot_times)))
        .filter((ts <= as_of) & (as_of < ts + seconds_interval(ttl)))
    )
    entries = _get_latest_access(unexpired_lookups, "as_of", "cache_key")
    return top_k(entries, ["as_of"], _recency_order(), capacity, "recency_rank").select(
        "as_of", "recency_rank", "cache_key", "country_code", "last_access"
    )


def flag_repeats(log: DataFrame, ttl: int = TTL) -> DataFrame:
    """Return each lookup with its key's previous access, flagging gaps shorter than ``ttl``."""
    with_previous_access = with_window_measures(
        deduplicate_found_lookups(log, "ts", "cache_key"),
        ["cache_key"],
        ["ts", "seq"],
        previous_access=PreviousNonNull(F.col("ts")),
    )
    is_repeat = F.coalesce(
        F.col("ts") - F.col("previous_access") < seconds_interval(ttl), F.lit(False)
    )
    return with_previous_access.withColumn("repeat_within_ttl", is_repeat).drop("ts")


def compute_repeat_curve(
    log: DataFrame, ttls: Sequence[int] = CANDIDATE_TTLS
) -> DataFrame:
    """For each candidate TTL, count the lookups whose key would not yet have expired.

    Lookups are pre-aggregated per key into time buckets sized to the shortest TTL. All but the
    first in a bucket are repeats under every TTL, so only the gaps between buckets need a window.
    """
    buckets = (
        deduplicate_found_lookups(log, "ts", "cache_key", "is_hit")
        .groupBy("cache_key", _time_bucket(min(ttls)))
        .agg(
            F.count("*").alias("lookups"),
            F.count_if(~F.col("is_hit")).alias("misses"),
            F.min(F.struct("ts", "seq", "is_hit")).alias("first"),
            F.max("ts").alias("last"),
        )
    )
    previous_access = F.lag("last").over(
        Window.partitionBy("cache_key").orderBy("slot")
    )

    def aggregate_repeats(ttl: int) -> Column:
        expired_flag = F.when(F.col("gap") < seconds_interval(ttl), 0).otherwise(1)
        repeats = F.sum(F.col("lookups") - expired_flag)
        missed_repeats = F.sum(
            F.col("misses") - F.when(F.col("first.is_hit"), 0).otherwise(expired_flag)
        )
        return F.struct(
            F.lit(ttl).alias("ttl_seconds"),
            F.coalesce(repeats, F.lit(0)).alias("repeats"),
            F.coalesce(missed_repeats, F.lit(0)).alias("missed_repeats"),
            (repeats / F.sum("lookups")).alias("repeat_share"),
        )

    return (
        buckets.withColumn("gap", F.col("first.ts") - previous_access)
        .agg(F.array(*map(aggregate_repeats, ttls)).alias("curve"))
        .select(F.inline("curve"))
    )


def compute_working_set(
    log: DataFrame, capacity: int = CAPACITY, ttl: int = TTL
) -> DataFrame:
    """Compute the hourly peak working set size and the lookups made while it exceeded capacity.

    Within a TTL-sized time bucket, a key is live from its first lookup until its last lookup
    expires. A running sum counts these intervals, adding 1 at each start and -1 at each end.
    """
    buckets = (
        filter_found_lookups(log)
        .groupBy("cache_key", _time_bucket(ttl))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            F.min("seq").alias("seq"),
        )
    )
    next_access = F.lead("first").over(Window.partitionBy("cache_key").orderBy("slot"))
    deltas = buckets.withColumn(
        "end", F.least(F.col("last") + seconds_interval(ttl), next_access)
    ).select(
        "seq",
        F.stack(F.lit(2), "first", F.lit(1), "end", F.lit(-1)).alias("ts", "change"),
    )
    events = deltas.unionByName(
        deduplicate_found_lookups(log, "ts").withColumn("change", F.lit(0))
    )
    running_counts = with_window_measures(
        events.withColumn("is_lookup", F.col("change") == 0),
        [],
        ["ts", "is_lookup", "seq"],
        alive=RunningSum(F.col("change")),
    )
    return (
        running_counts.filter("is_lookup")
        .groupBy(floor_time(F.col("ts"), HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("lookups"),
            F.max("alive").alias("peak_keys"),
            F.count_if(F.col("alive") > capacity).alias("over_capacity"),
        )
    )


def find_hot_keys(requests: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` percent of requests.

    A fixed-size sketch finds heavy-hitter candidates, and a second pass counts only those. The
    long tail of rare keys is never shuffled, and the counts are exact.
    """
    key = cache_key(F.col("city_name"))
    is_candidate = is_heavy_hitter_candidate(requests, key, min_percent / 200)
    counts = requests.groupBy(F.when(is_candidate, key).alias("cache_key")).agg(
        F.count("*").alias("estimated_requests")
    )
    total = requests.agg(F.count("*")).scalar()
    return counts.filter(
        F.col("cache_key").isNotNull()
        & (F.col("estimated_requests") * 100 >= total * min_percent)
    )
