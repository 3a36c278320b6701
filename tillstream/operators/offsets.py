"""Topic partitions, consumer commits, lag and resuming a read from the latest commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.joins import join_small
from tillstream.operators.windows import running_max


def partition_ranges(messages: DataFrame) -> DataFrame:
    """Per log partition: offset range, message count, holes in the range and time range."""
    return messages.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).select(
        "partition",
        "first_offset",
        "last_offset",
        "messages",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("holes"),
        "first_time",
        "last_time",
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Restart position per (group, partition): the commit with the latest time, ties by larger offset.

    A backwards reset counts when it is the latest. ``commits`` counts distinct
    commit rows of the pair, so exact duplicates count once.
    """
    order = F.struct("committed_at", "next_offset")
    row = F.struct("next_offset", "committed_at")
    every = F.struct(*[F.col(c) for c in commits.columns])
    return commits.groupBy("group_id", "partition").agg(
        F.max_by(row, order).alias("_latest"),
        F.count_distinct(every).alias("commits"),
    ).select("group_id", "partition", "_latest.next_offset", "_latest.committed_at", "commits")


def consumer_groups(commits: DataFrame) -> Column:
    """Scalar subquery holding the sorted list of consumer groups in the commit log (a short list)."""
    return commits.select(F.array_sort(F.collect_set("group_id"))).scalar()


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """For every group of the commit log and every partition of the log: start, end and messages left.

    ``start_offset`` is the latest commit's next offset, or the partition's
    first offset when the group never committed there. ``remaining`` counts
    messages at or after the start; holes are not counted. The message scan
    only touches (partition, offset), and each message is counted once, however
    many groups have still to read it; see :func:`messages_from`.
    """
    ranges = messages.groupBy("partition").agg(
        F.min("offset").alias("_first"), (F.max("offset") + 1).alias("end_offset")
    )
    grid = ranges.select("partition", "_first", "end_offset", F.explode(consumer_groups(commits)).alias("group_id"))
    latest = latest_commits(commits).select(
        F.col("group_id").alias("_g"), F.col("partition").alias("_p"), F.col("next_offset").alias("_next")
    )
    starts = grid.join(
        latest, (grid["group_id"] == latest["_g"]) & (grid["partition"] == latest["_p"]), "left"
    ).select(
        "group_id",
        "partition",
        F.col("_next").isNotNull().alias("committed"),
        F.coalesce("_next", "_first").alias("start_offset"),
        "end_offset",
    )
    return starts.join(messages_from(messages, starts), ["partition", "start_offset"], "left").select(
        "group_id", "partition", "committed", "start_offset", "end_offset",
        F.coalesce("remaining", F.lit(0)).alias("remaining"),
    )


def _starts_upto(starts: Column, offset: Column) -> Column:
    """How many of an ascending array of offsets are at or below ``offset``, by binary search."""
    # The count is built from its highest bit down: a bit stays if that many starts are still low enough.
    highest = F.length(F.bin(F.size(starts))) - 1
    return F.aggregate(
        F.transform(F.sequence(highest, F.lit(0), F.lit(-1)), lambda b: F.pow(F.lit(2), b).cast("int")),
        F.lit(0),
        lambda n, bit: F.when(F.get(starts, n + bit - 1) <= offset, n + bit).otherwise(n),
    )


def interval_counts(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages per partition between neighbouring start offsets: (partition, interval, messages).

    Interval ``n`` runs from the partition's n-th smallest distinct ``start_offset``
    to the next; interval 0 lies before all of them. Empty intervals have no row.
    """
    sorted_starts = starts.groupBy("partition").agg(F.array_sort(F.collect_set("start_offset")).alias("_starts"))
    slim = messages.select("partition", "offset")
    placed = join_small(slim, sorted_starts, "partition").select(
        "partition", _starts_upto(F.col("_starts"), F.col("offset")).alias("interval")
    )
    return placed.groupBy("partition", "interval").agg(F.count(F.lit(1)).alias("messages"))


def messages_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each distinct (partition, start_offset), as the column ``remaining``.

    Every message is counted in one interval between neighbouring starts, and
    the counts of the later intervals are added up. So the work over messages
    does not grow with the number of starts that lie before them.
    """
    by_start = Window.partitionBy("partition").orderBy("start_offset")
    places = starts.select("partition", "start_offset").distinct().withColumn("interval", F.row_number().over(by_start))
    onwards = Window.partitionBy("partition").orderBy(F.desc("interval"))
    return places.join(interval_counts(messages, starts), ["partition", "interval"], "left").select(
        "partition", "start_offset", F.coalesce(F.sum("messages").over(onwards), F.lit(0)).alias("remaining")
    )


def start_positions(commits: DataFrame, group: str) -> dict[int, int]:
    """The offset at which one consumer group resumes each partition that it has committed; one entry per partition."""
    rows = latest_commits(commits.where(F.col("group_id") == group)).select("partition", "next_offset").collect()
    return {r.partition: r.next_offset for r in rows}


def from_positions(messages: DataFrame, starts: dict[int, int]) -> DataFrame:
    """Messages at or after the start of their partition; partitions without a start are read whole.

    The starts are literals in a filter on partition and offset, which files can skip row groups by.
    """
    unread = ~F.col("partition").isin(*starts)
    for partition, offset in sorted(starts.items()):
        unread = unread | ((F.col("partition") == partition) & (F.col("offset") >= offset))
    return messages.where(unread)


def unread_messages(messages: DataFrame, commits: DataFrame, group: str) -> DataFrame:
    """Messages at or after the group's latest committed offsets; uncommitted partitions from the start."""
    return from_positions(messages, start_positions(commits, group))


def read_progress(decoded: DataFrame) -> DataFrame:
    """Sales, orders and last offset per log partition and country, from which both totals and commits follow.

    ``decoded`` has topic, partition, offset, country and amount.
    """
    return decoded.groupBy("topic", "partition", "country").agg(
        F.sum("amount").alias("sales"), F.count("amount").alias("orders"), F.max("offset").alias("last_offset")
    )


def next_commits(progress: DataFrame, group: str) -> DataFrame:
    """One new commit per partition read: next offset = last offset read + 1, stamped with the run time."""
    return progress.groupBy("topic", "partition").agg((F.max("last_offset") + 1).alias("next_offset")).select(
        F.lit(group).alias("group_id"),
        "topic",
        "partition",
        "next_offset",
        F.current_timestamp().alias("committed_at"),
        F.lit(None).cast("string").alias("metadata"),
    )


# Slice of time per bucket of the running maximum of offsets: one log partition's
# messages of five minutes meet in one task.
MICROS_PER_BUCKET = 300_000_000


def lag_at_commits(messages: DataFrame, commits: DataFrame, micros_per_bucket: int = MICROS_PER_BUCKET) -> DataFrame:
    """Every distinct commit with the log end offset its partition had reached by the commit time.

    ``log_end_offset`` is one past the largest offset among the partition's
    messages with a timestamp at or before ``committed_at`` (null if none);
    ``lag`` is that minus the committed ``next_offset``. Messages and commits
    are merged in time order per partition and a running maximum of message
    offsets is read off at each commit, without holding a partition in one task.
    """
    events = messages.select(
        "partition",
        F.col("timestamp").alias("_time"),
        F.lit(0).alias("_kind"),
        F.col("offset").alias("_offset"),
        F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("bigint").alias("next_offset"),
    )
    marks = commits.select("group_id", "partition", "next_offset", "committed_at").distinct().select(
        "partition",
        F.col("committed_at").alias("_time"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_offset"),
        "group_id",
        "next_offset",
    )
    # Messages sort before a commit stamped at the same instant, so they count as reached.
    bucket = F.floor(F.unix_micros("_time") / F.lit(micros_per_bucket))
    merged = running_max(events.unionByName(marks), "partition", ["_time", "_kind"], "_offset", "_reached", bucket)
    log_end = F.col("_reached") + 1
    return merged.where(F.col("_kind") == 1).select(
        "group_id",
        "partition",
        F.col("_time").alias("committed_at"),
        "next_offset",
        log_end.alias("log_end_offset"),
        (log_end - F.col("next_offset")).alias("lag"),
    )
