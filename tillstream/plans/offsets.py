"""Log positions: partition ranges, restart positions, consumer lag, resuming a group, late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import offsets
from tillstream.operators.decode import decode_messages
from tillstream.operators.windows import late_rows, late_share
from tillstream.schemas import OFFSET_COMMITS
from tillstream.session import path_exists, run_folder
from tillstream.sources.tables import read_messages, read_offset_commits

DEFAULT_GROUP = "sales-summary-batch"


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per partition of the payments topic: offsets, message count, holes and time range."""
    return offsets.partition_ranges(read_messages(spark, root, spread_out=False))


def latest_commits(spark: SparkSession, root: str) -> DataFrame:
    """The restart position of every consumer group in every partition it committed."""
    return offsets.latest_commits(read_offset_commits(spark, root))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Messages each consumer group still has to read, per partition."""
    return offsets.consumer_lag(read_messages(spark, root, spread_out=False), read_offset_commits(spark, root))


def resume_totals(messages: DataFrame, commits: DataFrame, group: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Country totals of the messages a group has not read yet, and the commits that record the read.

    The messages are read once, into a small table under ``output`` from which both are taken. So every
    message that is committed is also in the totals, even if more arrive during the run.
    """
    unread = offsets.unread_messages(messages, commits, group)
    decoded = decode_messages(unread, fields=("amount", "country"), keep=("topic", "partition", "offset"))
    offsets.read_progress(decoded).write.mode("errorifexists").parquet(output)
    progress = messages.sparkSession.read.parquet(output)
    by_country = progress.groupBy("country").agg(
        F.sum("sales").cast("decimal(28,2)").alias("sales"), F.sum("orders").alias("orders")
    )
    return by_country, offsets.next_commits(progress, group)


def resume_from_commits(
    spark: SparkSession, root: str, group: str = DEFAULT_GROUP, commit_log: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Total the messages after ``group``'s latest commits, then append the new commits to ``commit_log``.

    Commits already in ``commit_log`` count like those of the commit table, so
    a rerun with the same log and no new messages reads nothing. By default the log
    belongs to this run. The totals are written under ``output`` before the commits
    are recorded, so a failed run commits nothing. Returns the totals of this run.
    """
    out = output or run_folder(spark, "resume_from_commits")
    log_path = commit_log or f"{out}/commits"
    commits = read_offset_commits(spark, root)
    if path_exists(spark, log_path):
        commits = commits.unionByName(spark.read.schema(OFFSET_COMMITS).parquet(log_path))
    result, new_commits = resume_totals(read_messages(spark, root), commits, group, f"{out}/totals")
    new_commits.write.mode("append").parquet(log_path)
    return result


def commit_lag_history(spark: SparkSession, root: str) -> DataFrame:
    """Every consumer commit with how far the log had grown by then and how far behind the group was."""
    return offsets.lag_at_commits(read_messages(spark, root, spread_out=False), read_offset_commits(spark, root))


def late_share_by_hour(spark: SparkSession, root: str, delay_seconds: int = 600) -> DataFrame:
    """Per partition and hour, the share of messages more than the watermark delay behind, to see buffering."""
    return late_share(read_messages(spark, root, spread_out=False), delay_seconds=delay_seconds)


def late_messages(spark: SparkSession, root: str, delay_seconds: int = 600) -> DataFrame:
    """Messages more than the watermark delay behind the largest earlier time of their partition."""
    return late_rows(read_messages(spark, root, spread_out=False), delay_seconds=delay_seconds)



# DuckDB statements of the same results over the exported tables, used to check the jobs.
PARTITION_OFFSETS_SQL = """
SELECT "partition",
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       count(*) AS messages,
       max("offset") - min("offset") + 1 - count(*) AS holes,
       min("timestamp") AS first_time,
       max("timestamp") AS last_time
FROM payment_messages
GROUP BY "partition"
"""

LATEST_COMMITS_SQL = """
WITH ranked AS (
    SELECT group_id, "partition", next_offset, committed_at,
           row_number() OVER (PARTITION BY group_id, "partition"
                              ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM offset_commits
),
counted AS (
    SELECT group_id, "partition", count(*) AS commits
    FROM (SELECT DISTINCT * FROM offset_commits)
    GROUP BY group_id, "partition"
)
SELECT r.group_id, r."partition", r.next_offset, r.committed_at, c.commits
FROM ranked r JOIN counted c ON r.group_id = c.group_id AND r."partition" = c."partition"
WHERE r.rn = 1
"""

CONSUMER_LAG_SQL = """
WITH latest AS (
    SELECT group_id, "partition", next_offset
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id, "partition"
                                       ORDER BY committed_at DESC, next_offset DESC) AS rn
          FROM offset_commits)
    WHERE rn = 1
),
parts AS (
    SELECT "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
    FROM payment_messages GROUP BY "partition"
),
grid AS (
    SELECT g.group_id, p."partition", l.next_offset IS NOT NULL AS committed,
           coalesce(l.next_offset, p.first_offset) AS start_offset, p.end_offset
    FROM (SELECT DISTINCT group_id FROM offset_commits) g
    CROSS JOIN parts p
    LEFT JOIN latest l ON l.group_id = g.group_id AND l."partition" = p."partition"
)
SELECT grid.*,
       (SELECT count(*) FROM payment_messages m
        WHERE m."partition" = grid."partition" AND m."offset" >= grid.start_offset) AS remaining
FROM grid
"""

COMMIT_LAG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT group_id, "partition", next_offset, committed_at FROM offset_commits)
SELECT c.group_id, c."partition", c.committed_at, c.next_offset,
       reached.last_offset + 1 AS log_end_offset,
       reached.last_offset + 1 - c.next_offset AS lag
FROM c
LEFT JOIN LATERAL (
    SELECT max(m."offset") AS last_offset
    FROM payment_messages m
    WHERE m."partition" = c."partition" AND m."timestamp" <= c.committed_at
) reached ON true
"""

LATE_MESSAGES_SQL = """
WITH h AS (
    SELECT "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM payment_messages
)
SELECT "partition", "offset", "timestamp",
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS behind_seconds
FROM h
WHERE high IS NOT NULL AND "timestamp" < high - INTERVAL 10 MINUTE
"""
