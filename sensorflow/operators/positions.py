"""Totals over the records from a position on, and what follows from them: how
far consumer groups are behind on the topic, now and at each commit."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Offsets that one task looks through for the positions among them.
OFFSET_BLOCK = 10_000
ONE_SECOND = 1_000_000
PARTITION = ("topic", "partition")

# How a total is taken over records, and how two parts of it are put together.
_TOTALS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def totals_from(records: DataFrame, positions: DataFrame, keys: Sequence[str], at: str, totals: Mapping[str, str], block: int) -> DataFrame:
    """For each distinct position, totals over the records of the same `keys`
    whose `at` is equal or higher.

    `at` is a whole number in both tables; `totals` names columns of `records`
    and how to total each: sum, min or max. A sum over no records is 0, any
    other total null. Keys are never null.

    Positions are not paired with records. Records are totalled in blocks of
    `at`, which are added up from the last one backwards; only the blocks that
    hold a position are looked through, each by a task of its own. So a
    partition with a third of all records is still spread over many tasks.
    """
    keys = list(keys)
    names = list(totals)
    start = (F.col(at) - F.pmod(F.col(at), F.lit(block))).alias("_block")
    records = records.select(*keys, at, *names, start)
    positions = positions.select(*keys, at, start).distinct()
    held = positions.select(*keys, "_block").distinct()

    blocks = records.groupBy(*keys, "_block").agg(*(_TOTALS[how][0](c).alias(c) for c, how in totals.items()))
    marks = blocks.withColumn("_held", F.lit(False)).unionByName(held.withColumn("_held", F.lit(True)), allowMissingColumns=True)
    later = Window.partitionBy(*keys).orderBy(F.desc("_block")).rangeBetween(Window.unboundedPreceding, -1)
    after = marks.select(*keys, "_block", "_held", *(_TOTALS[how][0](c).over(later).alias(f"_{c}") for c, how in totals.items())).where("_held")

    near = records.join(held, [*keys, "_block"], "left_semi").withColumn("_position", F.lit(False))
    rows = near.unionByName(positions.withColumn("_position", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_block").orderBy(F.desc(at), "_position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.select(*keys, "_block", at, "_position", *(_TOTALS[how][0](c).over(so_far).alias(c) for c, how in totals.items())).where("_position")

    both = inside.join(after, [*keys, "_block"])
    return both.select(*keys, at, *(_TOTALS[how][1](F.col(c), F.col(f"_{c}")).alias(c) for c, how in totals.items()))


def _from(column: str | Column) -> Column:
    """A committed offset as a position; without one, all records are unread."""
    return F.coalesce(column, F.lit(-1).cast("long"))


def group_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per consumer group and partition of a topic that it has ever
    committed: committed_offset, unread (records from there on) and
    oldest_unread (the earliest arrival among them).

    The commit with the highest commit_id counts, even if it steps back; if it
    was withdrawn or there is none, everything is unread. Partitions without
    records give no row.
    """
    key = ["group_id", *PARTITION]
    current = commits.groupBy(*key).agg(F.max_by("committed_offset", "commit_id").alias("committed_offset"))
    partitions = records.select(*PARTITION).distinct()
    rows = commits.select("group_id", "topic").distinct().join(partitions, "topic").join(current, key, "left").withColumn("offset", _from("committed_offset"))
    arrivals = records.select(*PARTITION, "offset", F.lit(1).alias("unread"), F.col("timestamp").alias("oldest_unread"))
    totals = totals_from(arrivals, rows, PARTITION, "offset", {"unread": "sum", "oldest_unread": "min"}, OFFSET_BLOCK)
    return rows.join(totals, [*PARTITION, "offset"]).select(*key, "committed_offset", "unread", "oldest_unread")


def lag_at_commits(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Each commit with how far behind its group was at that moment.

    end_offset is one more than the highest offset that had arrived, null if
    none had; waiting the number of records from the committed offset up to
    there; lag_us the time since the first of them arrived, in microseconds.
    Both are 0 if nothing was waiting and null for a withdrawn commit.
    """
    # The end is found among arrival times, counted backwards so that "from there on" means "until then".
    until = -F.unix_micros("committed_at")
    arrived = records.select(*PARTITION, (-F.unix_micros("timestamp")).alias("until"), (F.col("offset") + 1).alias("end_offset"))
    ends = totals_from(arrived, commits.select(*PARTITION, until.alias("until")), PARTITION, "until", {"end_offset": "max"}, ONE_SECOND)
    rows = commits.withColumn("until", until).join(ends, [*PARTITION, "until"])

    offsets = records.select(*PARTITION, "offset", F.lit(1).alias("records"), F.struct("offset", "timestamp").alias("next"))
    wanted = rows.select(*PARTITION, F.explode(F.array("committed_offset", "end_offset")).alias("offset")).where("offset is not null")
    found = totals_from(offsets, wanted, PARTITION, "offset", {"records": "sum", "next": "min"}, OFFSET_BLOCK)
    first = found.select(*PARTITION, F.col("offset").alias("committed_offset"), F.col("records").alias("from_commit"), F.col("next.timestamp").alias("waiting_since"))
    last = found.select(*PARTITION, F.col("offset").alias("end_offset"), F.col("records").alias("from_end"))
    rows = rows.join(first, [*PARTITION, "committed_offset"], "left").join(last, [*PARTITION, "end_offset"], "left")
    waiting = F.when(F.col("end_offset") > F.col("committed_offset"), F.col("from_commit") - F.col("from_end")).otherwise(F.lit(0))
    lag = F.unix_micros("committed_at") - F.unix_micros("waiting_since")
    return rows.select(
        "commit_id",
        "group_id",
        *PARTITION,
        "committed_at",
        "committed_offset",
        "end_offset",
        F.when(F.col("committed_offset").isNotNull(), waiting).alias("waiting"),
        F.when(F.col("committed_offset").isNotNull(), F.when(waiting > 0, lag).otherwise(F.lit(0))).alias("lag_us"),
    )
