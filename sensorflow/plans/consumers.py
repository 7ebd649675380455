"""How far consumer groups are behind on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorflow.operators.positions import group_lag, lag_at_commits
from sensorflow.sources.tables import read_table
from sensorflow.workspace import pin_utc


def _tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    pin_utc(spark)
    records = read_table(spark, base, "sensor_envelopes").select("topic", "partition", "offset", "timestamp")
    return records, read_table(spark, base, "consumer_commits")


def consumer_group_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group and partition: its position, the unread records and
    when the oldest of them arrived."""
    return group_lag(*_tables(spark, base))


def commit_lag_history(spark: SparkSession, base: str) -> DataFrame:
    """How far behind each group was at each of its commits, in records and in
    time, to see when it fell behind and whether it caught up."""
    return lag_at_commits(*_tables(spark, base))


# DuckDB statements of the same, pairing every position with the partition's records.
CONSUMER_GROUP_LAG_SQL = """
WITH positions AS (SELECT group_id, topic, "partition", arg_max(ROW(committed_offset), commit_id)[1] AS committed_offset FROM consumer_commits GROUP BY ALL),
     rows AS (SELECT * FROM (SELECT DISTINCT group_id, topic FROM consumer_commits) g
              JOIN (SELECT DISTINCT topic, "partition" FROM sensor_envelopes) p USING (topic)
              LEFT JOIN positions USING (group_id, topic, "partition"))
SELECT group_id, r.topic, r."partition", committed_offset, count(e."offset") AS unread, timezone('UTC', min(e."timestamp")) AS oldest_unread
FROM rows r LEFT JOIN sensor_envelopes e
  ON e.topic = r.topic AND e."partition" = r."partition" AND e."offset" >= coalesce(committed_offset, -1)
GROUP BY ALL
"""
COMMIT_LAG_HISTORY_SQL = """
WITH ends AS (
  SELECT c.*, (SELECT max(e."offset") + 1 FROM sensor_envelopes e
               WHERE e.topic = c.topic AND e."partition" = c."partition" AND e."timestamp" <= c.committed_at) AS end_offset
  FROM consumer_commits c
), waits AS (
  SELECT commit_id, count(*) AS waiting, arg_min(e."timestamp", e."offset") AS since
  FROM ends JOIN sensor_envelopes e
    ON e.topic = ends.topic AND e."partition" = ends."partition" AND e."offset" >= committed_offset AND e."offset" < end_offset
  GROUP BY commit_id
)
SELECT commit_id, group_id, topic, "partition", timezone('UTC', committed_at) AS committed_at, committed_offset, end_offset,
       CASE WHEN committed_offset IS NOT NULL THEN coalesce(waiting, 0) END AS waiting,
       CASE WHEN committed_offset IS NOT NULL THEN coalesce(epoch_us(committed_at) - epoch_us(since), 0) END AS lag_us
FROM ends LEFT JOIN waits USING (commit_id)
"""
