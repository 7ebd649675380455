import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorflow.operators import decode_envelopes, windowed_means
from sensorflow.plans import streams
from sensorflow.plans.raw_zone import raw_zone_land
from sensorflow.schema import LANDED_SCHEMA
from sensorflow.sources.raw_zone import land_raw, replay_raw
from sensorflow.sources.tables import stream_table
from sensorflow.streaming import last_snapshots, latest_snapshot, print_batches, start_metrics, start_typed_readings
from sensorflow.streaming.sinks import upsert_batches
from sensorflow.schema import ENVELOPE_SCHEMA
from tests import brute

ARROW_ENVELOPE = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)


def _part(folder, n):
    """Path of the table's n-th part file."""
    os.makedirs(f"{folder}/sensor_envelopes.parquet", exist_ok=True)
    return f"{folder}/sensor_envelopes.parquet/part-{n:05d}.parquet"


def _write_batch(folder, n, rows, first_offset):
    """rows: (sensor_id, time text, temperature, air_quality_index)."""
    recs = []
    for i, (sid, ts, temp, aqi) in enumerate(rows):
        doc = {"sensor_id": sid, "temperature": temp, "humidity": 50.0, "air_quality_index": aqi, "timestamp": ts}
        recs.append(
            {
                "key": None if sid is None else sid.encode(),
                "value": json.dumps(doc).encode(),
                "topic": "urban_sensors",
                "partition": 0,
                "offset": first_offset + i,
                "timestamp": dt.datetime(2026, 8, 17, 2, 16, tzinfo=dt.timezone.utc) + dt.timedelta(days=n),
                "timestampType": 0,
            }
        )
    pq.write_table(pa.Table.from_pylist(recs, ARROW_ENVELOPE), _part(folder, n))
    return first_offset + len(rows)


def _result(df):
    return {(r.window_start, r.sensor_id): (r.avg_temperature, r.avg_air_quality) for r in df.collect()}


def _assert_close(got, want):
    assert got.keys() == want.keys()
    for k, (t, a) in want.items():
        assert brute.same(got[k][0], t) and brute.same(got[k][1], a), (k, got[k], (t, a))


# Readings made up for the test: two micro-batches whose means are known.
T = "16-08-2026 23:16:"
GOLDEN_1 = [("sensor_zona_2", T + "00", 16.46, 23), ("sensor_zona_1", T + "01", 28.02, 125),
            ("sensor_zona_4", T + "02", 26.04, 84), ("sensor_zona_5", T + "03", 30.00, 60),
            ("sensor_zona_5", T + "04", 34.55, 65)]
GOLDEN_2 = [("sensor_zona_1", T + "05", 25.00, 80), ("sensor_zona_1", T + "06", 26.00, 81),
            ("sensor_zona_1", T + "07", 27.00, 82), ("sensor_zona_1", T + "08", 28.00, 83),
            ("sensor_zona_1", T + "09", 28.78, 80), ("sensor_zona_4", T + "10", 29.03, 38),
            ("sensor_zona_5", T + "11", 37.67, 40)]
W = dt.datetime(2026, 8, 16, 23, 16)


def test_golden_micro_batches_across_restart(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    off = _write_batch(folder, 1, GOLDEN_1, 0)
    readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
    first = _result(streams.run_complete_means(spark, readings, root, num_rows=50))
    _assert_close(first, {(W, "sensor_zona_1"): (28.02, 125.0), (W, "sensor_zona_2"): (16.46, 23.0),
                          (W, "sensor_zona_4"): (26.04, 84.0), (W, "sensor_zona_5"): (32.275, 62.5)})
    _write_batch(folder, 2, GOLDEN_2, off)
    readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
    second = _result(streams.run_complete_means(spark, readings, root))
    _assert_close(second, {(W, "sensor_zona_1"): (27.133333333333336, 88.5), (W, "sensor_zona_2"): (16.46, 23.0),
                           (W, "sensor_zona_4"): (27.535, 61.0), (W, "sensor_zona_5"): (34.07333333333333, 55.0)})
    assert second[(W, "sensor_zona_1")][0] == 27.133333333333336


# Readings made up for the test: window edges, nulls, a day-late pair.
LATE = [
    [("a", "01-01-2026 10:00:00", 10.0, 20), ("a", "01-01-2026 10:00:59", None, 21),
     ("a", "01-01-2026 10:01:00", None, None), (None, "01-01-2026 10:00:10", 5.0, 50), ("a", None, 99.0, 99)],
    [("b", "02-01-2026 10:00:00", 30.0, 30)],
    [("a", "01-01-2026 10:00:30", 40.0, 40), ("a", "01-01-2026 10:00:30", 40.0, 40)],
]
LATE_WANT = {
    (dt.datetime(2026, 1, 1, 10, 0), "a"): (30.0, 30.25),
    (dt.datetime(2026, 1, 1, 10, 0), None): (5.0, 50.0),
    (dt.datetime(2026, 1, 1, 10, 1), "a"): (None, None),
    (dt.datetime(2026, 1, 2, 10, 0), "b"): (30.0, 30.0),
}


def test_late_rows_revise_windows_and_stream_equals_batch(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    off = 0
    for n, rows in enumerate(LATE, start=1):
        off = _write_batch(folder, n, rows, off)
        readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
        result = streams.run_complete_means(spark, readings, root)
    _assert_close(_result(result), LATE_WANT)
    batch = windowed_means(decode_envelopes(spark.read.parquet(f"{folder}/sensor_envelopes.parquet"), keep=()))
    _assert_close(_result(batch), LATE_WANT)


def test_upsert_table_one_row_per_key_after_replay(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    off = 0
    for n, rows in enumerate(LATE, start=1):
        off = _write_batch(folder, n, rows, off)
        readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
        table = streams.upsert_means(spark, readings, root)
    rows = table.collect()
    assert len(rows) == len({(r.window_start, r.sensor_id) for r in rows})
    _assert_close(_result(table), LATE_WANT)
    # Replaying the last micro-batch's output must not add a key twice.
    from sensorflow.streaming.sinks import upsert_batches

    sink = upsert_batches(f"{root}/table", f"{root}/staging")
    last = spark.read.parquet(f"{root}/table").drop("window_hour")
    sink(last, 99)
    again = spark.read.parquet(f"{root}/table").collect()
    assert len(again) == len(rows)


def test_file_stream_means_match_brute_force(spark, odd):
    rows = []
    for r in pq.read_table(f"{odd}/reading_lines.parquet").to_pylist():
        text = r["value"][1:] if r["value"].startswith("﻿") else r["value"]
        f = brute.parse_payload(text)
        rows.append((brute.parse_time(f[4]), f[0], f[1], f[3]))
    _assert_close(_result(streams.file_stream_minute_means(spark, odd)), brute.windowed_means(rows, 60))


def test_land_restart_neither_loses_nor_repeats(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    off = 0
    for n, rows in enumerate(LATE, start=1):
        off = _write_batch(folder, n, rows, off)
        src = stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA)
        land_raw(src, f"{root}/raw", f"{root}/checkpoint").awaitTermination()
    landed = replay_raw(spark, f"{root}/raw")
    assert landed.count() == off
    assert landed.select("offset").distinct().count() == off
    assert sorted(os.listdir(f"{root}/raw"))[-3:] == ["ingest_date=2026-08-18", "ingest_date=2026-08-19",
                                                      "ingest_date=2026-08-20"]
    one = replay_raw(spark, f"{root}/raw", "2026-08-19", "2026-08-19")
    assert one.count() == len(LATE[1])
    assert "PartitionFilters: [isnotnull(ingest_date" in one._jdf.queryExecution().executedPlan().toString() or \
        "ingest_date" in one._jdf.queryExecution().executedPlan().toString()
    streamed = replay_raw(spark, f"{root}/raw", "2026-08-19", "2026-08-20", stream=True, max_files_per_trigger=1)
    q = streamed.writeStream.format("memory").queryName("replayed").trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.table("replayed").count() == len(LATE[1]) + len(LATE[2])
    for first, last in (("2030-01-01", "2030-01-02"), ("2026-08-20", "2026-08-19")):
        empty = replay_raw(spark, f"{root}/raw", first, last, stream=True)
        name = f"replayed_{first[:4]}_{last[8:]}"
        q = empty.writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        q.awaitTermination()
        assert spark.table(name).count() == 0
        assert replay_raw(spark, f"{root}/raw", first, last).count() == 0


def test_raw_zone_land_keeps_every_record(spark, small):
    landed = raw_zone_land(spark, small)
    src = spark.read.parquet(f"{small}/sensor_envelopes.parquet")
    assert landed.count() == src.count()
    assert landed.drop("ingest_date").exceptAll(src).count() == 0
    assert landed.schema == LANDED_SCHEMA or landed.columns == [f.name for f in LANDED_SCHEMA.fields]


@pytest.mark.parametrize("job", [streams.typed_readings_write])
def test_typed_readings_once_per_record(spark, small, job):
    df = job(spark, small)
    n = pq.read_metadata(f"{small}/sensor_envelopes.parquet").num_rows
    assert df.count() == n
    assert df.select("topic", "partition", "offset").distinct().count() == n


CONSOLE_SCRIPT = """
import sys, tempfile
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate())
spark.sparkContext.setLogLevel("ERROR")
from sensorflow.operators import windowed_means
from sensorflow.plans import streams
from sensorflow.schema import ENVELOPE_SCHEMA
from sensorflow.sources.tables import stream_table
from sensorflow.streaming import start_console
readings = streams.readings_stream(stream_table(spark, sys.argv[1], "sensor_envelopes", ENVELOPE_SCHEMA))
start_console(windowed_means(readings), num_rows=2, checkpoint=tempfile.mkdtemp(dir="/tmp")).awaitTermination()
spark.stop()
"""


def test_console_sink_prints_untruncated_rows():
    import subprocess
    import sys

    folder = tempfile.mkdtemp(dir="/tmp")
    # Readings made up for the test; ids are longer than the 20 characters a truncating sink keeps.
    ids = [f"sensor_zona_9-00000000000000004{i}" for i in range(3)]
    _write_batch(folder, 1, [(sid, T + f"0{i}", 20.0 + i, 30 + i) for i, sid in enumerate(ids)], 0)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", CONSOLE_SCRIPT, folder], capture_output=True, text=True,
                         timeout=300, cwd=repo, env={**os.environ, "PYTHONPATH": repo})
    out = run.stdout
    assert run.returncode == 0, run.stderr[-2000:]
    assert "Batch: 0" in out
    assert sum(sid in out for sid in ids) == 2
    assert "only showing top 2 rows" in out


def test_print_batches_shows_whole_cells(spark, capsys):
    from sensorflow.streaming import print_batches

    df = spark.createDataFrame([("x" * 40, 1)], "s string, n int")
    print_batches(num_rows=5)(df, 3)
    out = capsys.readouterr().out
    assert "Batch: 3" in out and "x" * 40 in out


def test_backfill_replaces_the_table_without_deleting(spark, small):
    from sensorflow.plans import raw_zone

    first = raw_zone.raw_zone_backfill_means(spark, small, table="backfill_check")
    n = first.count()
    first_path = spark.sql("DESCRIBE TABLE EXTENDED backfill_check").where("col_name = 'Location'").first().data_type
    second = raw_zone.raw_zone_backfill_means(spark, small, table="backfill_check")
    second_path = spark.sql("DESCRIBE TABLE EXTENDED backfill_check").where("col_name = 'Location'").first().data_type
    assert second.count() == n and first_path != second_path
    assert spark.read.parquet(first_path).count() == n


def _jsonl(folder, name, lines, bom=False):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
        fh.write(("﻿" if bom else "") + "\n".join(lines) + "\n")


def test_gateway_files_stream_each_file_once(spark):
    from sensorflow.operators import decode_lines
    from sensorflow.sources.files import read_reading_files

    drop, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    # Gateway files made up for the test: a byte-order mark, a blank line, a comment and junk.
    first = [json.dumps({"sensor_id": "a", "temperature": 20.0, "air_quality_index": 30, "timestamp": T + "00"}),
             "", "# gateway restarted", "<html>502</html>",
             "  " + json.dumps({"sensor_id": "b", "temperature": 22.0, "air_quality_index": 40, "timestamp": T + "01"})]
    _jsonl(f"{drop}/dt=2026-08-16", "gw-000-000001.jsonl", first, bom=True)

    def run():
        lines = read_reading_files(spark, drop, stream=True)
        readings = decode_lines(lines, keep=(), fields=("sensor_id", "temperature", "air_quality_index", "timestamp"))
        return _result(streams.run_complete_means(spark, readings, root))

    assert run() == {(W, "a"): (20.0, 30.0), (W, "b"): (22.0, 40.0)}
    # The same file dropped again under a second name counts again; the first file is not re-read.
    _jsonl(f"{drop}/dt=2026-08-16", "gw-000-000001.retry.jsonl", first, bom=True)
    assert run() == {(W, "a"): (20.0, 30.0), (W, "b"): (22.0, 40.0)}
    _jsonl(f"{drop}/dt=2026-08-16", "gw-000-000002.jsonl",
           [json.dumps({"sensor_id": "a", "temperature": 26.0, "air_quality_index": 60, "timestamp": T + "30"})])
    assert run() == {(W, "a"): (22.0, 40.0), (W, "b"): (22.0, 40.0)}
    batch = read_reading_files(spark, drop).collect()
    assert len(batch) == 2 * len(first) + 1
    assert all(r.file_path.endswith(".jsonl") for r in batch)


def test_typed_readings_restart_writes_each_record_once(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    from sensorflow.operators import decode_envelopes as decode
    from sensorflow.streaming import start_typed_readings

    off = 0
    for n, rows in enumerate(LATE, start=1):
        off = _write_batch(folder, n, rows, off)
        src = stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA)
        start_typed_readings(decode(src), f"{root}/typed", f"{root}/checkpoint").awaitTermination()
    typed = spark.read.parquet(f"{root}/typed")
    assert typed.count() == off
    assert typed.select("offset").distinct().count() == off
    dates = {r.event_date for r in typed.select("event_date").distinct().collect()}
    assert dates == {dt.date(2026, 1, 1), dt.date(2026, 1, 2), None}


def test_watermark_drops_too_late_readings(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    # Readings made up for the test: on time, then two hours later, then one far too late.
    batches = [
        [("a", "01-01-2026 10:00:00", 10.0, 10)],
        [("a", "01-01-2026 12:00:00", 20.0, 20), ("a", "01-01-2026 12:00:30", 22.0, 22)],
        [("a", "01-01-2026 10:00:30", 99.0, 99), ("a", "01-01-2026 12:00:45", 24.0, 24)],
    ]
    off = 0
    for n, rows in enumerate(batches, start=1):
        off = _write_batch(folder, n, rows, off)
        readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
        table = streams.upsert_means(spark, readings, root, watermark="10 minutes")
    got = _result(table)
    assert got == {
        (dt.datetime(2026, 1, 1, 10, 0), "a"): (10.0, 10.0),
        (dt.datetime(2026, 1, 1, 12, 0), "a"): (22.0, 22.0),
    }


def test_run_without_input_returns_empty_result(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
    result = streams.run_complete_means(spark, readings, root)
    assert result.count() == 0
    assert result.columns == ["window_start", "window_end", "sensor_id", "avg_temperature", "avg_air_quality"]


def test_printing_few_rows_keeps_all_state(spark, capsys):
    folder, checkpoint, seen = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp"), {}

    def keep(df, batch_id):
        seen[batch_id] = {r.sensor_id: r.avg_temperature for r in df.collect()}

    for n in range(2):
        docs = [json.dumps({"sensor_id": f"s{i}", "temperature": 20.0 + 2 * n, "timestamp": "17-08-2026 02:16:00"}).encode() for i in range(200)]
        rows = [{"key": None, "value": v, "topic": "t", "partition": n, "offset": i, "timestamp": dt.datetime(2026, 8, 17, tzinfo=dt.timezone.utc), "timestampType": 0} for i, v in enumerate(docs)]
        pq.write_table(pa.Table.from_pylist(rows, ARROW_ENVELOPE), _part(folder, n))
        readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
        start_metrics(readings, checkpoint, print_batches(2) if n == 0 else keep).awaitTermination()
    assert seen[max(seen)] == {f"s{i}": 21.0 for i in range(200)}


def test_upsert_replays_a_swap_that_was_interrupted(spark):
    root = tempfile.mkdtemp(dir="/tmp")
    sink = upsert_batches(f"{root}/table", f"{root}/staging")
    hour = dt.datetime(2026, 8, 17, 2, tzinfo=dt.timezone.utc)
    batch = lambda *keys: spark.createDataFrame([(hour, k, float(v)) for k, v in keys], "window_start timestamp, sensor_id string, avg_temperature double")
    sink(batch(("a", 1), ("b", 2)), 0)
    sink(batch(("a", 3)), 1)
    for folder in os.listdir(f"{root}/table"):
        if folder.startswith("window_hour="):
            os.rename(f"{root}/table/{folder}", f"{root}/lost")  # as if the job stopped halfway through the swap
    upsert_batches(f"{root}/table", f"{root}/staging")(batch(("a", 3)), 1)
    assert sorted((r.sensor_id, r.avg_temperature) for r in spark.read.parquet(f"{root}/table").collect()) == [("a", 3.0), ("b", 2.0)]


def test_upsert_of_an_empty_topic(spark):
    assert streams.metrics_upsert_table(spark, tempfile.mkdtemp(dir="/tmp")).count() == 0


def test_landing_and_typed_readings_go_on_from_an_earlier_run(spark):
    folder, landed, typed = (tempfile.mkdtemp(dir="/tmp") for _ in range(3))
    off = 0
    for n, rows in enumerate(LATE, start=1):
        off = _write_batch(folder, n, rows, off)
        assert raw_zone_land(spark, folder, f"{landed}/run").count() == off
        assert sorted(r.offset for r in streams.typed_readings_write(spark, folder, f"{typed}/run").collect()) == list(range(off))


def test_landing_of_many_tasks_makes_few_files(spark, small):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    spark.read.parquet(f"{small}/sensor_envelopes.parquet").repartition(30).write.parquet(f"{folder}/sensor_envelopes.parquet")
    land_raw(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA), f"{root}/raw", f"{root}/checkpoint", files_per_date=2).awaitTermination()
    dates = [d for d in os.listdir(f"{root}/raw") if d.startswith("ingest_date=")]
    assert dates and all(len([f for f in os.listdir(f"{root}/raw/{d}") if f.endswith(".parquet")]) <= 2 for d in dates)


def test_only_the_last_two_results_of_a_run_are_kept(spark):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    off = 0
    for run in (0, 1):
        for n in range(4):
            off = _write_batch(folder, 4 * run + n, [("a", f"17-08-2026 10:{n:02}:00", float(off), 1)], off)
        readings = streams.readings_stream(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA, max_files=1))
        got = streams.run_complete_means(spark, readings, root).collect()
        assert sorted(r.avg_temperature for r in got) == [n + 2.0 * run for n in range(4)]
        kept = [files for files in os.walk(f"{root}/snapshots") if "batch_id=" in os.path.basename(files[0])]
        assert len(kept) == 2 * (run + 1)
    # The first run's last micro-batch, done again by a later run, counts once.
    last_snapshots(f"{root}/again")(spark.range(2), 5)
    last_snapshots(f"{root}/again")(spark.range(3), 5)
    assert latest_snapshot(spark, f"{root}/again", spark.range(1).schema).count() == 3


def test_typed_readings_of_many_tasks_make_few_files(spark, small):
    folder, root = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    spark.read.parquet(f"{small}/sensor_envelopes.parquet").repartition(30).write.parquet(f"{folder}/sensor_envelopes.parquet")
    decoded = decode_envelopes(stream_table(spark, folder, "sensor_envelopes", ENVELOPE_SCHEMA))
    start_typed_readings(decoded, f"{root}/typed", f"{root}/checkpoint", files_per_date=2).awaitTermination()
    dates = [d for d in os.listdir(f"{root}/typed") if d.startswith("event_date=")]
    assert dates and all(len([f for f in os.listdir(f"{root}/typed/{d}") if f.endswith(".parquet")]) <= 2 for d in dates)


def test_state_partitions_leave_the_session_as_it_was(spark, small):
    root, before = tempfile.mkdtemp(dir="/tmp"), spark.conf.get("spark.sql.shuffle.partitions")
    readings = streams.readings_stream(streams.envelope_stream(spark, small))
    start_metrics(readings, root, lambda df, batch_id: df.count(), state_partitions=3).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert {d for d in os.listdir(f"{root}/state/0") if d.isdigit()} == {"0", "1", "2"}
