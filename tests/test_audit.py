import datetime as dt
import math

import pyarrow.parquet as pq

RANGES = (("temperature", 15, 38), ("humidity", 30, 90), ("air_quality_index", 20, 150))


def _records(base):
    return pq.read_table(f"{base}/sensor_envelopes.parquet").to_pylist()


def test_silent_spans_small_case(spark):
    import datetime as dt

    from sensorflow.operators.delivery import silent_spans

    t = dt.datetime
    # Readings made up for the test: a reads at 10:00, 10:00:30, 10:01 and 10:05; b only once.
    rows = [("a", t(2026, 1, 1, 10, 0)), ("a", t(2026, 1, 1, 10, 0, 30)), ("a", t(2026, 1, 1, 10, 1, 59)),
            ("a", t(2026, 1, 1, 10, 5, 1)), ("b", t(2026, 1, 1, 10, 0)), (None, None)]
    df = spark.createDataFrame(rows, "sensor_id string, event_time timestamp")
    got = [tuple(r) for r in silent_spans(df).collect()]
    assert got == [("a", t(2026, 1, 1, 10, 2), t(2026, 1, 1, 10, 5), 3)]
