"""Randomized payloads, made up for the test and often malformed on purpose: the
Spark decoder against the brute-force one."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorflow.operators import decode_envelopes
from tests import brute

NAMES = ("sensor_id", "temperature", "humidity", "air_quality_index", "timestamp")

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**70), max_value=2**70),
    st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.text(max_size=12),
    st.sampled_from(["16-08-2026 23:16:00", "31-02-2026 10:00:00", "3-4-2026 10:00:00", "16-08-2026 24:00:00",
                     "2026-08-16 23:16:00", "16-08-2026T23:16:00", "16-08-2026 23:16:00.5", " 16-08-2026 23:16:00"]),
)
values = st.one_of(scalars, st.lists(scalars, max_size=2), st.dictionaries(st.text(max_size=3), scalars, max_size=2))
keys = st.sampled_from(NAMES + ("SENSOR_ID", "Temperature", "fw", "battery", "loc"))


@st.composite
def payloads(draw):
    kind = draw(st.sampled_from(["object", "object", "object", "truncated", "array", "scalar", "junk"]))
    doc = draw(st.dictionaries(keys, values, max_size=7))
    text = json.dumps(doc, separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])), ensure_ascii=draw(st.booleans()))
    if kind == "truncated":
        return text[: draw(st.integers(min_value=0, max_value=max(len(text) - 1, 0)))]
    if kind == "array":
        return json.dumps([doc])
    if kind == "scalar":
        return json.dumps(draw(scalars))
    if kind == "junk":
        return draw(st.text(max_size=20))
    return text


def _comparable_text(v):
    return v is None or isinstance(v, (str, bool, int))


@settings(max_examples=30, deadline=None)
@given(st.lists(payloads(), min_size=1, max_size=25))
def test_decoder_matches_brute_force(spark, texts):
    rows = [("t", 0, i, t.encode("utf-8", errors="surrogatepass")) for i, t in enumerate(texts)]
    env = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")
    got = sorted(decode_envelopes(env).collect(), key=lambda r: r.offset)
    assert len(got) == len(texts)
    for text, row in zip(texts, got):
        fields, event_time = brute.decode(text.encode("utf-8", errors="surrogatepass"))
        try:
            raw = json.loads(text)
        except ValueError:
            raw = None
        obj = raw if isinstance(raw, dict) else {}
        assert brute.same(row.temperature, fields[1]), text
        assert brute.same(row.humidity, fields[2]), text
        assert row.air_quality_index == fields[3], text
        for i, name in ((0, "sensor_id"), (4, "timestamp")):
            if _comparable_text(obj.get(name)):
                assert getattr(row, name) == fields[i], (text, name)
        if _comparable_text(obj.get("timestamp")):
            assert row.event_time == event_time, text
