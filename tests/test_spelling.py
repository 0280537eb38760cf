"""Spellings made up for the test, and the ids of the given readings."""

from helpers import bag
from rivulet.operators.spelling import id_spellings, sensor_of

SPELLINGS = {
    " SENSÖR-007": "sensor_7", "sensor_1": "sensor_1", "sensor_10": "sensor_10", "Sensór_0010\ufeff\u3000": "sensor_10",
    "\u200b\u00a0sensor_000": "sensor_0", "sensor_": None, "sensor 1": None, "sensor_1x": None, "sensor_١": None,
    "ſensor_1": None, "sensor_1\x1c": None, "xsensor_1": None, "sensor__1": None, "": None, None: None,
}


def test_spellings_stand_for_their_sensor(spark):
    assert {s: sensor_of(s) for s in SPELLINGS} == SPELLINGS
    df = spark.createDataFrame([(s,) for s in [*SPELLINGS, "sensor_1", None]], "id string")
    want = [(s, sensor, 2 if s in ("sensor_1", None) else 1) for s, sensor in SPELLINGS.items()]
    assert bag(id_spellings(df).collect()) == bag(want)


def test_given_readings_keep_their_number(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    found = id_spellings(readings).collect()
    assert sum(r["readings"] for r in found) == readings.count()
    assert all(sensor_of(r["sensor"]) == r["sensor"] for r in found)
    assert any(r["sensor"] not in (r["id"], None) for r in found)
