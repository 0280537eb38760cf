import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from rivulet.functions.readings import parse_reading, render_reading, shortest_decimal, temperature_tag


def parse(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    rows = df.select("i", parse_reading("line").alias("r")).select("i", "r.*").orderBy("i").collect()
    return [(r.id, r.timestamp, r.temperature, r.valid) for r in rows]


def test_parse_accepts_what_the_rule_accepts(spark):
    got = parse(
        spark,
        [
            "s,1,2.0,extra",
            ",1,2.0",
            '"s",1,2.0',
            "s,+12,.5",
            "s,-3,5.",
            "s,1,1e7",
            "s,1,+3.5",
            "s,1,NaN",
            "s,1,-Infinity",
            "s,1, 2.5\r",
        ],
    )
    assert got[0] == ("s", 1, 2.0, True)
    assert got[1] == ("", 1, 2.0, True)
    assert got[2] == ('"s"', 1, 2.0, True)
    assert got[3] == ("s", 12, 0.5, True)
    assert got[4] == ("s", -3, 5.0, True)
    assert got[5][2] == 1e7 and got[6][2] == 3.5
    assert math.isnan(got[7][2]) and got[7][3]
    assert got[8][2] == -math.inf
    assert got[9] == ("s", 1, 2.5, True)


def test_parse_rejects_malformed_fields(spark):
    got = parse(
        spark,
        ["s,1", "s,1.5,2.0", "s,1,abc", "s, 1,2.0", "s,1,nan", "s;1;2.0", "", "id,timestamp,temperature",
         "s,99999999999999999999,1.0", "s,1,inf", "s,1,1.0d", "s,1,0x10"],
    )
    assert all(not v for *_, v in got)
    assert got[0][1] == 1 and got[0][2] is None
    assert got[1][1] is None and got[3][1] is None and got[8][1] is None
    assert got[6][0] == ""


def render(spark, rows):
    df = spark.createDataFrame(rows, "id string, timestamp bigint, temperature double")
    return [r[0] for r in df.select(render_reading()).collect()]


def test_render_matches_record_format(spark):
    got = render(spark, [("probe_2", 1772400100, 31.25), ("probe_21", 1772400130, -3.5)])
    assert got == [
        "SensorReading{id='probe_2', timestamp=1772400100, temperature=31.25}",
        "SensorReading{id='probe_21', timestamp=1772400130, temperature=-3.5}",
    ]


def test_render_numbers_and_nulls(spark):
    temps = [30.0, 1.0e-4, 1.0e7, -0.0, math.nan, math.inf, 0.001, 1234567.0, 24.87635895168468, 2.0e-3]
    got = render(spark, [("s", 1, t) for t in temps] + [(None, None, None), (" 'q' ", 2, 1.5)])
    vals = [g.split("temperature=")[1][:-1] for g in got]
    assert vals[:10] == ["30.0", "1.0E-4", "1.0E7", "-0.0", "NaN", "Infinity", "0.001", "1234567.0",
                         "24.87635895168468", "0.002"]
    assert got[10] == "SensorReading{id='null', timestamp=null, temperature=null}"
    assert got[11] == "SensorReading{id=' 'q' ', timestamp=2, temperature=1.5}"


def jvm_style(number):
    """Python's shortest digits, written as the JVM writes them."""
    sign, digits, exponent = Decimal(repr(number)).normalize().as_tuple()
    text, exponent = "".join(map(str, digits)), exponent + len(digits) - 1
    if -3 <= exponent < 7:
        plain = f"{Decimal(repr(number)).normalize():f}"
        return plain if "." in plain else f"{plain}.0"
    return f"{'-' * sign}{text[0]}.{text[1:] or '0'}E{exponent}"


def test_decimals_are_the_shortest_at_every_magnitude(spark):
    rng = random.Random(9)
    numbers = [rng.choice([-1, 1]) * rng.uniform(1, 10) * 10.0 ** rng.randint(-300, 299) for _ in range(20_000)]
    numbers += [rng.uniform(1e16, 1e19) for _ in range(20_000)] + [rng.uniform(1e-3, 1e7) for _ in range(20_000)]
    numbers += [1.4088238612747942e17, 2.0**60, 1e23, 9007199254740993e4]
    df = spark.createDataFrame([(n,) for n in numbers], "n double")
    wrong = [(r[0], r[1]) for r in df.select("n", shortest_decimal(F.col("n"))).collect() if r[1] != jvm_style(r[0])]
    assert not wrong, (len(wrong), wrong[:5])


def test_tags(spark):
    df = spark.createDataFrame([(29.99,), (30.0,), (math.nan,), (None,), (math.inf,)], "t double")
    got = [r[0] for r in df.select(temperature_tag(F.col("t"))).collect()]
    assert got == ["low", "high", "high", None, "high"]
