import math
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from helpers import bag
from rivulet.functions.text import split_fields, split_words, utf16_length
from rivulet.operators.keywords import keywords


def java_split(s: str, sep: str) -> list[str]:
    """What a classic String.split on a one-character separator returns."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def split_all(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = {r.i: list(r.t) if r.t is not None else None for r in df.select("i", fn(F.col("s")).alias("t")).collect()}
    return [got[i] for i in range(len(values))]


def test_word_split_edge_cases(spark):
    cases = {
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb": ["a\tb"],
        "a b c": ["a b", "c"],
    }
    got = split_all(spark, split_words, list(cases))
    assert got == list(cases.values())


def test_field_split_edge_cases(spark):
    cases = {"a,,b,,": ["a", "", "b"], ",,,": [], "": [""], ",a": ["", "a"], "a;b": ["a;b"], "a,b\r": ["a", "b\r"]}
    got = split_all(spark, split_fields, list(cases))
    assert got == list(cases.values())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="a ,\t ", max_size=6), min_size=1, max_size=20))
def test_splits_match_classic_split(spark, values):
    assert split_all(spark, split_words, values) == [java_split(v, " ") for v in values]
    assert split_all(spark, split_fields, values) == [java_split(v, ",") for v in values]


def test_utf16_length(spark):
    values = ["", "abc", "a\U0001F600", "é", "中文", " \t "]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(utf16_length("s")).collect()]
    assert got == [len(v.encode("utf-16-le")) // 2 for v in values]
    assert got[2] == 3


def lines_df(spark, lines):
    return spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")


def test_keywords_rank_ties_by_word_and_keep_odd_groups(spark):
    # 16 files: "pair" twice in one of four files scores as much as "once", in one file only: 2 ln 4 = ln 16.
    lines = [("f00", "pair pair once all"), ("f01", "pair all"), ("f02", "pair all"), ("f03", "pair all")]
    lines += [(f"f{i:02d}", "all") for i in range(4, 14)] + [(None, "all  all"), ("blank", "   ")]
    df = spark.createDataFrame(lines, "file_name string, line string").withColumn("word", F.lit("clash"))
    got = {(r.file_name, r["rank"]): (r.word, r.cnt, round(r.score, 9)) for r in keywords(df, 2).collect()}
    assert got["f00", 1] == ("once", 1, round(math.log(16), 9))
    assert got["f00", 2] == ("pair", 2, round(math.log(16), 9))
    assert got[None, 1] == ("", 1, round(math.log(16), 9)) and got[None, 2][:2] == ("all", 2)
    assert got["f09", 1][:2] == ("all", 1) and ("f09", 2) not in got and ("blank", 1) not in got
    assert keywords(df.limit(0)).count() == 0


def keywords_by_hand(lines, k):
    """The same rule, word by word: scores within 1e-9 of the next higher one are ties."""
    counts = {}
    for file, line in lines:
        counts.setdefault(file, Counter()).update(java_split(line, " ") if line is not None else [])
    holders = Counter(w for c in counts.values() for w in c)
    found = []
    for file, c in counts.items():
        tie, last, order = 0, math.inf, []
        for score, word in sorted(((n * math.log(len(counts) / holders[w]), w) for w, n in c.items()), reverse=True):
            tie, last = tie + (last - score > 1e-9), score
            order.append((tie, word, score))
        found += [(file, i, w, c[w], round(s, 9)) for i, (_, w, s) in enumerate(sorted(order)[:k], 1)]
    return found


def test_keywords_of_many_files_are_those_found_by_hand(spark):
    # Made up: few words with many equal counts and scores, 25 files (2 ln 5 = ln 25), repeated, blank and null lines.
    draw = random.Random(5)
    words = [f"w{i:02d}" for i in range(40)] + [""]
    lines = [(f"f{i % 24}", " ".join(draw.choices(words, k=draw.randint(0, 9)))) for i in range(150)]
    lines += [*lines[:20], (None, "w01 w01 own"), (None, None), (None, "  ")]
    df = spark.createDataFrame(lines, "file_name string, line string")
    for k in (1, 4, 100):
        got = [(r.file_name, r["rank"], r.word, r.cnt, round(r.score, 9)) for r in keywords(df, k).collect()]
        assert bag(got) == bag(keywords_by_hand(lines, k))


def test_a_file_is_ranked_after_most_of_its_words_are_dropped(spark):
    df = spark.createDataFrame([("a", "x y")], "file_name string, line string")
    plan = re.sub(r"#\d+L?", "", keywords(df, 3)._jdf.queryExecution().executedPlan().toString())
    ranked, _, before = plan.partition("Exchange hashpartitioning(file_name, ")
    assert "lag(score" in ranked
    assert "WindowGroupLimit [file_name, cnt], [holders ASC NULLS FIRST, word ASC NULLS FIRST], row_number(), 3" in before
