"""Words whose share of a day's text grew most since the day before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, word, cnt, gain``: for each day the ``k`` words with the highest gains above 0.

    ``counts`` holds ``day, word, cnt``, one row for each word of a day.  A word's gain is its share of the day's words
    less its share on the latest earlier day; the first day has none.  Gains are compared as exact fractions, and equal ones
    go by word.  Days are numbered in one task, a row for each; the words of a day stay spread over all tasks,
    which pass on their best ``k`` only.
    """
    calendar = Window.orderBy("day")
    days = counts.groupBy("day").agg(F.sum("cnt").alias("words"))
    days = days.select(
        "day", "words", F.lag("day").over(calendar).alias("day_before"), F.lag("words").over(calendar).alias("words_before")
    ).where("day_before IS NOT NULL")
    before = counts.select(F.col("day").alias("day_before"), "word", F.col("cnt").alias("cnt_before"))
    both = counts.join(days, "day").join(before, ["day_before", "word"], "left")

    cnt, words, cnt_before, words_before = (
        F.coalesce(c, F.lit(0)).cast("decimal(19,0)") for c in ("cnt", "words", "cnt_before", "words_before")
    )
    # Both shares over the same denominator, which all words of a day have in common.
    risen = both.withColumn("rise", cnt * words_before - cnt_before * words).where("rise > 0")
    best = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word"))
    gain = F.col("rise").cast("double") / (words * words_before).cast("double")
    return risen.withColumn("rank", best).where(F.col("rank") <= k).select("day", "rank", "word", "cnt", gain.alias("gain"))
