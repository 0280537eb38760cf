"""Keywords: the words that are frequent in one group of lines and rare in the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.text import tokenize, word_count

#: Scores closer than this are ties: equal scores can differ in their last bits.
SAME_SCORE = 1e-9


def keywords(lines: DataFrame, k: int = 10, group: str = "file_name", line_col: str = "line") -> DataFrame:
    """``group, rank, word, cnt, score``: the ``k`` best words of every group of lines, all of them if fewer.

    ``score`` is the word's count in the group times ``ln(groups / groups with the word)``.
    Ties go by word.  A null ``group`` is a group of its own, and groups without
    words count as groups but have no rows.

    Of the words with the same count in a group only the ``k`` that the fewest
    groups hold can be listed: the others score less, or as much and come later.
    (Words held by different numbers of groups could tie only among hundreds of
    millions of groups.)  The rest is dropped before the group meets in one task,
    so that a huge group with millions of rare words doesn't either.
    """
    groups = lines.select(group).distinct().agg(F.count(F.lit(1))).scalar()
    counts = word_count(tokenize(lines, line_col, keep=(group,)), (group, "word"))
    # Asks for cnt, which is never 0, so that both sides of the join read the same counts.
    holders = counts.groupBy("word").agg(F.count_if(F.col("cnt") > 0).alias("holders"))
    same = Window.partitionBy(group, "cnt").orderBy("holders", "word")
    few = counts.join(holders, "word").withColumn("place", F.row_number().over(same)).where(F.col("place") <= k)
    scored = few.withColumn("score", F.col("cnt") * F.ln(groups / F.col("holders")))
    falling = Window.partitionBy(group).orderBy(F.desc("score"))
    step = F.coalesce((F.lag("score").over(falling) - F.col("score") > SAME_SCORE).cast("int"), F.lit(0))
    tied = scored.withColumn("step", step).withColumn("tie", F.sum("step").over(falling))
    ranked = tied.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy("tie", "word")))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "cnt", "score")
