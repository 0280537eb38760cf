"""Document quality: a text classifier, corrected by what is known of each site.

The classifier judges a text by its form.  Sites and the paths below them get
posteriors of their own by hierarchical empirical Bayes: a path with many
documents speaks for itself, one with few leans on its site, and a small site on
the whole corpus.  How strongly they lean follows from how much the groups differ.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import fit_logistic, labelled_sample, staged, text_column

#: Labelled documents that the classifier learns from at most.
SAMPLE_ROWS = 20_000
#: Probability of good quality below which a document is rejected.
REJECT_BELOW = 0.5

_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,;:'\"!?-()")
_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
FEATURES = ("symbols", "capitals", "exclamations", "commonest word", "repeated words", "word length", "few words")


def text_features(text: bytes | None) -> list[float]:
    """Form of a text as the shares named in :data:`FEATURES`; zeros and ``few words`` 1 for one without words."""
    words = (text or b"").split()
    if not words:
        return [0.0] * 6 + [1.0]
    n, size = len(words), sum(map(len, words))
    counts = Counter(words)
    upper, lower = (len(text) - len(text.translate(None, letters)) for letters in (_UPPER, _LOWER))
    return [
        min(1.0, (len(text) - len(text.translate(None, _SYMBOLS))) / n),
        upper / max(1, upper + lower),
        min(1.0, text.count(b"!") / n),
        max(counts.values()) / n if n >= 20 else 0.0,
        1 - len(counts) / n if n >= 20 else 0.0,
        min(1.0, size / n / 20),
        1 / n,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the text features, the intercept last."""

    weights: tuple[float, ...]

    def probability(self, text: Column | str) -> Column:
        """Probability that a text is good, by its form alone."""
        weights = np.array(self.weights)

        def judge(texts: list[bytes | None]) -> list[float]:
            z = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES)) @ weights[:-1] + weights[-1]
            return (1 / (1 + np.exp(-np.clip(z, -30, 30)))).tolist()

        return text_column(judge, "double", text)


def fit_quality(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> QualityModel:
    """A classifier learned from at most ``most_rows`` of ``labels`` (``doc_id``, ``quality``) and their ``docs``.

    Without labels of both kinds it takes every document for good.
    """
    sample = labelled_sample(docs, labels, "quality", most_rows)
    features = text_column(lambda texts: [text_features(t) for t in texts], "array<double>", "text")
    rows = sample.select("label", features.alias("x")).collect()
    if len({r["label"] for r in rows}) < 2:
        return QualityModel((0.0,) * len(FEATURES) + (3.0,))
    x, y = np.array([r["x"] for r in rows]), np.array([float(r["label"]) for r in rows])
    return QualityModel(tuple(map(float, fit_logistic(x, y, ridge=0.1))))


def _shrunk(prior: Column, strength: Column) -> Column:
    return (F.col("good") + strength * prior) / (F.col("n") + strength)


def _strength(groups: DataFrame, prior: str) -> float:
    """How many documents the prior is worth: large where groups differ no more than chance makes them.

    By the method of moments: the groups' spread around their priors, less the
    spread expected from their sizes, is the variance of a beta distribution.
    """
    p, q = F.col(prior), F.col("good") / F.col("n")
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (q - p) ** 2).alias("spread"),
        F.sum(p * (1 - p)).alias("chance"),
        F.sum(F.col("n") * p * (1 - p)).alias("most"),
    ).first()
    if not row["most"]:
        return 10.0
    between = max((row["spread"] - row["chance"]) / row["most"], 1e-4)
    return float(min(max(1 / between - 1, 1.0), 10_000.0))


def site_posteriors(docs: DataFrame, model: QualityModel, site: str = "source", path: str = "lang") -> DataFrame:
    """``group, site_score, path_score, overall`` for each ``path`` below each ``site``, from all rows of ``docs``."""
    site_group = F.xxhash64(site, F.lit("/")).alias("site_group")
    scored = docs.select(_group(site, path), site_group, model.probability("text").alias("p"))
    paths = staged(
        scored.groupBy("group", "site_group").agg(F.sum("p").alias("good"), F.count("*").alias("n")), "quality-paths"
    )
    sites = paths.groupBy("site_group").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = sites.agg(F.sum("good"), F.sum("n")).first()
    sites = sites.withColumn("overall", F.lit(float(total[0] / total[1]) if total[1] else 0.5))
    sites = sites.withColumn("site_score", _shrunk(F.col("overall"), F.lit(_strength(sites, "overall"))))
    paths = paths.join(sites.select("site_group", "site_score", "overall"), "site_group")
    paths = paths.withColumn("path_score", _shrunk(F.col("site_score"), F.lit(_strength(paths, "site_score"))))
    return staged(paths.select("group", "site_score", "path_score", "overall"), "quality-posteriors")


def _group(site: str, path: str) -> Column:
    return F.xxhash64(F.col(site), F.lit("/"), F.col(path)).alias("group")


def _odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def judge_quality(docs: DataFrame, model: QualityModel, site: str = "source", path: str = "lang") -> DataFrame:
    """Scores for every row of ``docs``, which itself is in the column ``document``, a struct.

    ``site`` and ``path`` name the columns of the two levels; nulls form groups of
    their own.  ``text_score`` is the classifier's probability of good quality,
    ``site_score`` and ``path_score`` are the posteriors of the groups, and
    ``score`` moves the document's odds by its path's odds against the corpus.
    ``keep`` is true from :data:`REJECT_BELOW` on.  A text without words is
    judged like any other, by the classifier's base rate and its site.
    """
    posteriors = site_posteriors(docs, model, site, path)
    scored = docs.select(
        F.struct(*docs.columns).alias("document"), _group(site, path), model.probability("text").alias("text_score")
    )
    odds = _odds(F.col("text_score")) + _odds(F.col("path_score")) - _odds(F.col("overall"))
    judged = scored.join(posteriors, "group").withColumn("score", 1 / (1 + F.exp(-odds)))
    return judged.select(
        "document", "text_score", "site_score", "path_score", "score", (F.col("score") >= REJECT_BELOW).alias("keep")
    )


def good_documents(docs: DataFrame, model: QualityModel, site: str = "source", path: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, all columns unchanged."""
    return judge_quality(docs, model, site, path).where("keep").select("document.*")
