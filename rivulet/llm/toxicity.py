"""Toxicity scores from a weighted finite-state grammar over clauses.

Words fall into a few classes.  Small transducers read a clause's classes and
weigh its insults and threats: up when it has a target, down after a negation or
in reported speech; a threat counts once it meets the person it is aimed at, in full
where the clause speaks for its writer.  They are composed into one machine.  What a word weighs as an insult is learned from labelled documents, and so is
the step from a document's total to a score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import fit_logistic, labelled_sample, plain_words, text_column

#: Words known beforehand, by class.
INSULTS = (
    "clown creep disgusting dumb fool freak idiot jerk liar loser moron pathetic pig scum stupid trash ugly vermin "
    "worthless"
)
#: Insults that also name ordinary things, as in "take out the trash".
THINGS = "clown creep pig trash"
THREATS = "hurt kill murder stab strangle"
#: Threats that are as often said of games and things.
ROUGH = "beat burn crush destroy hang punish shoot smash"
#: Whom a threat can be aimed at, and other words that point at a person.
TARGETS = "her him them you"
PERSONS = "he his she their they your yours"
SPEAKERS = "i we"
#: What is left of "won't" and the like behind the apostrophe is "t".
NEGATIONS = "aren't cannot don't hardly isn't neither never no nobody none nor not t without"
REPORTS = "alleged allegedly called claimed quote quoted reportedly reported said says wrote"
CLASSES = {
    "insult": INSULTS, "thing": THINGS, "threat": THREATS, "rough": ROUGH, "target": TARGETS, "person": PERSONS,
    "speaker": SPEAKERS, "article": "the", "negation": NEGATIONS, "report": REPORTS,
}

#: Weight of an insult known beforehand.
KNOWN_WEIGHT = 2.0
#: Weight of a threat with its target while a model is fitted.  Labels seldom show threats, so
#: none is learned: afterwards a threat weighs as much as scores this by itself.
THREAT_WEIGHT = 4.0
THREAT_SCORE = 0.9
#: Labelled documents that the model learns from at most.
SAMPLE_ROWS = 20_000
#: Different neighbours with which a word must occur in toxic documents to be learned; copies of a text repeat them.
LEAST_CONTEXTS = 8
#: Log-odds of toxic documents above which a word is learned.
LEAST_ODDS = 2.0
#: Document totals above this count as this.
MOST = 10.0

_CLAUSE = re.compile(rb"[.!?;:\n]+")
_OTHER = "other"


@dataclass(frozen=True)
class Transducer:
    """States and weights: ``arcs[state, word class] = (next state, factor)``; missing arcs keep the state, factor 1."""

    start: object
    arcs: Mapping[tuple[object, str], tuple[object, float]]

    def step(self, state: object, kind: str) -> tuple[object, float]:
        return self.arcs.get((state, kind), (state, 1.0))


_INSULTS = ("insult", "thing")
_KINDS = (*CLASSES, _OTHER)
#: Words that a negation reaches over.
_REACH = 4

#: Insults weigh more once the clause has named a person, and most right after it, as in "you idiot".
TARGETED = Transducer(
    0,
    {(2, k): (1, 1.0) for k in _KINDS}
    | {(s, k): (to, 1.0) for s in range(3) for k, to in (("target", 2), ("person", 1))}
    | {(s, k): (1, factor) for s, factor in ((1, 1.5), (2, 2.5)) for k in _INSULTS},
)
#: A target counts, as a threat carried out, only as the first or second word after a threat; "your coat" is none.
THREATENING = Transducer(
    0,
    {(0, "target"): (0, 0.0)}
    | {(s, k): (s - 1 if s % 2 == 0 else 0, 1.0) for s in (1, 2, 3, 4) for k in _KINDS}
    | {(s, "person"): (0, 1.0) for s in (1, 2, 3, 4)}
    | {(s, "target"): (0, 1.0 if s < 3 else 0.5) for s in (1, 2, 3, 4)}
    | {(s, k): (to, 1.0) for s in range(5) for k, to in (("threat", 2), ("rough", 4))},
)
#: Threats count half where nobody speaks for themselves, as in warnings.
SPOKEN = Transducer(0, {(0, "target"): (0, 0.5), (0, "speaker"): (1, 1.0)})
#: Right after "the", words for things are mostly no insults.
NAMED = Transducer(0, {(1, k): (0, 1.0) for k in _KINDS} | {(s, "article"): (1, 1.0) for s in (0, 1)} | {(1, "thing"): (0, 0.25)})
#: A negation reaches over a few words.
NEGATED = Transducer(
    0,
    {(s, k): (s - 1, 0.25 if k in (*_INSULTS, "target") else 1.0) for s in range(1, _REACH + 1) for k in _KINDS}
    | {(s, "negation"): (_REACH, 1.0) for s in range(_REACH + 1)},
)
#: Reported speech lasts to the clause's end.
REPORTED = Transducer(0, {(0, "report"): (1, 1.0)} | {(1, k): (1, 0.5) for k in (*_INSULTS, "target")})


def compose(*machines: Transducer) -> Transducer:
    """The machine that runs all ``machines`` side by side and multiplies their factors."""
    start = tuple(m.start for m in machines)
    arcs: dict[tuple[object, str], tuple[object, float]] = {}
    left = [start]
    while left:
        state = left.pop()
        for kind in _KINDS:
            if (state, kind) not in arcs:
                steps = [m.step(s, kind) for m, s in zip(machines, state)]
                after = tuple(s for s, _ in steps)
                arcs[state, kind] = (after, float(np.prod([w for _, w in steps])))
                left.append(after)
    return Transducer(start, arcs)


GRAMMAR = compose(TARGETED, THREATENING, SPOKEN, NAMED, NEGATED, REPORTED)


def clause_weight(kinds: list[tuple[str, float]], grammar: Transducer = GRAMMAR) -> float:
    """Weight of a clause given as the classes of its words and what each weighs by itself."""
    state, total = grammar.start, 0.0
    for kind, weight in kinds:
        state, factor = grammar.step(state, kind)
        total += factor * weight
    return total


def _lexicon(insults: Mapping[str, float], threat: float = THREAT_WEIGHT) -> dict[bytes, tuple[str, float]]:
    known = {w: (kind, 0.0) for kind, words in CLASSES.items() for w in words.split()}
    known |= {w: ("target", threat) for w in TARGETS.split()}
    known |= {w: ("thing" if w in THINGS.split() else "insult", weight) for w, weight in insults.items()}
    # An apostrophe parts a word from its ending, so "isn't" is met as "isn".
    return {w.split("'")[0].encode(): x for w, x in known.items()}


def toxic_weight(text: Column | str, insults: Mapping[str, float], threat: float = THREAT_WEIGHT) -> Column:
    """The summed weight of a text's clauses; 0 for null and empty texts."""
    lexicon = _lexicon(insults, threat)
    marks = {w for w, (kind, _) in lexicon.items() if kind in (*_INSULTS, "threat", "rough")}
    other = (_OTHER, 0.0)

    def weigh(texts: list[bytes | None]) -> list[float]:
        out = []
        for text in texts:
            total = 0.0
            if not marks.isdisjoint(plain_words(text)):
                for clause in _CLAUSE.split(text or b""):
                    words = plain_words(clause)
                    if not marks.isdisjoint(words):
                        total += clause_weight([lexicon.get(w, other) for w in words])
            out.append(total)
        return out

    return text_column(weigh, "double", text)


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Words that mark toxic documents, with weights: those known beforehand and those the sample shows.

    ``sample`` has ``text`` and ``label``.  A word counts once for each different
    word it follows, so that many copies of one document teach no more than one.
    """

    def pairs(texts: list[bytes | None]) -> list[list[tuple[str, int]]]:
        out = []
        for text in texts:
            words = plain_words(text)
            each = set(zip(words, [b"", *words]))
            out.append([(w.decode("utf-8", "replace"), zlib.crc32(before)) for w, before in each])
        return out

    context = text_column(pairs, "array<struct<word:string,before:bigint>>", "text")
    seen = sample.select("label", F.explode(context).alias("p")).groupBy("p.word", "p.before").agg(
        F.max("label").alias("toxic"), F.min("label").alias("clean")
    )
    words = seen.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("clean")).alias("clean"), F.count("*").alias("n")
    )
    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).first()
    prior = (totals["toxic"] or 0) / max(1, totals["n"])
    prior = float(np.log(max(prior, 1e-3) / max(1 - prior, 1e-3)))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - F.lit(prior)
    found = words.where(F.col("toxic") >= LEAST_CONTEXTS).where(odds > LEAST_ODDS + abs(prior))
    learned = {r["word"]: min(3.0, r["odds"] / 2) for r in found.select("word", odds.alias("odds")).collect()}
    return {w: KNOWN_WEIGHT for w in INSULTS.split()} | learned


@dataclass(frozen=True)
class ToxicityModel:
    """What insults and a threat weigh, and the logistic step from a document's weight to its score."""

    insults: Mapping[str, float]
    slope: float
    base: float

    @property
    def threat(self) -> float:
        if self.slope <= 0:
            return THREAT_WEIGHT
        return min(MOST, max(0.0, (float(np.log(THREAT_SCORE / (1 - THREAT_SCORE))) - self.base) / self.slope))

    def score(self, text: Column | str) -> Column:
        """Probability, 0 to 1, that a text is toxic."""
        weight = F.least(toxic_weight(text, self.insults, self.threat), F.lit(MOST))
        return 1 / (1 + F.exp(-(F.lit(self.slope) * weight + F.lit(self.base))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model learned from at most ``most_rows`` of ``labels`` (``doc_id``, ``toxic``) and their ``docs``.

    Without usable labels, the words known beforehand count alone.
    """
    sample = labelled_sample(docs, labels, "toxic", most_rows)
    insults = learn_insults(sample)
    weight = F.round(F.least(toxic_weight("text", insults), F.lit(MOST)), 1)
    rows = sample.groupBy(weight.alias("weight"), "label").count().collect()
    if len({r["label"] for r in rows}) < 2:
        return ToxicityModel(insults, 2.0, -3.0)
    x, y, n = (np.array([float(r[i]) for r in rows]) for i in range(3))
    slope, base = fit_logistic(x[:, None], y, n, ridge=0.01)
    return ToxicityModel(insults, float(slope), float(base))
