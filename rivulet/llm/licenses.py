"""Licence scans: notices and identifier tags in texts, and what their expressions allow.

Tags such as ``SPDX-License-Identifier: MIT OR GPL-2.0-only`` carry an
expression in which ``with`` binds tighter than ``and``, and ``and`` tighter
than ``or``.  Its value is how far it restricts use, from 0 to 1.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import ahocorasick
from pyspark.sql import Column, DataFrame

from rivulet.llm.common import plain_text, text_column

#: Phrases of licence notices, as plain words, and the labels they stand for; "licence" is read as "license".
NOTICES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache software license": "apache",
    "artistic license": "artistic",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "common development and distribution license": "cddl",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution no derivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "eclipse public license": "epl",
    "european union public license": "eupl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
    "sil open font license": "ofl",
    "zlib license": "zlib",
}
#: How far a licence restricts use: by the longest of these that its name starts with.
RESTRICTIONS = {
    "": 0.5, "0bsd": 0.05, "agpl": 0.8, "apache": 0.1, "artistic": 0.2, "bsd": 0.1, "bsl": 0.1, "cc-by": 0.2,
    "cc-by-nc": 0.8, "cc-by-nd": 0.7, "cc-by-sa": 0.5, "cc0": 0.0, "cddl": 0.4, "epl": 0.4, "eupl": 0.5, "gpl": 0.6,
    "isc": 0.1, "lgpl": 0.4, "licenseref": 0.5, "mit": 0.1, "mpl": 0.3, "ofl": 0.2, "openssl": 0.1, "postgresql": 0.1,
    "proprietary": 1.0, "psf": 0.1, "public-domain": 0.0, "python": 0.1, "reserved": 1.0, "unlicense": 0.0,
    "wtfpl": 0.0, "x11": 0.1, "zlib": 0.1,
}
#: What an exception leaves of a licence's restriction.
EXCEPTION = 0.75

_TAG = "spdx license identifier"
_TAGGED = re.compile(rb"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}
#: A licence's name: one that is known, alone or followed by a version or variant.
_NAME = re.compile(rf"(?:{'|'.join(filter(None, RESTRICTIONS))})(?:v?[0-9]|[-.+:]|$)")


def restriction(name: str) -> float:
    """How far the licence ``name`` restricts use, 0 to 1."""
    return RESTRICTIONS[max((p for p in RESTRICTIONS if name.startswith(p)), key=len)]


def evaluate_expression(text: str) -> tuple[list[str], float] | None:
    """The licences named in an expression, and how far it restricts use; None if it isn't one.

    With ``or``, the user picks the freer side; with ``and``, the stricter one
    counts; ``with`` adds an exception, which loosens a licence.  Text after the expression is ignored: it ends
    before a word that names no licence, or no exception.
    """
    names: list[str] = []
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append(min(left, right) if operator == "or" else max(left, right) if operator == "and" else right * left)

    operand_next = True
    for token in _TOKEN.findall(text):
        word = token.lower().rstrip(".:-")
        if operand_next:
            if word == "(":
                operators.append(word)
            elif word in _BINDS or word == ")":
                return None
            else:
                exception = bool(operators) and operators[-1] == "with"
                if not ("-" in word if exception else _NAME.match(word)):
                    if not operators or operators[-1] == "(":
                        return None
                    operators.pop()
                    operand_next = False
                    break
                values.append(EXCEPTION if exception else restriction(word))
                if not exception:
                    names.append(word)
                operand_next = False
        elif word in _BINDS:
            while operators and operators[-1] != "(" and _BINDS[operators[-1]] >= _BINDS[word]:
                apply()
            operators.append(word)
            operand_next = True
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return names, values[0]


def licence_column(text: Column | str, phrases: Mapping[str, str]) -> Column:
    """``n_words, places, base_labels, labels, restriction`` of each text.

    ``places`` lists, by word number, where the words of one of ``phrases``
    stand consecutively, whatever separates them; ``base_labels`` are the labels
    of those found.  A phrase that ends a longer notice, as the general licence's name does the lesser one's, keeps
    its place and label there, but only the longer one tells the restriction.  ``labels`` adds those of :data:`NOTICES` and of tagged
    expressions.  All notices and expressions of a text hold together, so the
    strictest sets ``restriction``; without any it is 0.
    """
    base = dict(phrases)

    def scan(texts: list[bytes | None]) -> list[tuple]:
        automaton = ahocorasick.Automaton()
        notices = NOTICES | {p.replace("license", "licence"): label for p, label in NOTICES.items()}
        for phrase in {_TAG, *notices, *base}:
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        out = []
        for text in texts:
            words = plain_text(text).split()
            line = f" {b' '.join(words).decode('latin-1')} "
            places, base_labels, labels, strictest, tagged = [], set(), set(), 0.0, False
            last_end = -1
            for end, phrase in automaton.iter(line):
                if phrase == _TAG:
                    tagged = True
                    continue
                if phrase in base:
                    places.append(end + 1 - len(phrase.encode()) - 2)
                    base_labels.add(base[phrase])
                label = base.get(phrase) or notices[phrase]
                labels.add(label)
                if end != last_end:  # of phrases that end together, the longest comes first
                    strictest = max(strictest, restriction(label))
                last_end = end
            for expression in _TAGGED.findall(text) if tagged else ():
                if found := evaluate_expression(expression.decode("utf-8", "replace")):
                    labels.update(found[0])
                    strictest = max(strictest, found[1])
            starts, counted, at = [], 0, 0
            for place in sorted(places):
                counted, at = counted + line.count(" ", at, place), place
                starts.append(counted)
            out.append((len(words), starts, sorted(base_labels), sorted(labels), strictest))
        return out

    labels = "base_labels:array<string>,labels:array<string>"
    return text_column(scan, f"struct<n_words:bigint,places:array<bigint>,{labels},restriction:double>", text)


def scan_licences(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """``doc_id`` and the fields of :func:`licence_column` for every row of ``docs`` (``doc_id``, ``text``).

    Null and empty texts have no words and no labels.  Other columns are ignored.
    """
    return docs.select("doc_id", licence_column("text", phrases).alias("found")).select("doc_id", "found.*")
