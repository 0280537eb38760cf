"""Token counts kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a document that
is added, removed or counted anew changes them by a signed amount.  Changes
arrive in numbered batches.  Each batch is stored summed up, in a folder of its own;
committing it again replaces it, so a retried batch counts once.
"""

from __future__ import annotations

import base64
import re

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import text_column

GROUPS = ["source", "lang", "tokenizer_version"]
#: How byte-level vocabularies cut a text before they merge bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A single space between two other characters: tokens never reach across its left side.
_SEAM = re.compile(r" (?<=\S )(?=\S)")
#: So many pieces are remembered, and only short ones: a text without single spaces is one piece, however long.
_REMEMBERED = 500_000
_SHORT = 32


class _Counts(dict):
    """Token counts of text pieces, worked out when first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> int:
        n = len(self.encoding.encode_ordinary(piece))
        if len(piece) <= _SHORT and len(self) < _REMEMBERED:
            self[piece] = n
        return n

    def of(self, text: str) -> int:
        first, *rest = _SEAM.split(text)
        return self[first] + sum(map(self.__getitem__, [" " + piece for piece in rest]))


def token_count(text: Column | str, vocabulary: bytes) -> Column:
    """Number of tokens of each text under a byte-level ``vocabulary`` (lines of base64 token and rank); 0 for null."""

    def count(texts: list[bytes | None]) -> list[int]:
        if not loaded:
            pairs = map(bytes.split, vocabulary.splitlines())
            loaded.append(_Counts({base64.b64decode(token): int(rank) for token, rank in pairs}))
        return [loaded[0].of(text.decode("utf-8", "replace")) if text else 0 for text in texts]

    loaded: list[_Counts] = []
    return text_column(count, "bigint", text)


def count_documents(docs: DataFrame, vocabulary: bytes, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer_version, tokens`` for every row of ``docs``; other columns are ignored."""
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(version).alias("tokenizer_version"),
        token_count("text", vocabulary).alias("tokens"),
    )


def signed_changes(inserts: DataFrame | None = None, deletes: DataFrame | None = None) -> DataFrame:
    """Document counts as signed changes: ``+`` for ``inserts``, ``-`` for ``deletes``.

    Both have the columns of :func:`count_documents`.  A document counted anew, or moved
    to another source or language, is its old row among the deletes and its new one among the inserts.
    """
    parts = [
        df.select(*GROUPS, F.lit(sign).alias("documents"), (F.col("tokens") * sign).alias("tokens"))
        for df, sign in ((inserts, 1), (deletes, -1))
        if df is not None
    ]
    if not parts:
        raise ValueError("give inserts, deletes or both")
    return parts[0] if len(parts) == 1 else parts[0].union(parts[1])


def commit_batch(changes: DataFrame, folder: str, batch: int) -> None:
    """Store the sums of ``changes`` as batch number ``batch`` under ``folder``, in place of any earlier try."""
    sums = changes.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.mode("overwrite").parquet(f"{folder}/batch={int(batch)}")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``source, lang, tokenizer_version, documents, tokens`` over all batches.

    Groups left without documents and tokens are not listed.  A null source or language is a group of its own.
    """
    schema = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint, batch bigint"
    sums = spark.read.schema(schema).parquet(folder).groupBy(*GROUPS)
    totals = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents <> 0 OR tokens <> 0")
