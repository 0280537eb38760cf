"""The corpus jobs over the tables in a folder (``<folder>/<table>.parquet``), with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import (
    decontamination,
    divergence,
    licenses,
    mixing,
    phrases,
    quality,
    repeats,
    sharding,
    simhash,
    tokens,
    topk,
    toxicity,
    urls,
)
from rivulet.llm.common import staged
from rivulet.plans.common import table
from rivulet.streaming.run import new_run_folder

#: Host and path rules that come before the URL vocabulary.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Phrases that every licence scan reports, and their labels.
LICENCE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Weights that the sources take in turn, the words taken against all there are, and how often a document may recur.
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (3, 1, 2), 1.5, 2
SHARDS = [f"shard-{i:03d}" for i in range(64)]
#: Score from which a text counts as toxic.
TOXIC_FROM = 0.7
#: The vocabulary file that documents are counted with, in the tokenizer folder.
VOCABULARY = "byte_bpe_50k.tiktoken"


def vector_search_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, the 5 others with the highest inner product."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", topk.scaled_components(F.col("embedding")).alias("vector")
    )
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def url_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules first and by the words in it otherwise."""
    return urls.judge_urls(table(spark, data_dir, "pages"), URL_RULES)


def near_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint, in hexadecimal, and its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of sources takes of each document, in the order of its first training position."""
    mix = _mix(table(spark, data_dir, "documents"))
    positions = [F.try_element_at("passes", F.lit(i + 1))["position"] for i in range(MOST_REPEATS)]
    return mix.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        positions[0].alias("position"),
        positions[1].alias("next_position"),
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def _mix(docs: DataFrame) -> DataFrame:
    schedule = mixing.alternating_schedule(docs, SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, schedule, MIX_SHARE, MOST_REPEATS)


def licence_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags in every document, and how far they restrict its use."""
    found = licenses.scan_licences(table(spark, data_dir, "documents"), LICENCE_PHRASES)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("bigint").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.concat_ws(",", "base_labels").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        F.col("restriction").alias("score"),
    )


def toxicity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def shard_placement_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard that holds each document."""
    return sharding.place_in_shards(table(spark, data_dir, "documents").select("doc_id"), SHARDS)


def token_totals_query(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept as batches of changes.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment variable TOKENIZER_DIR names it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        vocabulary = file.read()
    counts = tokens.count_documents(table(spark, data_dir, "documents"), vocabulary, VOCABULARY)
    folder = new_run_folder(spark, "token-totals")
    tokens.commit_batch(tokens.signed_changes(inserts=counts), folder, 0)
    return tokens.token_totals(spark, folder)


def quality_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether a filter keeps it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = quality.judge_quality(docs, quality.fit_quality(docs, table(spark, data_dir, "labels")))
    return judged.select("document.doc_id", "text_score", "site_score", "path_score", "score", "keep")


def benchmark_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items too, and a digest of the items found."""
    found = decontamination.find_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    covered = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("item_ids")), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def collocations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's phrases of up to five words that stand together far more often than chance would have it."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def source_divergence_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the terms that mark out each source."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, in passages of 400 bytes or more, and a digest of the rest."""
    found = repeats.without_repeats(table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those of poor quality."""
    return quality.good_documents(docs, quality.fit_quality(docs, table(spark, data_dir, "labels")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    return simhash.one_of_each(docs, simhash.near_duplicates(docs))


def drop_benchmark_overlaps(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` without those that hold benchmark passages."""
    return decontamination.without_overlaps(docs, table(spark, data_dir, "benchmark"))


def order_by_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` in training order, each as often as the mix of sources takes it."""
    return mixing.in_training_order(docs, staged(_mix(docs), "mix"))


def place_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``docs`` with the shard that holds each."""
    return sharding.place_in_shards(docs, SHARDS)
