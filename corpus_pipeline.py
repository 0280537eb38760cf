"""From raw documents to sharded training data: quality, near-duplicates, benchmark passages, mix, shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.llm import queries
from rivulet.llm.common import staged
from rivulet.plans.common import table

#: Each stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
STAGES = [
    ("quality classifier", queries.keep_good_documents),
    ("SimHash near-dedup", queries.keep_one_of_each),
    ("benchmark decontamination", queries.drop_benchmark_overlaps),
    ("mixing sources to target weights", queries.order_by_mix),
    ("sharding", queries.place_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each stage's result is written before the next one starts."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
