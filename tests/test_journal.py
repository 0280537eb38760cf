"""The journal sink: every micro-batch is published once, however often it is tried."""

import math
import os

import pyarrow as pa

from fixtures import READINGS_SCHEMA
from helpers import bag
from rivulet.sinks.journal import JournalWriter, journal_writer, read_journal
from rivulet.sources.files import table_stream
from rivulet.streaming.run import run_available


def test_replayed_batches_are_published_once(spark, scratch):
    landed, out, checkpoint = (f"{scratch}/{d}" for d in ("landed", "out", "checkpoint"))
    first = [(1, "a", None, 1.5), (1, "a", None, 1.5), (2, None, 7, None), (3, "é", 8, math.nan)]
    spark.createDataFrame(first, READINGS_SCHEMA).repartition(3).write.parquet(landed)

    def run():
        run_available(journal_writer(table_stream(spark, landed, READINGS_SCHEMA), out, checkpoint))
        return bag(read_journal(spark, out, READINGS_SCHEMA).collect())

    assert run() == bag(first)
    files = sorted(os.listdir(f"{out}/data"))
    # Without its entry in the checkpoint, the batch counts as unfinished and is run again.
    for name in ("0", ".0.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    assert run() == bag(first)
    assert sorted(os.listdir(f"{out}/data")) == files
    more = [(4, "a", 9, 2.0)]
    spark.createDataFrame(more, READINGS_SCHEMA).write.mode("append").parquet(landed)
    assert run() == bag(first + more)


def test_unpublished_files_are_not_read(spark, scratch):
    writer = JournalWriter(scratch)
    for folder in ("data", "commits"):
        os.mkdir(f"{scratch}/{folder}")
    rows = pa.RecordBatch.from_pydict({"n": [1, 2]})
    kept, lost, failed = (writer.write(iter([rows])) for _ in range(3))
    writer.commit([kept, writer.write(iter([])), None], 0)
    writer.abort([failed, None], 1)
    assert sorted(os.listdir(f"{scratch}/data")) == sorted([kept.name, lost.name])
    assert sorted(r.n for r in read_journal(spark, scratch, "n bigint").collect()) == [1, 2]
