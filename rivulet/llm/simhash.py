"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in few bits are found without comparing all of them: a
fingerprint is cut into segments so short a distance can't spread over, and two
close fingerprints agree in one segment up to a single bit.  Each fingerprint is
filed under every segment's value and under the values one bit away; only those
filed together are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import staged, text_column
from rivulet.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_PLACES = np.arange(8, dtype=np.int64) * 256
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: each bit is set where over half of the shingles' XXH64 hashes have it set.

    Words are cut at ASCII white space, with A-Z lower-cased.  A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    total, ones = 0, np.zeros((8, 8), np.int64)
    while True:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, islice(shingles, _CHUNK), repeat(_SEED)), np.uint64)
        if not len(hashes):
            break
        total += len(hashes)
        places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _PLACES
        ones += np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    bits = (2 * ones > total).ravel()
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a text column, as a bigint."""
    return text_column(lambda texts: [fingerprint(t, shingle_words) for t in texts], "bigint", text)


def _segments(max_distance: int) -> list[int]:
    """Bit masks of so many equal segments that one of them differs in at most one bit."""
    n = max_distance // 2 + 1
    edges = [round(i * 64 / n) for i in range(n + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _filed(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """``key, home, fingerprint, node``: each fingerprint under its segment values and those one bit above.

    Of two values one bit apart, exactly one has that bit unset; only it is filed under the other's value.
    """
    places = [
        F.struct(F.lit(i).alias("segment"), F.lit(_signed(mask)).alias("mask"), F.lit(_signed(flip)).alias("flip"))
        for i, mask in enumerate(_segments(max_distance))
        for flip in [0, *(1 << b for b in range(64) if mask >> b & 1)]
    ]
    each = fingerprints.select("fingerprint", "node", F.explode(F.array(*places)).alias("p"))
    each = each.where(F.col("fingerprint").bitwiseAND(F.col("p.flip")) == 0)
    value = F.col("fingerprint").bitwiseOR(F.col("p.flip")).bitwiseAND(F.col("p.mask"))
    return each.select(
        F.xxhash64("p.segment", value).alias("key"), (F.col("p.flip") == 0).alias("home"), "fingerprint", "node"
    )


def _near(a: np.ndarray, b: np.ndarray, max_distance: int) -> np.ndarray:
    return np.bitwise_count(a[:, None] ^ b[None, :]) <= max_distance


class _Shelf:
    """The fingerprints at home under one key, in groups that are already linked; visitors come after them."""

    def __init__(self, max_distance: int):
        self.max_distance, self.prints, self.nodes = max_distance, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts: np.ndarray | None = None

    def add(self, prints: np.ndarray, nodes: np.ndarray) -> None:
        self.prints, self.nodes = np.concatenate([self.prints, prints]), np.concatenate([self.nodes, nodes])

    def group(self) -> list[tuple[int, int]]:
        """Search outward from one fingerprint at a time; each is reached once, so links form a tree, not all pairs."""
        links, order, starts = [], [], []
        left = np.arange(len(self.prints))
        while len(left):
            starts.append(len(order))
            queue, left = [left[0]], left[1:]
            while queue:
                at = queue.pop()
                order.append(at)
                if len(left):
                    near = _near(self.prints[at : at + 1], self.prints[left], self.max_distance)[0]
                    found, left = left[near], left[~near]
                    links += [(int(self.nodes[at]), int(self.nodes[x])) for x in found]
                    queue.extend(found)
        self.prints, self.nodes, self.starts = self.prints[order], self.nodes[order], np.array(starts)
        return links

    def visit(self, prints: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
        """One link from each visitor to each group with a member near it."""
        links: list[tuple[int, int]] = []
        step = max(1, 4_000_000 // len(self.prints))
        for i in range(0, len(prints), step):
            near = np.logical_or.reduceat(_near(prints[i : i + step], self.prints, self.max_distance), self.starts, 1)
            visitor, group = np.nonzero(near)
            links += zip(nodes[i : i + step][visitor].tolist(), self.nodes[self.starts[group]].tolist())
        return links


def _links(max_distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, shelf = None, _Shelf(max_distance)
        for batch in batches:
            links: list[tuple[int, int]] = []
            key, prints, nodes = (batch.column(c).to_numpy() for c in ("key", "fingerprint", "node"))
            home, prints = batch.column("home").to_numpy(zero_copy_only=False), prints.view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            ends = np.append(starts[1:], len(key))
            # A key that begins and ends within the batch matters only with two rows, one of them at home.
            useful = (ends - starts > 1) & home[starts]
            useful[0] = useful[-1] = True
            for a, b in zip(starts[useful], ends[useful]):
                if key[a] != last:
                    if last is not None and shelf.starts is None and len(shelf.prints) > 1:
                        links += shelf.group()
                    last, shelf = key[a], _Shelf(max_distance)
                own = a + int(home[a:b].sum())
                if own > a:
                    shelf.add(prints[a:own], nodes[a:own])
                if own < b and len(shelf.prints):
                    if shelf.starts is None:
                        links += shelf.group()
                    links += shelf.visit(prints[own:b], nodes[own:b])
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
        if last is not None and shelf.starts is None and len(shelf.prints) > 1:
            links = shelf.group()
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def near_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` between nodes that join all fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has distinct ``fingerprint`` values and their ``node`` numbers.
    Links only join nodes that a chain of such steps connects.  Within a crowd of close fingerprints
    they form trees: these connect the same nodes as all pairs would, in far fewer rows.
    """
    filed = _filed(fingerprints.where("node IS NOT NULL"), max_distance)
    by_key = filed.repartition("key").sortWithinPartitions("key", F.desc("home"))
    return by_key.mapInArrow(_links(max_distance), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, max_distance: int = MAX_DISTANCE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Documents link when their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Texts that are null, empty or blank share fingerprint 0.  Repeated rows are
    returned as often as they occur.  A document without an id belongs to the
    component of its own fingerprint but links no others; where no id is
    reachable, ``component_id`` is null.
    """
    prints = staged(docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")), "simhash")
    # Written, so that the join below deals out the documents anew and can split a fingerprint that many share.
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "fingerprints")
    components = connected_components(near_links(distinct, max_distance))
    classes = distinct.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, without near-duplicates as found in ``classes``.

    Of each component the document with the smallest id stays.  Rows that repeat
    its id are copies of it, of which one stays.  Documents without an id can't be told apart and all stay.
    """
    classes = staged(classes.select("doc_id", "component_id"), "classes")
    copies = classes.where("doc_id <> component_id").select("doc_id")
    # The ids grow with the corpus, so they are merged with it at every size, never broadcast.
    kept = docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
    repeated = classes.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id IS NULL").union(kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))
