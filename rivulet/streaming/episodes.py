"""Warning episodes on a stream: successive high readings of a sensor joined into one row."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rivulet.streaming.buckets import bucket_of, by_key, packed, unpacked

# An episode.  pandas can't tell NaN from null, so a highest value of NaN travels as a flag.
_COLUMNS = ["kv", "first_seq", "last_seq", "readings", "top", "top_nan"]
_EPISODES = "kv string, first_seq long, last_seq long, readings long, top double, top_nan boolean, ended boolean"


def _episodes(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
    is_nan = rows["t"].isna()
    new = [rows["kv"], rows["seq"], rows["seq"], np.ones(len(rows), "int64"), rows["t"].mask(is_nan, -np.inf), is_nan]
    steps = pd.DataFrame({c: np.asarray(v) for c, v in zip(_COLUMNS, new)})
    high, known = rows["high"].to_numpy(dtype=bool), 0
    if state.exists:  # a sensor's open episode comes first, as if it were one high reading
        old = unpacked(state.get[0])
        known, steps = len(old), pd.concat([old, steps], ignore_index=True)
        high = np.concatenate([np.ones(known, bool), high])
    order, starts, ends = by_key(steps["kv"])
    kv, first, last, readings, top, top_nan = (steps[c].to_numpy()[order] for c in _COLUMNS)
    high, sizes = high[order], ends - starts
    sensor, lows = np.repeat(np.arange(len(starts)), sizes), np.cumsum(~high)
    at = np.flatnonzero(high)
    if not len(at):
        return
    begin = np.flatnonzero((np.diff(lows[at], prepend=-1) > 0) | (np.diff(sensor[at], prepend=-1) > 0))
    episode = at[begin]
    found = pd.DataFrame(
        {
            "kv": kv[episode],
            "first_seq": first[episode],
            "last_seq": last[at][np.append(begin[1:], len(at)) - 1],
            "readings": np.add.reduceat(readings[at], begin),
            "top": np.maximum.reduceat(top[at], begin),
            "top_nan": np.logical_or.reduceat(top_nan[at].astype(bool), begin),
            "ended": lows[episode] < lows[ends - 1][sensor[episode]],
        }
    )
    still_open = found.loc[~found["ended"], _COLUMNS]
    if len(still_open):
        state.update((packed(still_open),))
    elif state.exists:
        state.remove()
    # The episode of a sensor without new readings has not changed.
    yield found[np.logical_or.reduceat(order >= known, starts)[sensor[episode]]]


def stream_warning_episodes(readings: DataFrame, threshold: float = 30.0) -> DataFrame:
    """``id, first_seq, last_seq, readings, temperature, ended``: the episodes that a micro-batch starts or changes.

    An episode is a run of one sensor's readings at or above ``threshold``, or NaN,
    with no lower one between them in ``seq`` order; null temperatures are passed
    over.  ``temperature`` is the highest, NaN above all, and ``ended`` tells
    whether a lower reading followed.  Write the result in update mode; the
    latest row of a ``first_seq`` counts.  Only sensors with an open episode keep state.

    ``seq`` must rise from one micro-batch to the next.  A sensor's rows of one
    micro-batch meet in one task, so bound the micro-batches at the source.
    """
    t = F.col("temperature").cast("double")
    known = readings.where(t.isNotNull()).select(
        bucket_of("id"), F.col("id").alias("kv"), "seq", t.alias("t"),
        (t >= threshold).alias("high"),  # NaN is above every number
    )
    found = known.groupBy("bucket").applyInPandasWithState(
        _episodes, _EPISODES, "episodes binary", "update", GroupStateTimeout.NoTimeout
    )
    return found.select(
        F.col("kv").alias("id"),
        "first_seq",
        "last_seq",
        "readings",
        F.when(F.col("top_nan"), F.lit(float("nan"))).otherwise(F.col("top")).alias("temperature"),
        "ended",
    )
