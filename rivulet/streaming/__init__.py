"""Streaming operators with per-key state, and helpers to run queries."""

from rivulet.streaming.distinct import stream_distinct
from rivulet.streaming.episodes import stream_warning_episodes
from rivulet.streaming.fold import folding, stream_rolling_fold
from rivulet.streaming.run import checkpoint_root, drain, new_run_folder

__all__ = [
    "checkpoint_root",
    "drain",
    "folding",
    "new_run_folder",
    "stream_distinct",
    "stream_rolling_fold",
    "stream_warning_episodes",
]
