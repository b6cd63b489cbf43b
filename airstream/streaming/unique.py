"""Dropping repeated records from a stream without remembering each of them.

Offsets of a partition are dense, so those already seen are kept as runs of
consecutive numbers, per block of ``BLOCK`` offsets.  A block that has fully
arrived is a single run: the state grows with gaps and blocks, not with
messages, and nothing in it depends on time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

BLOCK = 1 << 16
# The time travels as microseconds, which hold any timestamp.
_RECORD = "key binary, value binary, topic string, partition int, offset long, micros long, timestampType int"


def merged_runs(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs (rows of first and last + 1, apart from each other) with further, unseen offsets."""
    all_runs = np.concatenate([runs, np.stack([offsets, offsets + 1], axis=1)])
    all_runs = all_runs[np.argsort(all_runs[:, 0])]
    first = np.append(True, all_runs[1:, 0] != all_runs[:-1, 1]) if len(all_runs) else np.zeros(0, bool)
    last = np.append(first[1:], True) if len(all_runs) else first
    return np.stack([all_runs[first, 0], all_runs[last, 1]], axis=1)


def unseen(runs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True for the first occurrence of each offset outside the runs."""
    at = np.searchsorted(runs[:, 0], offsets, "right") - 1
    seen = (at >= 0) & (offsets < runs[at, 1]) if len(runs) else np.zeros(len(offsets), bool)
    return ~seen & ~pd.Series(offsets).duplicated().to_numpy()


def _new_records(key, frames, state):
    runs = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.empty((0, 2), np.int64)
    for frame in frames:
        offsets = frame["offset"].to_numpy()
        new = unseen(runs, offsets)
        runs = merged_runs(runs, offsets[new])
        yield frame.loc[new, [field.split()[0] for field in _RECORD.split(", ")]]
    state.update((runs.tobytes(),))


def unique_records(envelopes: DataFrame) -> DataFrame:
    """The stream of envelopes with each (topic, partition, offset) once, whenever its copies arrive."""
    records = envelopes.withColumns({"micros": F.unix_micros("timestamp"), "block": F.floor(F.col("offset") / BLOCK)})
    new = records.groupBy("topic", "partition", "block").applyInPandasWithState(
        _new_records, _RECORD, "runs binary", "append", GroupStateTimeout.NoTimeout)
    return new.withColumn("timestamp", F.timestamp_micros("micros")).select(envelopes.columns)
