"""User-defined keyed state: a running count per key that restarts after a
period without the key, kept with ``applyInPandasWithState``.

Each key's state holds its open runs (first and last event time, count). New
events and open runs are put in event-time order and joined where they are at
most ``timeout`` apart, so a late event can extend a run at either end, join two
runs or open one before them. The state's event-time timeout is the first moment
at which the watermark leaves a run behind; such runs are dropped, so state stays
bounded by the keys seen within the timeout plus the watermark delay. Events
older than the watermark may be dropped by Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

#: Open runs as parallel arrays; times are microseconds since 1970.
STATE = StructType([StructField(name, ArrayType(LongType())) for name in ("starts", "ends", "counts")])


def joined_runs(runs: Iterable[tuple[int, int, int]], gap: int) -> list[tuple[int, int, int]]:
    """Runs ``(start, end, count)`` after joining those at most ``gap`` apart."""
    joined: list[tuple[int, int, int]] = []
    for start, end, count in sorted(runs):
        if joined and start - joined[-1][1] <= gap:
            first, last, before = joined.pop()
            joined.append((first, max(last, end), before + count))
        else:
            joined.append((start, end, count))
    return joined


def keyed_running_counts(
    events: DataFrame, key: str, ts: str, timeout_seconds: int = 3600, watermark: str = "2 hours"
) -> DataFrame:
    """``<key>, session_start, session_end, count`` for every run changed in a
    micro-batch (``update`` output): the latest row per (key, session_start)
    is the run's current count. A run that an earlier event gave a new start, or
    that joined the one before it, is sent once more under its old start with
    count 0."""
    output = StructType(
        [StructField(key, StringType()), StructField("session_start", TimestampType()),
         StructField("session_end", TimestampType()), StructField("count", LongType())]
    )
    gap = timeout_seconds * 1_000_000

    def step(keys: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = list(zip(*state.get, strict=True)) if state.exists else []
        times = [] if state.hasTimedOut else [t.value // 1000 for f in frames for t in f[ts]]
        runs = joined_runs([*known, *((t, t, 1) for t in times)], gap)
        # A run stays open while an event at the watermark could still join it.
        watermark_ms = state.getCurrentWatermarkMs()
        still_open = [r for r in runs if (r[1] + gap) // 1000 + 1 > watermark_ms]
        if still_open:
            state.update(tuple(list(x) for x in zip(*still_open, strict=True)))
            state.setTimeoutTimestamp(min(r[1] for r in still_open) // 1000 + gap // 1000 + 1)
        elif state.exists:
            state.remove()
        starts = {r[0] for r in runs}
        changed = [r for r in runs if r not in known] + [(a, b, 0) for a, b, _ in known if a not in starts]
        yield pd.DataFrame(
            {
                key: [keys[0]] * len(changed),
                "session_start": pd.to_datetime([r[0] for r in changed], unit="us"),
                "session_end": pd.to_datetime([r[1] for r in changed], unit="us"),
                "count": [r[2] for r in changed],
            }
        )

    return (
        events.where(F.col(ts).isNotNull())
        .withWatermark(ts, watermark)
        .groupBy(key)
        .applyInPandasWithState(step, output, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    )
