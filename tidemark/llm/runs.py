"""Groups of rows inside a task, without a call to Python for each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def shared_runs(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """From a partition sorted by integer ``keys``, the rows of each key that two
    or more rows share. Only one key's rows are held at a time."""
    held = None
    for frame in frames:
        if not len(frame):
            continue
        frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
        key = frame[keys].to_numpy()
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(axis=1)))
        held = frame.iloc[starts[-1] :]
        sizes = np.diff(starts)
        yield from (frame.iloc[s : s + n] for s, n in zip(starts[:-1][sizes > 1], sizes[sizes > 1]))
    if held is not None and len(held) > 1:
        yield held
