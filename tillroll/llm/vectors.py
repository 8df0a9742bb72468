"""Columns of vectors as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of vectors that all have ``width`` entries, none of them null."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def sound_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows hold a vector that is not empty and has no null or non-finite entry; the entries of these
    rows in double precision, one after the other; and the length of each."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    faults = np.concatenate(([0], np.cumsum(~np.isfinite(values))))
    ends = np.cumsum(lengths)
    sound = (lengths > 0) & (faults[ends] == faults[ends - lengths])
    return np.flatnonzero(sound), values[np.repeat(sound, lengths)], lengths[sound]
