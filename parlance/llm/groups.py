"""Reading rows that Spark has partitioned and sorted by a key, one group at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The groups of a sorted partition that have equal values in the first ``keys`` columns.

    Holds one batch and one group at a time; keys are integers without nulls.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        values = np.stack([table.column(i).to_numpy() for i in range(keys)])
        starts = [0, *(np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()]
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                yield table.slice(a, b - a)
        held = table.slice(starts[-1])
    if held is not None and held.num_rows > 1:
        yield held
