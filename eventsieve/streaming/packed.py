"""Rows travel to and from state functions in packed runs.

A state function's input and output are converted row by row, which costs far
more than the rules themselves.  So each task packs its rows into one run per
group of keys, a cell of Arrow's stream format.  Every column type and value
survives unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

GROUP = "_group"
ROWS = "_rows"
PACKED = f"{GROUP} int, {ROWS} binary"
# Arrow data that a task packs at once, and rows that a state function takes at once.
PACK_BYTES = 32 * 1024 * 1024
RUN_ROWS = 200_000


def to_cell(rows: pa.Table) -> bytes:
    """Rows as one cell."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def from_cell(cell) -> pa.Table:
    """The rows of a cell."""
    return pa.ipc.open_stream(cell).read_all()


def _runs(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches)
    groups = table.column(GROUP).to_numpy()
    order = np.argsort(groups, kind="stable")
    groups, rows = groups[order], table.drop_columns([GROUP]).take(order).combine_chunks()
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    cells = [to_cell(rows.slice(a, b - a)) for a, b in zip(starts, np.r_[starts[1:], len(groups)])]
    return pa.RecordBatch.from_arrays([pa.array(groups[starts], pa.int32()), pa.array(cells, pa.binary())], [GROUP, ROWS])


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with a ``GROUP`` column as one cell per group, for about ``PACK_BYTES`` at a time."""
    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
        if size >= PACK_BYTES:
            yield _runs(waiting)
            waiting, size = [], 0
    if waiting:
        yield _runs(waiting)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all cells."""
    for batch in batches:
        for cell in batch.column(ROWS):
            yield from from_cell(cell.as_buffer()).to_batches()


def tables(chunks: Iterator[pd.DataFrame]) -> Iterator[pa.Table]:
    """The rows of a group's cells, about ``RUN_ROWS`` at a time."""
    waiting, size = [], 0
    for chunk in chunks:
        for cell in chunk[ROWS]:
            waiting.append(from_cell(cell))
            size += waiting[-1].num_rows
            if size >= RUN_ROWS:
                yield pa.concat_tables(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.concat_tables(waiting)
