"""State functions for ``applyInPandasWithState``, each call taking a group of many keys.

A call costs far more than the few rows that one key has in a trigger, so keys
are dealt into groups by hash and a group's rows are handled together.  State
is one mark per key, in microseconds since the epoch, as parallel lists of keys
and marks.  Event times reach these functions as integer microseconds, never as
pandas timestamps, so results do not depend on the session time zone.

A trigger may carry several landed batches.  With ``batch``, a key's rows are
taken batch by batch in ascending order and the mark rises after each, so the
output does not depend on how many batches a trigger holds.  The mark rules take
packed rows (:mod:`eventsieve.streaming.packed`) run by run and keep of each run
only what may still pass, so memory follows a group's output, not its rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from eventsieve.streaming.packed import ROWS, from_cell, tables, to_cell

MARK = "_mark"
_LOWEST = np.iinfo(np.int64).min


def _numbers(rows: pd.DataFrame, columns: list[str]) -> np.ndarray:
    """Numbers of the distinct values of ``columns``."""
    return rows.groupby(columns, sort=False, dropna=False).ngroup().to_numpy()


def _starts(numbers: np.ndarray) -> np.ndarray:
    return np.r_[True, numbers[1:] != numbers[:-1]]


def _places(column: pd.Series) -> np.ndarray:
    """Integers in the order of the column's values, nulls last."""
    if column.dtype.kind == "i":
        return column.to_numpy()
    codes, values = pd.factorize(column, sort=True)
    return np.where(codes < 0, len(values), codes)


def _changes(columns: list[np.ndarray]) -> np.ndarray:
    """Whether each row differs from the one before it in any of ``columns``."""
    return np.logical_or.reduce([_starts(c) for c in columns])


def _highest_before(keys: list[np.ndarray], arrival: list[np.ndarray], times: np.ndarray) -> np.ndarray:
    """Per row, the latest time its key sent in earlier groups of ``arrival``; rows are sorted by both."""
    starts = np.flatnonzero(_changes([*keys, *arrival]))
    first = _changes(keys)[starts]
    tops = pd.Series(np.maximum.reduceat(times, starts)).groupby(np.cumsum(first)).cummax().to_numpy()
    before = np.where(first, _LOWEST, np.r_[_LOWEST, tops[:-1]])
    return np.repeat(before, np.diff(np.r_[starts, len(times)]))


def _index(rows: pd.DataFrame, keys: list[str]) -> pd.Index:
    return pd.Index(rows[keys[0]]) if len(keys) == 1 else pd.MultiIndex.from_frame(rows[keys])


class _Marks:
    """The marks of a group's keys."""

    def __init__(self, state, keys: list[str]):
        self.state, self.keys, self.table = state, keys, None
        if state.exists:
            lists = [[bytes(v) if isinstance(v, bytearray) else v for v in values] for values in state.get]
            self.table = pd.DataFrame(dict(zip([*keys, MARK], lists)))
            self.index, self.marks = _index(self.table, keys), np.r_[self.table[MARK].to_numpy(), _LOWEST]

    def newer(self, rows: pd.DataFrame, ts: str) -> pd.DataFrame:
        """The rows after their key's mark."""
        if self.table is None:
            return rows
        return rows[rows[ts].to_numpy() > self.marks[self.index.get_indexer(_index(rows, self.keys))]]

    def rise(self, rows: pd.DataFrame, ts: str) -> None:
        reached = rows[[*self.keys, ts]].set_axis([*self.keys, MARK], axis=1)
        both = reached if self.table is None else pd.concat([self.table, reached], ignore_index=True)
        tops = both.groupby(self.keys, sort=False)[MARK].max().reset_index()
        self.state.update(tuple(tops[c].tolist() for c in [*self.keys, MARK]))


def _by_runs(keys: list[str], ts: str, columns: list[str], passing):
    """A state function that keeps the rows at the places that ``passing`` gives for a frame of ``columns``.

    ``passing`` must hold for parts of the rows: what it leaves out of a part
    neither passes nor holds others back in the whole."""

    def step(group, chunks: Iterator[pd.DataFrame], state):
        marks, parts = _Marks(state, keys), []
        for table in tables(chunks):
            rows = marks.newer(table.select(columns).to_pandas(), ts)
            if len(rows):
                rows = rows.iloc[passing(rows)]
                parts.append((table.take(rows.index.to_numpy()), rows))
        if not parts:
            return
        kept, rows = pa.concat_tables([t for t, _ in parts]), pd.concat([r for _, r in parts], ignore_index=True)
        marks.rise(rows, ts)
        yield pd.DataFrame({ROWS: [to_cell(kept.take(passing(rows)) if len(parts) > 1 else kept)]})

    return step


def monotonic(keys: Sequence[str], ts: str, order: Sequence[str], batch: str | None = None):
    """The micro-batch rule: per key and batch, rows newer than the mark, one per
    time (smallest ``order``), emitted in ascending time; then the mark rises."""
    keys, order, lead = list(keys), list(order), [batch] if batch else []

    def passing(rows: pd.DataFrame) -> np.ndarray:
        event = [_places(rows[c]) for c in [*keys, *lead, ts]]
        at = np.lexsort([*(_places(rows[c]) for c in order[::-1]), *event[::-1]])
        event = [c[at] for c in event]
        first = _changes(event)
        at, event = at[first], [c[first] for c in event]
        return at[event[-1] > _highest_before(event[: len(keys)], event[len(keys) : -1], event[-1])] if batch else at

    return _by_runs(keys, ts, list(dict.fromkeys([*keys, ts, *lead, *order])), passing)


def _without_copies(rows: pa.Table, alike: np.ndarray) -> np.ndarray:
    """Whether each row is the first of its full copies, which all have the same number in ``alike``."""
    first = np.ones(len(alike), bool)
    doubtful = np.flatnonzero(pd.Series(alike).duplicated(keep=False))
    if len(doubtful):
        # As text, null differs from NaN and every digit counts.
        texts = pd.Series([repr(row) for row in rows.take(doubtful).to_pylist()])
        first[doubtful] = ~texts.duplicated().to_numpy()
    return first


def strict(keys: Sequence[str], ts: str, order: str, batch: str | None = None):
    """The per-record rule: a row passes when its time is above the mark and
    above every row of its key that arrived before it, by ``batch``, then
    ``order``; rows that arrived together do not hold each other back, and full
    copies count once.  The mark becomes the largest time seen."""
    keys, arrival = list(keys), [batch, order] if batch else [order]
    columns = list(dict.fromkeys([*keys, ts, *arrival]))

    def passing(rows: pd.DataFrame) -> np.ndarray:
        places = [_places(rows[c]) for c in [*keys, *arrival]]
        at = np.lexsort(places[::-1])
        places, times = [c[at] for c in places], rows[ts].to_numpy()[at]
        return at[times > _highest_before(places[: len(keys)], places[len(keys) :], times)]

    rule = _by_runs(keys, ts, columns, passing)

    def step(group, chunks: Iterator[pd.DataFrame], state):
        for found in rule(group, chunks, state):
            rows = from_cell(found[ROWS][0])
            first = _without_copies(rows, _numbers(rows.select(columns).to_pandas(), columns))
            yield found if first.all() else pd.DataFrame({ROWS: [to_cell(rows.filter(pa.array(first)))]})

    return step


def exact(keys: Sequence[str], time: str, batch: str):
    """Rows whose ``time`` is new for their key, from the smallest ``batch`` that has it.

    Keys are text or null.  State holds every pair seen: the distinct keys, how
    many times each has, and the times as packed integers; so a group must stand
    for a bounded span of time."""
    keys = list(keys)
    pair = [*keys, time]

    def firsts(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(batch, kind="stable").drop_duplicates(subset=pair)

    def load(state) -> pd.DataFrame:
        *names, sizes, times = state.get
        columns = {k: np.repeat(np.array(values, dtype=object), sizes) for k, values in zip(keys, names)}
        return pd.DataFrame(columns | {time: np.frombuffer(bytes(times), dtype=np.int64)})

    def step(group, chunks: Iterator[pd.DataFrame], state):
        rows = firsts(pd.concat([firsts(chunk) for chunk in chunks], ignore_index=True))
        seen = rows[pair]
        if state.exists:
            old = load(state)
            seen = pd.concat([old, seen], ignore_index=True)
            new = ~seen.duplicated().to_numpy()
            rows, seen = rows[new[len(old):]], seen[new]
        if not len(rows):
            return
        owners = _numbers(seen, keys)
        seen = seen.iloc[np.argsort(owners, kind="stable")]
        heads = seen.iloc[np.flatnonzero(_starts(np.sort(owners)))]
        names = [[None if pd.isna(v) else v for v in heads[k]] for k in keys]
        state.update((*names, np.bincount(owners).tolist(), seen[time].to_numpy(np.int64).tobytes()))
        yield rows

    return step
