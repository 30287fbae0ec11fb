"""Packed rows: what they hold, and the mark rules over several runs of them."""

from __future__ import annotations

import random

import pandas as pd
import pyarrow as pa
import pytest

from eventsieve.streaming import packed, state


class State:
    """What the rules use of Spark's state of a group."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def cells(rows: list[dict], schema: pa.Schema) -> pd.DataFrame:
    table = pa.Table.from_pylist([r | {packed.GROUP: 0} for r in rows], schema.append(pa.field(packed.GROUP, pa.int32())))
    return pa.Table.from_batches(packed.pack(iter(table.to_batches(max_chunksize=7)))).select([packed.ROWS]).to_pandas()


def test_a_task_packs_its_rows_into_one_cell_per_group():
    rows = pa.table({"x": [float("nan"), None, -0.0, 2.5], "n": [2**60 + 1, None, 3, 4],
                     packed.GROUP: pa.array([1, 0, 1, 0], pa.int32())})
    out = list(packed.pack(iter(rows.to_batches(max_chunksize=1))))
    assert [b.column(packed.GROUP).to_pylist() for b in out] == [[0, 1]]
    back = pa.Table.from_batches(packed.unpack(iter(out)))
    assert repr(back.to_pylist()) == repr([{"x": None, "n": None}, {"x": 2.5, "n": 4},
                                           {"x": float("nan"), "n": 2**60 + 1}, {"x": -0.0, "n": 3}])


@pytest.mark.parametrize("rule", ["monotonic", "strict"])
@pytest.mark.parametrize("run_rows", [5, 1000])
def test_mark_rules_do_not_depend_on_runs(monkeypatch, rule, run_rows):
    monkeypatch.setattr(packed, "RUN_ROWS", run_rows)
    dice = random.Random(5)
    # Made-up readings: two keys, repeated times and some full copies.
    rows = [{"key": dice.choice("ab"), "ts": dice.randint(1, 60), "batch": i // 20, "seq": i, "x": dice.choice([None, float("nan"), 1.0])}
            for i in range(240)]
    rows += dice.sample(rows, 20)
    schema = pa.schema([("key", pa.string()), ("ts", pa.int64()), ("batch", pa.int32()), ("seq", pa.int64()), ("x", pa.float64())])
    step = state.monotonic(["key"], "ts", ["seq"], "batch") if rule == "monotonic" else state.strict(["key"], "ts", "seq", "batch")
    held, found = State(), []
    for part in (range(0, 5), range(5, 12)):
        arrived = [r for r in rows if r["batch"] in part]
        dice.shuffle(arrived)
        chunks = [cells(arrived[a : a + 11], schema) for a in range(0, len(arrived), 11)]
        for out in step((0,), iter(chunks), held):
            found += [r["seq"] for cell in out[packed.ROWS] for r in packed.from_cell(cell).to_pylist()]
    marks, expected = {"a": 0, "b": 0}, []
    for batch in range(12):
        before, times = dict(marks), set()
        for r in rows[batch * 20 : batch * 20 + 20]:
            if rule == "strict":
                passes = r["ts"] > marks[r["key"]]
            else:
                passes = r["ts"] > before[r["key"]] and (r["key"], r["ts"]) not in times
            times.add((r["key"], r["ts"]))
            marks[r["key"]] = max(marks[r["key"]], r["ts"])
            if passes:
                expected.append(r["seq"])
    assert sorted(found) == expected
    assert dict(zip(*held.get)) == marks
