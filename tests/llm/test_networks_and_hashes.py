"""Small checks of the numeric helpers behind the corpus jobs, without Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from eventsieve.llm.gru import ClassGRU
from eventsieve.llm.lm_score import ENDING_CLASSES, OWN_CLASSES, Vocabulary
from eventsieve.llm.repeated_passages import PASSAGE, passage_ids
from eventsieve.llm.secret_scan import _mask


def test_gradients_follow_the_score():
    network = ClassGRU(np.array([0, 1, 2, 2, 2, 3, 3]), np.arange(1.0, 8.0), width=5)
    dice = np.random.default_rng(3)
    network.weights = [w.astype(np.float64) + dice.normal(0, 0.3, w.shape) for w in network.weights]
    # One made-up document; the state is empty at its start.
    symbols = np.array([0, 4, 2, 6, 1, 3, 5, 4, 0])
    grads, _ = network._gradients(symbols[None, :-1], symbols[None, 1:], np.zeros((1, 5)))

    def loss():
        return -network.score(symbols[1:], np.array([0, 8]))[0] / 8

    for weight, grad in zip(network.weights, grads):
        at = tuple(dice.integers(0, n) for n in weight.shape)
        for place in (at, np.unravel_index(np.abs(grad).argmax(), grad.shape)):
            kept, step = weight[place], 1e-5
            weight[place] = kept + step
            above = loss()
            weight[place] = kept - step
            slope = (above - loss()) / (2 * step)
            weight[place] = kept
            assert abs(slope - grad[place]) < 1e-4


def test_symbols_take_two_bytes():
    words = np.arange(100, 200, dtype=np.int64)
    group = np.full(100, OWN_CLASSES + ENDING_CLASSES - 1)
    vocabulary = Vocabulary.of(words, group)
    found = vocabulary.find(np.array([100, 199, 7]), np.array([127, 127, 127], np.uint8))
    assert found.dtype == np.uint16
    assert vocabulary.classes[found].tolist() == [1, 127, 127] and found[2] == np.searchsorted(vocabulary.classes, 127)


def test_equal_passages_have_equal_hashes_and_only_whole_ones_have_any():
    data = np.frombuffer(b"ab" * 70 + b"c" * 30, np.uint8)
    quarter, half, whole = passage_ids(data)
    assert [len(quarter), len(half), len(whole)] == [len(data) - n + 1 for n in (PASSAGE // 4, PASSAGE // 2, PASSAGE)]
    texts = [data[i : i + PASSAGE].tobytes() for i in range(len(whole))]
    assert len(set(texts)) == len(set(whole.tolist())) == len(set(zip(texts, whole.tolist())))
    assert not len(passage_ids(data[:60])[2])


def test_texts_are_masked_a_few_at_a_time():
    # The credential is made up for the test.
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2000), "text": ["password=hunter2hunter2", None] * 1000})
    out = list(_mask("[secret]")([batch]))
    assert max(b.num_rows for b in out) <= 500
    assert pa.Table.from_batches(out).to_pydict() == {"doc_id": list(range(2000)), "text": ["[secret]", None] * 1000}
