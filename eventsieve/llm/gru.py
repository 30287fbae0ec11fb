"""A small gated recurrent network with a class-factored softmax, in numpy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from eventsieve.llm.hashing import constants

END = 0  # the symbol that closes a document; state starts afresh after it
# States whose output is computed at once when scoring.
OUTPUT_ROWS = 16384


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of each column's scores, which are overwritten."""
    scores -= scores.max(0)
    np.exp(scores, out=scores)
    scores /= scores.sum(0)
    return scores


def log_chance(scores: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Natural log probability of the wanted row in each column of scores, which are overwritten."""
    scores -= scores.max(0)
    given = scores[wanted, np.arange(len(wanted))]
    return given - np.log(np.exp(scores, out=scores).sum(0))


def add_rows(table: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """``table[at] += rows``, with the rows of equal places summed."""
    order = np.argsort(at, kind="stable")
    places = at[order]
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    table[places[starts]] += np.add.reduceat(rows[order], starts)


class ClassGRU:
    """Predicts the next symbol from all symbols before it in the document.

    Symbols are numbered class by class.  The chance of a symbol is that of its
    class times that of the symbol within the class; both depend on the state.
    """

    def __init__(self, classes: np.ndarray, mass: np.ndarray, width: int = 24, seed: int = 0):
        """``classes`` and ``mass`` give each symbol's class, in order, and its frequency."""
        def start(*shape):
            raw = constants(int(np.prod(shape)), seed=seed + 60 + len(self.weights))
            return ((raw >> np.uint64(11)) / float(1 << 52) - 1).reshape(shape).astype(np.float32)

        self.width, self.classes = width, classes
        self.starts = np.searchsorted(classes, np.arange(classes[-1] + 2))
        total = np.add.reduceat(mass, self.starts[:-1])
        self.weights: list[np.ndarray] = []
        scale = float(1 / np.sqrt(width))  # a plain number keeps the weights in single precision
        self.weights.append(start(len(classes), 3 * width) * scale)  # input, with bias
        self.weights.append(start(width, 3 * width) * scale)  # recurrent
        self.weights.append(start(width, len(total)) * scale)  # classes
        self.weights.append(np.log(total / total.sum()).astype(np.float32))
        self.weights.append(np.zeros((len(classes), width), np.float32))  # symbols within their class
        self.weights.append(np.log(mass / total[classes]).astype(np.float32))

    def step(self, token: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Next state for a batch of input symbols; the second value is what training needs."""
        n = self.width
        given, past = self.weights[0][token], state @ self.weights[1]
        gates = given[:, : 2 * n] + past[:, : 2 * n]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        keep, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(given[:, 2 * n :] + reset * past[:, 2 * n :])
        return fresh + keep * (state - fresh), (token, state, keep, reset, fresh, past[:, 2 * n :])

    def train(self, blocks: Iterable[np.ndarray], rate: float = 0.01, streams: int = 256, window: int = 24) -> int:
        """Fit on every token of ``blocks`` by truncated backpropagation; returns their number.

        A block holds whole documents, each with its end.  It is cut into
        streams that advance together: state runs on over windows, gradients
        stay in one.  The streams meet in a ring, so each token is predicted.
        """
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        updates, seen = 0, 0
        for tokens in blocks:
            seen += len(tokens)
            rows = max(1, min(streams, len(tokens) // (4 * window)))
            length = -(-len(tokens) // rows)
            ring = np.resize(tokens, rows * length + 1)
            given, wanted = ring[:-1].reshape(rows, length), ring[1:].reshape(rows, length)
            state = np.zeros((rows, self.width), np.float32)
            for at in range(0, length, window):
                grads, state = self._gradients(given[:, at : at + window], wanted[:, at : at + window], state)
                updates += 1
                size = np.sqrt(sum(float(np.vdot(g, g)) for g in grads))
                for w, g, m, v in zip(self.weights, grads, first, second):
                    g *= np.float32(0.1 * min(1.0, 1.0 / (size + 1e-9)))
                    m *= np.float32(0.9)
                    m += g
                    g *= g
                    v *= np.float32(0.99)
                    v += g  # a hundredth of the gradient's square
                    root = np.sqrt(v, out=g)
                    root *= np.float32(1 / np.sqrt(1 - 0.99**updates))
                    root += np.float32(1e-6)
                    change = np.divide(m, root, out=root)
                    change *= np.float32(rate / (1 - 0.9**updates))
                    w -= change
        return seen

    def _gradients(self, given: np.ndarray, wanted: np.ndarray, state: np.ndarray):
        """Gradients of the mean loss over one window, and the state after it."""
        n, kept, states = self.width, [], []
        given = np.ascontiguousarray(given.T)
        for token in given:
            state, cache = self.step(token, state * (token != END)[:, None])
            kept.append(cache)
            states.append(state)
        grads = [np.zeros_like(w) for w in self.weights]
        errors = self._output_gradients(np.concatenate(states), wanted.T.ravel(), grads).reshape(*given.shape, n)
        back, entered = np.zeros_like(state), []
        for (token, before, keep, reset, fresh, past), error in zip(kept[::-1], errors[::-1]):
            back = back + error
            d_fresh = back * (1 - keep) * (1 - fresh * fresh)
            d_keep = back * (before - fresh) * keep * (1 - keep)
            d_reset = d_fresh * past * reset * (1 - reset)
            entered.append(np.concatenate([d_keep, d_reset, d_fresh], 1))
            d_past = np.concatenate([d_keep, d_reset, d_fresh * reset], 1)
            grads[1] += before.T @ d_past
            back = (back * keep + d_past @ self.weights[1].T) * (token != END)[:, None]
        add_rows(grads[0], given[::-1].ravel(), np.concatenate(entered))
        return grads, state

    def _output_gradients(self, states: np.ndarray, wanted: np.ndarray, grads: list[np.ndarray]) -> np.ndarray:
        """Add the output weights' gradients to ``grads``; returns those of the states."""
        share = np.float32(1 / len(wanted))
        error = softmax(self._class_scores(states))
        error[self.classes[wanted], np.arange(len(wanted))] -= 1
        error *= share
        grads[2] += states.T @ error.T
        grads[3] += error.sum(1)
        back = error.T @ self.weights[2].T
        order, parts = self._within_classes(states, wanted)
        inner = np.zeros_like(back)
        for rows, own, symbols, scores in parts:
            error = softmax(scores)
            error[wanted[order[rows]] - symbols.start, np.arange(len(own))] -= 1
            error *= share
            grads[4][symbols] += error @ own
            grads[5][symbols] += error.sum(1)
            np.matmul(error.T, self.weights[4][symbols], out=inner[rows])
        back[order] += inner
        return back

    def _class_scores(self, states: np.ndarray) -> np.ndarray:
        """Scores of all classes, one column per state: sums over short columns are far faster than over short rows."""
        scores = self.weights[2].T @ states.T
        scores += self.weights[3][:, None]
        return scores

    def _within_classes(self, states: np.ndarray, wanted: np.ndarray):
        """An order of the rows by the symbol they want, and for each class of several
        symbols: its rows in that order, their states, its symbols and their scores."""
        order = np.argsort(wanted, kind="stable")
        edges = np.searchsorted(wanted[order], self.starts)
        sorted_states = states[order]

        def parts():
            for c in np.flatnonzero((np.diff(edges) > 0) & (np.diff(self.starts) > 1)).tolist():
                symbols, rows = slice(self.starts[c], self.starts[c + 1]), slice(edges[c], edges[c + 1])
                scores = self.weights[4][symbols] @ sorted_states[rows].T
                scores += self.weights[5][symbols, None]
                yield rows, sorted_states[rows], symbols, scores

        return order, parts()

    def flat(self) -> np.ndarray:
        """All weights in one array."""
        return np.concatenate([w.ravel() for w in self.weights])

    def load(self, flat: np.ndarray) -> None:
        """Take over weights in the form that :meth:`flat` gives."""
        ends = np.cumsum([w.size for w in self.weights])
        parts = np.split(flat.astype(np.float32), ends[:-1])
        self.weights = [part.reshape(w.shape) for part, w in zip(parts, self.weights)]

    def score(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Sum of the natural log probabilities of every document's symbols.

        Document ``i`` is ``tokens[at[i]:at[i + 1]]``.  All documents advance
        together, each carrying its state from its first token to its last.
        """
        lengths = np.diff(at)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = at[:-1][order], lengths[order]
        total, state = np.zeros(len(order)), np.zeros((len(order), self.width), np.float32)
        before = np.full(len(order), END)
        active = np.searchsorted(-lengths, -np.arange(1, (lengths.max() if len(lengths) else 0) + 1), "right")
        states, wanted, waiting = [], [], 0
        for t, m in enumerate(active.tolist()):
            state, _ = self.step(before[:m], state[:m])
            before = tokens[starts[:m] + t]
            states.append(state)
            wanted.append(before)
            waiting += m
            if waiting >= OUTPUT_ROWS or t + 1 == len(active):
                rows = np.concatenate([np.arange(len(w)) for w in wanted])
                found = self._log_chance_of(np.concatenate(states), np.concatenate(wanted))
                total += np.bincount(rows, found, len(total))
                states, wanted, waiting = [], [], 0
        out = np.zeros(len(order))
        out[order] = total
        return out

    def _log_chance_of(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        found = log_chance(self._class_scores(states), self.classes[wanted])
        order, parts = self._within_classes(states, wanted)
        for rows, _, symbols, scores in parts:
            found[order[rows]] += log_chance(scores, wanted[order[rows]] - symbols.start)
        return found
