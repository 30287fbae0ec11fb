"""Greedy word-piece token counts from a linear longest-match automaton.

The automaton is a trie of the vocabulary's byte strings.  Where the text
leaves the trie, a failure link leads to the state that is left after the
longest matching pieces have been taken off the front, and the link carries
how many pieces that is.  Counting needs one step per byte plus links, and no
piece is ever built.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventsieve.llm.hashing import chunks

# Words whose counts a worker remembers before it starts afresh.
CACHED_WORDS = 500_000
_counters: dict[str, PieceCounter] = {}


class PieceCounter(dict):
    """Counts the longest-match pieces of words, remembering each word's count.

    ``pieces`` are byte strings; every single byte that occurs must be one.
    """

    def __init__(self, pieces):
        self.next: list[dict[int, int]] = [{}]
        whole = [False]
        parent = [(0, 0)]
        for piece in pieces:
            state = 0
            for byte in piece:
                if byte not in self.next[state]:
                    self.next[state][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                    parent.append((state, byte))
                state = self.next[state][byte]
            whole[state] = True
        # link[s], popped[s]: where to go on, and the pieces taken, when s has no next byte
        self.link, self.popped = [-1] * len(whole), [0] * len(whole)
        queue = [0]
        for state in queue:
            queue.extend(self.next[state].values())
            if state == 0:
                continue
            if whole[state]:
                self.link[state], self.popped[state] = 0, 1
                continue
            above, byte = parent[state]
            to, taken = self.link[above], self.popped[above]
            while to >= 0 and byte not in self.next[to]:
                to, taken = self.link[to], taken + self.popped[to]
            if to >= 0:
                self.link[state], self.popped[state] = self.next[to][byte], taken

    def __missing__(self, word: bytes) -> int:
        state = count = 0
        follow, link, popped = self.next, self.link, self.popped
        for byte in word:
            while byte not in follow[state]:
                if link[state] < 0:
                    raise ValueError(f"no piece covers byte {byte} here")
                count += popped[state]
                state = link[state]
            state = follow[state][byte]
        while state:
            if link[state] < 0:
                raise ValueError("no piece covers the end of a word")
            count += popped[state]
            state = link[state]
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = count
        return count


def byte_pieces(path: str) -> list[bytes]:
    """The byte strings of a byte-level vocabulary file; a leading space marks a word's start."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    alphabet = {}
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    alphabet.update({chr(b): b for b in shown})
    alphabet.update({chr(256 + i): b for i, b in enumerate(hidden)})
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    return [bytes(alphabet[c] for c in piece) for piece in tokenizer.get_vocab() if piece not in special]


def _counts(path: str):
    def run(batches):
        if path not in _counters:
            _counters[path] = PieceCounter(byte_pieces(path))
        count = _counters[path].__getitem__
        for batch in batches:
            for row, data, at in chunks(batch.column("text")):
                raw = data.tobytes()
                words = [raw[a:b].split() for a, b in zip(at[:-1], at[1:])]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, len(words)),
                    "n_words": pa.array([len(w) for w in words], pa.int64()),
                    "n_tokens": pa.array([sum(count(b" " + w) for w in doc) for doc in words], pa.int64()),
                })

    return run


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Count every text's greedy longest-match pieces: ``doc_id``, ``n_words``, ``n_tokens``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    A text is split at ASCII white space; each word, with a space before it,
    is covered from the left by the longest piece of the vocabulary that fits.
    Null and empty texts count 0.  Repeated rows are counted each.
    ``vocabulary_path`` must be readable on every worker.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _counts(vocabulary_path), "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table with the 50,000-piece byte vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
