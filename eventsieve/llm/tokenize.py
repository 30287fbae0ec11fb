"""Token ids of whole documents from a public tokenizer file, cut into pieces.

Byte-pair encoding works on one word at a time, so a word's ids are computed
once per worker and looked up afterwards.  The ids are exactly those of
``Tokenizer.encode`` on the whole text for tokenizers that drop white space
and mark word ends, such as ``word_bpe_49k.json``.
"""

from __future__ import annotations

import json
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventsieve.llm.hashing import chunks

# Words whose ids a worker remembers, also between tasks (about 200 MB).
CACHED_WORDS = 1_000_000
_tables: dict[str, WordIds] = {}


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others for the letters from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class WordIds(dict):
    """Maps a word's UTF-8 bytes to its ids as little-endian unsigned 32-bit integers.

    Unknown words are encoded when they are first looked up.  The runs of
    letters, digits or other signs that words consist of are kept too, as text.
    At most ``limit`` words are kept, in two halves: when the newer one is full,
    the older one is dropped.  Words in use move to the newer half.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.tokenize = self.full.model.tokenize
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = regex.compile(b"|".join(regex.escape(t["content"].encode()) for t in spec["added_tokens"]))
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.limit = CACHED_WORDS
        self.older: dict[bytes | str, bytes] = {}

    def _encode_run(self, run: str) -> bytes:
        if not (run.isascii() and run.isprintable()):
            run = run.encode().decode("latin-1").translate(self.letters)
        found = [t.id for t in self.tokenize(run)]
        return struct.pack(f"<{len(found)}I", *found)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self.special.search(word):
            found = self.full.encode(text, add_special_tokens=False).ids
            return struct.pack(f"<{len(found)}I", *found)
        # Letters below U+0300 are in composed form already.
        text = text.lower() if text.isascii() or max(text) < "\u0300" else self.full.normalizer.normalize_str(text)
        return self._encode_run(text) if text.isalpha() else b"".join([self[r] for r in self.split.findall(text)])

    def __missing__(self, key: bytes | str) -> bytes:
        ids = self.older.pop(key, None)
        if ids is None:
            ids = self._encode_word(key) if isinstance(key, bytes) else self._encode_run(key)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[key] = ids
        return ids


def word_ids(path: str) -> WordIds:
    """The worker's table of word ids for one tokenizer file."""
    if path not in _tables:
        _tables[path] = WordIds(path)
    return _tables[path]


def _pieces(path: str, length: int, end_id: int, cached_words: int = CACHED_WORDS):
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * length

    def run(batches):
        table = word_ids(path)
        table.limit = cached_words
        for batch in batches:
            ids = batch.column("doc_id")
            for row, data, at in chunks(batch.column("text")):
                raw = data.tobytes()
                owner, start, pieces = [], [], []
                for k, (first, last) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    encoded = b"".join([table[w] for w in raw[first:last].split()]) + end
                    for a in range(0, len(encoded), step):
                        owner.append(k + row)
                        start.append(a // 4)
                        pieces.append(encoded[a : a + step])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.take(pa.array(owner, pa.int64())),
                    "piece": pa.array([s // length for s in start], pa.int32()),
                    "start": pa.array(start, pa.int64()),
                    "length": pa.array([len(p) // 4 for p in pieces], pa.int64()),
                    "ids": pa.array(pieces, pa.binary()),
                })

    return run


def token_pieces(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0, cached_words: int = CACHED_WORDS
) -> DataFrame:
    """Encode every text, close it with ``end_id`` and cut it into pieces.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns per piece ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers).  A piece holds ``length`` ids, the last of a document maybe
    fewer.  A null or empty text has the closing id only.  Repeated rows give
    repeated pieces.  ``tokenizer_path`` must be readable on every worker.
    Each worker remembers the ids of up to ``cached_words`` words (about 200 bytes
    each); fewer take less memory and more time, and change no result.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _pieces(tokenizer_path, length, end_id, cached_words),
        "doc_id long, piece int, start long, length long, ids binary")
