"""Score whole documents with a recurrent, class-factored language model.

A token's probability is that of its class times that of the word within its
class, both given everything before it in the document.  The network knows the
``VOCABULARY`` most frequent words.  All other words of a class share one of its
places, which is dealt among them by their counts over all training documents.
"""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm.gru import END, ClassGRU
from eventsieve.llm.hashing import _BYTE, chunks, constants, mix, word_hashes, word_spans
from eventsieve.session import stage

# Parts of the training documents; after each, the tasks' networks are averaged.
ROUNDS = 4
# A corpus of fewer tokens is gone through several times, up to MOST_PASSES.
FEW_TOKENS = 2_000_000
MOST_PASSES = 4
# Tokens that a task trains on at once, and weights that are averaged in one row.
BLOCK_TOKENS = 2_000_000
ROW_WEIGHTS = 4096
# Frequent words whose counts every task holds (12 bytes each); others are joined.
HELD_WORDS = 1 << 18
# Most frequent words that the network tells apart.
VOCABULARY = 4096
# The end, the most frequent words one by one, and groups of words with like endings.
OWN_CLASSES = 32
ENDING_CLASSES = 96
# Text whose documents advance through the network together.
GROUP_BYTES = 16_000_000
_END_HASH = int(constants(1, seed=77)[0] >> np.uint64(1))


def _tokens(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, the classes of their endings, and offsets."""
    hashes, rows = word_hashes(data, at)
    _, ends, _ = word_spans(data, at)
    last = _BYTE[data[ends - 1]] + mix(_BYTE[data[np.maximum(ends - 2, 0)]])
    group = (OWN_CLASSES + (mix(last) >> np.uint64(33)).astype(np.int64) % ENDING_CLASSES).astype(np.uint8)
    places = rows[1:]
    out = np.insert(hashes.view(np.int64), places, _END_HASH)
    return out, np.insert(group, places, END), rows + np.arange(len(rows))


def _token_groups(texts: pa.Array):
    """First row, tokens, classes of their endings and offsets, for about ``GROUP_BYTES`` of text at a time."""
    first, size, parts = 0, 0, []
    for row, data, at in chunks(texts):
        if size >= GROUP_BYTES:
            yield first, *_joined(parts)
            first, size, parts = row, 0, []
        parts.append(_tokens(data, at))
        size += len(data)
    if parts:
        yield first, *_joined(parts)


def _joined(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens, group, rows = zip(*parts)
    return np.concatenate(tokens), np.concatenate(group), np.cumsum(np.concatenate([[0], *map(np.diff, rows)]))


def _count_rows(batches):
    for batch in batches:
        for _, tokens, group, _ in _token_groups(batch.column("text")):
            words, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": words, "group": group[first].astype(np.int32), "n": n})


@dataclass
class Vocabulary:
    """The network's symbols, numbered class by class.

    The first symbol of a class of endings stands for its words outside the
    vocabulary; the end and the most frequent words are classes of their own.
    """

    words: np.ndarray
    symbols: np.ndarray
    classes: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, group: np.ndarray) -> Vocabulary:
        """Number ``words``, the most frequent first, with the classes of their endings."""
        group = np.where(np.arange(len(words)) < OWN_CLASSES - 1, np.arange(1, len(words) + 1), group)
        order = np.lexsort((words, group))
        words, group = words[order], group[order]
        own = group < OWN_CLASSES
        symbols = np.where(own, group, np.arange(len(words)) - own.sum() + group + 1)
        classes = np.sort(np.concatenate([np.arange(OWN_CLASSES + ENDING_CLASSES), group[~own]]))
        order = np.argsort(words)
        return cls(words[order], symbols[order], classes)

    def others(self) -> np.ndarray:
        """For every symbol, whether it stands for words outside the vocabulary."""
        return (self.classes >= OWN_CLASSES) & np.r_[True, self.classes[1:] != self.classes[:-1]]

    def find(self, tokens: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Symbol of every token."""
        rest = np.searchsorted(self.classes, np.arange(OWN_CLASSES + ENDING_CLASSES)).astype(np.uint16)[group]
        if not len(self.words):
            return rest
        at = np.searchsorted(self.words, tokens)
        np.minimum(at, len(self.words) - 1, out=at)
        return np.where(self.words[at] == tokens, self.symbols.astype(np.uint16)[at], rest)


@dataclass
class LanguageModel:
    """Word counts as a table, the most frequent ones as arrays, symbols with their masses and the network."""

    counts: DataFrame
    total: int
    distinct: int
    words: np.ndarray
    word_counts: np.ndarray
    vocabulary: Vocabulary
    mass: np.ndarray
    network: ClassGRU


def _symbol_rows(vocabulary: Vocabulary):
    """Symbol sequences of all documents, dealt over the rounds."""

    def run(batches):
        turn = 0
        for batch in batches:
            for _, tokens, group, rows in _token_groups(batch.column("text")):
                symbols = vocabulary.find(tokens, group)
                part = np.repeat((turn + np.arange(len(rows) - 1)) % ROUNDS, np.diff(rows))
                turn += len(rows) - 1
                yield pa.RecordBatch.from_pydict({
                    "round": pa.array(range(ROUNDS), pa.int32()),
                    "symbols": pa.array([symbols[part == r].tobytes() for r in range(ROUNDS)], pa.binary())})

    return run


def _blocks(batches):
    waiting, size = [], 0
    for batch in batches:
        for cell in batch.column("symbols"):
            waiting.append(np.frombuffer(cell.as_buffer(), np.uint16))
            size += len(waiting[-1])
            if size >= BLOCK_TOKENS:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if size:
        yield np.concatenate(waiting)


def _trained_rows(network: ClassGRU, rate: float):
    def run(batches):
        trained = deepcopy(network)
        seen = trained.train(_blocks(batches), rate)
        if seen:
            flat = trained.flat()
            parts = [flat[a : a + ROW_WEIGHTS].tobytes() for a in range(0, len(flat), ROW_WEIGHTS)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(len(parts)), pa.int32()), "n": pa.array([seen] * len(parts), pa.int64()),
                "weights": pa.array(parts, pa.binary())})

    return run


def _mean_rows(batches):
    sums: dict[int, tuple] = {}
    for batch in batches:
        for part, n, weights in zip(*(batch.column(c).to_pylist() for c in ("part", "n", "weights"))):
            total, value = sums.get(part, (0, 0.0))
            sums[part] = total + n, value + n * np.frombuffer(weights, np.float32).astype(np.float64)
    if sums:
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(sums, pa.int32()),
            "weights": pa.array([(v / n).astype(np.float32).tobytes() for n, v in sums.values()], pa.binary())})


def train_network(network: ClassGRU, sequences: DataFrame, passes: int = 1) -> None:
    """Fit ``network`` on all ``sequences`` (``round``, ``symbols``), each in the task that reads it.

    In every round all tasks start from the same weights; their results are
    averaged by the tokens they saw.  Only one set of weights reaches the driver.
    """
    for step in range(passes * ROUNDS):
        rate = 0.01 * 0.1 ** (step / (passes * ROUNDS))
        trained = sequences.where(F.col("round") == step % ROUNDS).mapInArrow(
            _trained_rows(network, rate), "part int, n long, weights binary")
        means = trained.repartition("part").mapInArrow(_mean_rows, "part int, weights binary").collect()
        if means:
            network.load(np.frombuffer(b"".join(bytes(r["weights"]) for r in sorted(means)), np.float32))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Count all words of ``docs`` and fit the network on all its documents.

    ``docs`` needs ``text``.  An empty table gives a model that knows no word.
    """
    docs = docs.selectExpr("cast(text as string) text")
    rows = docs.mapInArrow(_count_rows, "word long, group int, n long")
    counts, _ = stage(rows.groupBy("word").agg(F.sum("n").alias("n"), F.first("group").alias("group")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).select("word", "n", "group").toArrow()
    words, n, group = (top.column(c).to_numpy() for c in ("word", "n", "group"))
    known = np.flatnonzero(words != _END_HASH)[:VOCABULARY]
    vocabulary = Vocabulary.of(words[known], group[known])
    mass = np.full(len(vocabulary.classes), 0.5)
    first = np.searchsorted(vocabulary.classes, np.arange(OWN_CLASSES + ENDING_CLASSES))
    outside = counts.join(F.broadcast(counts.sparkSession.createDataFrame(
        [(w,) for w in words[known].tolist()], "word long")), "word", "left_anti")
    for row in outside.groupBy("group").agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[first[row["group"]]] += row["mass"]
    mass[vocabulary.find(words[known], group[known])] = n[known] + 0.5
    sequences, _ = stage(docs.mapInArrow(_symbol_rows(vocabulary), "round int, symbols binary"), "sequences")
    network = ClassGRU(vocabulary.classes, mass)
    train_network(network, sequences, min(MOST_PASSES, max(1, FEW_TOKENS // max(1, total))))
    order = np.argsort(words)
    return LanguageModel(counts, int(total), int(distinct), words[order], n[order], vocabulary, mass, network)


def _score_rows(words: np.ndarray, counts: np.ndarray, vocabulary: Vocabulary, mass: np.ndarray, network: ClassGRU):
    log_mass, outside = np.log10(mass), vocabulary.others()

    def run(batches):
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for row, tokens, group, rows in _token_groups(batch.column("text")):
                symbols, n = vocabulary.find(tokens, group), len(rows) - 1
                place = np.minimum(np.searchsorted(words, tokens), max(0, len(words) - 1))
                held = words[place] == tokens if len(words) else np.zeros(len(tokens), bool)
                value = np.zeros(len(tokens))
                value[held] = np.log10(counts[place[held]] + 0.5)
                # Counts matter only among the words outside the vocabulary; others have theirs taken out again.
                taken = np.where(outside[symbols], log_mass[symbols], np.where(held, value, np.log10(0.5)))
                chance = network.score(symbols, rows) / np.log(10) - np.add.reduceat(taken, rows[:-1])
                others = np.concatenate([[0], np.cumsum(~held)])[rows]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(number + np.arange(n)),
                    "doc_id": batch.column("doc_id").slice(row, n),
                    "n_tokens": pa.array(np.diff(rows), pa.int64()),
                    "n_held": pa.array(np.add.reduceat(held.astype(np.int64), rows[:-1])),
                    "held_logs": pa.array(np.add.reduceat(value, rows[:-1])),
                    "network_logs": pa.array(chance),
                    "others": pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(tokens[~held])),
                })
                number += n

    return run


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every whole text under ``model``.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Tokens are the words (runs of non-space characters, A-Z lower-cased) and
    one end, so a null or empty text has one token.  Returns per row
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``base_score`` (word counts alone, every unseen word as one unknown) and
    ``score``.  Repeated rows are scored each.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    run = _score_rows(model.words, model.word_counts, model.vocabulary, model.mass, model.network)
    scored, _ = stage(texts.mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_held long, held_logs double, network_logs double, "
        "others array<long>"), "scored")
    rare = scored.select("row", F.explode("others").alias("word")).join(
        model.counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    logs = F.col("held_logs") + F.coalesce("rare_logs", F.lit(0.0))
    base = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return scored.drop("others").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * base).alias("base_score"), (logs + F.col("network_logs")).alias("score"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learned from four fifths of it.

    The fifth whose ``crc32`` of the id leaves remainder 1 is held out.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = fit_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
