"""Identify languages with error-correcting output codes over byte n-grams.

Every language has a codeword of bits.  One linear classifier per bit looks at
the text's n-gram profile and says which value of the bit it believes and how
firmly.  The language whose codeword costs the least logistic loss wins, so a
few wrong bits are corrected; texts whose best two codewords cost about the
same are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm.hashing import chunks, constants

UNKNOWN = "und"
# Most labelled texts that the classifiers are fitted on, all languages together.
SAMPLE_TEXTS = 4000
# Hashed n-gram features of a text.
FEATURES = 4096
_ROWS = 500
_GRAMS = (1, 2, 3)

# Bytes as features see them: letters in lower case, everything else one separator.
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(128)]


@dataclass
class LanguageCodes:
    """Codewords (languages by bits, -1 or 1) and one weight column and bias per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(n: int) -> np.ndarray:
    """Distinct codewords for ``n`` languages with as many differing bits as possible.

    Up to five languages get every possible two-way split; more get random
    splits, 16 for each doubling of the number.
    """
    if n <= 5:
        splits = np.arange(1, max(1, 1 << max(0, n - 1)))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1.0, -1.0)
    bits = 16 * int(np.ceil(np.log2(n)))
    return np.where((constants(n * bits, seed=41) >> np.uint64(40)) & np.uint64(1), 1.0, -1.0).reshape(n, bits)


def profiles(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Square roots of each text's n-gram frequencies, one row per text."""
    n, folded = len(at) - 1, _FOLD[data]
    row = np.repeat(np.arange(n) * FEATURES, np.diff(at))
    counts = np.zeros(n * FEATURES)
    for length in _GRAMS:
        if len(folded) < length:
            continue
        gram = sum(folded[j : len(folded) - length + 1 + j] * c
                   for j, c in enumerate(constants(length, seed=50 + length)))
        same = row[: len(gram)] == row[length - 1 :]
        bucket = (gram >> np.uint64(40)).astype(np.int64) % FEATURES
        counts += np.bincount((row[: len(gram)] + bucket)[same], minlength=len(counts))
    counts = counts.reshape(n, FEATURES)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True))).astype(np.float32)


def _profile_rows(batches):
    for batch in batches:
        for row, data, at in chunks(batch.column("text"), rows=_ROWS):
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang").slice(row, len(at) - 1),
                "profile": pa.array([p.tobytes() for p in profiles(data, at).astype(np.float16)], pa.binary()),
            })


def fit_language_codes(labelled: DataFrame, sample: int = SAMPLE_TEXTS, steps: int = 150) -> LanguageCodes:
    """Learn from rows with ``text`` and a non-null ``lang``; ``doc_id`` only picks the sample.

    At most about ``sample`` texts are used, spread evenly over the languages
    and chosen by a hash of ``doc_id``; texts are used whole.  Without
    labelled rows, the result knows no language.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(counts)
    codes = codewords(len(languages))
    if codes.size == 0:
        return LanguageCodes(languages, codes, np.zeros((FEATURES, 0)), np.zeros(0))
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample / len(counts) / n)).otherwise(share)
    luck = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = known.where(luck < share).select("lang", "text")
    rows = chosen.mapInArrow(_profile_rows, "lang string, profile binary").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["profile"])))
    x = np.stack([np.frombuffer(r["profile"], np.float16) for r in rows]).astype(np.float32)
    label = np.array([languages.index(r["lang"]) for r in rows])
    y = codes[label].astype(np.float32)
    balance = (1 / np.bincount(label, minlength=len(languages)))[label][:, None].astype(np.float32)
    balance /= balance.sum()
    centre = x.mean(0)
    x -= centre
    w = np.zeros((FEATURES, y.shape[1]), np.float32)
    b = np.zeros(y.shape[1], np.float32)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    rate = np.float32(4.0 / max(1e-6, float((x * x).sum(1).mean())))
    for _ in range(steps):
        pull = balance * y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30)))
        speed_w = 0.9 * speed_w + rate * (x.T @ pull - 1e-5 * w)
        speed_b = 0.9 * speed_b + pull.sum(0)
        w, b = w + speed_w, b + speed_b
    return LanguageCodes(languages, codes, w, b - centre @ w)


def decode(model: LanguageCodes, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language number and its share of belief for each row of bit margins."""
    if not model.codes.size:
        return np.zeros(len(margins), int), np.ones(len(margins))
    loss = np.logaddexp(0, -margins[:, None, :] * model.codes[None]).sum(2)
    belief = np.exp(loss.min(1, keepdims=True) - loss)
    return loss.argmin(1), belief.max(1) / belief.sum(1)


def _predict(model: LanguageCodes, doubt: float):
    def run(batches):
        for batch in batches:
            for row, data, at in chunks(batch.column("text"), rows=_ROWS):
                n = len(at) - 1
                best, score = decode(model, profiles(data, at) @ model.weights + model.bias)
                raw = data.tobytes()
                letters = np.array([any(map(str.isalpha, raw[a:b].decode())) for a, b in zip(at[:-1], at[1:])])
                known = letters & bool(model.languages)
                score = np.where(known, score, 0.0)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(row, n),
                    "lang_pred": pa.array([model.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]),
                    "score": pa.array(score, pa.float64()),
                    "ambiguous": pa.array(known & (score < doubt)),
                })

    return run


def identify_languages(docs: DataFrame, model: LanguageCodes, doubt: float = 0.6) -> DataFrame:
    """Predict every whole text's language: ``doc_id``, ``lang_pred``, ``score``, ``ambiguous``.

    ``docs`` needs ``doc_id`` (long) and ``text``; only the text is looked at.
    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if the model knows no language.  ``score`` is the winner's
    share of belief (0 to 1); ``ambiguous`` marks scores under ``doubt``.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(
        _predict(model, doubt), "doc_id long, lang_pred string, score double, ambiguous boolean")


def _keep(model: LanguageCodes, least: float):
    def run(batches):
        for batch in batches:
            for predicted in _predict(model, least)([batch]):
                keep = pa.array([p != UNKNOWN and s >= least for p, s in zip(
                    predicted.column("lang_pred").to_pylist(), predicted.column("score").to_pylist())])
                yield batch.slice(0, len(keep)).filter(keep)
                batch = batch.slice(len(keep))

    return run


def keep_identified(docs: DataFrame, model: LanguageCodes, least: float = 0.5) -> DataFrame:
    """Drop documents without letters and those where no language reaches ``least`` belief.

    All columns stay as they are.  A model that knows no language drops nothing.
    """
    if not model.languages:
        return docs
    return docs.mapInArrow(_keep(model, least), docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learned from three quarters of it.

    The quarter whose ``crc32`` of the id leaves remainder 2 is held out, so
    accuracy can be measured on it.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_codes(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")
