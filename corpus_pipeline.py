"""Turn a folder's ``documents`` into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a table, which is
written and read again as the next stage's ``docs``.  All stages but the last
keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm.language_id import fit_language_codes, keep_identified
from eventsieve.llm.mixing import mix_sources, rising_weights
from eventsieve.llm.near_dedup import near_duplicates
from eventsieve.llm.packing import pack_pieces
from eventsieve.llm.secret_scan import mask_secrets
from eventsieve.llm.tokenize import token_pieces
from eventsieve.operators.sizing import join_checked
from eventsieve.session import stage

# Words that a worker remembers while it encodes: the joins before have left executors with little free memory.
CACHED_WORDS = 200_000


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; keep all where no document names its language."""
    return keep_identified(docs, fit_language_codes(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates (five-word shingles, similarity 0.8 or more)."""
    found, _ = stage(near_duplicates(docs, percent=80), "near-duplicates")
    return join_checked(docs, found.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(
        docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or repeat documents so that the sources reach their weights."""
    # Rows that share a doc_id but differ are mixed each for itself.
    key = F.xxhash64("doc_id", "source", "text")
    taken = mix_sources(docs.select(key.alias("doc_id"), "source", "text"), rising_weights).where("copies > 0")
    taken, _ = stage(taken.select(F.col("doc_id").alias("_mix_key"), F.sequence(F.lit(1), "copies").alias("_mix_copies")), "copies")
    mixed = join_checked(docs.withColumn("_mix_key", key), taken, "_mix_key")
    return mixed.withColumn("_mix_copy", F.explode("_mix_copies")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts and pack them into sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(stage(token_pieces(docs, path, cached_words=CACHED_WORDS), "pieces")[0])


STAGES = [("language", language), ("near_dedup", near_dedup), ("secrets", secrets), ("mix", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES[:-1]:
        docs, _ = stage(step(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
