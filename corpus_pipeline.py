"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the last return
rows from their input with the schema unchanged. IDs may be null or duplicated, and empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_dedup, jobs, language, mixing, near_dedup, packing
from tillroll.llm.corpus import read_documents
from tillroll.llm.minhash import MinHash
from tillroll.llm.tokenizing import Encoder
from tillroll.sources.scratch import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language model on the labelled documents and drop documents that match no known language.

    Null texts, empty texts and texts with no letters are also dropped. A null ``lang`` alone does not drop a row.
    """
    return language.filter_by_language(docs, language.train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest ID in each group."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return near_dedup.drop_near_duplicates(
        docs, MinHash(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents, preserving their IDs, so each source reaches its target share of words.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    weights = mixing.cycling_weights(docs, jobs.SOURCE_WEIGHTS)
    return mixing.plan_mix(
        docs, weights, jobs.BUDGET_SHARE, jobs.MAX_EPOCHS
    ).mixed_documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token IDs into chunks and pack them into sequences. ``doc_rank`` distinguishes document copies."""
    encoder = Encoder.load(spark)
    return jobs.with_checksums(packing.pack_documents(docs, encoder), encoder)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage's output is written to Parquet and read back."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
