"""Corpus preprocessing pipeline: clean, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve their input columns. Each result is materialized as Parquet and read back,
so losing an executor only requires recomputing its tasks for one stage.

The first stage drops null and empty texts, and the second drops duplicate rows. A stage called on
its own handles them as its underlying operator does. Extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.llm.bpe import encode_texts
from curbpulse.llm.decontamination import drop_contaminated
from curbpulse.llm.quality import filter_clean_documents
from curbpulse.llm.queries import read_table, token_digests, get_tokenizer_path
from curbpulse.llm.secret_scan import redact_secrets
from curbpulse.llm.simhash import drop_near_duplicates
from curbpulse.storage import ScratchTable


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are too short, repetitive or heavily filtered."""
    return _refresh_char_count(filter_clean_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, preserving the rest of the document."""
    return _refresh_char_count(redact_secrets(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of IDs and decoded text."""
    encoded_df = encode_texts(
        docs.select("doc_id", "text"), get_tokenizer_path(), round_trip=True
    )
    return encoded_df.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("quality_rules", clean),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, retaining only the final output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_table = ScratchTable()
    for _, stage in STAGES:
        docs = scratch_table.store(stage(spark, docs, sf_dir))
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
