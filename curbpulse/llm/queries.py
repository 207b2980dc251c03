"""Predefined corpus queries that run each operator with standard settings on a folder of tables.

Long outputs (texts, spans, ids) are reported as SHA-256 digests, so that runs are easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbpulse.llm.bpe import encode_texts
from curbpulse.llm.decontamination import find_contamination
from curbpulse.llm.language_id import identify_languages, train_language_model
from curbpulse.llm.lm_scoring import SubwordVocabulary, score_corpus
from curbpulse.llm.quality import clean_documents
from curbpulse.llm.secret_scan import BASE_RULES, find_secrets
from curbpulse.llm.simhash import find_near_duplicate_groups
from curbpulse.llm.suffix_dedup import remove_repeated_spans
from curbpulse.llm.url_filter import UrlRule, classify_pages

TOKENIZER = "byte_bpe_50k.json"
SUBWORD_RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str = TOKENIZER, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component, using Hamming distance <= 3."""
    groups = find_near_duplicate_groups(
        _read_texts(spark, sf_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and line metrics, and whether it passes the quality filter."""
    cleaned_df = clean_documents(_read_texts(spark, sf_dir))
    return cleaned_df.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, plus base-rule counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        labels = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def repeated_span_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    return remove_repeated_spans(_read_texts(spark, sf_dir), window_bytes=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        _size("removed").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    return classify_pages(read_table(spark, sf_dir, "pages"), URL_RULES)


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _is_holdout(3, 1)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model, keep_text=False)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded_df = encode_texts(
        _read_texts(spark, sf_dir), get_tokenizer_path(), round_trip=True
    )
    return encoded_df.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return the ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` columns for a round trip."""
    return [
        _size("token_ids").alias("n_tokens"),
        _digest(F.col("token_ids").cast("ARRAY<STRING>")).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score documents (log10 probability) with word-count and attention models; 1/7 is held out."""
    docs = _read_texts(spark, sf_dir).select("doc_id", _is_holdout(7, 2), "text")
    return score_corpus(
        docs, ~F.col("held_out"), SubwordVocabulary(get_tokenizer_path(SUBWORD_RANKS))
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return find_contamination(
        _read_texts(spark, sf_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        _size("hit_words").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        _digest(F.sort_array(F.col("item_ids").cast("ARRAY<STRING>"))).alias(
            "items_sha256"
        ),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _is_holdout(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def _digest(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
