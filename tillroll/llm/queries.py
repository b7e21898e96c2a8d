"""Queries that run the corpus operators on a data directory's tables with production settings."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from tillroll.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from tillroll.llm.exact_dedup import group_exact_duplicates
from tillroll.llm.language_model import score_documents, train_language_model
from tillroll.llm.mixing import MixPlan, assign_cyclic_weights, mix_sources
from tillroll.llm.near_dedup import group_near_duplicates
from tillroll.llm.quality import classify_quality, fit_quality_model
from tillroll.llm.substring_dedup import remove_repeated_windows
from tillroll.llm.suffix_dedup import remove_repeated_bytes
from tillroll.llm.token_files import read_token_files, write_token_files
from tillroll.sources.tables import table_path
from tillroll.storage.scratch import new_folder

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def build_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of all words, with cyclic source weights 3, 1, 2 and a two-epoch cap."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), total_share=1.5, max_epochs=2
    )


def stored_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's location and checksum.

    If ``path`` is omitted, the files are temporary and last until the application ends.
    ``tokenizer_dir`` defaults to the local directory in the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or new_folder(docs.sparkSession)
    tokenizer_dir = (
        tokenizer_dir or f"file:{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    )
    write_token_files(docs, path, f"{tokenizer_dir}/{TOKENIZER_NAME}", END_ID)
    return read_token_files(docs.sparkSession, path, with_ids=False)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and return its token file location, token count and checksum."""
    return stored_tokens(read_corpus_table(spark, data_dir))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    docs, benchmark_items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(
        docs, find_benchmark_matches(docs, benchmark_items)
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on the same corpus."""
    docs = read_corpus_table(spark, data_dir)
    return classify_quality(docs, fit_quality_model(docs))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`build_production_mix` takes from each document."""
    usage_df = build_production_mix(read_corpus_table(spark, data_dir)).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return group_exact_duplicates(read_corpus_table(spark, data_dir))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained copy."""
    return group_near_duplicates(read_corpus_table(spark, data_dir))


def cut_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows; return per-document counts and the remaining text's hash."""
    deduped_df = remove_repeated_windows(read_corpus_table(spark, data_dir), window=35)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def cut_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 50-byte windows; return per-document counts and a hash of the rest."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained with one seventh of them held out."""
    docs = read_corpus_table(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
