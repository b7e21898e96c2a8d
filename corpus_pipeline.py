"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous stage. Results are materialized to shared storage,
so that losing an executor only requires recomputing part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, zeroifnull

from tillroll.llm.decontamination import find_benchmark_matches, drop_contaminated
from tillroll.llm.near_dedup import group_near_duplicates, keep_canonical_documents
from tillroll.llm.quality import fit_quality_model, drop_low_quality
from tillroll.llm.queries import build_production_mix, read_corpus_table, stored_tokens
from tillroll.session import build_session
from tillroll.storage.scratch import materialize, release

TOKEN_FOLDER_SETTING = "spark.corpus.tokenFolder"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop low-quality, null and blank texts."""
    return drop_low_quality(docs, fit_quality_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group, with one row per non-null ID."""
    return keep_canonical_documents(docs, group_near_duplicates(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for IDs whose text contains an item from ``benchmark`` in ``sf_dir``."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_matches(docs, benchmark_df))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source reaches its target weight.

    Upsampled documents keep their ID. Documents with no words or a null ID are never sampled.
    """
    sampled_df = build_production_mix(docs).taken_documents(docs)
    if "n_chars" not in sampled_df.columns:
        return sampled_df
    return sampled_df.withColumn("n_chars", length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to token files, then read them back to return offsets and checksums.

    Files are written to the new directory set by ``spark.corpus.tokenFolder``. If it is unset,
    they only persist until the application ends. A null text encodes to just the end token ID.
    """
    return stored_tokens(docs, spark.conf.get(TOKEN_FOLDER_SETTING, None))


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir)
    materialized_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*materialized_dfs)
        materialized_dfs = [docs]
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="new folder for the token files")
    args = parser.parse_args()
    result_df = run(
        build_session(settings={TOKEN_FOLDER_SETTING: args.tokens}), args.data
    )
    n_docs, n_tokens = result_df.agg(count("*"), zeroifnull(F.sum("n_tokens"))).first()
    print(f"{n_docs} documents, {n_tokens} tokens")


if __name__ == "__main__":
    main()
