"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the SparkSession, the previous stage's output, and the input data directory.
Stage output is checkpointed to Parquet, so losing an executor does not recompute earlier stages.
Every stage except the last preserves its input columns, including any extra ones. All stages
accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import jobs
from tablewright.llm.mixing import mix_sources
from tablewright.llm.packing import pack_best_fit, tokenize_and_chunk
from tablewright.llm.quality import filter_by_quality
from tablewright.llm.secret_scan import redact_secrets
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.staging import new_staging_path
from tablewright.llm.tokens import tokenizer_path
from tablewright.session import build_session
from tablewright.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low-quality, null or empty text. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, **jobs.NEAR_DEDUP_PARAMS)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present. Rows without secrets are unchanged."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, treating null as its own source.

    Upsampled copies keep the original ``doc_id``. Documents with no words are never sampled.
    """
    return mix_sources(docs, **jobs.MIX_PARAMS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into chunks with token ``ids``, ``sequence_id`` and ``offset``.

    Copies of a document are packed independently. Null or empty text yields only the EOS token.
    """
    chunks = tokenize_and_chunk(
        docs, tokenizer_path(jobs.TOKENIZER), jobs.SEQUENCE_TOKENS, jobs.EOS_TOKEN_ID
    )
    return pack_best_fit(chunks, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, redact, mix and pack the ``documents`` table in ``sf_dir``.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new staging
    path on the cluster's shared storage. Returns the output of the final stage.
    """
    output_dir = output_dir or new_staging_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
