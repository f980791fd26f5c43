"""Pipeline that converts raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` applied to the previous stage's output. All
stages except the last preserve the input columns. Intermediate results are checkpointed as Parquet
on shared storage, so losing an executor requires recomputing at most part of one stage.

When run as a script, ``spark-submit corpus_pipeline.py DATA OUTPUT`` writes each stage's table to
``OUTPUT`` under the stage's name and resumes from those checkpoints after an interruption.

Edge cases: null, empty and short texts are dropped by the quality rules, and long texts are not
truncated. Duplicate rows and ids are deduplicated. Rows with a null id skip duplicate detection,
and a null source is treated as its own source. Extra columns are passed through regardless of
name, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from saltsieve.llm.mixing import mix_sources
from saltsieve.llm.near_duplicates import drop_near_duplicates
from saltsieve.llm.packing import pack_documents
from saltsieve.llm.quality import filter_by_quality
from saltsieve.llm.queries import MIX_CONFIG, PACKING_TOKENIZER
from saltsieve.llm.secret_scan import redact_secrets
from saltsieve.llm.support.tokens import TextEncoder
from saltsieve.llm.tables import read_corpus_table
from saltsieve.session import build_session
from saltsieve.storage import files
from saltsieve.storage.scratch import make_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. Upsampled copies keep the original id."""
    return mix_sources(docs, **MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per 4,096-token sequence, with its token ids, pieces and ``doc_ids``."""
    sequences = pack_documents(docs, TextEncoder.from_file(PACKING_TOKENIZER))
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory."""
    return _run_stages(spark, sf_dir, make_scratch_path(spark, "corpus"))


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run all stages, checkpointing each to a table in the shared directory ``output``.

    Tables are staged and then renamed once complete, and completed stages are skipped. An output
    directory created for a different input path or input size is rejected.
    """
    _claim_output_dir(spark, output, f"{sf_dir}/documents.parquet")
    return _run_stages(spark, sf_dir, output)


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="From raw documents to packed sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="shared folder for the table of each stage")
    args = parser.parse_args()
    with build_session() as spark:
        print(
            f"{run_with_checkpoints(spark, args.data, args.output).count()} sequences"
        )


def _run_stages(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{output}/{name}"
        if not files.exists(spark, table_path):
            staging_path = files.make_staging_path(table_path)
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.rename(spark, staging_path, table_path)
        docs = spark.read.parquet(table_path)
    return docs


def _claim_output_dir(spark: SparkSession, output: str, documents: str) -> None:
    manifest_path = f"{output}/_input.json"
    manifest = {
        "uri": files.get_qualified_uri(spark, documents),
        "size": files.size_in_bytes(spark, documents),
    }
    if not files.exists(spark, manifest_path) and not files.list_names(spark, output):
        files.write_json(spark, manifest_path, manifest)
    elif (
        not files.exists(spark, manifest_path)
        or files.read_json(spark, manifest_path) != manifest
    ):
        raise FileExistsError(
            f"{output} holds something other than the stages of {documents}"
        )


if __name__ == "__main__":
    main()
