"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are written to Parquet and read back, so
losing an executor recomputes at most part of one stage. All stages but the last return rows of
``documents`` unchanged, including any extra columns.

Null text is treated as empty, so one empty document reaches the output as a single end-of-document
token. Duplicate rows are reduced to one. Null IDs and sources are preserved, and an empty table
produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aeromart.llm import exact_dedup, mixing, queries, simhash, toxicity
from aeromart.llm.batches import limit_arrow_batch_size
from aeromart.llm.rows import tag_rows_by_position
from aeromart.sources.scratch import scratch_path, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as likely toxic based on their nearest labelled neighbours."""
    limit_arrow_batch_size(spark)
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest ID."""
    limit_arrow_batch_size(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest ID in each connected component."""
    limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each at twice the mean source size."""
    return mixing.mix_sources(
        docs, mixing.plan_capped_mix(docs, block_docs=queries.MIX_BLOCK_DOCS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences in mixing order, returning one row per document segment."""
    limit_arrow_batch_size(spark)
    manifest_df = queries.build_packing_manifest(tag_rows_by_position(docs, "text"))
    return manifest_df.withColumn("doc_id", col("doc_id.doc_id"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing manifest."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
