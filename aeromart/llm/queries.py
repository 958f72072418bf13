"""Corpus queries that run each operator on a full input table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from aeromart.llm import (
    exact_dedup,
    language_id,
    mixing,
    packing,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    top_k,
    toxicity,
)
from aeromart.llm.rows import with_row_number, text_bytes
from aeromart.sources.readers import input_path
from aeromart.sources.scratch import scratch_path

NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 2048
MIX_BLOCK_DOCS = 4
MIN_REPEAT_BYTES = 200
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
EMBEDDING_SCALE = 64
QUERY_ID_STEP = 20
NUM_NEIGHBOURS = 20
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the table at ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(input_path(data_dir, table_name))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards; ``slot`` is the position within the shard.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard requires a
    new shard map version, so the new assignment can't be derived from the id.
    """
    docs = read_corpus_table(spark, data_dir)
    map_dir = scratch_path(spark, "slot-maps")
    sharding.save_shard_map(spark, sharding.plan_shards(docs, NUM_SHARDS), map_dir)
    shard_map = sharding.load_shard_map(spark, map_dir)
    manifest = sharding.assign_shards(docs, shard_map).select(
        "doc_id",
        "size",
        crc32(text_bytes()).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return with_row_number(
        manifest, ["shard"], ["virtual_slot", "doc_id", "text_crc32"], "slot"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(shard_map.version).alias("map_version"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return build_packing_manifest(read_corpus_table(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_TOKENS
    ).select(
        "doc_id", "start", "length", crc32("token_ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a data mix that caps each source's weight at twice the mean."""
    docs = read_corpus_table(spark, data_dir)
    return mixing.schedule_mix(
        docs, mixing.plan_capped_mix(docs, block_docs=MIX_BLOCK_DOCS)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern findings, plus all ``spans``."""
    pattern_kinds = [pattern.kind for pattern in secret_scan.PATTERNS]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return secret_scan.scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        sha2(format_spans(filter_findings(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text."""
    return exact_dedup.find_exact_duplicates(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing duplicate substrings of at least 200 bytes."""
    return substring_dedup.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its cluster's smallest id (Hamming threshold of 4)."""
    docs = read_corpus_table(spark, data_dir)
    clusters = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of five folds ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(0, of=5)
    model = language_id.fit_language_model(docs.filter(~is_held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth vector by quantised inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", top_k.quantize(col("embedding"), EMBEDDING_SCALE).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return top_k.top_k_inner_products(queries, vectors, NUM_NEIGHBOURS)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and evidence, with one of three folds ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "evidence",
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~_in_fold(1, of=3)))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids are held out in every fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % of == fold, lit(True))
