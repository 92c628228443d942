"""Corpus job entry points. Each applies one operator to a full table and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from wardflow.functions.projection import with_columns_evaluated_once
from wardflow.llm import (
    bpe,
    embeddings,
    jaccard,
    language,
    licenses,
    mixing,
    quality,
    sharding,
    substrings,
    suffixes,
)
from wardflow.llm.anchors import total_span_length
from wardflow.llm.columns import count_matches, to_utf8, extract_words
from wardflow.llm.license_templates import BASE_PHRASES
from wardflow.sources.tables import table_path
from wardflow.storage.scratch import stage_to_parquet

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 8
# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = substrings.remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_removed = total_span_length("removed_spans")
    return with_columns_evaluated_once(deduplicated, kept=extract_words("text")).select(
        "doc_id",
        (size("kept") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return jaccard.cluster_by_jaccard(read_documents(spark, data_dir))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 or more bytes that appear in an earlier document, and hash the remaining bytes."""
    deduplicated = suffixes.remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        length(to_utf8("text")).cast("long").alias("n_bytes"),
        total_span_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.9, marking each cluster's minimum id as kept."""
    return embeddings.cluster_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """BPE-encode and decode each text, returning hashes of the token ids and the decoded bytes."""
    ranks = bpe.read_ranks(VOCABULARY_FILE, tokenizer_dir)
    encoded = bpe.encode(
        read_documents(spark, data_dir).select("doc_id", "text"), ranks
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if the shard count grew by one."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (length(to_utf8("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.assign_shards(doc_stats, NUM_SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mixture the same size as the corpus, with source weights cycling through 1, 2 and 3."""
    doc_sizes = stage_to_parquet(
        read_documents(spark, data_dir).select(
            "doc_id", "source", count_matches("text").alias("size")
        )
    )
    mix_plan = mixing.with_copies(doc_sizes, SOURCE_WEIGHTS, col("size"))
    sampled_size = col("size") * col("copies")
    return mix_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "source",
        "copies",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit language profiles on a 75% training split and predict the language of every document."""
    is_held_out = crc32(to_utf8(col("doc_id").cast("string"))) % 4 == 2
    documents = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    profiles = language.fit_language_profiles(documents.filter(~col("held_out")))
    return language.identify_languages(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes. Base columns cover the three common license names."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cascade of prose quality rules to each document and report the result with its signal counts."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    signal_exprs = quality.compute_text_signals("text", col("words"))

    def with_signals(df: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(df, words=extract_words("text")).withColumns(
            signal_exprs
        )

    # Signals are output for every document anyway, so the rules reuse those columns instead of recomputing them.
    signals = {name: col(name) for name in signal_exprs}
    rules = quality.build_prose_rules("text", signals)
    sample = with_signals(quality.sample_documents(documents))
    evaluated = quality.apply_rules(with_signals(documents), rules, sample)
    base_failed = greatest(*quality.build_base_rules(signals).values())
    return evaluated.select(
        "doc_id", *signal_exprs, base_failed.alias("base_failed"), "kept"
    )
