"""Five-stage pipeline from raw documents to training token ids. Each stage consumes the previous stage's full output.

Every stage takes a Spark session, the documents and the input table directory. All but the last preserve the
``documents`` schema. See the operators in ``wardflow.llm`` for how null, empty and duplicate rows are handled.
When an operator adds columns, the stage first packs the row into a struct so that no input column is overwritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from wardflow.llm import bpe, jaccard, language, mixing, substrings
from wardflow.llm.columns import WORD_PATTERN
from wardflow.llm.jobs import SOURCE_WEIGHTS, VOCABULARY_FILE, read_documents
from wardflow.storage.scratch import stage_to_parquet

# Random letters have a cosine similarity of about 0.02; texts below this threshold match no language profile.
MIN_LANGUAGE_SCORE = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled rows, drop texts that match none, and fill null ``lang`` values.

    Null texts and texts without letters are dropped. If no row is labelled, all rows are dropped.
    """
    packed = docs.select("text", struct("*").alias("row"))
    predictions = language.identify_languages(
        packed, language.fit_language_profiles(docs)
    )
    row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates, and deduplicate identical rows."""
    return jaccard.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and recompute ``n_chars``. Drop texts that lose all their words."""
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    deduplicated = substrings.remove_repeated_passages(packed)
    is_unchanged = size("removed_spans") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return (
        deduplicated.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
        .select(row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep their ``doc_id``."""
    return mixing.mix(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode every row, including duplicates. Null and empty texts produce no tokens."""
    encoded = bpe.encode(
        docs.select("doc_id", "lang", "source", "text"), bpe.read_ranks(VOCABULARY_FILE)
    )
    return encoded.drop("text").withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
