"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns what the next one starts
from. All stages but the last return documents with all their columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import language_id, ngram_join, packing, secret_scan, substring_dedup
from trafficlens.session import new_run_dir


def _count_anew(docs: DataFrame) -> DataFrame:
    """Texts have changed, so their lengths have, too."""
    return docs.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the labelled documents are in."""
    return language_id.keep_known_languages(docs, language_id.fit_languages(docs.filter(~language_id.is_held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_join.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document holds."""
    return _count_anew(substring_dedup.remove_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in the place of passwords, keys and tokens."""
    return _count_anew(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written to the shared folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
