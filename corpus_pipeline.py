"""Prepare training tokens from raw documents: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import recipe
from paystrata.llm.bpe import BytePairCodec, encode_texts
from paystrata.llm.corpus import Corpus, configure_for_text
from paystrata.llm.mixing import mix_documents
from paystrata.llm.pii import redact_pii
from paystrata.llm.quality import drop_low_quality
from paystrata.llm.simhash import drop_near_duplicates
from paystrata.scratch import IterationCheckpointer, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, empty, too short, repetitive or atypical for its language."""
    configure_for_text(spark)
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Rows with a null id are all kept."""
    configure_for_text(spark)
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null text stays null."""
    configure_for_text(spark)
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample domains to their target weights, without replacement. Keep all rows if there are no labels."""
    return mix_documents(
        docs, recipe.fit_training_mixture(docs, Corpus(spark, data_dir).labels())
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `lang`, `source`, `n_tokens` and `token_ids`. Null text has no tokens."""
    configure_for_text(spark)
    encoded = encode_texts(docs, BytePairCodec.load())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("domain_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = Corpus(spark, sf_dir).documents()
    checkpointer = IterationCheckpointer(spark, compression="zstd")
    for _, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
