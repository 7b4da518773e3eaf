"""Queries that run each corpus operator over its full table with production settings.

Where the output would be as large as the text, a query returns a digest instead, so runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paystrata.llm import recipe
from paystrata.llm.bpe import BytePairCodec, decode_ids, encode_texts
from paystrata.llm.columns import text_or_empty
from paystrata.llm.corpus import Corpus
from paystrata.llm.mixing import add_sampling_rates
from paystrata.llm.neighbours import build_index
from paystrata.llm.pii import BASE_RECOGNIZERS, detect_pii
from paystrata.llm.quality import evaluate_quality
from paystrata.llm.sharding import ConsistentHashRing, write_shards
from paystrata.llm.simhash import group_near_duplicates
from paystrata.llm.substrings import remove_repeated_passages
from paystrata.llm.toxicity import fit_toxicity, score_toxicity
from paystrata.scratch import create_scratch_dir


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, language reference distances and `kept` flag."""
    return evaluate_quality(Corpus(spark, data_dir).documents())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        Corpus(spark, data_dir).documents(), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate for the target domain weights and sampled copy count."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    posteriors = [
        F.coalesce(F.col("posteriors")[name], F.lit(0.0)).alias(f"p_{name}")
        for name in recipe.DOMAIN_WEIGHTS
    ]
    with_rates = add_sampling_rates(
        docs, recipe.fit_training_mixture(docs, corpus.labels())
    )
    return with_rates.select(
        "doc_id", "source", "n_tokens", "rate", "copies", *posteriors
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(
        Corpus(spark, data_dir).documents(),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = Corpus(spark, data_dir).embeddings()
    return build_index(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's email, IP, card and phone spans, plus all PII spans as a string."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return detect_pii(Corpus(spark, data_dir).documents()).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A fifth of the ids is held out of training for evaluation."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents()
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity(docs, corpus.labels().filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = BytePairCodec.load()
    return decode_ids(
        encode_texts(Corpus(spark, data_dir).documents(), codec), codec
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards balanced by row count, and return each document's shard and slot.

    `law` names the balancing criterion. With bounded loads the key alone does not determine the shard, so
    `grown_shard`, the predicted shard on a larger ring, is always null.
    """
    sharded = write_shards(
        Corpus(spark, data_dir).documents(),
        ConsistentHashRing(shards=8),
        f"{create_scratch_dir(spark, 'shards')}/documents",
    )
    return sharded.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
