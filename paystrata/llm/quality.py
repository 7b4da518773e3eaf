"""Quality filtering: reject documents whose character or common-word distribution is atypical for their language.

Implemented entirely with DataFrame expressions. One scan finds each language's common words, and a second reduces
every document to a few counts and two histograms. Reference distributions and filter results use only those metrics.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import null_as_false
from paystrata.llm.columns import (
    array_sum,
    let,
    text_or_empty,
    with_column_evaluated_once,
    with_struct_fields,
    extract_words,
)
from paystrata.llm.repetition import count_duplicate_lines, count_repeated_words
from paystrata.operators.joins import lookup_join
from paystrata.operators.ranking import top_per_group
from paystrata.scratch import materialize

# Character histogram bins: uppercase letters, digits, prose punctuation and all other symbols. The bins for
# whitespace and for lowercase or uncased letters are derived separately.
_PROSE_PUNCTUATION = r"[\p{P}&&[^#*%&@_/\\{}]]"
CHARACTER_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    _PROSE_PUNCTUATION,
    rf"(?!{_PROSE_PUNCTUATION})[^\p{{L}}\p{{M}}\p{{N}}]",
)
SYMBOL_PATTERN = r"[#*$%&|<>]"

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class DivergenceThreshold:
    """A threshold on a histogram's Jensen-Shannon distance, which ranges from 0 to 1.

    Histograms of short texts are noisy, so two safeguards apply. Below `min_length` the check is skipped. Otherwise
    the squared threshold is increased by `slack` divided by the length, since sampling noise shrinks at that rate.
    """

    max_distance: float
    min_length: int
    slack: float

    def exceeded(self, distance: Column, length: Column) -> Column:
        """Return whether `distance` exceeds the threshold for a histogram of `length` items, or false if it is null."""
        max_squared_distance = self.max_distance**2 + F.try_divide(
            F.lit(self.slack), length
        )
        return null_as_false(
            (length >= self.min_length) & (distance**2 > max_squared_distance)
        )


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, and settings for fitting the reference distributions.

    A language's `common_words` are its short words with the highest document frequency, such as articles and
    prepositions. Its reference distribution takes each bin's median share over the distinct histograms of documents
    with at least `reference_min_words` words, which makes it robust to junk and heavy duplication. A language with
    fewer than `reference_min_documents` such histograms has no reference.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.15, min_length=100, slack=20.0
    )
    words: DivergenceThreshold = DivergenceThreshold(
        max_distance=0.18, min_length=30, slack=6.0
    )
    common_words: int = 16
    short_word_length: int = 5
    reference_min_words: int = 50
    reference_min_documents: int = 5
    guessed_languages: int = 8


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each full `text` against the reference distributions for its `lang`, fitted on all documents.

    Other input columns are ignored, and `doc_id` may be null or duplicated. Returns one row per input row:

    - `n_words`, `word_chars`, `n_symbols`, and `n_dup_lines` (non-blank lines that duplicate an earlier line).
    - `n_repeat_words`: the number of words in five-word windows that occur more than once in the text.
    - `base_failed`: too few words or too many repeated words. True for null or empty text.
    - `kept`: not `base_failed`, and neither distance exceeds its threshold.
    - `reference_lang`: `lang`, or if that is null, the major language whose common words occur most in the text.
    - `class_distance` and `word_distance`: null for an empty histogram or a language without a reference.
    """
    return _apply_quality_rules(docs, F.col("doc_id"), rules).withColumnRenamed(
        "carried", "doc_id"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, including duplicates, with all columns unchanged.

    Each row is materialized with its metrics, which avoids shuffling the text to join the results back.
    """
    return (
        _apply_quality_rules(docs, F.struct("*"), rules)
        .filter("kept")
        .select("carried.*")
    )


def jensen_shannon_distance(counts: Column, distribution: Column) -> Column:
    """Return the base-2 distance from a histogram to a distribution over the same bins, or null if it is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalize_counts(counts),
        distribution,
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(array_sum(terms, "double")) / 2)


def _normalize_counts(counts: Column) -> Column:
    return let(
        array_sum(counts, "double"),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )


def _apply_quality_rules(
    docs: DataFrame, passthrough: Column, rules: QualityRules
) -> DataFrame:
    """Return each row's metrics and filter result, preceded by `passthrough` as the `carried` column."""
    texts = docs.select(
        passthrough.alias("carried"), "lang", text_or_empty().alias("text")
    )
    metrics = materialize(
        _compute_metrics(texts, _build_vocabularies(texts, rules), rules),
        compression="zstd",
    )
    distances = [
        jensen_shannon_distance(
            F.col(f"{prefix}_counts"), F.col(f"{prefix}_shares")
        ).alias(f"{prefix}_distance")
        for prefix in ("class", "word")
    ]
    with_references = lookup_join(
        metrics,
        _build_reference_distributions(metrics, rules),
        ["reference_lang"],
        match_nulls=True,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_char_outlier = rules.characters.exceeded(
        F.col("class_distance"), array_sum(F.col("class_counts"))
    )
    is_word_outlier = rules.words.exceeded(F.col("word_distance"), n_words)
    return with_struct_fields(with_references, F.struct(*distances)).select(
        "carried",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~(base_failed | is_char_outlier | is_word_outlier)).alias("kept"),
        "reference_lang",
        "class_distance",
        "word_distance",
    )


def _extract_short_words(rules: QualityRules) -> Column:
    return F.regexp_extract_all(
        "text", F.lit(rf"(?<!\S)\S{{1,{rules.short_word_length}}}+(?!\S)"), 0
    )


def _build_vocabularies(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Build the candidate common-word vocabularies per `lang`: its own, or the largest languages' if it is null."""
    doc_words = texts.select(
        "lang", F.explode(F.array_distinct(_extract_short_words(rules))).alias("word")
    )
    top_words = top_per_group(
        doc_words.groupBy("lang", "word").count(),
        ["lang"],
        [F.desc("count"), "word"],
        rules.common_words,
        "rank",
    )
    vocabulary = F.struct("lang", F.sort_array(F.collect_list("word")).alias("words"))
    vocabularies = materialize(
        top_words.groupBy("lang").agg(
            vocabulary.alias("vocabulary"), F.sum("count").alias("uses")
        )
    )
    top_languages = vocabularies.orderBy(F.desc("uses"), "lang").limit(
        rules.guessed_languages
    )
    fallback_candidates = top_languages.agg(
        F.collect_list("vocabulary").alias("candidates")
    )
    lang_candidates = vocabularies.filter("lang IS NOT NULL").select(
        "lang", F.array("vocabulary").alias("candidates")
    )
    return materialize(
        lang_candidates.unionByName(fallback_candidates, allowMissingColumns=True)
    )


def _compute_metrics(
    texts: DataFrame, vocabularies: DataFrame, rules: QualityRules
) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    remaining_chars = F.col("unusual")
    df = with_column_evaluated_once(
        lookup_join(texts, vocabularies, ["lang"], match_nulls=True),
        "words",
        extract_words(text),
    )
    # Strip lowercase ASCII letters first, so the more expensive patterns scan only a small part of most texts.
    df = with_column_evaluated_once(
        df, "unusual", F.regexp_replace(F.concat_ws("", words), "[a-z]+", "")
    )
    counts = df.select(
        "carried",
        "lang",
        F.length(text).alias("characters"),
        F.size(words).alias("n_words"),
        F.length(F.concat_ws("", words)).alias("word_chars"),
        F.regexp_count(remaining_chars, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        count_duplicate_lines(text).alias("n_dup_lines"),
        count_repeated_words(words).alias("n_repeat_words"),
        F.array(
            *[
                F.regexp_count(remaining_chars, F.lit(pattern))
                for pattern in CHARACTER_CLASSES
            ]
        ).alias("marked"),
        let(
            _extract_short_words(rules),
            lambda short_words: _best_language_histogram(short_words, F.size(words)),
        ).alias("best"),
    )
    n_lowercase = F.col("word_chars") - array_sum(F.col("marked"), "int")
    return counts.select(
        "carried",
        *[F.col(name).cast("long") for name in COUNT_COLUMNS],
        F.coalesce("lang", "best.lang").alias("reference_lang"),
        F.concat(
            "marked", F.array(n_lowercase, F.col("characters") - F.col("word_chars"))
        ).alias("class_counts"),
        F.array_append("best.uses", F.col("best.others")).alias("word_counts"),
    )


def _best_language_histogram(short_words: Column, n_words: Column) -> Column:
    """Return common-word counts (`uses`) for the candidate `lang` with the fewest out-of-vocabulary words (`others`)."""

    def build_histogram(vocabulary: Column) -> Column:
        def to_struct(word_counts: Column) -> Column:
            oov_count = n_words - array_sum(word_counts, "int")
            return F.struct(
                oov_count.alias("others"),
                vocabulary.lang.alias("lang"),
                word_counts.alias("uses"),
            )

        return let(
            F.transform(
                vocabulary.words,
                lambda w: F.size(short_words) - F.size(F.array_remove(short_words, w)),
            ),
            to_struct,
        )

    return F.array_min(F.transform("candidates", build_histogram))


def _build_reference_distributions(
    metrics: DataFrame, rules: QualityRules
) -> DataFrame:
    def collect_distribution(histogram_index: int) -> Column:
        bins = F.collect_list(
            F.when(F.col("histogram") == histogram_index, F.struct("pos", "share"))
        )
        return _normalize_counts(F.sort_array(bins)["share"])

    return materialize(
        metrics.filter(F.col("n_words") >= rules.reference_min_words)
        .select(
            "reference_lang",
            F.posexplode(F.array("class_counts", "word_counts")).alias(
                "histogram", "counts"
            ),
        )
        .distinct()
        .select(
            "reference_lang",
            "histogram",
            F.posexplode(_normalize_counts(F.col("counts"))),
        )
        .groupBy("reference_lang", "histogram", "pos")
        # Round to limit the number of distinct values that the exact median keeps in memory.
        .agg(
            F.median(F.rint(F.col("col") * 10_000)).alias("share"),
            F.count("*").alias("support"),
        )
        .groupBy("reference_lang")
        .agg(
            collect_distribution(0).alias("class_shares"),
            collect_distribution(1).alias("word_shares"),
            F.min("support").alias("support"),
        )
        .filter(F.col("support") >= rules.reference_min_documents)
    )
