"""Toxicity scoring that is robust to obfuscated spellings.

Each text is first normalized by `deobfuscation`. A lexicon fitted on labelled documents then weights its words and
their stems, and logistic regression maps the top-k weights to a probability. Using top-k pooling instead of a sum or
a mean gives a few insults the same effect in a long text as in a short one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.batches import (
    list_array_to_matrix,
    dictionary_encode_words,
    matrix_to_list_array,
    to_list_array,
    offsets_to_parent_indices,
    make_text_udf,
)
from paystrata.llm.columns import with_struct_fields
from paystrata.llm.deobfuscation import CharacterModel, fit_character_model
from paystrata.llm.learning import SoftmaxRegression, fit_softmax, sample_labelled_texts
from paystrata.scratch import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7)
TOP_K_WORDS = 4
_NUM_FEATURES = TOP_K_WORDS + 1
# A term's weight is its log odds ratio minus this many standard errors, so rare, noisy terms get zero weight.
_SHRINKAGE = 1.5


@dataclass(frozen=True)
class Lexicon:
    """Terms (stems, or whole words with a trailing space) and their toxic and clean document frequencies."""

    terms: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    toxic_total: int
    clean_total: int

    def weights(self, without: int | None = None) -> np.ndarray:
        """Return each term's weight, optionally leaving one example with the label `without` out of its count."""
        toxic = np.maximum(self.toxic - (without == 1), 0)
        clean = np.maximum(self.clean - (without == 0), 0)
        contingency = (
            np.stack([toxic, self.clean_total - clean, clean, self.toxic_total - toxic])
            + 0.5
        )
        log_odds_ratio = np.log(
            contingency[0] * contingency[1] / (contingency[2] * contingency[3])
        )
        return np.maximum(
            log_odds_ratio - _SHRINKAGE * np.sqrt((1 / contingency).sum(axis=0)), 0
        )

    def features(self, restored: pa.Array, without: int | None = None) -> np.ndarray:
        """Return the top-k weights of each text's distinct words, followed by log1p of its distinct word count."""
        vocabulary, doc_indices, codes = _distinct_words(restored)
        term_indices = (
            pc.index_in(_extract_terms(vocabulary), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        weights = (
            np.append(self.weights(without), 0)[term_indices]
            .reshape(len(STEM_LENGTHS) + 1, -1)
            .max(axis=0)[codes]
        )
        features = np.zeros((len(restored), _NUM_FEATURES))
        features[:, -1] = np.log1p(np.bincount(doc_indices, minlength=len(restored)))
        doc_indices = doc_indices[weights > 0]
        weights = weights[weights > 0]
        weights = weights[np.lexsort((-weights, doc_indices))]
        ranks = np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
        is_top_k = ranks < TOP_K_WORDS
        features[doc_indices[is_top_k], ranks[is_top_k]] = weights[is_top_k]
        return features


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Its size is bounded by the character model and the lexicon's `max_terms`."""

    characters: CharacterModel
    lexicon: Lexicon
    calibration: SoftmaxRegression

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a struct per text with its `restored` spelling, toxicity `score` and `predicted` label."""
        restored = self.characters.restore(texts)
        features = self.lexicon.features(restored)
        scores = self.calibration.probabilities(features)[:, 1] * (features[:, -1] > 0)
        fields = [restored, scores, (scores >= 0.5).astype(np.int32)]
        return pa.StructArray.from_arrays(fields, ["restored", "score", "predicted"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit the character model on all texts, and the lexicon and regression on up to `max_examples` labelled rows.

    `labels` has `doc_id` and `toxic`. Labels other than 0 and 1 are ignored, and duplicate texts count once. The
    lexicon keeps the `max_terms` terms most associated with toxic examples. With no examples, every score is near 0.
    """
    character_model = fit_character_model(docs)
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    restore_udf = make_text_udf(character_model.restore, "string")
    examples = materialize(
        sample_labelled_texts(docs, valid_labels, "toxic", max_examples).withColumn(
            "text", restore_udf("text")
        )
    )
    lexicon = _fit_lexicon(examples, max_terms)

    def compute_leave_one_out_features(restored: pa.Array, label: pa.Array) -> pa.Array:
        """Compute each example's features without its own counts, as for unseen text, to avoid target leakage."""
        toxic_features = lexicon.features(restored, without=1)
        clean_features = lexicon.features(restored, without=0)
        return matrix_to_list_array(
            np.where(label.to_numpy()[:, None] == 1, toxic_features, clean_features)
        )

    features_col = make_text_udf(compute_leave_one_out_features, "array<double>")(
        "text", "label"
    ).alias("features")
    table = (
        examples.select(
            "label", F.xxhash64("text", "label").alias("order"), features_col
        )
        .toArrow()
        .sort_by("order")
    )
    if not len(table):
        return ToxicityModel(
            character_model,
            lexicon,
            fit_softmax(np.zeros((1, _NUM_FEATURES)), np.eye(2)[:1], 1e-4),
        )
    targets = np.eye(2)[table["label"].to_numpy()]
    return ToxicityModel(
        character_model,
        lexicon,
        fit_softmax(
            list_array_to_matrix(table["features"], _NUM_FEATURES), targets, 1e-4
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns `restored`, `score` (0 to 1) and `predicted` (1 if the score is at least 0.5).

    Scores depend only on the full `text`, so ids may be null and duplicate rows get the same score.
    A null text, or one without letters, scores 0. No shuffle is needed.
    """
    return with_struct_fields(
        docs,
        make_text_udf(
            model.score, "struct<restored: string, score: double, predicted: int>"
        )("text"),
    )


def _fit_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    label_counts = dict(examples.groupBy("label").count().collect())
    toxic_total = label_counts.get(1, 0)
    clean_total = label_counts.get(0, 0)
    toxic, clean = F.col("toxic"), F.col("clean")
    association_score = (toxic * clean_total - clean * toxic_total) / F.sqrt(
        toxic + clean
    )
    table = (
        examples.select(
            "label",
            F.explode(make_text_udf(_distinct_terms, "array<string>")("text")).alias(
                "term"
            ),
        )
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter((toxic > 1) & (association_score > 0))
        .orderBy(association_score.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    return Lexicon(
        table["term"].combine_chunks(),
        table["toxic"].to_numpy(),
        table["clean"].to_numpy(),
        toxic_total,
        clean_total,
    )


def _distinct_pairs(
    doc_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices << 32 | codes)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _distinct_words(restored: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize on non-letters and return the vocabulary and the sorted, distinct (document index, word code) pairs."""
    words = dictionary_encode_words(
        pc.replace_substring_regex(restored, r"[^\pL\pM ]+", " ")
    )
    return words.vocabulary, *_distinct_pairs(
        offsets_to_parent_indices(words.offsets), words.codes
    )


def _extract_terms(words: pa.Array) -> pa.Array:
    """Return all words with a trailing space, followed by their prefixes for each length in `STEM_LENGTHS`."""
    padded = pc.binary_join_element_wise(words, "", " ")
    return pa.concat_arrays(
        [
            padded,
            *(pc.utf8_slice_codeunits(padded, 0, length) for length in STEM_LENGTHS),
        ]
    )


def _distinct_terms(restored: pa.Array) -> pa.Array:
    vocabulary, doc_indices, codes = _distinct_words(restored)
    terms = _extract_terms(vocabulary).dictionary_encode()
    term_codes = terms.indices.to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)[:, codes]
    doc_indices, codes = _distinct_pairs(
        np.tile(doc_indices, len(term_codes)), term_codes.ravel()
    )
    return to_list_array(
        np.searchsorted(doc_indices, np.arange(len(restored) + 1)),
        terms.dictionary.take(codes),
    )
