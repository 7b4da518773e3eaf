"""Training corpus settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.llm.mixing import Mixture, fit_domain_classifier, fit_mixture

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2

# Target share of tokens per domain. High-quality text has one domain per language; junk covers all languages.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.19, "fr": 0.19, "es": 0.12, "junk": 0.0}


def fit_training_mixture(docs: DataFrame, labels: DataFrame) -> Mixture:
    """Fit the largest mixture that matches `DOMAIN_WEIGHTS` without repeating a document.

    The domain classifier is trained on the documents that have a `quality` label in `labels`.
    """
    domain = F.when(F.col("quality") == 0, "junk").when(
        F.col("quality") == 1, F.col("lang")
    )
    labelled_docs = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    classifier = fit_domain_classifier(
        docs, labelled_docs.select("doc_id", domain.alias("domain"))
    )
    return fit_mixture(docs, classifier, DOMAIN_WEIGHTS, max_rate=1.0)
