"""Test helpers for generating synthetic text and small document DataFrames."""

import random
import re
from collections.abc import Iterable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

# Language code -> (stop words, syllables used to generate all other words).
LANGUAGES = {
    "en": (
        "the of and to a in is that it for was on with as be by",
        "th er an re nd ing ble st ou wh",
    ),
    "de": (
        "der die und in den von zu das mit sich des auf für ist im dem",
        "sch ung keit ü ß pf ge ber ach ö",
    ),
}


def generate_text(seed: int, length: int, lang: str = "en") -> str:
    """Generate `length` random words grouped into sentences. About a third are stop words."""
    rng, (stop_words, syllables) = random.Random(seed), map(str.split, LANGUAGES[lang])
    tokens = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(length)
    ]
    return " ".join(
        " ".join(tokens[i : i + 12]).capitalize() + "." for i in range(0, length, 12)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, lang) tuples."""
    records = [
        (doc_id, text, (*lang, "en")[0], "web", len(text or ""))
        for doc_id, text, *lang in rows
    ]
    return spark.createDataFrame(
        records, "doc_id long, text string, lang string, source string, n_chars long"
    ).coalesce(2)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()
