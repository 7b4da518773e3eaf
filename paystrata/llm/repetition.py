"""Within-document repetition metrics, as column expressions that run in O(n log n) time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.llm.columns import array_sum, let

WINDOW_WORDS = 5


def count_duplicate_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        lines, lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank))
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by five-word windows that occur more than once, including first occurrences.

    Windows are compared by 64-bit hash, and most texts have no duplicates. For the rest, sorting makes equal windows
    adjacent, and each repeated window contributes the words up to the start of the next one, capped at five.
    """

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(sorted_windows, i - 1).window) | (
                entry.window == F.get(sorted_windows, i + 1).window
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            ),
            "int",
        )

    def count_from_hashes(hashes: Column) -> Column:
        sorted_windows = F.sort_array(
            F.transform(
                hashes, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
            )
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(sorted_windows, find_repeated_starts), count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > WINDOW_WORDS, let(_window_hashes(words), count_from_hashes)
    ).otherwise(0)


def _window_hashes(words: Column) -> Column:
    """Hash each five-word window by combining words into bigrams, bigrams into 4-grams, then overlapping 4-grams."""

    def hash_pairs(ngrams: Column, step: int) -> Column:
        def combine(values: Column) -> Column:
            left, right = (
                F.slice(values, start, F.size(values) - step) for start in (1, 1 + step)
            )
            return F.zip_with(left, right, lambda x, y: F.xxhash64(x, y))

        return let(ngrams, combine)

    return hash_pairs(hash_pairs(hash_pairs(words, 1), 2), 1)
