"""PII detection and redaction using regex matching, checksum validation and context-word scoring.

All logic is built from column expressions on a single text, so it needs no shuffle and no Python on the executors.
The patterns are possessive and anchored to the start of a run, which avoids deep JVM recursion and quadratic
backtracking on very long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.llm.columns import (
    array_sum,
    let,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35
THRESHOLD = 0.5

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "sku",
    "tracking",
    "commit",
    "checksum",
)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        array_sum(F.transform(_digit_values(F.reverse(digits)), weight_digit)) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Check whether an IBAN, given without spaces, has a valid mod-97 checksum."""

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _digit_values(digits: Column) -> Column:
    return F.transform(F.split(digits, ""), lambda digit: F.ascii(digit) - ord("0"))


def _is_ip_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _make_card_validator(min_digits: int) -> Callable[[Column], Column]:
    return lambda match: let(
        _extract_digits(match),
        lambda digits: F.length(digits).between(min_digits, 19) & passes_luhn(digits),
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    return let(
        F.replace(match, F.lit(" ")),
        lambda iban: F.length(iban).between(15, 34) & passes_mod_97(iban),
    )


def _is_routing_number(match: Column) -> Column:
    products = F.zip_with(
        _digit_values(match), F.lit([3, 7, 1] * 3), lambda digit, weight: digit * weight
    )
    return array_sum(products) % 10 == 0


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    A match of `pattern` that passes `valid` gets the base `score`. Nearby `context` words raise it, and negative
    context words lower it. Spans from a `certain` recognizer are kept regardless of score. Only texts containing a
    digit or an at sign are searched, unless `anywhere` is set.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    valid: Callable[[Column], Column] | None = None
    certain: bool = False
    anywhere: bool = False


_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_OPEN = r"(?<![A-Za-z0-9])"
_CLOSE = r"(?![A-Za-z0-9])"
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_WORDS = ("iban", "bank", "account", "transfer", "konto", "compte", "cuenta")

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        ("email", "mail", "contact", "courriel", "correo"),
        certain=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        ("ip", "address", "host"),
        _is_ip_address,
        certain=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.7,
        _CARD_WORDS,
        _make_card_validator(16),
        certain=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.6,
        _PHONE_WORDS,
        _is_phone,
        certain=True,
    ),
)

# `pan` and `tel` cover card and phone numbers that the base patterns miss: short ones, or those next to other digits.
RECOGNIZERS = BASE_RECOGNIZERS + (
    Recognizer(
        "pan",
        _OPEN + r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}" + _CLOSE,
        0.6,
        _CARD_WORDS,
        _make_card_validator(16),
    ),
    Recognizer(
        "pan",
        _OPEN + r"[0-9]{4}([ -]?)[0-9]{6}\1[0-9]{3,5}" + _CLOSE,
        0.3,
        _CARD_WORDS,
        _make_card_validator(13),
    ),
    Recognizer(
        "tel",
        _OPEN
        + r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        + _CLOSE,
        0.5,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        _OPEN
        + r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)"
        + _CLOSE,
        0.85,
        _BANK_WORDS,
        _is_iban,
    ),
    Recognizer(
        "routing",
        _OPEN + "[0-9]{9}" + _CLOSE,
        0.2,
        ("routing", "aba", "bank"),
        _is_routing_number,
    ),
    Recognizer(
        "ssn",
        _OPEN + "(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}" + _CLOSE,
        0.5,
        ("ssn", "social security"),
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        0.2,
        ("token", "key", "secret", "password", "bearer"),
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add or replace `spans` (`kind`, `start`, `end`, `score`), sorted by kind in recognizer order, then by start.

    Offsets are 0-based code points with an exclusive end. Each recognizer finds the leftmost non-overlapping matches,
    and substrings of a match that fails validation are not retried. Unless its recognizer is `certain`, a span is
    dropped if it scores below `threshold` or is nested in another span. Null or empty text has no spans. Each row is
    searched independently and in full, so ids may be null or duplicated.
    """
    kinds = F.lit(list(dict.fromkeys(recognizer.kind for recognizer in recognizers)))

    def add_sort_key(span: Column) -> Column:
        output_span = F.struct(
            *[span[field].alias(field) for field in ("kind", "start", "end", "score")]
        )
        return F.struct(
            F.array_position(kinds, span.kind).alias("place"),
            output_span.alias("found"),
        )

    spans = F.sort_array(
        F.transform(
            _detect_spans(text_or_empty(), recognizers, threshold), add_sort_key
        )
    )["found"]
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace the spans that `detect_pii` finds in `text` with placeholders such as `[EMAIL]`.

    Overlapping spans share the first span's placeholder. Null text stays null, and all other columns are unchanged.
    """
    text = F.col("text")

    def replace_spans(spans: Column, max_ends: Column, chars: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(chars, start + 1, end - start))

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(
                span.start >= prev_end,
                F.concat(slice_text(prev_end, span.start), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, render_segment),
            slice_text(F.array_max(max_ends), F.size(chars)),
        )

    def redact(spans: Column) -> Column:
        redacted_text = let(
            _running_max_end(spans),
            lambda max_ends: let(
                F.split(text, ""), lambda chars: replace_spans(spans, max_ends, chars)
            ),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(text)

    return with_struct_fields(
        docs,
        F.struct(
            let(_detect_spans(text_or_empty(), recognizers, threshold), redact).alias(
                "text"
            )
        ),
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], threshold: float
) -> Column:
    """Return all accepted spans sorted by start, with ties going to longer spans, then to `certain` ones."""

    def find_candidates(passes_prefilter: Column) -> Column:
        span_arrays = [
            F.when(
                passes_prefilter | F.lit(recognizer.anywhere),
                _find_matches(text, recognizer),
            )
            for recognizer in recognizers
        ]
        valid_spans = F.flatten(F.array_compact(F.array(*span_arrays)))
        return F.sort_array(
            F.filter(
                valid_spans, lambda span: ~span.doubtful | (span.score >= threshold)
            )
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: ~span.doubtful
                | (i == 0)
                | (span.end > F.get(max_ends, i - 1)),
            )

        return let(_running_max_end(spans), filter_by_max_end)

    return let(let(text.rlike("[0-9@]"), find_candidates), drop_nested_spans)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], F.greatest)


def _find_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return a recognizer's valid spans, or null if nothing matches. Gaps between matches give offsets and context."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = F.get(matches, i)
            context_size = F.lit(CONTEXT_CHARACTERS)
            context_window = F.concat_ws(
                " ",
                F.right(F.get(gaps, i), context_size),
                F.left(F.get(gaps, i + 1), context_size),
            )
            span = F.struct(
                (end - F.length(match)).alias("start"),
                (-F.length(match)).alias("shortness"),
                F.lit(not recognizer.certain).alias("doubtful"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                let(
                    context_window, lambda context: _score_match(context, recognizer)
                ).alias("score"),
            )
            return F.when(recognizer.valid(match), span) if recognizer.valid else span

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(F.get(gaps, i)) + F.length(match)
        )
        return F.array_compact(
            F.transform(prefix_scan(segment_lengths, lambda a, b: a + b), build_span)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        ),
    )


def _score_match(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        alternation = "|".join(rf"\Q{word}\E" for word in words)
        return (
            context.rlike(rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})").cast("int")
            if words
            else F.lit(0)
        )

    adjusted_score = recognizer.score + CONTEXT_WEIGHT * (
        contains_any(recognizer.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), adjusted_score)), 2)
