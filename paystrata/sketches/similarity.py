"""Jaccard similarity join on accounts' merchant sets, without an all-pairs comparison.

Candidates come from prefix filtering (Xiao et al., WWW 2008): with merchants sorted by ascending frequency, two
similar sets must have overlapping prefixes. Frequent merchants sort last, so they generate no candidates. A
small bitmap of each set (Sandes et al., 2017) then prunes nearly all false positives inside the join, and the
rest are verified exactly. Neither filter has false negatives, and no account's set is ever collected into one row.

Identical sets are deduplicated before the search. When a prefix merchant is itself a hot key, small sets must also
share a second merchant to become candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.functions.logic import present
from paystrata.operators.joins import lookup_join
from paystrata.operators.running import with_row_number
from paystrata.scratch import materialize

_BITMAP_WORDS = [f"bits{index}" for index in range(4)]

# Accounts sharing a prefix merchant are split into tiles of about this size to spread comparisons across tasks.
_TILE_SIZE = 2000

# The number of two-merchant keys is quadratic in set size, so larger sets use single-merchant keys.
_SMALL_SET_THRESHOLD = 64


def find_similar_accounts(
    payments: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    min_merchants: int = 8,
    tile_size: int = _TILE_SIZE,
) -> DataFrame:
    """Return account pairs with at least `min_merchants` each and a Jaccard `similarity` of at least `threshold`."""
    id_columns = ("account_id", "merchant_id")
    visits = materialize(
        payments.select(*id_columns).filter(present(*id_columns)).distinct()
    )
    members = _group_identical_sets(visits, min_merchants)
    representatives = members.filter("account_id = leader")
    pairs = _find_similar_sets(
        materialize(lookup_join(visits, representatives, ["account_id"], "left_semi")),
        threshold,
        tile_size,
    )
    self_pairs = (
        members.filter("account_id != leader")
        .selectExpr("leader", "leader", "size", "1D")
        .distinct()
    )
    pairs = pairs.union(self_pairs)
    for side in ("a", "b"):
        pairs = pairs.join(
            members.selectExpr(f"leader AS account_{side}", f"account_id AS {side}"),
            f"account_{side}",
        )
    return pairs.filter("account_a != account_b OR a < b").selectExpr(
        "least(a, b) AS account_a",
        "greatest(a, b) AS account_b",
        "shared_merchants",
        "similarity",
    )


def _group_identical_sets(visits: DataFrame, min_merchants: int) -> DataFrame:
    """Return each eligible account with its set `size` and `leader`, the smallest account ID with the same set."""
    digest = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "merchant_id")) for seed in range(2)]
    )
    merchant_sets = visits.groupBy("account_id").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    merchant_sets = merchant_sets.filter(F.col("size") >= min_merchants)
    representatives = merchant_sets.groupBy("digest").agg(
        F.min("account_id").alias("leader")
    )
    return materialize(
        lookup_join(merchant_sets, representatives, ["digest"]).drop("digest")
    )


def _find_similar_sets(
    visits: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    candidates = _generate_candidate_pairs(
        _build_blocking_keys(_build_prefixes(visits, threshold), threshold, tile_size),
        threshold,
        tile_size,
    )
    visits_a = lookup_join(
        visits.withColumnRenamed("account_id", "account_a"),
        candidates,
        ["account_a"],
        "inner",
    )
    overlap = F.col("shared_merchants")
    union_size = F.col("total_size") - F.col("shared_merchants")
    return (
        visits_a.join(
            visits.withColumnRenamed("account_id", "account_b"),
            ["account_b", "merchant_id"],
            "left_semi",
        )
        .groupBy("account_a", "account_b", "total_size")
        .agg(F.count("*").alias("shared_merchants"))
        .filter(_meets_threshold(overlap, F.col("total_size"), threshold))
        .select(
            "account_a",
            "account_b",
            overlap,
            (overlap / union_size).alias("similarity"),
        )
    )


def _meets_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check the Jaccard threshold using integer arithmetic. `total_size` is the sum of the two set sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _build_prefixes(visits: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each account's prefix plus the next merchant, with set `size`, bitmap and suffix length (`left`)."""
    bit_position = f"pmod(xxhash64(merchant_id), {64 * len(_BITMAP_WORDS)})"
    bitmap = [
        F.expr(
            f"bit_xor(if({bit_position} div 64 = {index}, shiftleft(1L, int({bit_position} % 64)), 0L))"
        ).alias(word)
        for index, word in enumerate(_BITMAP_WORDS)
    ]
    merchant_sets = visits.groupBy("account_id").agg(
        F.count("*").alias("size"), *bitmap
    )
    merchant_counts = visits.groupBy("merchant_id").agg(F.count("*").alias("visitors"))
    visits_with_counts = lookup_join(visits, merchant_counts, ["merchant_id"])
    ranked_visits = with_row_number(
        visits_with_counts, ["account_id"], ["visitors", "merchant_id"], "place"
    )
    return materialize(
        lookup_join(
            ranked_visits.filter("visitors > 1"), merchant_sets, ["account_id"], "inner"
        )
        .withColumn("left", F.col("size") - F.col("place") + 1)
        .filter(
            (F.col("left") + 1) * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .select(
            "merchant_id",
            F.struct("size", "account_id", "left", *_BITMAP_WORDS).alias("entry"),
        )
    )


def _build_blocking_keys(
    prefixes: DataFrame, threshold: Fraction, hot_key_threshold: int
) -> DataFrame:
    """Build each entry's blocking keys from a prefix merchant, paired with a later merchant if it is a hot key.

    The second merchant shared by two similar sets is at most one position past their prefixes. Sets that may match
    a set too large for composite keys, or are small enough to match on one merchant, also keep the single key.
    """
    size, (numerator, denominator) = F.col("entry.size"), threshold.as_integer_ratio()
    prefix_entries = prefixes.filter(
        F.col("entry.left") * denominator >= size * numerator
    )
    prefix_entries = lookup_join(
        prefix_entries,
        prefix_entries.groupBy("merchant_id").agg(
            (F.count("*") > hot_key_threshold).alias("crowded")
        ),
        ["merchant_id"],
    )
    single_key_entries = prefix_entries.filter(
        ~F.col("crowded")
        | (size > _SMALL_SET_THRESHOLD)
        | (size * numerator <= denominator)
    )
    can_match_small_set = size * numerator <= _SMALL_SET_THRESHOLD * denominator
    second_merchants = prefixes.filter(can_match_small_set).selectExpr(
        "entry.account_id", "entry.left AS later", "merchant_id AS second"
    )
    hot_key_entries = prefix_entries.filter(F.col("crowded") & can_match_small_set)
    merchant_pairs = hot_key_entries.select("*", "entry.account_id").join(
        second_merchants, "account_id"
    )
    return materialize(
        single_key_entries.select(
            F.xxhash64("merchant_id").alias("key"), "entry"
        ).union(
            merchant_pairs.filter("later < entry.left").select(
                F.xxhash64("merchant_id", "second"), "entry"
            )
        )
    )


def _generate_candidate_pairs(
    keyed_entries: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    tile_counts = keyed_entries.groupBy("key").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled_entries = lookup_join(keyed_entries, tile_counts, ["key"]).select(
        "key",
        F.pmod(F.xxhash64("entry.account_id"), "tiles").alias("own_tile"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("any_tile"),
        "entry",
    )
    a, b = F.col("a"), F.col("b")
    total_size = a["size"] + b["size"]
    # Each differing bit implies at least one merchant in the symmetric difference.
    hamming_distance = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in _BITMAP_WORDS
    )
    max_overlap = F.least(
        a["left"], b["left"], F.shiftright(total_size - hamming_distance, 1)
    )
    ids = (a["account_id"], b["account_id"])
    # The smaller set in a pair must share a larger fraction of its merchants, so a shorter prefix is sufficient.
    smaller_sets = tiled_entries.toDF("key", "tile_a", "tile_b", "a").filter(
        _meets_threshold(a["left"], 2 * a["size"], threshold)
    )
    return (
        smaller_sets.join(
            tiled_entries.toDF("key", "tile_b", "tile_a", "b"),
            ["key", "tile_a", "tile_b"],
        )
        .filter((a < b) & _meets_threshold(max_overlap, total_size, threshold))
        .select(
            F.least(*ids).alias("account_a"),
            F.greatest(*ids).alias("account_b"),
            total_size.alias("total_size"),
        )
        .distinct()
    )
