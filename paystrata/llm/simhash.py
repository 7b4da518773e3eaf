"""Near-duplicate detection: group documents whose SimHash fingerprints are within a small Hamming distance."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paystrata.graph.components import connected_components
from paystrata.llm.batches import make_text_udf
from paystrata.llm.pigeonring import find_hamming_edges
from paystrata.operators.joins import lookup_join
from paystrata.operators.ranking import top_per_group
from paystrata.scratch import materialize

SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than `shingle_words`
    is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    return make_text_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )(text)


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, so all blank texts form one group.
    Fingerprints are deduplicated first, so exact copies add no search cost. Duplicate input rows are preserved in the
    output. Rows with a null id create no edges and have a null component.
    """
    fingerprints = materialize(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_fingerprints = materialize(
        fingerprints.filter("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    )
    labels = distinct_fingerprints.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("least")
    )
    return lookup_join(fingerprints, labels, ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        F.when(F.col("doc_id").isNotNull(), F.col("least")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with its columns unchanged.

    If several rows share that id, keep one whose text sorts first. Rows with a null id are ungrouped and always kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    canonical_ids = materialize(groups.filter("doc_id = component_id").select("doc_id"))
    canonical_docs = docs.select("doc_id", F.struct("*").alias("document")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    deduplicated = top_per_group(
        canonical_docs, ["doc_id"], ["document.text"], 1, "rank"
    )
    return deduplicated.select("document.*").union(docs.filter("doc_id IS NULL"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return pa.array(np.packbits(majority_bits).view(np.int64))
