"""Near-duplicate detection using SimHash.

Texts are scanned once and reduced to 64-bit fingerprints. Exact duplicates collapse into one fingerprint before the
first shuffle. Covering hash tables link distinct fingerprints within a small Hamming distance, and each connected
component forms a group.
"""

from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, xxhash64

from isotherm.llm.covering import FINGERPRINT_BITS, find_spanning_edges
from isotherm.llm.per_text import map_texts
from isotherm.operators.components import connected_components
from isotherm.operators.lookup import lookup
from isotherm.scratch import checkpoint, checkpoint_as_parquet

HASH_SEED = 42
# Number of hashes counted per batch. This bounds memory usage and keeps the bit counts within uint16.
SHINGLE_BATCH_SIZE = 2**15


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    A-Z are lowercased, words are split on ASCII whitespace, and every shingle is hashed with XXH64, including
    repeats. A fingerprint bit is set if it is set in more than half of the hashes. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text that is null or has no words hashes to 0.
    """
    return map_texts(
        text, lambda: partial(_simhash, shingle_words=shingle_words), pa.int64()
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 4_096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false negatives.
    ``max_bucket`` is the size at which a hash bucket is split; it does not affect the result.

    Texts without words share the fingerprint 0 and so form a group. Every input row produces one output row, even
    with a null or duplicate id; ``component_id`` is null only if all ids in the group are. Other columns are ignored.
    """
    fingerprints = docs.select(
        "doc_id", simhash_fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = checkpoint_as_parquet(fingerprints, "fingerprints")
    fingerprint_stats = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("rows")
    )
    nodes = checkpoint(fingerprint_stats)
    roots = connected_components(
        find_spanning_edges(nodes.select("fingerprint"), max_distance, max_bucket)
    )

    nodes_with_roots = nodes.join(
        roots, col("fingerprint") == col("node"), "left"
    ).drop("node")
    nodes_with_roots = checkpoint(
        nodes_with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = nodes_with_roots.groupBy("root").agg(
        F.min("lowest").alias("component_id"), F.sum("rows").alias("rows")
    )
    # Most groups are singletons, which need no label.
    labels = lookup(
        nodes_with_roots.select("fingerprint", "root"),
        groups.filter("rows > 1").drop("rows"),
        ["root"],
    )
    return lookup(
        fingerprints, labels.drop("root"), ["fingerprint"], "left"
    ).withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns unchanged.

    The row with the lowest id is kept, with null ids ordered last. Ties on id are broken by a hash of the text;
    among rows with the same id and text, an arbitrary one is kept.

    Documents are joined only against the keys of rows to drop. As long as these are small enough to broadcast, the
    join does not shuffle the text.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    groups = find_near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"), **options
    )
    members = groups.select(
        col("doc_id").alias("identity"), expr("doc_id = component_id").alias("leads")
    )
    duplicate_keys = checkpoint(
        members.groupBy("identity", "leads").count().filter("NOT leads OR count > 1")
    )
    keyed_docs = docs.select(struct("*").alias("document"), row_key.alias("identity"))
    join_docs = partial(
        lookup, keyed_docs, keys=["identity"], stored=True, traffic=members
    )

    deduplicated = join_docs(duplicate_keys.select("identity"), how="left_anti")
    # Deduplicating identical rows sorts their full texts, so apply it only to the rows that need it.
    if (tied_keys := duplicate_keys.filter("leads").select("identity")).count():
        deduplicated = deduplicated.unionByName(
            join_docs(tied_keys, how="left_semi").dropDuplicates(["identity"])
        )
    return deduplicated.select("document.*")


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(partial(xxhash.xxh64_digest, seed=HASH_SEED), shingles)
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )
