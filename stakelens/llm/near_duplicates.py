"""Near-duplicate detection using MinHash LSH, with candidate pairs verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated, so any number of copies becomes one node.
2. Each LSH bucket produces a star of candidate edges from its centre to every other member: n - 1
   edges instead of n * (n - 1) / 2. Documents verified against the same centre form an initial
   cluster (the ``part`` column).
3. A star misses a similar pair if either member is not similar to the centre. Members of buckets of
   size three or more therefore go through an exact prefix filter that only looks for cross-cluster pairs.
4. The connected components of all verified edges are the duplicate groups.

A similar pair is missed only if its documents share no bucket. ``max_miss`` bounds that probability.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.llm.arrays import (
    to_binary_array,
    to_list_array,
    to_struct_array,
    mix64,
    row_sums,
)
from stakelens.llm.minhash import Banding, build_shingle_sets
from stakelens.llm.sieve import split_by_bloom_filter
from stakelens.llm.tasks import apply_text_udf, unique_column_name, to_valid_text
from stakelens.operators.graph import connected_components
from stakelens.operators.joins import lookup_join
from stakelens.sources.folders import Written, snapshot

# Columns of a 512-bit parity bitmap in which each of a document's shingles flips one bit.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(8)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate threshold: at least ``percent`` Jaccard similarity on shingles of ``shingle_words`` words.

    The false negative rate is about ``max_miss`` for a pair exactly at the threshold, and much
    lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    max_miss: float = 1e-4

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of the given sizes meet the threshold when they share ``overlap`` shingles."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)


def _compute_sketches(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Compute each row's ``n_shingles``, 128-bit shingle set ``fingerprint`` and LSH ``buckets``."""
    shingle_words = likeness.shingle_words
    banding = Banding.for_similarity(likeness.percent / 100, likeness.max_miss)

    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, shingle_words)
        hash_sums = row_sums(np.stack([shingles, mix64(shingles)]), offsets)
        row_indices = np.arange(len(offsets))
        return to_struct_array(
            n_shingles=np.diff(offsets),
            fingerprint=to_binary_array(hash_sums.T.ravel(), 2 * row_indices).cast(
                pa.binary()
            ),
            buckets=to_list_array(
                banding.buckets(shingles, offsets).ravel(), banding.bands * row_indices
            ),
        )

    sketch = apply_text_udf(
        sketch_batch,
        "n_shingles long, fingerprint binary, buckets array<long>",
        F.col("text"),
    )
    return texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _find_bucket_collisions(sets: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``doc_id`` for each member of a bucket with more than one document.

    ``company`` is the total size of the document's shared buckets. ``crowded`` is true if any of
    them has more than two members.
    """
    members = sets.select(F.explode("buckets").alias("bucket"), "doc_id")
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    by_doc = Window.partitionBy("doc_id")
    return lookup_join(members, bucket_sizes, "bucket", "inner").select(
        "bucket",
        "doc_id",
        F.sum("size").over(by_doc).alias("company"),
        (F.max("size").over(by_doc) > 2).alias("crowded"),
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build candidate edges from each bucket's centre ``a``, with its ``company``, to every other member ``b``.

    The centre is the member with the largest total bucket size (``company``). This tends to select
    the original document that the others derive from, and the same document in every band.
    """
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("company", F.col("doc_id").alias("a"))).alias("centre")
    )
    return (
        lookup_join(members, centres, "bucket", "inner")
        .filter("doc_id <> centre.a")
        .groupBy(F.col("doc_id").alias("b"))
        .agg(F.inline(F.collect_set("centre")))
    )


def _get_member_shingles(
    texts: DataFrame, members: Written, shingle_words: int
) -> DataFrame:
    """Return the ``doc_id``, ``shingles`` and ``crowded`` flag of each bucket member."""

    def shingle_batch(batch: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(batch, shingle_words)
        return to_list_array(shingles.view(np.int64), offsets)

    member_flags = members.rows.groupBy("doc_id").agg(
        F.bool_or("crowded").alias("crowded")
    )
    member_texts = (
        split_by_bloom_filter(texts, members, "doc_id")[0]
        .join(member_flags, "doc_id")
        .distinct()
    )
    return member_texts.select(
        "doc_id",
        apply_text_udf(shingle_batch, "array<long>", F.col("text")).alias("shingles"),
        "crowded",
    )


def _confirmed(
    candidates: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the candidate edges that meet the similarity threshold.

    Centres are joined last so that the skewed partition of a large star can be split by its size in bytes.
    """
    sets = sets.select("doc_id", "shingles")
    pairs = candidates.join(sets.toDF("b", "of_b"), "b").join(
        sets.toDF("a", "of_a"), "a"
    )
    overlap, size_a, size_b = (
        F.size(col).cast("long")
        for col in (F.array_intersect("of_a", "of_b"), "of_a", "of_b")
    )
    return pairs.filter(likeness.reached_by(overlap, size_a, size_b)).select(
        candidates.columns
    )


def _with_initial_cluster(sets: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Add the cluster id ``part``: the matched centre with the highest ``company``, or else the document's own id."""
    best_centre = F.max(F.struct("company", "a"))["a"]
    clusters = star_edges.groupBy(F.col("b").alias("doc_id")).agg(
        best_centre.alias("part")
    )
    return sets.join(clusters, "doc_id", "left").withColumn(
        "part", F.coalesce("part", "doc_id")
    )


def _get_prefix_shingles(sets: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a document shares with a match in another cluster.

    Only shingles that occur in multiple clusters are considered. With these ordered rarest first,
    ``remaining`` counts the current shingle and all later ones, which is an upper bound on the overlap
    (Xiao et al., 2008). Frequent shingles, such as boilerplate, sort last and are pruned. Each row also
    has the document's cross-cluster shingle count (``contested``) and their bitmap (``_PARITY_COLUMNS``).
    """
    postings = sets.select(
        "doc_id",
        "part",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    spans_clusters = (F.min("part") != F.max("part")).alias("spread")
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("texts"), spans_clusters)
        .filter("spread")
        .drop("spread")
    )
    frequency_window = Window.partitionBy("doc_id", "size").orderBy(
        F.desc("texts"), "shingle"
    )
    doc_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    word_index = F.pmod(F.shiftright("shingle", 6), F.lit(len(_PARITY_COLUMNS)))
    bit = F.expr("shiftleft(1L, int(shingle & 63))")
    parities = [
        F.bit_xor(F.when(word_index == i, bit).otherwise(0)).over(doc_window)
        for i in range(len(_PARITY_COLUMNS))
    ]
    return (
        lookup_join(postings, shared_shingles, "shingle", "inner")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
        .withColumns(
            {
                "contested": F.count("*").over(doc_window),
                **dict(zip(_PARITY_COLUMNS, parities)),
            }
        )
        .filter(
            likeness.reached_by(F.col("remaining"), F.col("size"), F.col("remaining"))
        )
        .drop("texts")
    )


def _find_cross_cluster_candidates(
    prefixes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return all cross-cluster candidate edges that pass the prefix filter.

    Each document outside a shingle's largest cluster becomes the centre of a star. The Hamming
    distance between two parity bitmaps is a lower bound on the number of differing shingles (Sandes,
    Teodoro and Melo, 2020). This prunes most pairs in a group whose similarity is just below the threshold.
    """
    cluster_stats = prefixes.groupBy("shingle", "part").agg(
        F.count("*").alias("texts"), F.min("size").alias("size")
    )
    largest_cluster = F.max(F.struct("texts", "part"))["part"]
    shingle_stats = cluster_stats.groupBy("shingle").agg(
        largest_cluster.alias("main"), F.min("size").alias("smallest")
    )
    size = F.col("size").cast("long")
    remaining = F.col("remaining")
    centres = lookup_join(prefixes, shingle_stats, "shingle", "inner").filter(
        (F.col("part") != F.col("main"))
        & likeness.reached_by(remaining, size, F.col("smallest"))
    )
    other_prefixes = prefixes.select(
        "shingle", *(F.col(name).alias(f"other_{name}") for name in prefixes.columns)
    )
    hamming_distance = sum(
        F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
        for name in _PARITY_COLUMNS
    )
    max_overlap = F.shiftright(
        F.col("contested") + F.col("other_contested") - hamming_distance, 1
    )
    return (
        centres.join(other_prefixes, "shingle")
        .filter("other_part = main or other_part < part")
        .filter(
            likeness.reached_by(
                F.least(remaining, "other_remaining", max_overlap),
                size,
                F.col("other_size"),
            )
        )
        .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b"))
        .distinct()
    )


def _find_components(
    texts: DataFrame, distinct_sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the id (``node``) and minimum reachable id (``smallest``) of each distinct set that has an edge."""
    members = snapshot(_find_bucket_collisions(distinct_sets))
    sets = snapshot(_get_member_shingles(texts, members, likeness.shingle_words)).rows
    star_edges = snapshot(
        _confirmed(_build_star_edges(members.rows), sets, likeness)
    ).rows
    prefixes = snapshot(
        _get_prefix_shingles(
            _with_initial_cluster(sets.filter("crowded"), star_edges), likeness
        )
    ).rows
    cross_cluster_edges = _confirmed(
        _find_cross_cluster_candidates(prefixes, likeness), sets, likeness
    )

    components = connected_components(
        star_edges.select("a", "b").union(cross_cluster_edges)
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
    return lookup_join(components, min_ids, "component", "inner").select(
        "node", "smallest"
    )


def find_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the minimum reachable id) and ``kept`` for each row.

    Text is split on whitespace with ASCII letters lowercased, and shingles are compared by 64-bit
    hash. Null texts and texts without words never match. Rows with a null id never match either,
    and are kept. Rows with duplicate ids are reported separately. Other columns are dropped.
    """
    texts = docs.select(F.col("doc_id").cast("long"), to_valid_text().alias("text"))
    sketches = snapshot(_compute_sketches(texts, likeness)).rows
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    by_fingerprint = sketches.filter(is_eligible).groupBy("fingerprint")
    distinct_sets = by_fingerprint.agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )

    components = _find_components(texts, distinct_sets, likeness)
    component_lookup = by_fingerprint.agg(F.min("doc_id").alias("node")).join(
        components, "node", "left"
    )
    component_id = F.when(is_eligible, F.coalesce("smallest", "node")).otherwise(
        F.col("doc_id")
    )
    return (
        lookup_join(sketches, component_lookup, "fingerprint")
        .select("doc_id", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def remove_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the document with the smallest id in each near-duplicate group.

    An id is retained if any of its rows is marked ``kept``, and only its row whose text sorts first
    is returned. All rows with a null id are retained. Only documents that are removed or have a
    duplicate id are shuffled, apart from Bloom filter false positives.
    """
    groups = find_duplicate_groups(docs, likeness)
    id_stats = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = snapshot(id_stats.filter("not kept or rows > 1"))
    candidates, unaffected = split_by_bloom_filter(docs, affected_ids, "doc_id")
    retained = candidates.join(
        affected_ids.rows.filter("not kept").select("doc_id"), "doc_id", "left_anti"
    )

    rank_col = unique_column_name(docs, "place")
    window = Window.partitionBy("doc_id").orderBy(
        F.asc_nulls_last("text"), F.to_json(F.struct("*"))
    )
    deduplicated = (
        retained.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return unaffected.unionByName(deduplicated)
