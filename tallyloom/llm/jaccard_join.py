"""Near-duplicate clustering with an exact Jaccard self-join on word shingles.

The join uses prefix filtering: under any global shingle ordering, two sufficiently similar sets
share a shingle in their prefixes. Candidate pairs come from an inverted index of the prefixes under
one ordering, and must pass the prefix filter of each additional ordering before their full sets are
compared (Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013).

The filters produce no false negatives, and candidates are not capped. Three optimizations keep the
cost close to linear:

- Exact duplicates collapse into one node, and texts with too many unique shingles are pruned.
- Orderings put rare shingles first, which keeps boilerplate out of the prefixes.
- Each node is first compared with one center node. Only cross-component pairs remain after that,
  so a cluster of near duplicates is never expanded into all of its pairs.

Shingles are compared by 64-bit hash, and texts by MD5 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_prepend,
    arrays_overlap,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    max_by,
    md5,
    min_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tallyloom.llm.columns import (
    nest_input_columns,
    null_to_empty,
    unnest_input_columns,
)
from tallyloom.llm.components import connected_components
from tallyloom.llm.shingles import SimilarityConfig, build_shingle_profiles
from tallyloom.operators.joins import lookup_join
from tallyloom.workspace import freeing_shuffles, materialize

# Approximate number of index entries per side of a tile in the per-shingle self-join.
_TILE = 1024


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to its connected component in the similarity graph.

    Returns ``doc_id``, ``n_shingles`` (the shingle set size), ``component_id`` and
    ``component_size`` for each row. The component id is its smallest ``doc_id``, or null if all are
    null. A text without words is always a singleton, even if it has exact duplicates.
    """
    rows = _materialize_digests(docs)
    is_empty = col("size") == 0
    return lookup_join(
        rows, _cluster_texts(docs, rows, similarity), "digest", "inner"
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_empty, col("doc_id"))
        .otherwise(col("leader.doc_id"))
        .alias("component_id"),
        when(is_empty, 1).otherwise(col("members")).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate component.

    Rows with the same id and text are deduplicated too. Texts without words are always kept.
    """
    clusters = _cluster_texts(docs, _materialize_digests(docs), similarity).filter(
        col("size") > 0
    )
    leaders = clusters.select(col("leader").alias("identity")).distinct()
    has_words = null_to_empty("text").rlike(r"[^\x20\x09-\x0D]")
    rows = nest_input_columns(
        docs.filter(has_words), identity=_document_key(_text_digest())
    )
    # Deduplicate first: partial aggregation keeps heavily repeated rows from skewing the join.
    deduplicated = rows.dropDuplicates(["identity"]).join(
        leaders, "identity", "left_semi"
    )
    return unnest_input_columns(deduplicated).union(docs.filter(~has_words))


def _text_digest() -> Column:
    return unhex(md5(null_to_empty("text"))).alias("digest")


def _document_key(digest: Column | str) -> Column:
    """Build a composite key that identifies a document and sorts by id, nulls last."""
    return struct(col("doc_id").isNull().alias("unnamed"), "doc_id", digest)


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        docs.select("doc_id", _text_digest(), octet_length("text").alias("bytes"))
    )


def _cluster_texts(
    docs: DataFrame, rows: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster the distinct texts and return one row per ``digest``.

    ``size`` is the shingle set size, ``leader`` is the component's smallest document key, and
    ``members`` is the component's row count.
    """
    text_bytes = rows.agg(F.sum("bytes")).first()[0] or 0
    with freeing_shuffles(docs.sparkSession):
        texts = docs.select(_text_digest(), null_to_empty("text").alias("text"))
        profiles = materialize(build_shingle_profiles(texts, text_bytes, similarity))
        roots = _find_components(profiles.filter(col("prefix_length") > 0), similarity)
        digest_counts = rows.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
        nodes = _with_roots(profiles.select("digest", "node", "size"), roots)
        assignments = materialize(nodes.join(digest_counts, "digest"))
    components = assignments.groupBy("root").agg(
        F.min(_document_key("digest")).alias("leader"), F.sum("copies").alias("members")
    )
    return lookup_join(assignments, components, "root").select(
        "digest", "size", "leader", "members"
    )


def _find_components(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the connected components of the similarity graph as (``node``, ``root``) rows."""
    index = _build_prefix_index(profiles, similarity)
    # A shingle's center is the node with the fewest rarer shingles relative to its size.
    # The node hash breaks ties consistently across shingles.
    center_cost = col("size") / (col("reach") + 1) + F.hash("node") / 2.0**60
    aggs = count("*").alias("entries"), min_by("node", center_cost).alias("centre")
    candidates = _filter_candidate_entries(
        index, index.groupBy("shingle").agg(*_bound_aggregates(), *aggs)
    )
    center_pairs = candidates.filter(col("node") != col("centre")).groupBy("node")
    center_pairs = center_pairs.agg(max_by("centre", "entries").alias("partner"))
    roots = connected_components(_links(center_pairs, profiles, similarity))

    labeled_index = _with_roots(candidates.select(index.columns), roots)
    pairs = _generate_cross_group_pairs(
        _filter_candidate_entries(
            labeled_index, _find_cross_group_shingles(labeled_index)
        )
    )
    cross_edges = _links(pairs, profiles, similarity)
    return (
        roots
        if cross_edges.isEmpty()
        else connected_components(roots.union(cross_edges))
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _build_prefix_index(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build an inverted index with one entry per node and prefix shingle.

    A pair only needs to be considered at its first shared shingle. ``reach`` is the largest partner
    set size for which the shingles from this position on could still meet the threshold.
    ``previous`` is the preceding shingle: if it matches for two entries, this is not their first
    shared shingle.
    """
    prefix = F.slice("shingles", 1, col("prefix_length").cast("int"))
    previous = F.slice(array_prepend(prefix, col("node")), 1, size(prefix))
    zipped = arrays_zip(prefix.alias("shingle"), previous.alias("previous"))
    entries = profiles.select(
        "node", "size", size("shingles").alias("held"), posexplode(zipped)
    )
    remaining = (col("held") - col("pos")).cast("bigint")
    percent = similarity.percent
    max_size = floor(remaining * (100 + percent) / percent) - col("size")
    return entries.select(
        "col.shingle", "col.previous", "node", "size", max_size.alias("reach")
    )


def _bound_aggregates() -> list[Column]:
    """Return the min/max aggregates used to prune index entries that cannot match."""
    return [
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.min("previous").alias("least_previous"),
        F.max("previous").alias("most_previous"),
    ]


def _find_cross_group_shingles(index: DataFrame) -> DataFrame:
    """Return statistics for the shingles that occur in more than one component.

    ``entries`` is the total entry count, ``most`` is the root with the most entries, and ``rest``
    is the entry count of all other roots.
    """
    groups = index.groupBy("shingle", "root").agg(
        count("*").alias("held"), *_bound_aggregates()
    )
    shingles = groups.groupBy("shingle").agg(
        F.sum("held").alias("entries"),
        max_by("root", "held").alias("most"),
        (F.sum("held") - F.max("held")).alias("rest"),
        *[F.min(name).alias(name) for name in ("least_size", "least_previous")],
        *[F.max(name).alias(name) for name in ("most_reach", "most_previous")],
    )
    return shingles.filter(col("rest") > 0)


def _filter_candidate_entries(index: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return the entries that could form a candidate pair, joined to their shingle statistics."""
    eligible = materialize(
        shingles.filter(col("least_previous") != col("most_previous"))
    )
    in_bounds = (col("reach") >= col("least_size")) & (col("size") <= col("most_reach"))
    return materialize(
        lookup_join(index, eligible, "shingle", "inner").filter(in_bounds)
    )


def _generate_cross_group_pairs(candidate_entries: DataFrame) -> DataFrame:
    """Pair each entry outside a shingle's largest group with its entries in all other groups."""

    def assign_tiles(entries: DataFrame, side: str, other_side: str) -> DataFrame:
        tile = pmod(xxhash64("node"), ceil(col(side) / _TILE))
        other_tile = explode(sequence(lit(0), ceil(col(other_side) / _TILE) - 1))
        entry = struct("node", "root", "most", "size", "reach", "previous")
        return entries.select(
            "shingle",
            tile.alias(f"{side}_tile"),
            other_tile.alias(f"{other_side}_tile"),
            entry.alias(side),
        )

    minority_entries = assign_tiles(
        candidate_entries.filter(col("root") != col("most")), "rest", "entries"
    )
    all_entries = assign_tiles(candidate_entries, "entries", "rest")
    pairs = minority_entries.join(all_entries, ["shingle", "rest_tile", "entries_tile"])
    left, right = col("rest"), col("entries")
    is_canonical = (right["root"] == right["most"]) | (right["root"] < left["root"])
    in_bounds = (left["reach"] >= right["size"]) & (right["reach"] >= left["size"])
    candidates = pairs.filter(
        is_canonical & in_bounds & (left["previous"] != right["previous"])
    )
    return candidates.select(
        left["node"].alias("node"), right["node"].alias("partner")
    ).distinct()


def _links(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that pass every additional prefix filter and the exact Jaccard check.

    Nothing depends on the join partitioning, so adaptive query execution can split skewed keys.
    """
    profile = struct("size", "shingles", "prefixes")
    for join_key, side in (("partner", "other"), ("node", "one")):
        side_profiles = profiles.select(
            col("node").alias(join_key), profile.alias(side)
        )
        pairs = pairs.join(side_profiles, join_key)
    left, right = col("one"), col("other")
    overlaps = zip_with(
        left["prefixes"], right["prefixes"], lambda a, b: arrays_overlap(a, b)
    )
    n_shared = size(array_intersect(left["shingles"], right["shingles"])).cast("bigint")
    percent = similarity.percent
    is_similar = n_shared * (100 + percent) >= percent * (left["size"] + right["size"])
    matches = pairs.filter(~array_contains(overlaps, False) & is_similar)
    return materialize(matches.select("node", "partner"))
