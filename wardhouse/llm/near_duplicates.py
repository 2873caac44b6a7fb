"""Near-duplicate clustering: DartMinHash LSH bands generate candidates, and exact similarity verifies them.

1. Identical texts collapse into one node, so exact duplicates add no further work.
2. Nodes that share a band hash form a bucket. A bucket's most central member is its hub, and the
   members of all buckets with the same hub form that hub's neighbourhood.
3. Each neighbourhood is partitioned into blocks of bounded size, all of which include the hub. A
   task clusters one block and returns at most one edge per member.
4. Partitioning an oversized neighbourhood must not lose edges, but comparing every pair of blocks
   is quadratic. Prefix filtering on each text's rarest shingles gives an exact bound on which
   texts could still join another cluster, and only those few are compared.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.batches import (
    apply_arrow_batched,
    text_digest,
    unique_column_name,
    whole_text,
)
from wardhouse.llm.dart_minhash import band_hashes, splitmix64, shingle_sets
from wardhouse.llm.words import expand_counts
from wardhouse.operators.graph import connected_components
from wardhouse.sources.scratch import (
    materialize,
    materialize_with_metric,
    materialize_result,
)

BROADCAST_TEXTS = 500_000

_LINKS = pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()}))
_MATRIX_CELLS = 1 << 22
# Prevents floating-point rounding from excluding a pair that lies exactly on the threshold.
_LENIENCY = 1 - 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are near-duplicates if the weighted Jaccard similarity of their word shingles is at least ``threshold``.

    The default bands miss 6 in 100,000 pairs at a similarity of 0.8, and 3 in 10 million at 0.85.
    A block holds about ``block_texts`` texts or ``block_bytes`` of text, whichever is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 6
    block_texts: int = 512
    block_bytes: int = 4 << 20


def _compute_band_hashes(similarity: SimilarityConfig, texts: pa.Array) -> list:
    return list(
        band_hashes(
            shingle_sets(texts, similarity.shingle_words),
            similarity.bands,
            similarity.band_width,
        )
    )


def _hash_weight_units(
    texts: pa.Array, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each weight unit (one occurrence of a shingle).

    Numbering the occurrences reduces weighted overlap to a plain set intersection.
    """
    shingles = shingle_sets(texts, similarity.shingle_words)
    shingle_indices, occurrences = expand_counts(shingles.weights)
    return shingles.owners[shingle_indices], splitmix64(
        shingles.elements[shingle_indices], occurrences
    ).view(np.int64)


def _weight_unit_lists(similarity: SimilarityConfig, texts: pa.Array) -> pa.ListArray:
    text_indices, units = _hash_weight_units(texts, similarity)
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), units
    )


def _cluster_block(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Cluster a block by exact similarity, labelling each text with the index of the first text in its cluster."""
    text_indices, hashes = _hash_weight_units(texts, similarity)
    _, unit_ids, doc_freqs = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = doc_freqs[unit_ids] > 1
    weights = np.bincount(text_indices)
    is_candidate = (
        np.bincount(text_indices, is_shared) / weights >= similarity.threshold
    )
    labels = np.arange(len(texts))
    candidates = np.flatnonzero(is_candidate)
    if len(candidates) < 2:
        return labels

    unit_mask = is_shared & is_candidate[text_indices]
    rows = (np.cumsum(is_candidate) - 1)[text_indices[unit_mask]]
    columns = (np.cumsum(doc_freqs > 1) - 1)[unit_ids[unit_mask]]
    chunk_ids, columns = np.divmod(columns, _MATRIX_CELLS // len(candidates))
    overlap = np.zeros((len(candidates), len(candidates)))
    for chunk_id in range(chunk_ids.max() + 1):
        incidence = np.zeros((len(candidates), columns.max() + 1), np.float32)
        incidence[rows[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]] = 1
        overlap += incidence @ incidence.T
    adjacency = (
        overlap / (weights[candidates, None] + weights[candidates] - overlap)
        >= similarity.threshold
    )

    roots = np.arange(len(candidates))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = min_roots[min_roots]
    labels[candidates] = candidates[roots]
    return labels


def _find_block_edges(similarity: SimilarityConfig, blocks: pa.ListArray) -> list:
    def find_edges(members: pa.StructArray) -> list[tuple[int, int]]:
        nodes = members.field("node").to_numpy()
        roots = nodes[_cluster_block(members.field("text"), similarity)]
        return [
            (root, node)
            for root, node in zip(roots.tolist(), nodes.tolist())
            if root != node
        ]

    return [find_edges(block.values) for block in blocks]


def _broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table with one narrow row per text if it is small, to avoid shuffling the corpus."""
    return (
        F.broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_TEXTS
        else materialized_df
    )


def _build_nodes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text: ``node, digest, copies, bands``, its minimum ``doc_id`` and its ``share`` of a block."""
    size_share = F.least(
        F.octet_length(whole_text()) / similarity.block_bytes, F.lit(0.5)
    )
    share = F.greatest(size_share, F.lit(1 / similarity.block_texts))
    bands = apply_arrow_batched(
        partial(_compute_band_hashes, similarity),
        pa.list_(pa.int64()),
        whole_text(),
        slice_bytes=1 << 18,
    )
    return materialize(
        docs.select(
            "doc_id",
            text_digest().alias("digest"),
            share.alias("share"),
            bands.alias("bands"),
        )
        .groupBy("digest", "share", "bands")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return ``hub, node, share``. Aggregates are materialized before joining so that Spark can split skewed buckets."""
    bucket_members = nodes.select("node", "share", F.explode("bands").alias("bucket"))
    bucket_sizes = materialize(
        bucket_members.groupBy("bucket").count().filter("count > 1")
    )
    collisions = materialize(
        bucket_members.join(bucket_sizes, "bucket")
        .groupBy("node", "share")
        .agg(
            F.sum("count").alias("centrality"),
            F.collect_list("bucket").alias("buckets"),
        )
    ).selectExpr("node", "share", "centrality", "explode(buckets) AS bucket")
    hubs = materialize(
        collisions.groupBy("bucket").agg(
            F.expr("max(struct(centrality, node)).node AS hub")
        )
    )
    return materialize(
        collisions.join(hubs, "bucket").select("hub", "node", "share").distinct()
    )


def _join_member_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return ``node, share, text`` for each member. Texts are shuffled for deduplication only if there are duplicate rows."""
    member_keys = nodes.join(members, "node", "left_semi").select(
        "node", "share", F.struct("digest", "doc_id").alias("row")
    )
    member_keys = materialize(member_keys)
    keyed_docs = docs.select(
        F.struct(text_digest().alias("digest"), "doc_id").alias("row"),
        whole_text().alias("text"),
    )
    texts = materialize(
        keyed_docs.join(_broadcast_if_small(member_keys), "row").drop("row")
    )
    return (
        texts if texts.count() == member_keys.count() else materialize(texts.distinct())
    )


def _links_within(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges ``a, b`` that span the clusters within each ``hub, block``. ``seats`` assigns nodes to blocks."""
    members = F.sort_array(F.collect_list(F.struct("node", "text"))).alias("members")
    blocks = seats.join(texts, "node").groupBy("hub", "block").agg(members)
    return blocks.select(
        F.inline(
            apply_arrow_batched(
                partial(_find_block_edges, similarity), _LINKS, F.col("members")
            )
        )
    )


def _assign_initial_blocks(members: DataFrame, oversized_hubs: DataFrame) -> DataFrame:
    """Assign each member to one block of its neighbourhood, and replicate the hub to every block."""
    blocks_expr = "if(node = hub, sequence(0, blocks - 1), array(pmod(xxhash64(hub, node), blocks)))"
    with_block_counts = members.join(oversized_hubs, "hub", "left").fillna(
        {"blocks": 1}
    )
    return with_block_counts.selectExpr(
        "hub", "node", f"explode({blocks_expr}) AS block"
    )


def _build_prefix_index(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each text's prefix: its rarest shared units, which must include the first it shares with any near-duplicate.

    The overlap cannot exceed the text's number of shared units from that ``unit`` onwards. This
    gives ``reach``, an upper bound on the near-duplicate's ``weight``.
    """
    unit_lists = apply_arrow_batched(
        partial(_weight_unit_lists, similarity), pa.list_(pa.int64()), F.col("text")
    )
    units = materialize(members.withColumn("units", unit_lists).drop("text"))
    units = units.selectExpr(
        "* EXCEPT (units)", "size(units) AS weight", "explode(units) AS unit"
    )
    shared_units = units.join(
        materialize(units.groupBy("unit").count().filter("count > 1")), "unit"
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "unit")
    )
    threshold = similarity.threshold * _LENIENCY
    bounded_units = shared_units.withColumn(
        "reach", max_overlap * (1 + 1 / threshold) - F.col("weight")
    ).drop("count")
    return materialize(
        bounded_units.filter(F.col("reach") >= threshold * F.col("weight"))
    )


def _candidate_unit_bounds(prefixes: DataFrame) -> DataFrame:
    """Return units that could connect two clusters, with their minimum weight (``lightest``) and maximum reach (``furthest``)."""
    bounds = prefixes.groupBy("unit").agg(
        F.min("weight").alias("lightest"),
        F.max("reach").alias("furthest"),
        F.expr("min(component) <> max(component) AS mixed"),
    )
    return bounds.filter("mixed AND lightest <= furthest").drop("mixed")


def _unresolved_neighbourhoods(prefixes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Build new neighbourhoods from the texts that satisfy a unit's bounds, where those texts span multiple clusters.

    The ``hub`` comes from the cluster with the most texts for that unit. ``is_stray`` flags members of the other clusters.
    """
    candidates = materialize(
        prefixes.join(bounds, "unit").filter("lightest <= reach AND weight <= furthest")
    )
    cluster_sizes = candidates.groupBy("unit", "component").agg(
        F.count("*").alias("n_texts"), F.max("node").alias("node")
    )
    unit_hubs = cluster_sizes.groupBy("unit").agg(
        F.expr("max(struct(n_texts, component, node)) AS hub"),
        F.expr("count(*) > 1 AS mixed"),
    )
    members = candidates.join(materialize(unit_hubs.filter("mixed")), "unit")
    return members.selectExpr(
        "hub.node AS hub", "node", "share", "component <> hub.component AS is_stray"
    ).distinct()


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign nodes to block pairs so that each block of ``is_stray`` members is compared with every later block."""
    block_counts = members.groupBy("hub").agg(
        F.expr("ceil(sum(if(is_stray, share, 0))) AS strays"),
        F.expr("ceil(sum(if(is_stray, 0, share))) AS others"),
    )
    block_expr = "if(is_stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), others))"
    return (
        members.join(materialize(block_counts), "hub")
        .selectExpr(
            "hub",
            "node",
            f"{block_expr} AS own",
            "explode(sequence(0, strays + if(is_stray, others, 0) - 1)) AS met",
        )
        .filter("own <> met")
        .selectExpr(
            "hub", "node", "array(least(own, met), greatest(own, met)) AS block"
        )
    )


def _enrich_members(
    members: DataFrame, components: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the distinct members with their ``text`` and current ``component``."""
    enriched = texts.join(members, "node", "left_semi").join(components, "node", "left")
    return enriched.withColumn("component", F.coalesce("component", "node"))


def _merge_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update the connected components with additional edges."""
    for endpoint in ("a", "b"):
        labelled = edges.join(components.toDF(endpoint, "component"), endpoint, "left")
        edges = labelled.withColumn(endpoint, F.coalesce("component", endpoint)).drop(
            "component"
        )
    merges = connected_components(edges)
    relabelled = components.join(
        merges.toDF("component", "merged"), "component", "left"
    )
    # Exclude the root node of each merged component, since it is already in `merges`.
    relabelled = relabelled.filter("merged IS NULL OR node <> component")
    return relabelled.selectExpr(
        "node", "nvl(merged, component) AS component"
    ).unionByName(merges)


def _find_components(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for every node with at least one edge."""
    members = _build_neighbourhoods(nodes)
    texts = _join_member_texts(members, nodes, docs)
    oversized_hubs = (
        members.groupBy("hub")
        .agg(F.ceil(F.sum("share")).alias("blocks"))
        .filter("blocks > 1")
    )
    oversized_hubs, n_oversized = materialize_with_metric(oversized_hubs, F.count("*"))
    components = connected_components(
        _links_within(
            _assign_initial_blocks(members, oversized_hubs), texts, similarity
        )
    )
    if not n_oversized:
        return components
    components = materialize(components)
    prefixes = _build_prefix_index(
        _enrich_members(
            members.join(oversized_hubs, "hub", "left_semi"), components, texts
        ),
        similarity,
    )
    bounds = materialize(_candidate_unit_bounds(prefixes))
    if bounds.isEmpty():
        return components
    block_assignments = _assign_block_pairs(
        materialize(_unresolved_neighbourhoods(prefixes, bounds))
    )
    return _merge_components(
        components, _links_within(block_assignments, texts, similarity)
    )


def _multi_row_classes(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``digest, class_id, leads`` for texts in clusters with multiple rows. ``leads`` flags the canonical text."""
    nodes = _build_nodes(docs, similarity)
    duplicates = materialize(
        nodes.join(_find_components(nodes, docs, similarity), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr("digest", "doc_id", "nvl(component, node) AS component")
    )
    canonical = duplicates.groupBy("component").agg(
        F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, digest)) AS first")
    )
    labelled = duplicates.join(materialize(canonical), "component")
    return labelled.selectExpr(
        "digest", "first.doc_id AS class_id", "digest = first.digest AS leads"
    )


def _build_class_lookup(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return _broadcast_if_small(
        materialize_result(
            docs.sparkSession, partial(_multi_row_classes, docs, similarity)
        )
    )


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest ``doc_id`` in its connected component.

    Words are split on ASCII whitespace and compared in lowercase. A text shorter than a shingle
    matches only texts with the same words, so all null, empty and blank texts form one cluster.
    Rows are clustered by text alone, even if their ID is duplicated or null; a cluster with only
    null IDs has a null ``class_id``. Other columns are ignored.
    """
    labelled = docs.select("doc_id", text_digest().alias("digest")).join(
        _build_class_lookup(docs, similarity), "digest", "left"
    )
    return labelled.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``near_duplicate_classes``.

    The row with the smallest ``doc_id`` is kept. Ties are broken by a hash of the text, and
    arbitrarily if the text is also identical.
    """
    digest_col, class_id_col, canonical_col = (
        unique_column_name(docs, name) for name in ("digest", "class_id", "leads")
    )
    class_lookup = _build_class_lookup(docs, similarity).toDF(
        digest_col, class_id_col, canonical_col
    )
    labelled = docs.withColumn(digest_col, text_digest()).join(
        class_lookup, digest_col, "left"
    )
    is_singleton = F.col(canonical_col).isNull()
    is_canonical = F.col(canonical_col) & F.col("doc_id").eqNullSafe(
        F.col(class_id_col)
    )
    # A canonical row can appear twice only if IDs are not unique. Deduplicating it costs a second pass over the texts.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        deduplicated = labelled.filter(is_singleton | is_canonical)
    else:
        deduplicated = labelled.filter(is_singleton).union(
            labelled.filter(is_canonical).dropDuplicates([digest_col])
        )
    return deduplicated.drop(digest_col, class_id_col, canonical_col)
