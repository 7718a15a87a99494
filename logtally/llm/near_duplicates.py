"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

1. Sketch every text in one pass. Documents with identical shingle sets are collapsed into one node.
2. Compare the signatures of documents that share an LSH bucket. Pairs that pass pruning are connected
   into candidate clusters. An oversized bucket is added to a cluster in full and pruned in step 3.
3. Only then shuffle the texts, and verify the candidates in each cluster on their full shingle sets. A large
   cluster is compared against a pivot and split by its rarest shingles instead of being compared pairwise.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, first, least, lit

from logtally.llm.batches import map_blocks, unique_column_name
from logtally.llm.linking import contract_edges, plausible_links, spanning_links
from logtally.llm.minhash import SKETCH_SCHEMA, MinHash
from logtally.llm.rare_shingles import regroup
from logtally.operators.graphs import connected_components
from logtally.storage import materialize, stored

# Chunk capacity in signatures and in short texts; a longer text counts as several short ones.
CHUNK_SIGNATURES = 256
CHUNK_TEXTS = 192
_SHINGLES_PER_TEXT = 1000


@stored
def near_duplicate_groups(
    documents: DataFrame, method: MinHash | None = None
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets meets the threshold of
    ``method``, by default 0.8 over five-word shingles. ``component_id`` is the smallest id in the
    connected component, and that document is kept. Shingles are compared as 64-bit hashes. A text
    shorter than the shingle width is a single shingle.

    Null and blank texts have no shingles and are never linked. Rows with a null id are never linked
    either; they are kept and have a null component. Rows that share an id are treated as one
    document, which can be linked through any of their texts. Empty input yields an empty result.
    """
    method = method or MinHash()
    texts_df = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    sketch = map_blocks(method.sketch, SKETCH_SCHEMA, col("text")).alias("sketch")
    sketches_df = materialize(
        texts_df.select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    linkable_df = sketches_df.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    sketch_aggs = (
        first(column).alias(column) for column in ("n_shingles", "bands", "signature")
    )
    distinct_sets_df = materialize(
        linkable_df.groupBy("digest").agg(F.min("doc_id").alias("node"), *sketch_aggs)
    )

    candidate_edges_df = plausible_links(
        distinct_sets_df.select(
            explode("bands").alias("group"), "node", lit(1).alias("size")
        ),
        distinct_sets_df.select("node", col("signature").alias("payload")),
        method.signature_test,
        CHUNK_SIGNATURES,
    )
    size = least(ceil(col("n_shingles") / _SHINGLES_PER_TEXT), lit(CHUNK_TEXTS // 4))
    candidate_clusters_df = connected_components(
        contract_edges(candidate_edges_df)
    ).join(distinct_sets_df, "node")
    members_df = materialize(
        candidate_clusters_df.select(
            col("component").alias("group"), "node", size.alias("size")
        )
    )
    payloads_df = materialize(
        texts_df.toDF("node", "payload").join(members_df, "node", "left_semi")
    )
    verified_edges_df = spanning_links(
        members_df,
        payloads_df,
        method.exact_test,
        CHUNK_TEXTS,
        partial(regroup, method, payloads_df),
    )

    doc_to_node_df = (
        linkable_df.select("doc_id", "digest")
        .join(distinct_sets_df.select("digest", "node"), "digest")
        .select("doc_id", "node")
    )
    edges_df = verified_edges_df.union(
        materialize(doc_to_node_df.filter("doc_id != node"))
    )
    components_df = connected_components(contract_edges(edges_df)).toDF(
        "doc_id", "component"
    )
    component_id = coalesce("component", "doc_id")
    return sketches_df.join(components_df, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash | None = None
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups`` with their original columns, deduplicated by id and text."""
    dropped_id_col = unique_column_name(documents, "dropped_id")
    duplicate_ids_df = (
        near_duplicate_groups(documents, method)
        .filter(~col("kept"))
        .select(col("doc_id").alias(dropped_id_col))
    )
    retained_df = documents.join(
        duplicate_ids_df, col("doc_id") == col(dropped_id_col), "left_anti"
    )
    return retained_df.dropDuplicates(["doc_id", "text"])
