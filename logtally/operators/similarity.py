"""An exact Jaccard similarity self-join that avoids comparing every pair of sets that share an element.

Three properties prune the search space without losing a pair:

1. Equal sets have the same matches, so they are deduplicated to one representative, the *leader*.
2. If two sets are split into parts by the same hash, at least one pair of corresponding parts is as
   similar as the full sets. So a row only ever holds a part of a few dozen elements.
3. With elements ordered rarest first, similar parts share two elements in their prefixes (prefix
   filtering; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Parts are
   joined on such a *pair* of rare elements, so a frequent element alone generates no candidates. Where
   even a pair is common, the join key is their first three or four shared elements instead.

The few candidates that also pass the length, position and bitmap filters are then verified exactly.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from logtally.operators.graphs import connected_components
from logtally.storage import materialize

# If more sets than this share a signature, they are first compared against a single hub set from that bucket.
LARGE_BUCKET_SIZE = 256

# A signature shared by more sets than this is extended by one element, up to the maximum length.
COMMON_SIGNATURE = 128
_MAX_SIGNATURE_LENGTH = 4

_PART_SIZE = 12
_SIGNATURE_KEYS = ["signature", "parts"]


def group_equal_sets(members: DataFrame, min_size: int = 1) -> DataFrame:
    """Return each ``owner`` of at least ``min_size`` elements, with its set's ``size`` and ``leader``.

    ``members`` has distinct rows of ``owner`` and ``element``. The leader is the smallest owner of
    an equal set; sets are identified by their size and a 128-bit fingerprint.
    """
    hash_halves = [
        bit_xor(xxhash64(lit(seed), "element")).alias(f"half_{seed}") for seed in (1, 2)
    ]
    sets = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), *hash_halves)
        .filter(col("size") >= min_size)
    )
    fingerprint_cols = ["size", "half_1", "half_2"]
    leaders = sets.groupBy(fingerprint_cols).agg(F.min("owner").alias("leader"))
    return sets.join(leaders, fingerprint_cols).select("owner", "size", "leader")


def find_similar_leader_pairs(
    members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all pairs of leaders, ``a`` and ``b``, whose sets have a ``similarity`` of at least ``threshold``.

    ``groups`` comes from ``group_equal_sets``. ``shared`` is the size of the intersection.
    """
    parts = split_sets_into_parts(members, groups, threshold)
    return _verify_candidates(
        _candidates(
            *build_selective_signatures(parts, threshold), _SIGNATURE_KEYS, threshold
        ),
        parts,
        threshold,
    )


def find_leader_components(
    members: DataFrame,
    groups: DataFrame,
    threshold: Fraction,
    large_bucket_size: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Return each leader (``node``) that is similar to another, with its connected ``component``.

    A large cluster of near-duplicates (a ``crowd``) has too many pairs to enumerate, and needs few of them to
    stay connected. Its members are therefore linked to one hub first, and intra-cluster pairs are never generated.
    """
    parts = split_sets_into_parts(members, groups, threshold)

    def build_edges(candidates: DataFrame) -> DataFrame:
        return _verify_candidates(candidates, parts, threshold).select(
            col("a").alias("source"), col("b").alias("target")
        )

    longer = _build_prefix_signatures(parts, threshold, threshold)
    buckets = longer.groupBy(_SIGNATURE_KEYS).agg(
        F.min("owner").alias("a"), count("*").alias("count")
    )
    hubs = materialize(buckets.filter(col("count") > large_bucket_size))
    if hubs.isEmpty():
        return connected_components(
            build_edges(
                _candidates(
                    *build_selective_signatures(parts, threshold),
                    _SIGNATURE_KEYS,
                    threshold,
                )
            )
        )

    hub_candidates = (
        longer.hint("merge")
        .join(hubs, _SIGNATURE_KEYS)
        .select("a", col("owner").alias("b"), "parts")
        .distinct()
    )
    clusters = connected_components(build_edges(hub_candidates)).toDF("owner", "crowd")
    shorter, longer = build_selective_signatures(
        parts.join(clusters, "owner", "left"), threshold
    )
    # Replicate each part once per other cluster that shares its signature, and once for the unclustered
    # parts. Their cluster is null, which the hash turns into a regular join key.
    signature_clusters = (
        shorter.filter(isnotnull("crowd"))
        .select(*_SIGNATURE_KEYS, col("crowd").alias("meets"))
        .distinct()
    )
    cross_cluster = (
        longer.hint("merge")
        .join(signature_clusters, _SIGNATURE_KEYS)
        .filter(~col("meets").eqNullSafe(col("crowd")))
    )
    replicated = cross_cluster.unionByName(longer, allowMissingColumns=True).withColumn(
        "meets", xxhash64("meets")
    )
    remaining_candidates = _candidates(
        shorter.withColumn("meets", xxhash64("crowd")),
        replicated,
        [*_SIGNATURE_KEYS, "meets"],
        threshold,
    )
    return connected_components(build_edges(remaining_candidates).union(clusters))


def _verify_candidates(
    candidates: DataFrame, parts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Sum the overlap of sets ``a`` and ``b`` across their parts, and keep the pairs that meet the threshold."""

    def select_parts(side: str) -> DataFrame:
        aliases = {
            "owner": side,
            "size": f"size_{side}",
            "elements": f"elements_{side}",
        }
        return parts.select("parts", "part", *aliases).withColumnsRenamed(aliases)

    overlap = col("shared")
    total_size = col("size_a") + col("size_b")
    return (
        candidates.join(select_parts("a"), ["a", "parts"])
        .join(select_parts("b"), ["b", "parts", "part"])
        .groupBy("a", "b", "parts", "size_a", "size_b")
        .agg(F.sum(F.size(array_intersect("elements_a", "elements_b"))).alias("shared"))
        .filter(_meets_jaccard_threshold(overlap, total_size, threshold))
        .select(
            "a", "b", "shared", (overlap / (total_size - overlap)).alias("similarity")
        )
    )


def split_sets_into_parts(
    members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Hash-split each leader's set at every level it may need, since pairs are compared at the smaller set's level."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    leaders = groups.filter(col("owner") == col("leader")).select("owner", "size")
    size = col("size")
    levels = sequence(_split_level(_min_overlap(threshold, size)), _split_level(size))
    element_counts = members.groupBy("element").agg(count("*").alias("popularity"))
    elements_by_frequency = sort_array(collect_list(struct("popularity", "element")))[
        "element"
    ]
    element_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("element"), lit(64))
    )
    return materialize(
        members.join(leaders, "owner")
        .join(element_counts, "element")
        .withColumn("level", explode(levels))
        .withColumns(
            {
                "parts": F.pow(2, "level").cast("bigint"),
                "is_own_cut": col("level") == _split_level(size),
            }
        )
        .groupBy(
            "owner",
            "size",
            "parts",
            "is_own_cut",
            pmod(xxhash64("element"), col("parts")).alias("part"),
        )
        .agg(
            elements_by_frequency.alias("elements"),
            bit_xor(element_bit).alias("bitmap"),
        )
    )


def build_selective_signatures(
    parts: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each part's signatures as the shorter and as the longer side of a pair.

    The shorter side needs a higher overlap ratio. Common signatures are extended to keep buckets small as the
    number of sets grows. A cluster (``crowd``) counts as one set, since no signature length would split it.
    """
    overlap_ratios = 2 * threshold / (1 + threshold), threshold
    sides, finalized = [
        _build_prefix_signatures(parts, ratio, threshold) for ratio in overlap_ratios
    ], []
    bucket_size = (
        count_distinct(coalesce("crowd", "owner"))
        if "crowd" in parts.columns
        else count("*")
    )
    for signature_length in range(2, _MAX_SIGNATURE_LENGTH):
        buckets = sides[1].groupBy(_SIGNATURE_KEYS).agg(bucket_size.alias("holders"))
        common_signatures = materialize(
            buckets.filter(col("holders") > COMMON_SIGNATURE).select(_SIGNATURE_KEYS)
        )
        if common_signatures.isEmpty():
            break
        finalized.append(
            [
                side.join(common_signatures, _SIGNATURE_KEYS, "left_anti")
                for side in sides
            ]
        )
        sides = [
            _extend_signatures(
                side.join(common_signatures, _SIGNATURE_KEYS, "left_semi").hint(
                    "merge"
                ),
                parts,
                signature_length,
                ratio,
                threshold,
            )
            for side, ratio in zip(sides, overlap_ratios)
        ]
    shorter, longer = (
        reduce(DataFrame.unionByName, side) for side in zip(*finalized, sides)
    )
    return shorter, longer


def _candidates(
    shorter: DataFrame, longer: DataFrame, keys: list[str], threshold: Fraction
) -> DataFrame:
    def get_column_pair(column: str) -> tuple[Column, Column]:
        return col(f"shorter.{column}"), col(f"longer.{column}")

    (length_a, length_b), (owner_a, owner_b) = get_column_pair(
        "length"
    ), get_column_pair("owner")
    total_length = length_a + length_b
    hamming_distance = bit_count(col("shorter.bitmap").bitwiseXOR(col("longer.bitmap")))
    max_overlap = least(
        *get_column_pair("most_shared"), (total_length - hamming_distance) / 2
    )
    is_candidate = (
        _meets_jaccard_threshold(max_overlap, total_length, threshold)
        & _meets_jaccard_threshold(
            least(*get_column_pair("size")),
            col("shorter.size") + col("longer.size"),
            threshold,
        )
        & (col("shorter.is_own_cut") | col("longer.is_own_cut"))
        & ((length_a < length_b) | ((length_a == length_b) & (owner_a < owner_b)))
    )
    # The planner estimates both sides from the table they are exploded from, which is many times
    # smaller, so the merge hint prevents it from choosing a broadcast join.
    return (
        shorter.alias("shorter")
        .hint("merge")
        .join(longer.alias("longer"), keys)
        .filter(is_candidate)
        .select(
            least(owner_a, owner_b).alias("a"),
            greatest(owner_a, owner_b).alias("b"),
            "parts",
        )
        .distinct()
    )


def _build_prefix_signatures(
    parts: DataFrame, overlap_ratio: Fraction, threshold: Fraction
) -> DataFrame:
    """Return a signature row for each pair of elements that could be the first two shared with a similar part."""
    length = F.size("elements")
    position = col("place")
    prefix = F.slice(
        "elements", 1, (length - _min_overlap(overlap_ratio, length) + 2).cast("int")
    )
    # Very small parts can meet the threshold with one shared element, so they also pair an element with itself.
    include_self_pair = (length * threshold.numerator <= threshold.denominator).cast(
        "int"
    )
    return (
        parts.select("*", posexplode(prefix).alias("place", "second"))
        .withColumn(
            "first", explode(F.slice("elements", 1, position + include_self_pair))
        )
        .withColumns(
            {
                "signature": xxhash64("first", "second"),
                "length": length,
                "most_shared": length - position + 1,
            }
        )
        .drop("elements", "first", "second")
    )


def _extend_signatures(
    signatures: DataFrame,
    parts: DataFrame,
    signature_length: int,
    overlap_ratio: Fraction,
    threshold: Fraction,
) -> DataFrame:
    """Extend each signature of ``signature_length`` elements with every element that could be the next one shared."""
    length = col("length")
    join_keys = ["owner", "parts", "part"]
    # Parts small enough to meet the threshold with the current signature alone also repeat its last element.
    first_position = col("place") + (
        length * threshold.numerator > signature_length * threshold.denominator
    ).cast("int")
    last_position = least(
        length - _min_overlap(overlap_ratio, length) + signature_length, length - 1
    ).cast("int")
    position = col("place")
    return (
        signatures.filter(first_position <= last_position)
        .join(parts.select(*join_keys, "elements"), join_keys)
        .withColumn("place", explode(sequence(first_position, last_position)))
        .withColumn("signature", xxhash64("signature", get("elements", position)))
        .withColumn("most_shared", length - position + signature_length)
        .drop("elements")
    )


def _split_level(size: Column) -> Column:
    """Return the level at which a set's 2^level parts average one to two times ``_PART_SIZE`` elements."""
    return F.length(F.bin(floor(size / _PART_SIZE))) - 1


def _min_overlap(ratio: Fraction, size: Column) -> Column:
    return ceil(size * ratio.numerator / ratio.denominator)


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Test overlap / (total_size - overlap) >= threshold, cross-multiplying to avoid rounding error."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
