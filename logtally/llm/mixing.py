"""Resample the sources of a corpus to target weights, with a cap on the number of epochs per source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnan,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from logtally.llm.batches import unique_column_name
from logtally.llm.prefix_sums import with_prefix_sums
from logtally.llm.words import WORD_PATTERN
from logtally.operators.joins import join_null_safe
from logtally.storage import materialize, release, stored

# Sum each source's sizes over 4,096 sampling hash ranges (bands), so only the cutoff band needs sorting.
_BAND_SHIFT = 63 - 12


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``; 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources_df = documents.select("source").distinct()
    ranked_df = with_prefix_sums(
        sources_df, [asc_nulls_last("source")], lit(1), "earlier"
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return ranked_df.select(
        "source",
        get(weights, (col("earlier.rows") % len(cycle)).cast("int")).alias("weight"),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    A budget of ``scale`` times the corpus word count is split in proportion to each ``source``'s
    ``weight`` in ``weights``. Each source is capped at ``max_epochs`` times its own size. Any excess is
    redistributed to the other sources, and if all are capped the mix is smaller than requested.

    A source is repeated for as many full epochs as fit its target. The remainder is sampled in a
    seeded random order until the target is reached, to within half a document. The result does not
    depend on the order or partitioning of the input.

    A null source is treated as a separate source. Sources without a positive weight are excluded, and
    duplicate weights are summed. Null and blank texts have size 0 and are never sampled. Ids may be
    null or duplicated: every row counts, and rows with the same id and text are sampled together.
    Empty input yields an empty result.
    """
    sizes_df, plan_df = _measure_and_plan(documents, weights, scale, max_epochs, seed)
    release(sizes_df)
    # rlike stops at the first word, so words are not recounted unless the caller selects ``size``.
    has_words = col("text").rlike(WORD_PATTERN)
    return _with_copies(
        documents.withColumn("size", word_count("text")),
        plan_df,
        _sampling_hash(seed),
        has_words,
    )


@stored
def mix_ledger(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and the columns added by ``plan_mix``, scanning the texts once.

    Nulls, duplicate rows and empty input are handled as in ``plan_mix``. Other columns are ignored.
    """
    sizes_df, plan_df = _measure_and_plan(documents, weights, scale, max_epochs, seed)
    return _with_copies(sizes_df, plan_df, col("draw"), col("size") > 0).drop("draw")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row of ``documents``, unchanged, repeated as many times as ``plan_mix`` specifies."""
    packed_df = documents.select(
        "doc_id", "text", "source", struct("*").alias("document")
    )
    planned_df = plan_mix(packed_df, weights, scale, max_epochs, seed)
    return planned_df.select(
        "document", explode(array_repeat(lit(1), col("copies")))
    ).select("document.*")


def allocate_targets(
    sources_df: DataFrame, scale: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``, computed from its ``source_size`` and ``weight`` by capped water-filling.

    The level is the number of words per unit of weight. Each iteration caps the sources that reach
    capacity at the current level, then raises the level to redistribute the remainder, until no more
    sources are capped. Only aggregates are collected to the driver, so there can be any number of sources.
    """
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= capacity
        total_words, num_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return sources_df.withColumn("target", least(capacity, weight * level))
        level = max(
            level, (scale * total_words - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)


def _measure_and_plan(
    documents: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return each document's ``size`` and sampling hash (``draw``), and the per-source sampling plan."""
    if scale < 0 or max_epochs <= 0:
        raise ValueError(
            f"scale must not be negative and max_epochs must be positive, not {scale} and {max_epochs}"
        )
    size = word_count("text").alias("size")
    sampling_hash = _sampling_hash(seed).alias("draw")
    sizes_df = materialize(documents.select("doc_id", "source", size, sampling_hash))
    valid_weights_df = weights.filter((col("weight") > 0) & ~isnan("weight")).select(
        "source", lit(0), "weight"
    )
    sources_df = materialize(
        sizes_df.select("source", "size", lit(0.0).alias("weight"))
        .union(valid_weights_df)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    plan_df = materialize(
        _with_sampling_cutoff(allocate_targets(sources_df, scale, max_epochs), sizes_df)
    )
    release(sources_df)
    return sizes_df, plan_df


def _with_copies(
    df: DataFrame, plan_df: DataFrame, sampling_hash: Column, has_words: Column
) -> DataFrame:
    """Add the ``source_size`` and ``target`` of each row's source, and the row's number of ``copies``."""
    plan_col = unique_column_name(df, "plan")
    join_key = unique_column_name(df, "plan_source")
    source_plan = col(plan_col)
    is_sampled = coalesce(sampling_hash <= source_plan["last_draw"], lit(False))
    copies = (
        when(has_words, source_plan["whole"] + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    packed_plan_df = plan_df.select(
        col("source").alias(join_key), struct("*").alias(plan_col)
    )
    return (
        df.join(packed_plan_df, col("source").eqNullSafe(col(join_key)))
        .withColumns(
            {
                "source_size": source_plan["source_size"],
                "target": source_plan["target"],
                "copies": copies,
            }
        )
        .drop(plan_col, join_key)
    )


def _with_sampling_cutoff(targets_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
    """Add each source's number of full epochs (``whole``) and the hash cutoff for its partial epoch (``last_draw``)."""
    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    epochs_df = targets_df.withColumn("whole", full_epochs).withColumn(
        "rest", col("target") - full_epochs * col("source_size")
    )
    banded_df = sizes_df.withColumn("band", shiftright("draw", _BAND_SHIFT))
    size = col("size")
    remainder = col("rest")
    preceding_size = col("before")

    bands_df = banded_df.groupBy("source", "band").agg(F.sum("size").alias("size"))
    bands_df = bands_df.withColumn(
        "before",
        F.sum("size").over(Window.partitionBy("source").orderBy("band")) - size,
    )
    cutoff_bands_df = (
        join_null_safe(bands_df, epochs_df, ["source"])
        .filter((preceding_size < remainder) & (remainder <= preceding_size + size))
        .select("source", "band", (remainder - preceding_size).alias("rest"))
    )
    grouped_by_hash = join_null_safe(
        banded_df, cutoff_bands_df, ["source", "band"]
    ).groupBy("source", "band", "rest", "draw")
    midpoint = (
        F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - size / 2
    )
    cutoffs_df = (
        grouped_by_hash.agg(F.sum("size").alias("size"))
        .withColumn(
            "taken",
            when(midpoint < remainder, col("draw")).otherwise(
                shiftleft("band", _BAND_SHIFT) - 1
            ),
        )
        .groupBy("source")
        .agg(F.max("taken").alias("last_draw"))
    )
    return join_null_safe(epochs_df, cutoffs_df, ["source"], "left")
