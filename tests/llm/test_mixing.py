"""Tests for mixing sources according to target weights."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from logtally.llm import queries
from logtally.llm.mixing import (
    assign_cyclic_weights,
    allocate_targets,
    mix_ledger,
    mix_sources,
    plan_mix,
)
from logtally.storage import releasing_steps
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    generate_text,
    split_words,
)


def create_weights_df(spark, weights: dict):
    return spark.createDataFrame(
        [(source, float(weight)) for source, weight in weights.items()],
        "source string, weight double",
    )


def reference_targets(
    sizes: dict, weights: dict, scale: float, max_epochs: float
) -> dict:
    targets, budget = {}, scale * sum(sizes.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        remaining_weight = sum(
            weight for other, weight in weights.items() if other not in targets
        )
        targets[source] = min(
            max_epochs * sizes[source], budget * weights[source] / remaining_weight
        )
        budget -= targets[source]
    return targets


@pytest.mark.parametrize(
    ("scale", "expected"),
    [
        (0.03, [10, 10, 10, 0]),
        (0.6, [20, 200, 380, 0]),
        (5, [20, 200, 1600, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(spark, scale, expected):
    rows = [("a", 10, 1.0), ("b", 100, 1.0), ("c", 800, 1.0), ("d", 90, 0.0)]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    assert [
        row.target
        for row in allocate_targets(sources_df, scale, 2).orderBy("source").collect()
    ] == pytest.approx(expected)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", source) for source in ("b", None, "B", "a", "é", "b")], "source"
    )
    assert dict(assign_cyclic_weights(docs_df, (3, 1, 2)).collect()) == {
        "B": 3,
        "a": 1,
        "b": 2,
        "é": 3,
        None: 1,
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(5, doc_id), "a") for doc_id in range(9000)],
        "source",
    )
    baseline, repartitioned, reseeded = (
        Counter(
            row.doc_id
            for row in mix_sources(
                df, create_weights_df(spark, {"a": 1}), scale=1.4, seed=seed
            ).collect()
        )
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline == repartitioned != reseeded
    assert (
        Counter(baseline.values()) == Counter(reseeded.values()) == {1: 5400, 2: 3600}
    )


def test_query_on_sample_data(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    doc_sizes = {
        row.doc_id: len(split_words(row.text))
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, data_dir).collect():
        assert row.size == doc_sizes.pop(row.doc_id) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[row.source].append(row)
    assert not doc_sizes
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    for source, target in reference_targets(source_sizes, weights, 1.5, 2).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {source_sizes[source]} and rows[
            0
        ].target == pytest.approx(target)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


def test_edge_case_rows(spark):
    sources = {1: "unweighted", 3: "wordless", 5: None}
    rows = [(doc_id, text, sources.get(doc_id, "a")) for doc_id, text in EDGE_CASE_ROWS]
    docs_df = add_conflicting_columns(documents(spark, rows, "source"))
    weights_df = create_weights_df(spark, {"a": 1, None: 1, "wordless": 9, "absent": 9})
    mixed_df = mix_sources(docs_df, weights_df, scale=9, max_epochs=2)
    eligible_rows = [
        row for row in rows if split_words(row[1]) and row[2] != "unweighted"
    ]
    assert Counter(
        map(tuple, mixed_df.select("doc_id", "text", "source").collect())
    ) == Counter(eligible_rows * 2)
    assert mixed_df.columns == docs_df.columns
    assert_conflicting_columns_preserved(mixed_df)
    assert_conflicting_columns_preserved(
        plan_mix(docs_df, weights_df), replaced=["size"]
    )


def test_ledger_matches_plan_and_retains_no_intermediate_tables(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + i, generate_text(5 + i, i)) for i in range(60))]
    docs_df = add_conflicting_columns(
        documents(
            spark, [(*row, ("a", None)[i % 2]) for i, row in enumerate(rows)], "source"
        )
    )
    weights_df = create_weights_df(spark, {"a": 2, None: 1})
    with releasing_steps() as retained_tables:
        ledger_df = mix_ledger(docs_df, weights_df, scale=1.4, seed=3)
        assert len(retained_tables) == 1 and ledger_df.columns == [
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "copies",
        ]
        plan_df = plan_mix(docs_df, weights_df, scale=1.4, seed=3).select(
            ledger_df.columns
        )
        assert Counter(ledger_df.collect()) == Counter(plan_df.collect())


def test_replicating_documents_does_not_recompute_word_counts(spark, capsys):
    docs_df = spark.range(10).selectExpr(
        "id AS doc_id", "concat('word ', id) AS text", "'a' AS source"
    )
    mix_sources(docs_df, create_weights_df(spark, {"a": 1})).explain()
    query_plan = capsys.readouterr().out
    assert "RLIKE" in query_plan and "regexp_extract_all" not in query_plan


def test_empty_table(spark):
    docs_df = documents(spark, [], "source")
    assert mix_sources(docs_df, assign_cyclic_weights(docs_df, (1,))).collect() == []
    assert mix_ledger(docs_df, create_weights_df(spark, {})).collect() == []
