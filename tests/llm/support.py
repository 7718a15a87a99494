"""Small test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "size node group root rank version start end fields plan plan_source document count label row weight draw "
    "repeats dropped_id own_size earlier first_row earlier_part earlier_rows hash sketch payload key a.b"
).split()


def generate_text(
    num_words: int,
    seed: int,
    syllables: Sequence[str] = ("ta", "ne", "ro", "mi", "ku", "sha", "el", "on"),
) -> str:
    """Generate synthetic text in which long word sequences rarely repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"changed{rng.getrandbits(32)}"
    return " ".join(words)


# (doc_id, text) rows covering nulls, blank text, duplicate rows, a duplicate ID and a very long text.
EDGE_CASE_ROWS = [
    (1, generate_text(60, 1)),
    (2, None),
    (3, ""),
    (4, " \t\n "),
    (5, generate_text(50, 5)),
    (5, generate_text(50, 5)),
    (6, generate_text(40, 6)),
    (6, generate_text(40, 7)),
    (None, generate_text(60, 1)),
    (None, None),
    (-7, "größer 漢字 🙂 \x00 end"),
    (8, generate_text(200_000, 8)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a three-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def labels(spark: SparkSession, rows: Iterable[tuple], label_column: str) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), (label_column, pa.int32())])
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``vec_id``, ``embedding`` and ``label`` (null if omitted)."""
    schema = pa.schema(
        [
            ("vec_id", pa.int64()),
            ("embedding", pa.list_(pa.float32())),
            ("label", pa.int32()),
        ]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS`` that is not already present."""
    return df.select(
        "*",
        *(
            lit(f"own {name}").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, replaced: Sequence[str] = ()
) -> None:
    rows = [row.asDict() for row in result_df.drop("text").collect()]
    assert rows and len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def build_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def near_duplicate_components(
    rows: Sequence[tuple[int, str | None]], shingle_size: int
) -> dict[int, int]:
    shingle_sets = [
        (doc_id, build_shingles(text, shingle_size)) for doc_id, text in rows
    ]
    edges = (
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right))
        if 5 * len(left & right) >= 4 * len(left | right)
    )
    return connected_components((doc_id for doc_id, _ in rows), edges)


def reference_remove_repeats(
    rows: Iterable[tuple[int, str | None]], min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Return each document's removed spans and remaining bytes, tracking every substring seen in a set."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + min_length)
            else:
                spans.append((start, start + min_length))
        offsets = [0, *(offset for span in spans for offset in span), len(data)]
        results[doc_id] = spans, b"".join(
            data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )
    return results


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return (
            sum(left_char != right_char for left_char, right_char in zip(left, right))
            == 1
        )
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_variant_groups(occurrences: Iterable[str]) -> set[tuple]:
    """Return each word's canonical form, root and counts by brute-force pairwise comparison."""
    counts = {
        word: n for word, n in Counter(occurrences).items() if len(word) >= 6 and n >= 5
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return {
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    }


def reference_collapse_runs(
    text: str | None, min_words: int = 12
) -> tuple[list[tuple[int, int, int]], str]:
    """Return the repeated word runs and the collapsed text, checking every period at every position."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = []
    for period in range(1, len(words) // 2 + 1):
        match_mask = bytes(left == right for left, right in zip(words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % max(period, min_words - period), match_mask
        ):
            run = words[match.start() : match.end() + period]
            if all(
                run[shorter_period:] != run[:-shorter_period]
                for shorter_period in range(1, period)
            ):
                runs.append((match.start(), len(run), period))
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    remaining_words = (word for i, word in enumerate(words) if i not in dropped_indices)
    return sorted(runs, key=lambda run: (run[0], run[2])), " ".join(remaining_words)
