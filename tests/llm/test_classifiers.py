"""Tests for the quality, language and toxicity classifiers."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import avg, col, expr, lit, pmod, when, xxhash64

from logtally.llm import queries
from logtally.llm.folding import TextNormalizer
from logtally.llm.language import LanguageModel, fit_languages
from logtally.llm.quality import (
    NUM_FEATURES,
    WORD_BUCKETS,
    QualityModel,
    SparseRows,
    fit_quality,
)
from logtally.llm.toxicity import Lexicon, fit_lexicon
from logtally.llm.training import in_fold, sample_labelled_documents
from logtally.llm.words import word_hashes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    documents,
    labels,
    generate_text,
    split_words,
)

TEXT_FOLDER = TextNormalizer()
SYLLABLES = {
    "north": ("sk", "vor", "gre", "ulf", "ny"),
    "south": ("pi", "ola", "ce", "tu", "zia"),
    "east": ("ка", "ми", "жо"),
}


def collect_by_doc_id(df, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def held_out(spark, data_dir, query, table_name: str):
    return (
        query(spark, str(data_dir))
        .filter("held_out")
        .join(queries.read_table(spark, str(data_dir), table_name), "doc_id")
    )


def share(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


def assert_scores_edge_case_rows(scored_df) -> None:
    rows = scored_df.select("text", "score").collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert len({(text or "", round(score, 12)) for text, score in rows}) == len(
        {text or "" for text, _ in rows}
    )
    assert_conflicting_columns_preserved(scored_df)


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(doc_id, "text") for doc_id in range(50)] + [(None, "text")])
    )
    labels_df = labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (99, 1), (4, 0)], "mark"
    )
    assert collect_by_doc_id(
        sample_labelled_documents(docs_df, labels_df, "mark", 10), "label"
    ) == {1: 1, 4: 0}
    assert (
        sample_labelled_documents(
            docs_df,
            labels(spark, [(doc_id, 1) for doc_id in range(500)], "mark"),
            "mark",
            10,
        ).count()
        == 10
    )


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_and_sources_do_not_affect_scores(
    spark, sample_root, tmp_path, query
):
    data_dir = str(sample_root / "sf0.001")
    flipped_labels = {
        name: when(in_fold(3, 1), 1 - col(name)).otherwise(col(name))
        for name in ("quality", "toxic")
    }
    masked_columns = {
        "lang": when(in_fold(4, 2), "other").otherwise(col("lang")),
        "source": lit("x"),
        "n_chars": lit(0),
    }
    for name, overrides in (("labels", flipped_labels), ("documents", masked_columns)):
        queries.read_table(spark, data_dir, name).withColumns(overrides).repartition(
            3
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert collect_by_doc_id(query(spark, str(tmp_path)), "score") == pytest.approx(
        collect_by_doc_id(query(spark, data_dir), "score")
    )


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = QualityModel(0.3, rng.normal(size=(NUM_FEATURES, 5)))
    features = rng.choice(NUM_FEATURES, 12, replace=False)
    values = rng.normal(size=12)
    weighted = model.table[features] * values[:, None]
    expected = (
        0.3
        + weighted[:, 0].sum()
        + sum(left[1:] @ right[1:] for left, right in combinations(weighted, 2))
    )
    assert model.log_odds(SparseRows(features, values, np.array([0, 0, 12])))[
        0
    ] == pytest.approx([0.3, expected])


def test_quality_scores_match_reference_end_to_end(spark):
    model = QualityModel(
        0.1, np.random.default_rng(1).normal(scale=0.1, size=(NUM_FEATURES, 4))
    )
    char_classes = [
        "A-Z",
        "0-9",
        r"\n",
        ".",
        ",",
        "!?",
        "|",
        re.escape("\"#$%&'()*+-/:;<=>@[\\]^_`{}~"),
    ]

    def reference_score(text: str) -> float:
        words = split_words(text)
        raw_words = [word.encode() for word in text.split()]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = [
            len(re.findall(f"[{char_class}]", text)) for char_class in char_classes
        ]
        counts += [len(words) - len(set(words)), sum(map(str.__eq__, words, words[1:]))]
        counts += [len(trigrams) - len(set(trigrams))]
        counts += [
            sum(low <= len(word) <= high for word in raw_words)
            for low, high in ((1, 1), (1, 3), (20, math.inf))
        ]
        counts += [len(re.findall(rf"[{''.join(char_classes)}](?!\S)", text))]
        per_word = 1 / max(len(words), 1)
        statistics = [math.sqrt(min(count * per_word, 2)) for count in counts]
        statistics += [math.log1p(len(words)) / 8, (1 + len(words) / 8) ** -0.5]
        statistics += [min(sum(map(len, raw_words)) * per_word / 10, 2)]
        buckets = Counter(
            int(word_hashes(pa.array([word]))[0][0]) % WORD_BUCKETS for word in words
        )
        features = {
            bucket: math.sqrt(count * per_word) for bucket, count in buckets.items()
        }
        features |= enumerate(statistics, NUM_FEATURES - len(statistics))
        weighted = [model.table[feature] * value for feature, value in features.items()]
        interactions = sum(
            left[1:] @ right[1:] for left, right in combinations(weighted, 2)
        )
        return 1 / (
            1 + math.exp(-model.bias - sum(row[0] for row in weighted) - interactions)
        )

    texts = [
        "",
        "A a a a, 42!\nHome | Größe (x).",
        f"{'y' * 300} ok?",
        generate_text(150, 1),
    ]
    scored_df = model.score(documents(spark, enumerate(texts)))
    assert collect_by_doc_id(scored_df, "score") == pytest.approx(
        dict(enumerate(map(reference_score, texts)))
    )


def test_factorization_machine_learns_feature_interactions(spark):
    words, kinds = ("alpha", "beta"), ("blog", None)
    rows = [
        (doc_id, f"{words[doc_id % 2]} text", kinds[doc_id // 2 % 2])
        for doc_id in range(200)
    ]
    true_labels = {doc_id: int(doc_id % 2 == doc_id // 2 % 2) for doc_id in range(200)}
    docs_df = documents(spark, rows, "kind")
    model = fit_quality(
        docs_df, labels(spark, true_labels.items(), "quality"), metadata=["kind"]
    )
    assert {
        doc_id: round(score)
        for doc_id, score in collect_by_doc_id(model.score(docs_df), "score").items()
    } == true_labels


def test_quality_recall_on_held_out_documents(spark, sample_root):
    held_out_df = held_out(
        spark, sample_root / "sf0.1", queries.quality_scores, "labels"
    ).cache()
    assert (
        min(
            share(held_out_df.filter(f"quality = {label}"), "predicted = quality")
            for label in (0, 1)
        )
        >= 0.97
    )


def test_quality_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    labels_df = labels(spark, [(1, 1), (2, 0), (5, 1), (6, 1), (8, 0)], "quality")
    assert_scores_edge_case_rows(
        fit_quality(docs_df, labels_df, metadata=["label"]).score(docs_df)
    )
    untrained_model = fit_quality(documents(spark, []), labels_df)
    assert set(collect_by_doc_id(untrained_model.score(docs_df), "score").values()) == {
        0.5
    }
    assert untrained_model.score(documents(spark, [])).collect() == []


def test_language_identification_uses_full_text(spark):
    train_rows = [
        (seed, generate_text(80, seed, syllables), language)
        for language, syllables in SYLLABLES.items()
        for seed in range(20)
    ]
    model = fit_languages(
        documents(
            spark,
            train_rows + [(1, None, "none"), (2, "123", "none"), (3, "abc", None)],
            "lang",
        )
    )
    assert model.dictionaries.keys() == SYLLABLES.keys()
    test_rows = [
        (doc_id, generate_text(30, 99, syllables).upper())
        for doc_id, syllables in enumerate(SYLLABLES.values())
    ]
    test_rows += [
        (
            3,
            f"{generate_text(2000, 98, SYLLABLES['north'])} {generate_text(9000, 97, SYLLABLES['south'])}",
        ),
        (4, "12 + 3!"),
        (5, "qq"),
    ]
    predictions_df = model.identify(documents(spark, test_rows))
    assert collect_by_doc_id(predictions_df, "language") == {
        0: "north",
        1: "south",
        2: "east",
        3: "south",
        4: "und",
        5: "und",
    }
    assert predictions_df.filter("doc_id = 5").select(
        "best_language", "margin"
    ).first() == ("east", 0)
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(documents(spark, train_rows, "lang"), max_languages=2)


def test_language_training_deduplicates_and_keeps_full_texts(spark):
    train_df = documents(
        spark,
        [
            (0, generate_text(200, seed, syllables), language)
            for language, syllables in SYLLABLES.items()
            for seed in range(300)
        ],
        "lang",
    )
    single_copy_df = documents(spark, [(0, "pi ola", "south")], "lang")
    model = fit_languages(
        train_df.union(spark.range(500_000).selectExpr("id", "'pi ola'", "'south'"))
    )
    assert model == fit_languages(train_df.union(single_copy_df))
    for language, syllables in SYLLABLES.items():
        num_full_texts = sum(
            generate_text(200, seed, syllables).encode() in model.dictionaries[language]
            for seed in range(300)
        )
        assert num_full_texts >= 256 - (language == "south")


def test_language_query_matches_zstd_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    docs_df = queries.read_table(spark, data_dir, "documents")
    rows = docs_df.select(
        "doc_id", "text", "lang", in_fold(4, 2), xxhash64(lit(0), "text")
    ).collect()

    def normalize(text: str) -> bytes:
        return re.sub(r"[^a-z\x80-\U0010ffff]+", " ", text.lower()).lstrip(" ").encode()

    compressors = {}
    for language in {row.lang for row in rows}:
        samples = sorted(
            {
                (text_hash, text)
                for _, text, lang, is_held_out, text_hash in rows
                if lang == language and not is_held_out
            }
        )
        content = b" ".join(
            normalize(text) for _, text in samples if any(map(str.isalpha, text))
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=3)
        compressors[language] = zstandard.ZstdCompressor(level=3, dict_data=dictionary)

    def compressed_size(data: bytes, language: str) -> int:
        return sum(
            len(compressors[language].compress(data[i : i + 4096]))
            for i in range(0, len(data), 4096)
        )

    def predict_language(text: str) -> str:
        return min(
            (compressed_size(normalize(text), language), language)
            for language in compressors
        )[1]

    expected = {
        row.doc_id: (
            predict_language(row.text) if any(map(str.isalpha, row.text)) else "und"
        )
        for row in rows
    }
    assert (
        collect_by_doc_id(queries.document_languages(spark, data_dir), "lang_pred")
        == expected
    )


def test_language_accuracy_on_held_out_documents(spark, sample_root):
    held_out_df = held_out(
        spark, sample_root / "sf0.1", queries.document_languages, "documents"
    ).cache()
    assert (
        share(held_out_df.filter("not rejected"), "lang_pred = lang")
        >= share(held_out_df, "lang_pred = lang")
        >= 0.95
    )


def test_language_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(*row, "only") for row in EDGE_CASE_ROWS], "lang")
    )
    predictions_df = fit_languages(docs_df).identify(docs_df)
    assert_scores_edge_case_rows(predictions_df)
    assert all(
        row[1] == ("only" if (row[0] or "").strip() else "und")
        for row in predictions_df.select("text", "language").collect()
    )
    assert fit_languages(docs_df.limit(0)) == LanguageModel({})
    assert set(
        collect_by_doc_id(LanguageModel({}).identify(docs_df), "language").values()
    ) == {"und"}
    assert LanguageModel({"a": b"text"}).identify(docs_df.limit(0)).collect() == []


# Synthetic obfuscated insults used as test data.
OBFUSCATED_SPELLINGS = [
    "STUPID",
    "5tup1d",
    "$tup!d",
    "\u0455tu\u0440id",
    "stüpíd",
    "stupi\u0301d",
    "stu\u200bpid",
    "ｓｔｕｐｉｄ",
]


@pytest.mark.parametrize(
    "spelling",
    [
        *OBFUSCATED_SPELLINGS,
        "stupid!!!",
        "@stupid",
        "stu\U000e0020pid",
        "stu\U000e0100pid",
    ],
)
def test_normalization_removes_obfuscation(spelling):
    assert TEXT_FOLDER.fold([spelling]) == " stupid \n"


def test_normalization_preserves_numbers_and_text_boundaries():
    assert TEXT_FOLDER.fold(["455 a55,\nb", "", "?"]) == " 455 ass b \n \n \n"


def test_normalization_preserves_supplementary_plane_letters():
    assert (
        TEXT_FOLDER.fold(["\U00020000\U00030000\U0010ffff\U00020001"])
        == " \U00020000\U00030000 \U00020001 \n"
    )


def test_lexicon_matches_and_scores_agree_with_brute_force_search(spark):
    terms = {"ab": 1, "ab*": 0.5, "*ba": 0.25, "a b": 2, "*bab*": 0.125, "b a a": 3}
    exceptions = ["ab a", "bba*"]

    def find_spans(text: str, entry: str) -> list[tuple[int, int]]:
        """Return the entry's match spans, including the leading space unless it starts with a wildcard."""
        body = ("" if entry.startswith("*") else " ") + entry.strip("*")
        pattern = body + ("" if entry.endswith("*") else " ")
        return [
            (i, i + len(body))
            for i in range(len(text) + 2)
            if f" {text} ".startswith(pattern, i)
        ]

    def count_matches(text: str) -> Counter:
        candidates = [(span, term) for term in terms for span in find_spans(text, term)]
        exception_spans = [
            span for phrase in exceptions for span in find_spans(text, phrase)
        ]
        longest_matches = {
            span: term
            for span, term in candidates
            if not any(
                start <= span[0] and span[1] <= end for start, end in exception_spans
            )
            if not any(
                start <= span[0] and span[1] <= end and (start, end) != span
                for (start, end), _ in candidates
            )
        }
        return Counter(longest_matches.values())

    texts = [generate_text(1 + seed % 40, seed, "ab") for seed in range(300)]
    lexicon = Lexicon(terms, exceptions, bias=-1, slope=1)
    for text, score, matches in (
        lexicon.score(documents(spark, enumerate(texts))).drop("doc_id").collect()
    ):
        normalized_weight = sum(
            terms[term] * count for term, count in count_matches(text).items()
        ) / math.sqrt(len(text.split()) + 25)
        assert matches == count_matches(text) and score == pytest.approx(
            1 / (1 + math.exp(1 - normalized_weight))
        )


def test_fit_lexicon_does_not_limit_term_count_or_length(spark):
    # Synthetic insults used as test data.
    insults = ["".join(letters) for letters in product("bcdfgpqvw", repeat=4)] + [
        "xyz" * 30
    ]
    toxic_texts = [f"{word} {insult}" for word in ("ta", "ne") for insult in insults]
    # Long texts are down-weighted, so the long term needs more training examples.
    toxic_texts += [f"{word} {insults[-1]}" for word in ("ro", "mi", "ku", "sha")]
    texts = toxic_texts + [f"ta ne {generate_text(15, seed)}" for seed in range(6800)]
    labels_df = labels(
        spark,
        [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))],
        "toxic",
    )
    assert set(fit_lexicon(documents(spark, enumerate(texts)), labels_df).terms) >= set(
        insults
    )


def test_lexicon_handles_terms_stems_phrases_exceptions_and_text_length(spark):
    lexicon = Lexicon(
        {"trash": 1, "idiot*": 1, "shut up": 0.75, "up": 9},
        ["trash can", "idiotype"],
        folder=TEXT_FOLDER,
    )
    # Synthetic insults used as test data.
    texts = [
        "tr4sh trash, 1d10ts",
        "the Trash  Can, an idiotype, trashy",
        "shut\nup",
        f"trash can trash {generate_text(3000, 1)}",
    ]
    scored_df = lexicon.score(documents(spark, enumerate(texts)))
    assert collect_by_doc_id(scored_df, "matches") == {
        0: {"trash": 2, "idiot*": 1},
        1: {},
        2: {"shut up": 1},
        3: {"trash": 1},
    }
    assert {
        row.doc_id
        for row in lexicon.drop_toxic(documents(spark, enumerate(texts))).collect()
    } == {1, 3}


def test_fit_lexicon_learns_terms_and_exceptions(spark):
    # Synthetic insults used as test data; "quib" is non-toxic when followed by "tree".
    rng = random.Random(0)
    insults = ("grubwit", "dozzard", "quib")

    def build_text(doc_id: int) -> str:
        injected_terms = (
            rng.choices(insults, k=3)
            if doc_id % 5 == 0
            else ["quib tree"] * (doc_id % 17 == 0)
        )
        return " ".join(
            f"{generate_text(15, rng.getrandbits(32))} {word}"
            for word in [*injected_terms, "end"]
        )

    docs_df = documents(spark, [(doc_id, build_text(doc_id)) for doc_id in range(600)])
    lexicon = fit_lexicon(
        docs_df,
        labels(
            spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)], "toxic"
        ),
    )
    assert set(lexicon.terms) == set(insults) and "quib tree" in lexicon.exceptions
    assert {row.doc_id for row in lexicon.drop_toxic(docs_df).collect()} == {
        doc_id for doc_id in range(600) if doc_id % 5
    }


def test_toxicity_held_out_recall_is_consistent_with_validation_split(
    spark, sample_root
):
    data_dir = str(sample_root / "sf0.1")
    docs_df = queries.read_table(spark, data_dir, "documents")
    labels_df = queries.read_training_labels(spark, data_dir)
    is_validation = pmod(xxhash64("doc_id"), lit(5)) == 0
    scored_df = fit_lexicon(docs_df, labels_df.filter(~is_validation)).score(
        docs_df.join(labels_df.filter(is_validation), "doc_id")
    )
    validation_rows = scored_df.select("toxic", "score").collect()
    held_out_rows = held_out(
        spark, data_dir, queries.toxicity_scores, "labels"
    ).collect()
    for label, min_recall in ((1, 0.88), (0, 0.995)):
        validation_correct, held_out_correct = (
            [
                (row.score >= queries.TOXICITY_THRESHOLD) == label
                for row in rows
                if row.toxic == label
            ]
            for rows in (validation_rows, held_out_rows)
        )
        expected_recall = (sum(validation_correct) + 1) / (len(validation_correct) + 2)
        standard_error = math.sqrt(
            expected_recall
            * (1 - expected_recall)
            * (1 / len(validation_correct) + 1 / len(held_out_correct))
        )
        assert np.mean(held_out_correct) >= max(
            expected_recall - 3 * standard_error, min_recall
        )


def test_toxicity_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    labels_df = labels(spark, [(1, 1), (2, 0), (5, 1), (6, 1), (8, 0)], "toxic")
    lexicon = fit_lexicon(docs_df, labels_df)
    assert_scores_edge_case_rows(lexicon.score(docs_df))
    assert_conflicting_columns_preserved(lexicon.drop_toxic(docs_df))
    untrained_lexicon = fit_lexicon(documents(spark, []), labels_df)
    assert not untrained_lexicon.terms and untrained_lexicon.drop_toxic(
        docs_df
    ).count() == len(EDGE_CASE_ROWS)
    assert lexicon.score(documents(spark, [])).collect() == []
