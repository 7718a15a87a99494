"""Toxicity scoring with a weighted lexicon, either supplied or learned from labels.

Texts and terms are normalized the same way. A single Aho-Corasick automaton finds all terms and
exception phrases in one pass over a text, regardless of lexicon size.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    concat,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    left,
    lit,
    regexp_count,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from logtally.llm.arrays import lengths_to_offsets, pack_struct, sigmoid
from logtally.llm.batches import map_blocks, sanitize_text, with_struct_fields
from logtally.llm.folding import TEXT_TERMINATOR, TextNormalizer
from logtally.llm.training import sample_labelled_documents
from logtally.storage import materialize, releasing_steps

# Added to the word count to limit the effect of a single match in a very short text.
_LENGTH_OFFSET = 25
_STEM_LENGTHS = (4, 5, 6)
# Minimum document count for a learned term or exception, and the match count at which a document is covered.
_SUPPORT, _ENOUGH_MATCHES = 2, 2
# The prior assumes that about one word in a thousand is a toxic term.
_PRIOR_LOG_ODDS = math.log(1 / 1000)
_LEAST_BELIEF = 0.25


@dataclass(frozen=True)
class Lexicon:
    """Weighted toxic ``terms``, and ``exceptions``: allowlisted phrases within which matches are ignored.

    Both are words or phrases that match on word boundaries, unless they start or end with ``*``. A text's
    raw score is the total weight of its matches divided by the square root of its smoothed word count.
    The final score is ``sigmoid(bias + slope * raw_score)``.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0
    slope: float = 50.0
    folder: TextNormalizer = field(
        default_factory=TextNormalizer, repr=False, compare=False
    )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a document-level ``score`` from 0 to 1 and a ``matches`` map from matched term to count.

        Only the longest of nested matches counts. Null and blank texts have no matches and get the
        minimum score. Each row is scored on its text alone, so null or duplicate ids have no
        effect. An empty input produces an empty output.
        """
        scored = map_blocks(
            self._score, "score double, matches map<string, int>", sanitize_text("text")
        )
        return with_struct_fields(documents, scored, "score", "matches")

    def drop_toxic(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Return the rows that score below ``threshold``, with the input columns only."""
        scored_df = self.score(documents.select("text", struct("*").alias("document")))
        return scored_df.filter(col("score") < threshold).select("document.*")

    def matches(
        self, normalized_text: str, nested: bool = False
    ) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, term)`` for matches outside exceptions; ``nested`` includes those within longer terms."""
        if not len(self._automaton):
            return
        # Spans include the leading space and exclude the trailing one, so adjacent matches don't overlap.
        spans = [
            (last + 1 - size, last + (normalized_text[last] != " "), term)
            for last, (size, term) in self._automaton.iter(normalized_text)
        ]
        covered_until = 0
        for start, end, term in sorted(
            spans, key=lambda match: (match[0], -match[1], match[2] is not None)
        ):
            if end > covered_until and term is not None:
                yield start, end, term
            if term is None or not nested:
                covered_until = max(covered_until, end)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        entries = [
            *((term, term) for term in self.terms),
            *((phrase, None) for phrase in self.exceptions),
        ]
        automaton = ahocorasick.Automaton()
        for (raw, term), normalized in zip(
            entries,
            self.folder.fold([text for text, _ in entries]).split(TEXT_TERMINATOR),
        ):
            pattern = normalized[
                raw.startswith("*") : len(normalized) - raw.endswith("*")
            ]
            if pattern.strip():
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton

    def _score(self, texts: pa.Array) -> pa.Array:
        normalized = self.folder.fold(texts.to_pylist()).split(TEXT_TERMINATOR)[:-1]
        counters = [
            Counter(term for _, _, term in self.matches(text)) for text in normalized
        ]
        raw_scores = np.array(
            [
                _lexicon_score(self.terms, counter, text.count(" ") - 1)
                for counter, text in zip(counters, normalized)
            ]
        )
        terms = pa.array(
            [term for counter in counters for term in counter], pa.string()
        )
        counts = pa.array(
            [count for counter in counters for count in counter.values()], pa.int32()
        )
        matches = pa.MapArray.from_arrays(
            pa.array(lengths_to_offsets(list(map(len, counters))), pa.int32()),
            terms,
            counts,
        )
        return pack_struct(
            score=sigmoid(self.bias + self.slope * raw_scores), matches=matches
        )


@releasing_steps()
def fit_lexicon(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0
) -> Lexicon:
    """Fit a lexicon to the ``toxic`` column of ``labels`` on a seeded sample of at most ``max_rows`` documents.

    Candidate terms are the words and stems that occur in more toxic texts than clean ones. Bigrams that
    contain a candidate and occur only in clean texts become exceptions. A candidate is kept if it covers
    toxic texts that stronger terms miss; otherwise it is discounted by its posterior probability, and
    dropped if that is too low. Its weight also scales with its precision. Only the sample limits the
    number and length of terms. Texts are deduplicated after normalization. Without toxic examples the
    lexicon is empty and flags nothing.
    """
    empty_lexicon = Lexicon({})
    labelled_df = sample_labelled_documents(
        documents.select("doc_id", "text"), labels, "toxic", max_rows, seed
    )
    normalized_text = map_blocks(
        partial(_normalize_texts, empty_lexicon.folder), "string", sanitize_text("text")
    ).alias("text")
    sample_df = materialize(
        labelled_df.select(normalized_text, "label")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
    # The base rate at which a word occurs in toxic documents is their share of the total text length.
    length = F.length("text")
    total_length, toxic_length, avg_length = sample_df.agg(
        F.sum(length), F.sum(length * col("label")), avg(length)
    ).first()
    base_rate = ((toxic_length or 0) + 1) / ((total_length or 0) + 2)

    candidates = replace(
        empty_lexicon, terms=dict.fromkeys(_find_candidate_terms(sample_df), 1.0)
    )
    candidates = replace(
        candidates, exceptions=_find_harmless_bigrams(_sightings(sample_df, candidates))
    )
    matches_df = materialize(_sightings(sample_df, candidates).drop("pairs"))
    weights = _select_term_weights(_count_terms(matches_df, avg_length or 1), base_rate)
    lexicon = replace(
        candidates,
        terms=weights,
        exceptions=_phrases_containing_terms(candidates.exceptions, weights),
    )

    scored_rows = (
        lexicon.score(sample_df)
        .select("label", "matches", regexp_count("text", lit(" ")) - 1)
        .collect()
    )
    if not weights:
        return empty_lexicon
    labelled_scores = sorted(
        (label, _lexicon_score(weights, counts, num_words))
        for label, counts, num_words in scored_rows
    )
    bias, slope = _fit_calibration(*np.array(labelled_scores).T)
    return replace(lexicon, bias=bias, slope=slope)


def _lexicon_score(
    weights: Mapping[str, float], counts: Mapping[str, int], num_words: int
) -> float:
    return math.fsum(
        weights[term] * count for term, count in counts.items()
    ) / math.sqrt(num_words + _LENGTH_OFFSET)


def _normalize_texts(folder: TextNormalizer, texts: pa.Array) -> pa.Array:
    return pa.array(
        folder.fold(texts.to_pylist()).split(TEXT_TERMINATOR)[:-1], pa.string()
    )


def _log_likelihood_ratio(
    toxic_count: float, clean_count: int, base_rate: float
) -> float:
    """Return the log-likelihood ratio of a term's documents being 90% toxic versus toxic at the base rate."""
    return toxic_count * math.log(0.9 / min(base_rate, 0.5)) + clean_count * math.log(
        0.1 / (1 - min(base_rate, 0.5))
    )


def _find_candidate_terms(sample_df: DataFrame) -> list[str]:
    """Return the words and stems that occur in more toxic documents than clean ones."""
    word = col("word")
    toxic_count = col("toxic")
    clean_count = col("clean")
    word_counts_df = (
        sample_df.select(
            "label", explode(array_distinct(split(trim("text"), " "))).alias("word")
        )
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
        .filter(word != "")
    )
    stems = [
        when(F.length(word) >= size, concat(left(word, lit(size)), lit("*")))
        for size in _STEM_LENGTHS
    ]
    terms_df = (
        word_counts_df.select(
            explode(array_compact(array(word, *stems))).alias("term"),
            toxic_count,
            clean_count,
        )
        .groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter((toxic_count >= _SUPPORT) & (toxic_count > clean_count))
    )
    return sorted(row.term for row in terms_df.select("term").collect())


def _sightings(sample_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per document and term, with match offsets (``places``) and surrounding bigrams (``pairs``)."""
    match_schema = "struct<term: string, places: array<int>, pairs: array<string>>"
    matches = map_blocks(
        partial(_find_term_matches, lexicon), f"array<{match_schema}>", col("text")
    )
    return sample_df.select(
        xxhash64("text").alias("document"),
        F.length("text").alias("length"),
        "label",
        inline(matches),
    )


def _find_term_matches(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts.to_pylist():
        offsets, bigrams = defaultdict(list), defaultdict(set)
        for start, end, term in lexicon.matches(text, nested=True):
            end = text.index(" ", end)
            contexts = (
                text[text.rfind(" ", 0, start) + 1 : end],
                text[start + 1 : max(text.find(" ", end + 1), end)],
            )
            offsets[term].append(start)
            bigrams[term].update(
                context for context in contexts if " " in context.strip()
            )
        rows.append([(term, offsets[term], sorted(bigrams[term])) for term in offsets])
    fields = {
        "term": pa.string(),
        "places": pa.list_(pa.int32()),
        "pairs": pa.list_(pa.string()),
    }
    return pa.array(rows, pa.list_(pa.struct(fields)))


def _find_harmless_bigrams(matches_df: DataFrame) -> list[str]:
    by_bigram = matches_df.select(
        "document", "label", explode("pairs").alias("pair")
    ).groupBy("pair")
    counts_df = by_bigram.agg(
        count_distinct("document").alias("documents"), F.max("label").alias("toxic")
    )
    harmless_df = counts_df.filter((col("toxic") == 0) & (col("documents") >= _SUPPORT))
    return sorted(row.pair for row in harmless_df.select("pair").collect())


def _count_terms(matches_df: DataFrame, avg_length: float) -> list[Row]:
    """Collect each term's ``clean`` document count, and the weight and match offsets of each ``toxic`` document.

    Long documents are down-weighted because they are more likely to contain any given word.
    """
    doc_weight = least(avg_length / col("length"), lit(1.0))
    is_toxic = col("label") == 1
    occurrence = struct("document", doc_weight, "places")
    return (
        matches_df.groupBy("term")
        .agg(
            count_if(~is_toxic).alias("clean"),
            collect_list(when(is_toxic, occurrence)).alias("toxic"),
            F.sum(when(is_toxic, F.size("places")).otherwise(0)).alias("matches"),
        )
        .collect()
    )


def _select_term_weights(term_stats: list[Row], base_rate: float) -> dict[str, float]:
    """Greedily select and weight terms by log-likelihood ratio, breaking ties by frequency, then specificity."""
    llr = {
        row.term: _log_likelihood_ratio(
            math.fsum(doc[1] for doc in row.toxic), row.clean, base_rate
        )
        for row in term_stats
    }
    weights, covered = {}, defaultdict(set)
    for term, clean_count, toxic_docs, _ in sorted(
        term_stats,
        key=lambda row: (
            -llr[row.term],
            -row.matches,
            "*" in row.term,
            -len(row.term),
            row.term,
        ),
    ):
        new_matches = [
            (doc_id, weight)
            for doc_id, weight, offsets in toxic_docs
            if not covered[doc_id].issuperset(offsets)
        ]
        uncovered_weights = [
            weight
            for doc_id, weight in new_matches
            if len(covered[doc_id]) < _ENOUGH_MATCHES
        ]
        log_odds = _PRIOR_LOG_ODDS + _log_likelihood_ratio(
            math.fsum(weight for _, weight in new_matches), clean_count, base_rate
        )
        adds_coverage = (
            len(uncovered_weights) >= _SUPPORT
            and _log_likelihood_ratio(
                math.fsum(uncovered_weights) - 1, clean_count, base_rate
            )
            > 0
        )
        confidence = 1.0 if adds_coverage else float(sigmoid(log_odds))
        if confidence >= _LEAST_BELIEF:
            weights[term] = (
                confidence * (len(toxic_docs) + 1) / (len(toxic_docs) + clean_count + 2)
            )
            for doc_id, _, offsets in toxic_docs:
                covered[doc_id].update(offsets)
    return weights


def _phrases_containing_terms(
    phrases: Iterable[str], weights: Mapping[str, float]
) -> list[str]:
    """Return the phrases that contain at least one term in ``weights``."""
    phrase_forms = (
        (
            phrase,
            {
                form
                for word in phrase.split()
                for form in (word, *(f"{word[:size]}*" for size in _STEM_LENGTHS))
            },
        )
        for phrase in phrases
    )
    return [phrase for phrase, forms in phrase_forms if not forms.isdisjoint(weights)]


def _fit_calibration(labels: np.ndarray, raw_scores: np.ndarray) -> tuple[float, float]:
    """Fit a class-balanced logistic regression on the raw scores by Newton's method; return ``(bias, slope)``.

    Weak L2 regularization toward the defaults keeps the coefficients finite when the classes are separable.
    """
    features = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    sample_weights = np.where(
        labels == 1, 1 / max(labels.sum(), 1), 1 / max((1 - labels).sum(), 1)
    )
    defaults = np.array([Lexicon.bias, Lexicon.slope])
    coefs = defaults.copy()
    l2_penalty = 0.1 / defaults**2
    for _ in range(100):
        probs = sigmoid(features @ coefs)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            coefs - defaults
        )
        hessian = (
            features.T * sample_weights * probs * (1 - probs)
        ) @ features + np.diag(l2_penalty)
        coefs -= np.clip(
            np.linalg.solve(hessian, gradient),
            -0.1 * abs(defaults),
            0.1 * abs(defaults),
        )
    return float(coefs[0]), float(max(coefs[1], 0))
