"""Score toxicity with a weighted lexicon, and fit that lexicon on labelled documents.

A text's evidence is the sum of its term weights, normalized by the square root of its length.
The score is ``1 - exp(-evidence)``: a noisy-OR model in which each term contributes independently.
"""

import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    col,
    count_if,
    desc,
    explode_outer,
    expr,
    first,
    inline,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.lexicon import TermMatcher, folded, normalize_words
from tallyhouse.llm.tables import materialize, text_bytes
from tallyhouse.llm.tasks import (
    Batches,
    map_batches,
    to_record_batches,
    ship_package,
    slice_batches,
)
from tallyhouse.operators.lookups import Lookup

# Length normalization only applies to texts with more than this many words.
SHORT_TEXT_WORDS = 50
# A candidate word must occur in at least this many toxic examples, and in more toxic than clean.
MIN_SUPPORT = 3
# L2 regularization strength, and the baseline evidence for toxicity that no term explains.
RIDGE_PENALTY = 1.0
BACKGROUND_RATE = 0.01
FITTING_STEPS = 200

_SCORE_SCHEMA = pa.schema({"score": pa.float64(), "terms": pa.list_(pa.string())})
_TERM_FREQUENCY_SCHEMA = pa.schema(
    {
        "toxic": pa.bool_(),
        "draw": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "amounts": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Weights by normalized term, plus allowlisted phrases within which matches are ignored."""

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()

    @classmethod
    def of(cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()) -> Self:
        """Build a lexicon by normalizing raw words and phrases."""
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("Weights must not be negative")
        term_weights = {folded(term): weight for term, weight in weights.items()}
        return cls(term_weights, frozenset(map(folded, exceptions)))


# Default for unlabelled corpora: common abusive English terms and benign phrases containing them.
STARTER_LEXICON = Lexicon.of(
    dict.fromkeys(
        ["asshole", "bastard", "bitch", "fuck you", "kill yourself", "scumbag"], 1.0
    )
    | dict.fromkeys(
        ["cretin", "idiot", "imbecile", "jerk", "loser", "moron", "scum"], 0.5
    )
    | dict.fromkeys(
        ["dumb", "hate you", "pathetic", "shut up", "stupid", "trash"], 0.25
    ),
    ["dumb luck", "idiot proof", "jerk chicken", "knee jerk", "soap scum", "trash can"],
)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and the normalized ``terms`` it matched.

    The score depends only on the text, and null or empty texts score 0. Rows are scored
    independently, regardless of id. Existing ``score`` and ``terms`` columns are overwritten.
    """

    @arrow_udf(from_arrow_schema(_SCORE_SCHEMA))
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(lexicon.weights, lexicon.exceptions)
        return (_score_texts(texts, matcher, lexicon.weights) for texts in batches)

    ship_package(docs.sparkSession)
    # Wrap the UDF in a generator (explode) so that a filter on the score does not re-evaluate it.
    scored = docs.withColumn("score", explode_outer(array(score_batches(text_bytes()))))
    return scored.withColumns(
        {name: col("score")[name] for name in _SCORE_SCHEMA.names}
    )


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join documents to their labels (``doc_id``, ``toxic``) and return ``text`` and ``toxic``.

    Label rows containing a null are dropped. A document is toxic if any of its labels is toxic.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    label_lookup = Lookup.of(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    return label_lookup.joined_to(docs.select("doc_id", "text"), ["doc_id"]).drop(
        "doc_id"
    )


def fit_lexicon(
    examples: DataFrame,
    seed_lexicon: Lexicon = STARTER_LEXICON,
    max_terms: int = 20_000,
    max_toxic_examples: int = 20_000,
) -> Lexicon:
    """Learn terms and weights from rows of ``text`` and boolean ``toxic``.

    Words are counted over all examples, and the ``max_terms`` most predictive are added to the
    terms of ``seed_lexicon``. Weights maximize the likelihood of the labels, so a word that only
    co-occurs with abusive terms gets a weight near zero. The fit uses all clean examples, in
    aggregate, and a weighted sample of at most ``max_toxic_examples`` distinct toxic texts. A seed
    term keeps its weight unless it occurs in at least ``MIN_SUPPORT`` examples, so empty input
    returns the seed lexicon.
    """
    if max_toxic_examples < 1:
        raise ValueError("The sample needs a toxic example")
    texts = materialize(
        examples.select(text_bytes().alias("text"), "toxic").dropna()
    ).rows
    terms = sorted({*seed_lexicon.weights, *_select_predictive_words(texts, max_terms)})
    vectorize = partial(
        _term_frequency_batches, terms=terms, exceptions=seed_lexicon.exceptions
    )
    term_freqs = map_batches(
        texts.withColumn("draw", xxhash64("text")), vectorize, _TERM_FREQUENCY_SCHEMA
    )
    term_freqs = materialize(term_freqs, toxic=count_if("toxic"))

    support, clean_totals = np.zeros((2, len(terms)))
    exploded = term_freqs.rows.select("toxic", inline(arrays_zip("terms", "amounts")))
    term_stats = exploded.groupBy("terms").agg(
        F.count("*"), expr("sum(IF(toxic, 0, amounts))")
    )
    for term_id, doc_count, clean_total in term_stats.collect():
        support[term_id], clean_totals[term_id] = doc_count, clean_total

    sample, sample_weights = _priority_sample(
        term_freqs.rows.where("toxic"), max_toxic_examples
    )
    # Rescale so that regularization is relative to the sample size, not the population size.
    sample_fraction = max_toxic_examples / max(
        term_freqs.observed["toxic"], max_toxic_examples
    )
    fitted_weights = _fit_weights(
        sample, sample_weights * sample_fraction, clean_totals * sample_fraction
    )
    weights = {
        term: (
            round(float(weight), 3)
            if term_support >= MIN_SUPPORT
            else seed_lexicon.weights.get(term, 0)
        )
        for term, weight, term_support in zip(
            terms, fitted_weights, support, strict=True
        )
    }
    return Lexicon(
        {term: weight for term, weight in weights.items() if weight},
        seed_lexicon.exceptions,
    )


def _term_frequencies(text: bytes, matcher: TermMatcher) -> dict[str, float]:
    """Return the length-normalized frequency of each term in a text."""
    words = normalize_words(text.decode(errors="replace"))
    length_norm = math.sqrt(max(1, len(words) / SHORT_TEXT_WORDS))
    return {term: count / length_norm for term, count in matcher.count(words).items()}


def _score_texts(
    texts: pa.Array, matcher: TermMatcher, weights: Mapping[str, float]
) -> pa.StructArray:
    term_freqs = [_term_frequencies(text.as_py(), matcher) for text in texts]
    evidence = [
        sum(weights[term] * freq for term, freq in freqs.items())
        for freqs in term_freqs
    ]
    columns = [
        [1 - math.exp(-value) for value in evidence],
        [sorted(freqs) for freqs in term_freqs],
    ]
    return pa.record_batch(columns, schema=_SCORE_SCHEMA).to_struct_array()


def _select_predictive_words(texts: DataFrame, max_terms: int) -> list[str]:
    counts = map_batches(texts, _count_words, "word string, toxic long, clean long")
    totals = counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    candidates = totals.where(f"toxic >= {MIN_SUPPORT} AND toxic > clean")
    top_words = candidates.orderBy(expr("toxic / (clean + 1)").desc(), "word").limit(
        max_terms
    )
    return [row.word for row in top_words.collect()]


def _count_words(batches: Batches) -> Batches:
    """Count the toxic and clean examples that contain each word, per batch slice."""
    for batch in slice_batches(batches):
        doc_counts_by_label = {True: Counter(), False: Counter()}
        for example in batch.to_pylist():
            words = normalize_words(example["text"].decode(errors="replace"))
            doc_counts_by_label[example["toxic"]].update(set(words))
        for is_toxic, counter in doc_counts_by_label.items():
            counts = np.fromiter(counter.values(), np.int64)
            columns = {"toxic": counts * is_toxic, "clean": counts * (not is_toxic)}
            yield pa.record_batch(
                {"word": pa.array(list(counter), pa.string()), **columns}
            )


def _term_frequency_batches(
    batches: Batches, terms: list[str], exceptions: Collection[str]
) -> Batches:
    matcher = TermMatcher(terms, exceptions)
    term_ids = {term: term_id for term_id, term in enumerate(terms)}

    def vectorize(examples: pa.RecordBatch) -> Iterator[tuple]:
        for example in examples.to_pylist():
            freqs = _term_frequencies(example["text"], matcher)
            yield example["toxic"], example["draw"], [term_ids[t] for t in freqs], [
                *freqs.values()
            ]

    for batch in slice_batches(batches):
        yield from to_record_batches(vectorize(batch), _TERM_FREQUENCY_SCHEMA)


def _priority_sample(term_freqs: DataFrame, size: int) -> tuple[pa.Table, np.ndarray]:
    """Sample distinct examples and return them with weights (Duffield, Lund and Thorup, 2007).

    A heavily duplicated text is always selected, but appears only once in the sample.
    """
    first_values = (first(name).alias(name) for name in ("terms", "amounts"))
    deduplicated = term_freqs.groupBy("draw").agg(
        *first_values, F.count("*").alias("copies")
    )
    uniform = (shiftrightunsigned("draw", 11) + 1) / 2**53
    ranked = deduplicated.withColumn("priority", col("copies") / uniform)
    top = ranked.orderBy(desc("priority"), "draw").limit(size + 1).toArrow()
    threshold = top["priority"][size].as_py() if len(top) > size else 0
    return top[:size], np.maximum(top["copies"][:size].to_numpy(), threshold)


def _fit_weights(
    toxic_sample: pa.Table, sample_weights: np.ndarray, clean_totals: np.ndarray
) -> np.ndarray:
    """Fit term weights with multiplicative updates that balance the toxic and clean gradients."""
    row_indices = pc.list_parent_indices(
        toxic_sample["terms"].combine_chunks()
    ).to_numpy()
    term_ids, freqs = (
        pc.list_flatten(toxic_sample[name]).to_numpy() for name in ("terms", "amounts")
    )
    weights = np.ones(len(clean_totals))
    for _ in range(FITTING_STEPS):
        evidence = BACKGROUND_RATE + np.bincount(
            row_indices, freqs * weights[term_ids], len(toxic_sample)
        )
        evidence_grad = sample_weights * np.exp(-evidence) / -np.expm1(-evidence)
        toxic_grad = np.bincount(
            term_ids, freqs * evidence_grad[row_indices], len(clean_totals)
        )
        weights *= (
            np.clip(toxic_grad / (clean_totals + RIDGE_PENALTY * weights), 0.1, 10)
            ** 0.2
        )
    return weights
