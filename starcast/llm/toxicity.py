"""Toxicity scoring with non-negative positive-unlabelled (nnPU) learning (Kiryo et al., 2017).

Moderation provides confirmed toxic documents (positives), but no confirmed non-toxic ones. The negative
risk is therefore estimated as the risk on unlabelled documents minus the contribution of their toxic
fraction, the class prior. A model that overfits the positives drives that estimate below zero, in which
case training reverses the gradient.

The classifier is linear in the log counts of words and word stems. A term that also appears occasionally
in non-toxic text contributes only above the count expected by chance for a text of that length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import double, named_columns
from starcast.llm.adam import Adam
from starcast.llm.arrays import (
    flatten_lists,
    slice_batches,
    element_row_indices,
    concat_ranges,
)
from starcast.llm.corpus import TEXT, stored, with_computed_columns
from starcast.llm.words import Texts, Words
from starcast.operators.lookup import Dimension
from starcast.operators.ranking import sample_by_hash

# Stem (prefix) lengths in bytes. Stems let the model generalise to unseen forms of a word.
STEM_BYTES = (4, 5, 6, 7, 8)
# A term is selected only if it is at least this many times as frequent in toxic documents as in unlabelled ones.
MIN_LIFT = 3
# In longer texts, a term's rate is its count normalised to this many words.
RATE_WINDOW_WORDS = 300
# The cost of a false positive relative to a false negative.
FALSE_POSITIVE_COST = 0.5
# A term raises the score only once its count exceeds this multiple of its expected count in non-toxic text.
CHANCE_MARGIN = 10
# Each term's L1 penalty is this value divided by its evidence, so that spuriously selected terms get zero weight.
L1_PENALTY = 1e-3
TRAINING_STEPS = 300

_VALID_TEXT = f"make_valid_utf8({TEXT})"
_TERM_LISTS_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, terms ARRAY<BIGINT>, counts ARRAY<BIGINT>"
)
# Weights are summed as fixed-point integers, so that the model doesn't depend on row order.
_WEIGHT_UNIT = 2**20
_LEARNING_RATE = 0.1
_MAX_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class _TermCounts:
    """A sparse document-term matrix in COO format (``row``, ``term``, ``count``), plus ``n_words`` for each row."""

    row: np.ndarray
    term: np.ndarray
    count: np.ndarray
    n_words: np.ndarray

    def rates(self, n_terms: int) -> np.ndarray:
        """Return each term's occurrences per word across all rows."""
        return np.bincount(self.term, self.count, n_terms) / max(self.n_words.sum(), 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted term hashes, their weights, and the intercept (``baseline``) in log-odds.

    ``harmless_rates`` holds each term's occurrences per word of non-toxic text. Weights are non-negative,
    so padding a document with non-toxic text cannot mask a term whose rate is zero.
    """

    terms: np.ndarray
    weights: np.ndarray
    baseline: np.ndarray
    harmless_rates: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(
            _compute_logits(
                self, _compute_excess_features(self, _count_terms(texts, self.terms))
            )
        )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_confirmed: int = 4000,
    sample_unlabelled: int = 16000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model from ``docs``, whose toxic fraction is ``prior``, and the ``doc_id`` of ``confirmed`` toxic documents.

    Training uses deterministic samples of at most ``sample_confirmed`` confirmed documents and ``sample_unlabelled``
    documents from the whole corpus, without truncation. Documents are deduplicated by id, and null ids are dropped.
    Spark selects all discriminative terms in these samples, and only their counts are collected to the driver. Their
    rates in non-toxic text are estimated from all documents. If either sample is empty, the model predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior must lie between 0 and 1")
    positive_ids_df = confirmed.select("doc_id").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    samples = [
        _sample_documents(docs, positive_ids_df, sample_confirmed, seed),
        _sample_documents(docs, docs, sample_unlabelled, seed),
    ]
    clipped_prior = np.clip(prior, 1e-6, 1 - 1e-6)
    baseline = np.log([clipped_prior / (1 - clipped_prior)])
    if not all(sample.size.rows for sample in samples):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), baseline, np.empty(0))
    terms, evidence = _select_discriminative_terms(
        *samples, min(MIN_LIFT, (1 + 1 / clipped_prior) / 2)
    )
    sample_counts = [_collect_counts(sample.frame, terms) for sample in samples]
    nontoxic_rates = _estimate_nontoxic_rates(
        sample_counts[0], _compute_corpus_rates(docs, terms), prior
    )
    model = ToxicityModel(terms, np.zeros(len(terms)), baseline, nontoxic_rates)
    _train(
        model,
        *(
            _compute_excess_features(model, term_counts)
            for term_counts in sample_counts
        ),
        prior,
        L1_PENALTY / evidence,
    )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, computed only from its full ``text``.

    A null text is scored as an empty one, with no toxic terms. Rows are scored independently, so null ids
    and duplicate rows need no special handling, and an empty input produces an empty result. Other
    columns are preserved; an existing ``score`` column is overwritten.
    """
    return with_computed_columns(
        docs,
        _VALID_TEXT,
        lambda texts: [pa.array(model.scores(texts))],
        "score DOUBLE",
        _MAX_BATCH_BYTES,
    )


def _count_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> _TermCounts:
    """Count lower-cased words and stems. If ``vocabulary`` is given, count only its terms, as indices instead of hashes."""
    words = Words.alphanumeric(Texts.of(texts))
    encoded = words.to_arrow().dictionary_encode()
    forms = Words.whole(Texts.of(pc.utf8_lower(encoded.dictionary.cast(pa.string()))))
    form_indices, terms = map(
        np.concatenate,
        zip((np.arange(len(forms)), forms.hashes()), *map(forms.stems, STEM_BYTES)),
    )
    terms = terms.view(np.int64)
    if vocabulary is None:
        term_ids, terms = np.unique(terms, return_inverse=True)
    else:
        in_vocab = np.flatnonzero(pc.is_in(terms, pa.array(vocabulary)))
        term_ids = np.arange(len(vocabulary))
        form_indices = form_indices[in_vocab]
        terms = np.searchsorted(vocabulary, terms[in_vocab])

    terms_per_form = np.bincount(form_indices, minlength=len(forms))
    word_forms = encoded.indices.to_numpy()
    term_positions = concat_ranges(
        (np.cumsum(terms_per_form) - terms_per_form)[word_forms],
        terms_per_form[word_forms],
    )
    row_term_keys = (
        np.repeat(element_row_indices(words.counts), terms_per_form[word_forms]) << 32
        | terms[np.argsort(form_indices)][term_positions]
    )
    row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
    return _TermCounts(
        row_term_keys >> 32, term_ids[row_term_keys & 2**32 - 1], counts, words.counts
    )


def _sample_documents(
    docs: DataFrame, eligible_df: DataFrame, limit: int, seed: int
) -> Dimension:
    """Return term counts for up to ``limit`` eligible documents. Ids are sampled first, so only their texts are shuffled."""
    ids_df = eligible_df.select("doc_id").dropna()
    sampled_ids_df = sample_by_hash(
        ids_df, f"xxhash64(doc_id, {seed}L)", limit, ids_df.count()
    )
    sampled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids_df), "doc_id", "left_semi"
    )
    return stored(
        sampled_df.groupBy("doc_id")
        .agg(*named_columns(body=f"min({_VALID_TEXT})"))
        .mapInArrow(_extract_term_lists, _TERM_LISTS_SCHEMA)
    )


def _extract_term_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        _counts_to_batch(batch["doc_id"].cast(pa.int64()), _count_terms(batch["body"]))
        for batch in slice_batches(batches)
    )


def _counts_to_batch(doc_ids: pa.Array, term_counts: _TermCounts) -> pa.RecordBatch:
    offsets = np.searchsorted(term_counts.row, np.arange(len(doc_ids) + 1))
    terms, counts = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (term_counts.term, term_counts.count)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_words": term_counts.n_words,
            "terms": terms,
            "counts": counts,
        }
    )


def _counts_from_batch(
    rows: pa.RecordBatch | pa.Table, vocabulary: np.ndarray
) -> _TermCounts:
    (terms, lengths), (counts, _) = flatten_lists(rows["terms"]), flatten_lists(
        rows["counts"]
    )
    in_vocab = np.flatnonzero(pc.is_in(terms, pa.array(vocabulary)))
    entries = (element_row_indices(lengths), terms.to_numpy(), counts.to_numpy())
    return _TermCounts(
        *(column[in_vocab] for column in entries), rows["n_words"].to_numpy()
    )


def _select_discriminative_terms(
    confirmed: Dimension, unlabelled: Dimension, min_lift: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms found in multiple confirmed documents with a lift of at least ``min_lift``, and their evidence.

    A term can qualify by document frequency or by within-document rate. The latter catches terms that also appear
    occasionally in long non-toxic texts. Evidence is the larger of the two log-likelihood ratios against chance.
    """
    combined_df = confirmed.frame.selectExpr("*", "true AS toxic").union(
        unlabelled.frame.selectExpr("*", "false")
    )
    exploded_df = combined_df.selectExpr(
        "toxic", "n_words", "inline(arrays_zip(terms, counts)) AS (term, n)"
    )

    def evidence_sql(weight_sql: str) -> str:
        toxic_mean = f"(sum(IF(toxic, {weight_sql}, 0)) / {confirmed.size.rows})"
        unlabelled_mean = f"((sum(IF(toxic, 0, {weight_sql})) + {_WEIGHT_UNIT}) / {unlabelled.size.rows + 1})"
        log_likelihood_ratio = f"{confirmed.size.rows} * ({toxic_mean} * ln({toxic_mean} / {unlabelled_mean}) - {toxic_mean} + {unlabelled_mean}) / {_WEIGHT_UNIT}"
        return f"IF(count_if(toxic) > 1 AND {toxic_mean} >= {double(min_lift)} * {unlabelled_mean}, {log_likelihood_ratio}, 0)"

    rate_sql = f"bigint({_WEIGHT_UNIT} * log2(1 + n * least({RATE_WINDOW_WORDS} / n_words, 1)))"
    max_evidence = named_columns(
        evidence=f"greatest({evidence_sql(str(_WEIGHT_UNIT))}, {evidence_sql('rate')})"
    )
    evidence_df = (
        exploded_df.selectExpr("*", f"{rate_sql} AS rate")
        .groupBy("term")
        .agg(*max_evidence)
    )
    selected = evidence_df.where("evidence > 0").toArrow().sort_by("term")
    return selected["term"].to_numpy(), selected["evidence"].to_numpy()


def _collect_counts(sample_df: DataFrame, terms: np.ndarray) -> _TermCounts:
    def filter_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _counts_to_batch(batch["doc_id"], _counts_from_batch(batch, terms))
            for batch in batches
        )

    term_counts = _counts_from_batch(
        sample_df.mapInArrow(filter_terms, sample_df.schema)
        .toArrow()
        .sort_by("doc_id"),
        terms,
    )
    return replace(term_counts, term=np.searchsorted(terms, term_counts.term))


def _compute_corpus_rates(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """Return each term's occurrences per word across the corpus, deduplicating by id without shuffling any text."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _MAX_BATCH_BYTES):
            yield _counts_to_batch(batch["doc_id"], _count_terms(batch["body"], terms))

    texts_df = docs.select(
        *named_columns(doc_id="bigint(doc_id)", body=_VALID_TEXT)
    ).where("doc_id IS NOT NULL")
    deduplicated_df = (
        texts_df.mapInArrow(count_partition, _TERM_LISTS_SCHEMA)
        .groupBy("doc_id")
        .agg(*named_columns(doc="min(struct(n_words, terms, counts))"))
    )
    # Aggregate the total word count as an extra pseudo-term, indexed after the last real term.
    entries_sql = f"arrays_zip(array_append(doc.terms, {len(terms)}L), array_append(doc.counts, doc.n_words))"
    term_sums = (
        deduplicated_df.selectExpr(f"inline({entries_sql}) AS (term, n)")
        .groupBy("term")
        .agg(*named_columns(n="sum(n)"))
        .toArrow()
    )
    totals = np.bincount(
        term_sums["term"].to_numpy(), term_sums["n"].to_numpy(), len(terms) + 1
    )
    return totals[:-1] / max(totals[-1], 1)


def _estimate_nontoxic_rates(
    confirmed: _TermCounts, corpus_rates: np.ndarray, prior: float
) -> np.ndarray:
    """Subtract the toxic documents' estimated contribution, plus one standard error, from each term's corpus rate."""
    relative_error = 1 / np.sqrt(
        np.bincount(confirmed.term, minlength=len(corpus_rates))
    )
    toxic_contribution = (
        prior * confirmed.rates(len(corpus_rates)) * (1 + relative_error)
    )
    return np.maximum(corpus_rates - toxic_contribution, 0)


def _compute_excess_features(
    model: ToxicityModel, term_counts: _TermCounts
) -> _TermCounts:
    """Compute the features: how far each count exceeds its chance threshold, on a log scale."""
    thresholds = (
        CHANCE_MARGIN
        * model.harmless_rates[term_counts.term]
        * term_counts.n_words[term_counts.row]
    )
    return replace(
        term_counts,
        count=np.maximum(np.log1p(term_counts.count) - np.log1p(thresholds), 0),
    )


def _train(
    model: ToxicityModel,
    confirmed: _TermCounts,
    unlabelled: _TermCounts,
    prior: float,
    penalties: np.ndarray,
) -> None:
    """Minimise ``prior * positive risk + cost * max(0, negative risk)``, updating the model in place.

    The positive risk uses the logistic loss, so the gradient doesn't vanish on misclassified positives. The negative
    risk is a difference of two means and uses the bounded sigmoid loss, so no single document can dominate it.
    """
    optimiser = Adam([model.weights, model.baseline], _LEARNING_RATE, TRAINING_STEPS)
    for _ in range(TRAINING_STEPS):
        p_confirmed = _sigmoid(_compute_logits(model, confirmed))
        p_unlabelled = _sigmoid(_compute_logits(model, unlabelled))
        d_confirmed = (
            -FALSE_POSITIVE_COST
            * prior
            * p_confirmed
            * (1 - p_confirmed)
            / len(p_confirmed)
        )
        d_unlabelled = (
            FALSE_POSITIVE_COST * p_unlabelled * (1 - p_unlabelled) / len(p_unlabelled)
        )
        if p_unlabelled.mean() >= prior * p_confirmed.mean():
            d_confirmed -= prior * (1 - p_confirmed) / len(p_confirmed)
        else:
            d_confirmed = -d_confirmed
            d_unlabelled = -d_unlabelled
        gradient_pairs = zip(
            _compute_gradients(model, confirmed, d_confirmed),
            _compute_gradients(model, unlabelled, d_unlabelled),
        )
        d_weights, d_baseline = map(sum, gradient_pairs)
        optimiser.step([d_weights + penalties, d_baseline])
        np.maximum(model.weights, 0, out=model.weights)


def _compute_logits(model: ToxicityModel, features: _TermCounts) -> np.ndarray:
    weighted = model.weights[features.term] * features.count
    return np.bincount(features.row, weighted, len(features.n_words)) + model.baseline


def _compute_gradients(
    model: ToxicityModel, features: _TermCounts, d_logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    d_weights = np.bincount(
        features.term, d_logits[features.row] * features.count, len(model.weights)
    )
    return d_weights, d_logits.sum(keepdims=True)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
