"""Language identification with a byte-level bidirectional recurrent network.

The network is trained on a bounded sample of labelled documents. At inference it processes each text
in full, in both directions, and predicts per-language probabilities for every byte. A document's
probabilities are the mean over its bytes, so they also reflect mixed-language content.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import double, named_columns
from starcast.llm.adam import Adam
from starcast.llm.arrays import lengths_to_offsets
from starcast.llm.corpus import (
    TEXT,
    rename_columns_by_position,
    materialize_group_counts,
    with_computed_columns,
)
from starcast.llm.recurrent import BOUNDARY_TOKEN, CELL_SIZE, ByteTagger
from starcast.llm.words import Texts
from starcast.operators.lookup import lookup

UNDETERMINED = "und"

_HAS_LETTER = rf"{TEXT} RLIKE r'\p{{L}}'"
_TRAINING_BATCH_SIZE = 96
_LEARNING_RATE = 0.04


@dataclass(frozen=True)
class LanguageModel:
    """The supported languages and their trained classifier. ``tagger`` is None if there are no languages."""

    languages: tuple[str, ...]
    tagger: ByteTagger | None

    def probabilities(self, texts: Texts) -> np.ndarray:
        """Return one row per text with the mean probability of each language, or zeros for an empty text."""
        lengths = np.diff(texts.offsets)
        if not self.tagger:
            return np.zeros((len(lengths), 0))
        # Pad each text to a multiple of CELL_SIZE with at least one boundary token.
        cell_counts = lengths // CELL_SIZE + 1
        tokens = np.insert(
            texts.data.astype(np.uint16),
            np.repeat(texts.offsets[1:], cell_counts * CELL_SIZE - lengths),
            BOUNDARY_TOKEN,
        )
        totals = np.add.reduceat(
            self.tagger.pooled_probabilities(tokens),
            lengths_to_offsets(cell_counts)[:-1],
            dtype=float,
        )
        return totals / np.maximum(lengths, 1)[:, None]


def fit_language_model(
    labelled_df: DataFrame,
    sample_documents: int = 2048,
    hidden_size: int = 8,
    steps: int = 200,
    seed: int = 0,
    unrolled_bytes: int = 96,
) -> LanguageModel:
    """Train on the full ``text`` and the ``lang`` of at most ``sample_documents`` rows, balanced across languages.

    Each step backpropagates through windows of ``unrolled_bytes`` bytes at random offsets in the sampled texts.

    Rows with a null language or no letters are ignored, and duplicate texts are sampled only once.
    Training is deterministic for the same rows and seed, regardless of row order. The defaults suit a
    handful of languages; for dozens, increase ``hidden_size`` and ``steps``.
    """
    valid_df = labelled_df.where(f"lang IS NOT NULL AND {_HAS_LETTER}").selectExpr(
        "string(lang) AS lang",
        f"binary({TEXT}) AS body",
        f"shiftrightunsigned(xxhash64({TEXT}, {seed}L), 1) AS lot",
    )
    lang_counts, skew = materialize_group_counts(
        valid_df.groupBy("lang").agg(*named_columns(n="count(*)")), "lang"
    )
    # Stratified sampling: scaling the hash by the language's row count gives rare and common languages equal shares.
    ranked_df = lookup(valid_df, lang_counts, skew=skew).selectExpr(
        f"lot / {double(2**63)} * n AS rank", "lang", "body"
    )
    sampled_df = ranked_df.where(
        f"rank * {lang_counts.size.rows} <= {sample_documents}"
    ).distinct()
    sample = sampled_df.orderBy(*sampled_df.columns).limit(sample_documents).collect()
    if not sample:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in sample})
    label_by_lang = {language: label for label, language in enumerate(languages)}
    texts = Texts.of(pa.array([row.body for row in sample]))
    labels = np.array([label_by_lang[row.lang] for row in sample])
    rng = np.random.default_rng(seed)
    tagger = ByteTagger.untrained(hidden_size, len(languages), rng)
    _train(tagger, texts, labels, steps, unrolled_bytes, rng)
    return LanguageModel(tuple(languages), tagger)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language ``lang_pred`` and its probability ``score``, predicted from ``text`` alone.

    A text that is null or has no letters gets 'und' with a score of 0, as do all texts if the
    model has no languages. Ties go to the first language in code point order. Long texts are processed
    in full, using four bytes of memory per input byte per language. Rows are scored independently,
    so null ids and duplicate rows need no special handling, and empty input gives an empty
    result. Other columns are preserved; existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    predictions_df = with_computed_columns(
        docs,
        TEXT,
        lambda texts: _predict(texts, model),
        "lang_pred STRING, score DOUBLE",
        2**21,
    )
    defaults = {"lang_pred": repr(UNDETERMINED), "score": 0}
    return predictions_df.withColumns(
        {
            name: F.expr(f"IF({_HAS_LETTER}, {name}, {default})")
            for name, default in defaults.items()
        }
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents whose predicted language is in ``languages`` and scores at least ``min_score``.

    The input schema is preserved. By default all of the model's languages are allowed, and a text split
    evenly between two languages is kept.
    """
    predictions_df = identify_languages(rename_columns_by_position(docs), model)
    is_allowed = predictions_df.lang_pred.isin(
        list(model.languages if languages is None else languages)
    )
    return (
        predictions_df.where(is_allowed & (predictions_df.score >= min_score))
        .drop("lang_pred", "score")
        .toDF(*docs.columns)
    )


def _train(
    tagger: ByteTagger,
    texts: Texts,
    labels: np.ndarray,
    steps: int,
    unrolled_bytes: int,
    rng: np.random.Generator,
) -> None:
    optimiser = Adam(tagger.parameters, _LEARNING_RATE, steps)
    for _ in range(steps):
        batch_indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
        positions = (
            rng.integers(texts.offsets[batch_indices], texts.offsets[batch_indices + 1])
            + np.arange(unrolled_bytes)[:, None]
        )
        valid_mask = positions < texts.offsets[batch_indices + 1]
        tokens = np.where(
            valid_mask, texts.data.take(positions, mode="clip"), np.uint8(ord(" "))
        )
        gradients = tagger.gradients(
            tokens,
            labels[batch_indices],
            (valid_mask / valid_mask.sum()).astype(np.float32),
        )
        grad_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        optimiser.step([gradient / max(grad_norm, 1) for gradient in gradients])
        tagger.limit_gain()


def _predict(bodies: pa.Array, model: LanguageModel) -> list[pa.Array]:
    probabilities = np.pad(model.probabilities(Texts.of(bodies)), ((0, 0), (1, 0)))
    lang_codes = pa.array([UNDETERMINED, *model.languages])
    return [
        lang_codes.take(probabilities.argmax(axis=1)),
        pa.array(np.minimum(probabilities.max(axis=1), 1)),
    ]
