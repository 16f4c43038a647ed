"""Normalise texts into templates by replacing numbers, names and units with typed placeholders."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    group_start_mask,
    mix64,
    lengths_to_offsets,
    sequence_hashes,
)
from starcast.llm.words import Texts, Words, is_digit

WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, currency, etc. Each also matches with a trailing "s".
UNITS = """
mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
inch inches foot feet ft yard mile
mg g kg milligram gram kilogram ton tonne ounce oz pound lb
ml l milliliter millilitre liter litre gallon pint quart cup
ms sec second min minute h hr hour day week month year
cent dollar euro yen rupee usd eur gbp
percent degree celsius fahrenheit kelvin mph kph watt kw volt joule calorie kb mb gb
""".split()
# English words that are often capitalised at the start of a sentence but are not names.
SENTENCE_STARTERS = """
a after all an and are as at before but by calculate can did do does each every find for from given how i if in is it
of on suppose that the then there these they this to we what when where which who why with you
""".split()


@dataclass(frozen=True)
class Tokens:
    """A batch of texts represented as hashed tokens.

    ``shapes`` holds the match key of each token: a word's hash, or a placeholder's kind. ``values`` holds
    the hash of the token's underlying words. Token ``i`` spans the words from ``bounds[i]`` to
    ``bounds[i + 1]``, and ``offsets`` holds the index of each text's first token. ``opens_line`` flags the
    words that start a line or a text, plus the end position of the last text.
    """

    shapes: np.ndarray
    kinds: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    opens_line: np.ndarray


def tokenize_variants(texts: pa.Array) -> tuple[Tokens, Tokens, Tokens]:
    """Tokenise valid UTF-8 texts three ways: as lower-cased words, as templates, and as templates that keep names.

    Punctuation is dropped. A name is any capitalised word not in the lists above, inner capitals allowed.
    Adjacent placeholders of the same kind are merged, so "Mary Ann" matches "Bo" and "twenty five" matches "7".
    The third variant is for comparing against texts whose casing doesn't identify names.
    """
    words = Words.alphanumeric(Texts.of(texts))
    encoded = words.to_arrow().dictionary_encode()
    original = encoded.dictionary.cast(pa.string())
    dict_indices = encoded.indices.to_numpy()
    # Case-fold via upper case, so that all variants of letters such as the sharp s normalise to the same form.
    casefolded = pc.utf8_lower(pc.replace_substring(pc.utf8_upper(original), "ẞ", "SS"))
    hashes = Words.whole(Texts.of(casefolded)).hashes()[dict_indices]
    kinds = _classify_tokens(original, casefolded)[dict_indices]
    is_line_start = np.zeros(len(words) + 1, bool)
    line_breaks = np.flatnonzero((words.data == ord("\n")) | (words.data == ord("\r")))
    is_line_start[words.offsets] = is_line_start[
        np.searchsorted(words.starts, line_breaks)
    ] = True
    verbatim = Tokens(
        hashes,
        np.zeros_like(kinds),
        hashes,
        np.arange(len(words) + 1),
        words.offsets,
        is_line_start,
    )
    return (
        verbatim,
        _build_template(verbatim, kinds),
        _build_template(verbatim, np.where(kinds == NAME, WORD, kinds)),
    )


def _build_template(verbatim: Tokens, kinds: np.ndarray) -> Tokens:
    is_token_start = np.append(group_start_mask(kinds) | (kinds == WORD), True)
    is_token_start[verbatim.offsets] = True
    bounds = np.flatnonzero(is_token_start)
    replaced_hashes = verbatim.values[kinds != WORD]
    shapes = verbatim.shapes[bounds[:-1]]
    kinds = kinds[bounds[:-1]]
    values = shapes.copy()
    placeholder_indices = np.flatnonzero(kinds)
    replaced_offsets = lengths_to_offsets(
        bounds[placeholder_indices + 1] - bounds[placeholder_indices]
    )
    shapes[placeholder_indices] = mix64(kinds[placeholder_indices].astype(np.uint64))
    values[placeholder_indices] = sequence_hashes(
        replaced_hashes, replaced_offsets[:-1], replaced_offsets[1:]
    )
    return Tokens(
        shapes,
        kinds,
        values,
        bounds,
        np.searchsorted(bounds, verbatim.offsets),
        verbatim.opens_line,
    )


def _classify_tokens(original: pa.Array, casefolded: pa.Array) -> np.ndarray:
    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(casefolded, pa.array(word_list)))

    word_bytes = Texts.of(casefolded)
    is_number = is_digit(word_bytes.data[word_bytes.offsets[:-1]]) | is_in(NUMBER_WORDS)
    is_unit = is_in(UNITS + [f"{unit}s" for unit in UNITS])
    is_mixed_case = pc.and_not(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(original, 0, 1)),
        pc.utf8_is_upper(original),
    )
    is_name = np.asarray(pc.or_(pc.utf8_is_title(original), is_mixed_case)) & ~is_in(
        SENTENCE_STARTERS
    )
    return np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME], WORD).astype(
        np.int8
    )
