"""A Bloom filter that drops unmatched rows before a shuffle join with a table too large to broadcast.

The filter is stored as a table of 64-bit words, and each key sets two bits in one word. It has no false
negatives, and its few false positives are removed by the exact join that follows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import named_columns
from starcast.operators.skew import hash_keys
from starcast.session import get_broadcast_threshold
from starcast.sources.sizes import Size

# KEYS_PER_WORD gives a false positive rate of about 3%. The filter is capped at the broadcast threshold, so larger
# tables put more keys in each word. At MAX_KEYS_PER_WORD the rate reaches 60% and it is no longer worth building.
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 6, 48


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter over a table's ``keys``, stored as a ``_bits`` mask per ``_word`` index in ``[0, count)``."""

    words: DataFrame
    keys: tuple[str, ...]
    count: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str], rows: float) -> "Sieve | None":
        """Build a filter for a table of at most ``rows`` rows, or return None if no broadcastable one would help."""
        max_words = get_broadcast_threshold(table.sparkSession) // Size(1).in_memory(
            ["_word", "_bits"]
        )
        if max_words < 1 or rows > MAX_KEYS_PER_WORD * max_words:
            return None
        num_words = min(int(rows) // KEYS_PER_WORD + 1, max_words)
        word, mask = _bloom_word_and_mask_sql(table, keys, num_words)
        return cls(
            table.groupBy(*named_columns(_word=word)).agg(
                *named_columns(_bits=f"bit_or({mask})")
            ),
            tuple(keys),
            num_words,
        )

    def sift(self, rows: DataFrame, passing: bool = True) -> DataFrame:
        """Return the rows whose keys might be in the table or, if ``passing`` is false, those that definitely aren't."""
        word, mask = _bloom_word_and_mask_sql(rows, self.keys, self.count)
        might_contain = F.expr(f"{word} = _word AND ({mask} & ~_bits) = 0")
        return rows.join(
            self.words.hint("broadcast"),
            might_contain,
            "left_semi" if passing else "left_anti",
        )


def _bloom_word_and_mask_sql(
    df: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bitmask within that word."""
    key_hash = hash_keys(df, keys)
    bits = (
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52)
    )
    return f"pmod({key_hash}, {num_words}L)", f"({' | '.join(bits)})"
