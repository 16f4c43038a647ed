"""Numeric SQL expressions shared by the models and their reports."""

from collections.abc import Iterable

from starcast.defaults import RATING_SCALE
from starcast.functions.sql import double

# Floating-point sums differ in their last bits depending on partitioning, so values are rounded to this
# many decimals before they are ranked, binned or published.
DECIMALS = 9


def round_stable(value: str) -> str:
    """Round the value to drop the digits that depend on summation order."""
    return f"round({value}, {DECIMALS})"


def is_on_scale(
    rating: str = "rating", scale: tuple[float, float] = RATING_SCALE
) -> str:
    """Return a predicate that checks a rating is within the scale. As a filter, it rejects null and NaN."""
    low, high = map(double, scale)
    return f"({rating} >= {low} AND {rating} <= {high})"


def clamp(value: str, scale: tuple[float, float] = RATING_SCALE) -> str:
    """Clamp the value to the scale. Unlike ``greatest``, this preserves nulls."""
    low, high = map(double, scale)
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def shrink_mean(mean: str, count: str, lam: float) -> str:
    """Shrink a mean over ``count`` rows towards zero, as if ``lam`` extra zeros had been observed."""
    return f"(({mean}) * ({count} / ({count} + {double(lam)})))"


def root_mean_square(value: str) -> str:
    """Return an aggregate expression for the root mean square of the non-null values."""
    return f"sqrt(avg(pow({value}, 2)))"


def dot(left: str, right: str, indices: Iterable[int]) -> str:
    """Return the dot product of two arrays over the given indices."""
    return "(" + " + ".join(f"{left}[{i}] * {right}[{i}]" for i in indices) + ")"


def seeded_hash(salt: str, seed: int, *values: str) -> str:
    """Return a deterministic 64-bit pseudorandom number. Different salts give independent numbers.

    The hash is injective for a single BIGINT, so distinct ids never collide.
    """
    return f"xxhash64('{salt}', {seed}L, {', '.join(values)})"


def seeded_uniform(salt: str, seed: int, *values: str) -> str:
    """Return a deterministic pseudorandom number, uniform between -1 and 1."""
    return f"({seeded_hash(salt, seed, *values)} / {double(2**63)})"
