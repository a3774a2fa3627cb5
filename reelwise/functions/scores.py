"""Column expressions for scoring and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.defaults import MAX_STARS, PRIOR_RATINGS, TIE_DIGITS


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking and tie detection."""
    # Spark's built-in round converts every double to a decimal string, which would dominate a large ranking's runtime.
    return (
        F.rint((F.col(score) if isinstance(score, str) else score) * 10.0**TIE_DIGITS)
        / 10.0**TIE_DIGITS
    )


def ranking_order(score: Column | str, tie_breaker: str = "movie_id") -> list[Column]:
    """Return the sort order used by all rankings: score descending, then id ascending."""
    return [round_score(score).desc(), F.col(tie_breaker)]


def bayesian_average(rating_sum, n_ratings, prior, prior_weight: float = PRIOR_RATINGS):
    """Shrink the mean rating toward ``prior``, more strongly with fewer ratings. Accepts columns or arrays."""
    return (rating_sum + prior_weight * prior) / (n_ratings + prior_weight)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clip_to_stars(score: Column) -> Column:
    """Clip a score to between 0 and 5 stars."""
    return clip(score, 0.0, MAX_STARS)


def stars_to_probability(stars: Column) -> Column:
    """Divide stars by the maximum rating, as a rough proxy for the probability of a like."""
    return stars / MAX_STARS


def min_max_scaled(score: Column, low: Column, high: Column) -> Column:
    """Min-max scale a score to ``[0, 1)``, given the minimum and maximum of its batch."""
    return (score - low) / (high - low + 1e-9)


def predicts_liked(probability: Column) -> Column:
    """Return 1 if the probability of a like exceeds 0.5, else 0."""
    return (probability > 0.5).cast("int")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the result is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column across rows, returning 0 for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def percent(part: Column, whole: Column) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is 0."""
    return F.try_divide(100.0 * part, whole)


def column_sum(terms: Sequence[Column]) -> Column:
    """Sum expressions pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return column_sum(terms[:mid]) + column_sum(terms[mid:]) if mid else terms[0]


def array_sum(values: Column) -> Column:
    """Sum the elements of a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays, or null if either is null."""
    return array_sum(F.zip_with(left, right, lambda a, b: a * b))


def discounted_gain(relevance: Column, position: Column) -> Column:
    """Compute an item's DCG contribution from its relevance and 1-based position."""
    return (F.pow(2.0, relevance) - 1) / F.log2(position + 1)
