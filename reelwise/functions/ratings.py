"""Column expressions for ratings: validation, liked labels, recency and dates."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelwise.defaults import LIKED_THRESHOLD, MAX_STARS, MIN_STARS

SECONDS_PER_DAY = 86_400

# Timestamps outside the years 1678 to 2261 are invalid. This also catches milliseconds mistaken for seconds.
_MIN_VALID_TS = int(datetime(1678, 1, 1, tzinfo=UTC).timestamp())
_MAX_VALID_TS = int(datetime(2262, 1, 1, tzinfo=UTC).timestamp()) - 1


def is_valid_rating() -> Column:
    """Check that ``rating`` is within the star range. False for null and NaN."""
    return F.col("rating").isNotNull() & F.col("rating").between(MIN_STARS, MAX_STARS)


def is_usable() -> Column:
    """Check that the row is usable for training: it has a valid rating and a non-null timestamp."""
    return is_valid_rating() & F.col("ts").isNotNull()


def invalid_reason() -> Column:
    """Return the rejection reason (``bad_rating`` or ``no_time``), or null for a usable row."""
    return F.when(~is_valid_rating(), "bad_rating").when(
        F.col("ts").isNull(), "no_time"
    )


def liked(threshold: float = LIKED_THRESHOLD) -> Column:
    """Return 1 if ``rating`` is at least the threshold, else 0. Null and NaN ratings give 0."""
    return F.when((F.col("rating") >= threshold) & ~F.isnan("rating"), 1).otherwise(0)


def recency_key(*tie_breakers: str) -> Column:
    """Build a struct sort key that orders a user's ratings from oldest to newest."""
    return F.struct("ts", "movie_id", "rating", *tie_breakers)


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def rating_date() -> Column:
    """Return the UTC date of ``ts``, or null if the timestamp is missing or out of range."""
    return F.when(
        F.col("ts").between(_MIN_VALID_TS, _MAX_VALID_TS), utc_date(F.col("ts"))
    )


def received_date() -> Column:
    """Return the UTC date on which a feed event was received."""
    return utc_date(F.unix_seconds("received_at"))
