"""Column expressions that parse release years and genres from the movie catalogue."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Catalogue conventions: titles end with the year in parentheses, and a placeholder label marks missing genres.
_TRAILING_YEAR = r"\(([0-9]{4})\)\p{IsWhite_Space}*\z"
NO_GENRE = "(no genres listed)"
GENRE_PREFIX = "genre_"


def title_year() -> Column:
    """Extract the trailing release year from ``title``, or null if there is none."""
    return F.regexp_extract("title", _TRAILING_YEAR, 1).try_cast("int")


def genre_labels() -> Column:
    """Split ``genres`` into distinct, non-empty labels sorted by code point. Case and whitespace are preserved."""
    labels = F.split(F.coalesce("genres", F.lit("")), r"\|")
    return F.sort_array(F.array_distinct(F.array_remove(labels, "")))


def genre_names() -> Column:
    """Return the genre labels, excluding the ``NO_GENRE`` placeholder."""
    return F.array_remove(genre_labels(), NO_GENRE)


def genre_flag(genre: str) -> Column:
    """Return 1 if ``genre_names`` contains the genre, else 0."""
    # All flags in a row reuse the concatenated string, whereas each array search would decode the array again.
    return (
        F.concat_ws("|", F.lit(""), "genre_names", F.lit(""))
        .contains(f"|{genre}|")
        .cast("int")
    )
