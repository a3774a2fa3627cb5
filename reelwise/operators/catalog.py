"""Year and genre features for the movie catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions.movies import GENRE_PREFIX, genre_flag, genre_names, title_year
from reelwise.operators.skew import lookup
from reelwise.sources.workspace import store

# Every genre becomes a column and a model weight, so this session config caps genre cardinality.
MAX_GENRES_SETTING = "spark.reelwise.maxGenres"
MAX_GENRES = 2_000


def median_year(movies_df: DataFrame) -> DataFrame:
    """Return one row with the exact median release year. The aggregate keeps one counter per four-digit year."""
    return movies_df.agg(F.median(title_year()).alias("year"))


def with_year_and_genres(movies_df: DataFrame) -> DataFrame:
    """Parse each movie's ``title_year`` and ``genre_names``, and add ``year`` with nulls imputed by the median."""
    parsed_df = movies_df.select(
        "movie_id",
        "title",
        title_year().alias("title_year"),
        genre_names().alias("genre_names"),
    )
    year = F.coalesce(
        F.col("title_year").cast("double"), median_year(movies_df).scalar()
    )
    return parsed_df.select(
        "movie_id", "title", "title_year", year.alias("year"), "genre_names"
    )


def collect_genres(catalog_df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct genres in code point order. Only needed by jobs that build a column per genre."""
    limit = int(catalog_df.sparkSession.conf.get(MAX_GENRES_SETTING, str(MAX_GENRES)))
    rows = (
        catalog_df.select(F.explode("genre_names").alias("genre"))
        .distinct()
        .orderBy("genre")
        .take(limit + 1)
    )
    if len(rows) > limit:
        raise ValueError(
            f"The catalogue has over {limit} genres; check that column or raise {MAX_GENRES_SETTING}."
        )
    return tuple(row.genre for row in rows)


def with_genre_flags(df: DataFrame, genres: Sequence[str]) -> DataFrame:
    """Replace ``genre_names`` with one 0/1 indicator column per genre."""
    other_columns = [name for name in df.columns if name != "genre_names"]
    return df.select(
        *other_columns,
        *(genre_flag(genre).alias(GENRE_PREFIX + genre) for genre in genres),
    )


def with_titles(df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Look up each row's ``title`` by ``movie_id``. Unmatched movies get a null title."""
    return lookup(
        store(df, "untitled"), movies_df.select("movie_id", "title"), ["movie_id"]
    )


def format_recommendations(
    ranked_df: DataFrame, movies_df: DataFrame, score_col: str
) -> DataFrame:
    """Format ranked recommendations for display: add titles and rename ``score`` to ``score_col``."""
    return with_titles(ranked_df, movies_df).select(
        "user_id", "rank", "movie_id", "title", F.col("score").alias(score_col)
    )
