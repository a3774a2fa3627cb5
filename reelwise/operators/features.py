"""Feature engineering for user-movie pairs, shared by training, evaluation and serving."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.defaults import COMPONENTS, NEIGHBOURS
from reelwise.functions.movies import GENRE_PREFIX, genre_flag
from reelwise.operators.catalog import collect_genres, median_year, with_year_and_genres
from reelwise.operators.factorization import Factors, factor_score, factorize
from reelwise.operators.neighbour_scores import pair_neighbour_scores
from reelwise.operators.neighbours import materialize_neighbours
from reelwise.operators.skew import (
    HotKeys,
    bucket,
    fits_broadcast,
    lazy_hot_keys,
    lookup_all,
)
from reelwise.operators.splits import PAIR_KEY
from reelwise.operators.statistics import rating_cells, side_statistics
from reelwise.operators.unlimited_neighbours import unlimited_neighbour_scores
from reelwise.session import run_concurrently, create_small_df
from reelwise.sources import filesystem
from reelwise.sources.outputs import write_tables
from reelwise.sources.workspace import (
    MAX_CHEAP_WAVES,
    store,
    store_in_waves,
    temporary_tables,
    estimate_wave_count,
    with_computed_columns,
)

NUMERIC_FEATURES = (
    "user_avg",
    "user_count",
    "movie_avg",
    "movie_count",
    "interaction",
    "abs_diff",
    "user_sim_score",
    "nmf_score",
    "year",
)

_CONSTANTS_SCHEMA = "global_mean double, default_year double, fit_error double"


@dataclass(frozen=True)
class FeatureSet:
    """Ordered model features: numeric columns followed by one 0/1 flag per genre."""

    numeric: tuple[str, ...]
    genres: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """All feature names, in model input order."""
        return [*self.numeric, *(GENRE_PREFIX + genre for genre in self.genres)]

    def without(self, *names: str) -> "FeatureSet":
        """Return a copy without the given numeric features."""
        return FeatureSet(
            tuple(name for name in self.numeric if name not in names), self.genres
        )

    def columns(self) -> list[Column]:
        """Return one column expression per feature."""
        return [
            *(F.col(name) for name in self.numeric),
            *(genre_flag(genre) for genre in self.genres),
        ]

    def packed(self) -> Column:
        """Pack all features into one struct for a task. Genres are sent as a short list of names instead of flags."""
        return F.struct(*self.numeric, *(["genre_names"] if self.genres else []))

    def matrix(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert ``packed`` structs to a matrix with one column per feature. Nulls become NaN."""
        matrix = np.zeros((len(packed), len(self.names)))
        for col_idx, name in enumerate(self.numeric):
            matrix[:, col_idx] = pc.struct_field(packed, name).to_numpy(
                zero_copy_only=False
            )
        if self.genres:
            genre_lists = pc.struct_field(packed, "genre_names")
            row_idx = np.repeat(
                np.arange(len(genre_lists)), pc.list_value_length(genre_lists)
            )
            genre_idx = (
                pc.index_in(pc.list_flatten(genre_lists), pa.array(self.genres))
                .fill_null(-1)
                .to_numpy()
            )
            matrix[
                row_idx[genre_idx >= 0], len(self.numeric) + genre_idx[genre_idx >= 0]
            ] = 1.0
        return matrix


@dataclass(frozen=True)
class FeatureTables:
    """User and movie feature tables derived from the training data and the catalogue.

    ``neighbours`` is None if the number of neighbours is unlimited, and ``factors`` is None if factorization is
    disabled. A training row's own rating leaks into its features, so training metrics are optimistic.
    """

    users: DataFrame
    movies: DataFrame
    cells: DataFrame
    neighbours: DataFrame | None
    factors: Factors | None
    global_mean: float | None
    default_year: float | None
    find_genres: Callable[[], tuple[str, ...]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        movies: DataFrame,
        num_neighbours: int = NEIGHBOURS,
        components: int = COMPONENTS,
        when_read: Callable[[], None] = lambda: None,
    ) -> "FeatureTables":
        """Build and materialize the feature tables.

        Set ``num_neighbours`` to 0 for unlimited neighbours and ``components`` to 0 to skip factorization.
        ``when_read`` is called as soon as ``train_df`` is no longer needed, before the most storage-intensive steps.
        """

        def build_movie_features() -> DataFrame:
            catalog_df = (
                with_year_and_genres(movies)
                .drop("title_year")
                .withColumn("listed", F.lit(True))
            )
            return store(
                catalog_df.join(side_statistics(train_df, "movie"), "movie_id", "full"),
                "movies",
            )

        cells, user_features, movie_features, constants = run_concurrently(
            train_df.sparkSession,
            lambda: store(rating_cells(train_df), "cells"),
            lambda: store(side_statistics(train_df, "user"), "users"),
            build_movie_features,
            lambda: (
                train_df.agg(F.avg("rating")).first()[0],
                median_year(movies).first()[0],
            ),
        )
        when_read()
        steps = (
            lambda: (
                materialize_neighbours(cells, num_neighbours)
                if num_neighbours > 0
                else None
            ),
            lambda: factorize(cells, components) if components > 0 else None,
        )
        # Each step shuffles several times the size of the rating matrix, so run them sequentially on large inputs.
        sequential = estimate_wave_count(cells.count()) > 1
        step_results = (
            [step() for step in steps]
            if sequential
            else run_concurrently(train_df.sparkSession, *steps)
        )
        return cls(
            user_features,
            movie_features,
            cells,
            *step_results,
            *constants,
            cache(lambda: collect_genres(movie_features)),
        )

    @property
    def numeric(self) -> tuple[str, ...]:
        """Names of the numeric features available from these tables."""
        return tuple(
            name for name in NUMERIC_FEATURES if self.factors or name != "nmf_score"
        )

    @property
    def features(self) -> FeatureSet:
        """All features available from these tables."""
        return FeatureSet(self.numeric, self.find_genres())

    @property
    def frames(self) -> list[DataFrame]:
        """All underlying DataFrames, including neighbours and factors when present."""
        factors = [self.factors.users, self.factors.movies] if self.factors else []
        return [
            self.users,
            self.movies,
            self.cells,
            *([] if self.neighbours is None else [self.neighbours]),
            *factors,
        ]

    def hot_in_train(self) -> HotKeys:
        """Return the hot user, movie and pair keys in the training data, reusing the stored counts."""
        return {
            **lazy_hot_keys(self.users, ["user_id"], "user_count"),
            **lazy_hot_keys(self.movies, ["movie_id"], "movie_count"),
            **lazy_hot_keys(self.cells, PAIR_KEY, "n_ratings"),
        }

    @property
    def catalog(self) -> DataFrame:
        """Catalogue movies with their movie-level features."""
        return self.movies.filter("listed").withColumns(
            self._fills("movie_avg", "movie_count")
        )

    def describe(
        self,
        pairs: DataFrame,
        hot_keys: HotKeys | None = None,
        sim_scores: DataFrame | None = None,
    ) -> DataFrame:
        """Add all features, ``listed`` and ``title`` to rows with a ``user_id`` and a ``movie_id``.

        Unknown and null ids default to the mean training rating, counts of 0, the median year and no genres.
        ``user_sim_score`` is computed unless it is already in ``pairs`` or supplied per pair in ``sim_scores``.
        """
        lookups = [
            (self.users, ["user_id"]),
            (self.movies, ["movie_id"]),
            *(self.factors.sides if self.factors else []),
        ]
        if "user_sim_score" not in pairs.columns:
            lookups.insert(
                0,
                (
                    (
                        self._stored_votes(pairs, hot_keys)
                        if sim_scores is None
                        else sim_scores
                    ),
                    PAIR_KEY,
                ),
            )
        df = lookup_all(pairs, lookups, hot=hot_keys).withColumns(self._fills())
        if self.factors:
            df = df.withColumn("nmf_score", factor_score(self.global_mean))
        return df.drop("user_factors", "movie_factors").withColumns(
            _mean_derived_features()
        )

    def describe_split(self, split_df: DataFrame) -> DataFrame:
        """Return ``stored_features`` for the materialized split that the training data came from."""
        return self.stored_features(split_df, self.hot_in_train())

    def stored_features(
        self, pairs: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Run ``describe`` on a large stored table, in waves by movie because each pair is shuffled several times."""
        num_waves = (
            1
            if self.neighbours is None
            else estimate_wave_count(pairs.count(), MAX_CHEAP_WAVES)
        )
        trailing_cols = ["nmf_score"] if self.factors else []

        def build_wave_features(sim_scores: DataFrame | None, wave: int) -> DataFrame:
            in_wave = bucket(num_waves, "movie_id") == wave
            df = pairs.filter(in_wave)
            if self.factors:
                factors = Factors(
                    self.factors.users, self.factors.movies.filter(in_wave)
                )
                df = factors.stored_scores(df, "nmf_score", self.global_mean).drop(
                    "known"
                )
            tables = replace(
                self,
                movies=self.movies.filter(in_wave),
                cells=self.cells.filter(in_wave),
                factors=None,
            )
            df = tables.describe(
                df, hot_keys, None if sim_scores is None else sim_scores.filter(in_wave)
            )
            return df.select(
                *df.drop(*trailing_cols, *_mean_derived_features()).columns,
                *trailing_cols,
            )

        with temporary_tables() as keep:
            # Compute neighbour scores once up front to avoid shuffling all users' neighbours in every wave.
            sim_scores = (
                None
                if "user_sim_score" in pairs.columns
                else self._stored_votes(pairs, hot_keys, num_waves)
            )
            return keep(
                with_computed_columns(
                    store_in_waves(
                        partial(build_wave_features, sim_scores),
                        num_waves,
                        "feature-rows",
                    ),
                    _mean_derived_features(),
                )
            )

    def narrowed_to(self, pairs: DataFrame) -> "FeatureTables":
        """Prune the tables to the rows needed for the stored ``pairs``. Small batches need a scan but no shuffle."""

        def prune(table: DataFrame, key: str, keys_df: DataFrame = pairs) -> DataFrame:
            return (
                table
                if fits_broadcast(table)
                else store(
                    table.join(keys_df.select(key), key, "left_semi"), "narrowed"
                )
            )

        pruned = {
            "users": prune(self.users, "user_id"),
            "movies": prune(self.movies, "movie_id"),
        }
        if self.neighbours is not None:
            pruned["neighbours"] = neighbours = prune(self.neighbours, "user_id")
            pruned["cells"] = prune(
                self.cells,
                "user_id",
                neighbours.select(F.col("neighbour_id").alias("user_id")),
            )
        if self.factors:
            pruned["factors"] = Factors(
                *(prune(table, key) for table, (key,) in self.factors.sides)
            )
        return replace(self, **pruned)

    def _stored_votes(
        self, pairs: DataFrame, hot_keys: HotKeys | None, min_waves: int = 1
    ) -> DataFrame:
        with temporary_tables() as keep:
            if self.neighbours is None:
                scores = unlimited_neighbour_scores(pairs, self.cells)
            else:
                num_waves = max(
                    min_waves, estimate_wave_count(self.cells.count(), MAX_CHEAP_WAVES)
                )
                scores = pair_neighbour_scores(
                    pairs, self.neighbours, self.cells, hot_keys, num_waves
                )
            return keep(store(scores.select(*PAIR_KEY, "user_sim_score"), "votes"))

    def _fills(self, *subset: str) -> dict[str, Column]:
        mean = F.lit(self.global_mean)
        defaults = {
            "user_avg": mean,
            "user_count": F.lit(0),
            "movie_avg": mean,
            "movie_count": F.lit(0),
            "user_sim_score": mean,
            "year": F.lit(self.default_year),
            "genre_names": F.array(),
            "listed": F.lit(False),
        }
        return {name: F.coalesce(name, defaults[name]) for name in subset or defaults}

    def save(self, path: str) -> None:
        """Write the tables to a new directory for scoring in another application."""
        spark = self.users.sparkSession
        constants = (
            self.global_mean,
            self.default_year,
            self.factors and self.factors.fit_error,
        )
        tables = {"users": self.users, "movies": self.movies, "cells": self.cells}
        tables["constants"] = create_small_df(spark, [constants], _CONSTANTS_SCHEMA)
        if self.neighbours is not None:
            tables["neighbours"] = self.neighbours
        if self.factors:
            tables |= {
                "user_factors": self.factors.users,
                "movie_factors": self.factors.movies,
            }
        write_tables(spark, path, tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTables":
        """Load the tables written by ``save``."""
        tables = {
            name: spark.read.parquet(f"{path}/{name}")
            for name in filesystem.list_names(spark, path)
        }
        mean, year, fit_error = tables["constants"].first()
        factors = (
            Factors(tables["user_factors"], tables["movie_factors"], fit_error)
            if "user_factors" in tables
            else None
        )
        neighbours = tables.get("neighbours")
        find_genres = cache(lambda: collect_genres(tables["movies"]))
        return cls(
            tables["users"],
            tables["movies"],
            tables["cells"],
            neighbours,
            factors,
            mean,
            year,
            find_genres,
        )


def _mean_derived_features() -> dict[str, Column]:
    """Return the features derived from the user and movie means. They compress poorly, so they are not stored."""
    user_avg = F.col("user_avg")
    movie_avg = F.col("movie_avg")
    return {
        "interaction": user_avg * movie_avg,
        "diff": user_avg - movie_avg,
        "abs_diff": F.abs(user_avg - movie_avg),
    }
