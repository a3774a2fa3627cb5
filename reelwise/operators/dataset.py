"""Build labelled train and test feature rows from the ratings and the movie catalogue."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reelwise.defaults import (
    COMPONENTS,
    LIKED_THRESHOLD,
    MIN_RATINGS_PER_USER,
    NEIGHBOURS,
)
from reelwise.functions.ratings import liked
from reelwise.operators.catalog import with_genre_flags
from reelwise.operators.features import FeatureSet, FeatureTables
from reelwise.operators.splits import held_out_rows, leave_last_out, train_rows
from reelwise.sources.outputs import (
    get_published_folder,
    write_csv_tables,
    write_tables,
)
from reelwise.sources.workspace import discard, store, temporary_tables, with_row_ids

# The label column for each task.
LABELS = {"classification": "liked", "regression": "rating"}
# Compress exports above this row count: as plain CSV, feature rows are about 20 times the size of the ratings.
_MAX_PLAIN_ROWS = 1_000_000


def get_label_column(task: str) -> str:
    """Return the label column for a task, or raise ``ValueError`` if the task is unknown."""
    if task not in LABELS:
        raise ValueError(f"task must be one of {tuple(LABELS)}, not {task!r}")
    return LABELS[task]


@dataclass(frozen=True)
class Dataset:
    """Materialized train and test rows with features and both labels, plus their source feature tables."""

    rows: DataFrame
    tables: FeatureTables

    @classmethod
    def from_ratings(
        cls,
        ratings: DataFrame,
        movies: DataFrame,
        liked_threshold: float = LIKED_THRESHOLD,
        neighbours: int = NEIGHBOURS,
        min_ratings: int = MIN_RATINGS_PER_USER,
        components: int = COMPONENTS,
        run_folder: str | None = None,
    ) -> "Dataset":
        """Hold out each user's last rating and build all features from the remaining ratings.

        If given, ``run_folder`` is the run being published; ``rows`` and ``feature_tables`` are written there.
        """
        with temporary_tables() as keep_table:
            split = keep_table(store(leave_last_out(ratings, min_ratings), "split"))
        return cls._described(
            split, movies, liked_threshold, neighbours, components, run_folder
        )

    @classmethod
    def from_split(
        cls,
        split: DataFrame,
        movies: DataFrame,
        liked_threshold: float = LIKED_THRESHOLD,
        neighbours: int = NEIGHBOURS,
        components: int = COMPONENTS,
    ) -> "Dataset":
        """Build features for an existing train/test split. Features are fitted on the training rows only."""
        return cls._described(
            store(split, "split"), movies, liked_threshold, neighbours, components, None
        )

    @classmethod
    def _described(
        cls,
        split: DataFrame,
        movies: DataFrame,
        threshold: float,
        neighbours: int,
        components: int,
        folder: str | None,
    ) -> "Dataset":
        tables = FeatureTables.fit(train_rows(split), movies, neighbours, components)
        rows = tables.describe_split(split.withColumn("liked", liked(threshold)))
        discard(split)
        if not folder:
            return cls(rows, tables)
        saved_rows = write_tables(split.sparkSession, folder, {"rows": rows})["rows"]
        discard(rows)
        tables.save(f"{folder}/feature_tables")
        return cls(saved_rows, tables)

    @classmethod
    def load(cls, spark: SparkSession, output: str) -> "Dataset":
        """Load the dataset from the latest completed preparation run published under ``output``."""
        run_folder = get_published_folder(spark, output)
        return cls(
            spark.read.parquet(f"{run_folder}/rows"),
            FeatureTables.load(spark, f"{run_folder}/feature_tables"),
        )

    def without_factors(self) -> "Dataset":
        """Return a copy without the NMF factors and the ``nmf_score`` feature."""
        return Dataset(self.rows.drop("nmf_score"), replace(self.tables, factors=None))

    def relabelled(self, liked_threshold: float) -> "Dataset":
        """Return a copy with ``liked`` recomputed for a new threshold. No feature depends on the threshold."""
        return replace(self, rows=self.rows.withColumn("liked", liked(liked_threshold)))

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return train_rows(self.rows)

    @property
    def test(self) -> DataFrame:
        """The held-out test rows."""
        return held_out_rows(self.rows)

    @property
    def features(self) -> FeatureSet:
        """All features available in the dataset."""
        return self.tables.features

    def export(
        self, folder: str, task: str, features: FeatureSet | None = None
    ) -> None:
        """Write ``train_features``, ``train_labels``, ``test_features`` and ``test_labels`` as CSV.

        Parallel writes do not guarantee row order, so ``row_id`` is the join key between labels and features.
        For datasets of more than a million rows, the files are compressed and end in ``.csv.gz``.
        """
        features = features or self.features
        rows_with_ids = with_row_ids(self.rows)
        output_tables = {}
        for split_name, rows in (
            ("train", train_rows(rows_with_ids)),
            ("test", held_out_rows(rows_with_ids)),
        ):
            feature_rows = rows.select(
                "row_id", "user_id", "movie_id", *features.numeric, "genre_names"
            )
            output_tables[f"{split_name}_features"] = with_genre_flags(
                feature_rows, features.genres
            )
            output_tables[f"{split_name}_labels"] = rows.select(
                "row_id", get_label_column(task)
            )
        compression = "gzip" if self.rows.count() > _MAX_PLAIN_ROWS else "none"
        write_csv_tables(self.rows.sparkSession, folder, output_tables, compression)
