"""Synthetic text generators and DataFrame helpers for the corpus tests."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelwise.session import create_small_df

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "na", "shi", "ko", "ya"],
    "bb": ["sch", "ung", "ei", "ver", "ä", "keit", "pf", "en"],
    "cc": ["да", "но", "ст", "ви", "ро", "жи", "ла", "ть"],
}


def random_words(count: int, seed: object, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(count: int, seed: object, language: str = "aa") -> str:
    """Return the output of ``random_words`` joined by spaces."""
    return " ".join(random_words(count, seed, language))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id bigint, text string").coalesce(3)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic, null-safe order."""
    return sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_tuples``."""
    return sorted(rows, key=repr)


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan contains an operator that needs Python workers on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(
        operator in plan
        for operator in ("EvalPython", "InPandas", "InArrow", "ExistingRDD")
    )
