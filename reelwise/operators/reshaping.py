"""Helpers for combining and reshaping small result DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union all DataFrames, prepending a column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def named_map(columns: Mapping[str, Column]) -> Column:
    """Build a map column from named expressions of the same type."""
    return F.create_map(
        *(expr for name, column in columns.items() for expr in (F.lit(name), column))
    )


def unpivot_columns(
    df: DataFrame,
    id_cols: Iterable[str],
    columns: Mapping[str, Column],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot named expressions into rows, with the name in ``label_col`` and the result in ``value_col``."""
    return df.select(
        *id_cols, F.explode(named_map(columns)).alias(label_col, value_col)
    )


def cross_join_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Append the columns of several single-row DataFrames to every row of ``df``."""
    subqueries = {
        f"_part{i}": other.select(F.struct("*")).scalar()
        for i, other in enumerate(others)
    }
    return df.withColumns(subqueries).select(
        *df.columns, *(f"{name}.*" for name in subqueries)
    )


def unpivot_metrics(
    df: DataFrame, value_col: str, id_cols: Iterable[str] = ()
) -> DataFrame:
    """Unpivot the int, bigint and double columns into rows with a ``metric`` name and a double value."""
    numeric_cols = [
        name for name, dtype in df.dtypes if dtype in ("int", "bigint", "double")
    ]
    return df.unpivot(
        list(id_cols),
        [F.col(name).cast("double").alias(name) for name in numeric_cols],
        "metric",
        value_col,
    )
