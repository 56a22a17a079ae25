"""Data-quality profile of the raw tables: rows, duplicate rows, nulls and distinct values per column.

Each table is profiled in one aggregation pass: null counts for all columns
and the row count together, exact distinct counts per column (Spark plans the
several distinct aggregates with one expand and a two-phase aggregation), and
the number of distinct whole rows. Nothing is collected but the one summary
row per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.sources.tables import read_table

#: Tables whose quality is reported.
PROFILED_TABLES = (
    "actions", "video_snapshots", "comments", "comment_labels", "accounts", "profile_snapshots", "follows", "live_gifts", "provinces",
)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: rows, nulls, distinct non-null values and duplicate rows."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    summary = df.agg(*aggs)
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))
    both = summary.crossJoin(distinct_rows)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("distinct_values"))
        for i, c in enumerate(cols)
    ])).alias("c")
    return both.select(F.lit(table_name).alias("table_name"), "_rows", "_distinct_rows", per_column).select(
        "table_name",
        F.col("c.column_name").alias("column_name"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("c.nulls").cast("bigint").alias("nulls"),
        F.col("c.distinct_values").cast("bigint").alias("distinct_values"),
        (F.col("_rows") - F.col("_distinct_rows")).cast("bigint").alias("duplicate_rows"),
    )


def data_quality_report(spark: SparkSession, root: str, tables=PROFILED_TABLES) -> DataFrame:
    """The profile of every table of ``PROFILED_TABLES`` (see :func:`write_quality_report` to persist it)."""
    return reduce(DataFrame.unionByName, [profile_table(read_table(spark, root, t), t) for t in tables])


def write_quality_report(spark: SparkSession, root: str, out: str) -> None:
    """Write the report as a Parquet table."""
    data_quality_report(spark, root).coalesce(1).write.mode("overwrite").parquet(out)


def data_quality_sql(columns_by_table: dict[str, list[str]]) -> str:
    """DuckDB query computing the same report for the given tables and columns."""
    parts = []
    for t, cols in columns_by_table.items():
        for c in cols:
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) - count(\"{c}\") AS nulls, count(DISTINCT \"{c}\") AS distinct_values, "
                f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


def _columns() -> dict[str, list[str]]:
    from reelflow.sources.schemas import SCHEMAS

    return {t: [f.name for f in SCHEMAS[t].fields] for t in PROFILED_TABLES}


DATA_QUALITY_REPORT_SQL = data_quality_sql(_columns())
