"""Header CSV input with declared column types.

Fields may hold commas, doubled quotes and line breaks. Columns are chosen by name after the
read (a partial schema would bind by position).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_scan(spark: SparkSession, path: str | list[str], schema: str, columns: list[str] | None = None,
             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read header CSV file(s) with the full declared ``schema`` and keep ``columns`` by name.

    IDs declared as strings stay strings.
    """
    df = (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
               .option("multiLine", "true").option("mode", "PERMISSIVE").option("dateFormat", date_format)
               .csv(path))
    if columns:
        df = df.select(*[F.col(c) for c in columns])
    return df
