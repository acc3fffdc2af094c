"""Delivered AIS position reports.

Reports arrive as CSV files (one row per message, 17 report columns).  A
delivered table may also come as Parquet with a ``source_file`` column naming
the file each row came in.  Either way the raw schema is fixed here, so the
content of a file never changes column types, and missing-value tokens and NaN
become NULL before anything else looks at the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ..schemas import DOUBLE_COLUMNS, MISSING_TOKENS, RAW_REPORT_SCHEMA, REPORT_COLUMNS, TEXT_COLUMNS
from .csv_records import read_records


def _typed(df: DataFrame, keep: list[str]) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_REPORT_SCHEMA.fields]
    cols += [F.col(c) for c in keep if c in df.columns]
    return df.select(*cols)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivered report table stored as Parquet, under the fixed raw schema.

    Extra delivery columns (``source_file``) are kept after the 17 report columns.
    """
    return _typed(spark.read.parquet(path), ["source_file"])


def read_ais_csv(spark: SparkSession, path: str, source_column: str | None = "source_file") -> DataFrame:
    """Read AIS CSV files, each with a header row that gives the order of its own columns.

    Columns are matched by name, wherever they stand; other ones are left out, absent ones are NULL,
    and so are missing-value tokens and numbers that can't be read.  Text is
    otherwise unchanged, line breaks and outer blanks included.  The name of the file goes
    to ``source_column``; files delivered in parts lie in folders named
    ``source_file=<name>``.  Large files are read by many tasks.
    """
    text = read_records(spark, path, REPORT_COLUMNS)
    typed = text.select(*[_read_value(f).alias(f.name) for f in RAW_REPORT_SCHEMA.fields], F.col("source_file").alias(source_column or "source_file"))
    return normalize_missing(typed if source_column else typed.drop("source_file"))


def _read_value(field: StructField) -> Column:
    text = _null_token(F.col(field.name))
    if field.name in TEXT_COLUMNS:
        return text
    # Whole numbers may be written with a decimal point.
    return F.coalesce(text.try_cast(field.dataType), text.try_cast("double").try_cast(field.dataType))


def _null_token(c: Column) -> Column:
    return F.when(~c.isin(MISSING_TOKENS), c)


def normalize_missing(raw: DataFrame) -> DataFrame:
    """Turn missing-value tokens in text columns and NaN in number columns into NULL.

    Tokens are matched exactly and case-sensitively; other text, blanks
    included, is kept unchanged.
    """
    out = []
    for c in raw.columns:
        if c in TEXT_COLUMNS:
            out.append(_null_token(F.col(c)).alias(c))
        elif c in DOUBLE_COLUMNS:
            out.append(F.when(~F.isnan(F.col(c)), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return raw.select(*out)


def load_reports(spark: SparkSession, path: str) -> DataFrame:
    """Delivered Parquet reports with missing values normalised to NULL."""
    return normalize_missing(read_reports(spark, path))
