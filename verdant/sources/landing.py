"""Landing raw files as raw tables: normalised headers, declared types, no column lost."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.session import path_exists
from verdant.sources.raw import DECLARED_SCHEMAS, YEAR_COLUMN

FLAG_COLUMN = re.compile(r"^y\d{4}f$")


def normalize_name(name: str) -> str:
    """Trim, lower-case, turn runs outside [a-z0-9] into `_`, strip outer `_`."""
    return re.sub(r"[^a-z0-9]+", "_", name.strip().lower()).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename columns to their normalised form; two columns with one normal form are an error."""
    seen: dict[str, str] = {}
    for orig in df.columns:
        new = normalize_name(orig)
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {orig!r} both normalise to {new!r}")
        seen[new] = orig
    return df.toDF(*seen)


def declared_type(source: str, column: str, otherwise: T.DataType) -> T.DataType:
    """A column's type by its normalised name; later years follow the pattern of the declared ones."""
    schema = DECLARED_SCHEMAS.get(source, T.StructType())
    if column in schema.names:
        return schema[column].dataType
    if YEAR_COLUMN.match(column):
        return T.DoubleType()
    return T.StringType() if FLAG_COLUMN.match(column) else otherwise


def with_declared_types(df: DataFrame, source: str, otherwise: T.DataType | None = None) -> DataFrame:
    """`df` with normalised headers and declared types; columns never seen before keep theirs or take `otherwise`."""
    df = normalize_columns(df)
    return df.select(*(F.col(f.name).cast(declared_type(source, f.name, otherwise or f.dataType)) for f in df.schema.fields))


def require_files(spark: SparkSession, files: dict[str, str]) -> None:
    missing = [name for name, path in files.items() if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"missing raw sources: {', '.join(missing)}")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header row, every column as text, UTF-8 or else Latin-1.

    Text stays exact: outer blanks, quotes, line breaks and the word NA. Only an
    unquoted empty field is null.
    """
    broken = not spark.read.text(path).where(~F.is_valid_utf8("value")).isEmpty()
    return spark.read.csv(
        path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"', nullValue="", emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, enforceSchema=False, maxCharsPerColumn=-1,
        encoding="ISO-8859-1" if broken else "UTF-8",
    )


def land_csv(spark: SparkSession, files: dict[str, str], target: str) -> DataFrame:
    """Land CSV files (source -> path) as one raw table each under `target`; report every column.

    Nothing is written when a file is missing. Each raw table replaces any
    earlier one. Columns without a declared type are numbers.
    """
    require_files(spark, files)
    report = None
    for source, path in files.items():
        with_declared_types(read_csv(spark, path), source, T.DoubleType()).write.mode("overwrite").parquet(f"{target}/{source}")
        landed = spark.read.parquet(f"{target}/{source}")
        sums = []
        for i, f in enumerate(landed.schema.fields):
            text = isinstance(f.dataType, T.StringType)
            nothing = F.lit(None)
            sums.append(
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.count(F.lit(1)).alias("n_rows"),
                    F.count(f.name).alias("n_present"),
                    (nothing if text else F.sum(F.col(f.name).cast("double"))).cast("double").alias("number_sum"),
                    (F.sum(F.char_length(f.name)) if text else nothing).cast("bigint").alias("text_chars"),
                )
            )
        rows = landed.agg(F.array(*sums).alias("c")).select(F.lit(source).alias("source"), F.inline("c"))
        report = rows if report is None else report.unionByName(rows)
    return report
