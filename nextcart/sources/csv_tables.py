"""Read the basket tables from CSV files, the form in which shops export them.

Files are comma-separated UTF-8 with a header line. Columns are bound by their name in the
header, whatever their order. An empty field is null, a quoted empty one is empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.session import join_path
from nextcart.sources.tables import BASKET_TABLES, RAW_SCHEMAS, check_columns

#: Tables with free text, whose quoted fields may hold line breaks. Such a file is read in
#: one task, so only the small lookup tables are; orders and their lines are read in parts.
FREE_TEXT = ("aisles", "departments", "products")
#: Stands for null while reading, so that text which is merely empty stays apart from it.
NULL_MARK = "\x00null\x00"


def _typed(name: str, kind: T.DataType) -> Column:
    """A text column in its declared type; a value that does not fit stops the job."""
    value = F.col(f"`{name}`")
    if isinstance(kind, T.StringType):
        return value.alias(name)
    wrong = F.raise_error(F.concat(F.lit(f"{name} is no {kind.simpleString()}: "), value))
    fitting = value.try_cast(kind)
    return F.when(value.isNotNull() & fitting.isNull(), wrong.cast(kind)).otherwise(fitting).alias(name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One basket table from a CSV file or a folder of them, in its declared column types."""
    text = (
        spark.read.option("header", True).option("multiLine", name in FREE_TEXT).option("escape", '"')
        .option("nullValue", NULL_MARK).option("emptyValue", "").option("mode", "FAILFAST").csv(path)
    )
    check_columns(text, name)
    return text.select(*[_typed(f.name, f.dataType) for f in RAW_SCHEMAS[name].fields])


def import_csv_tables(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Write the six tables of ``csv_dir`` (NAME.csv) as NAME.parquet in ``out_dir``, for all other jobs to read.

    Returns what each column holds: (table_name, column_name, column_type, n_rows, n_null,
    n_distinct, n_chars), with ``n_chars`` for text columns only.
    """
    reports = []
    for name in BASKET_TABLES:
        path = join_path(out_dir, f"{name}.parquet")
        read_csv_table(spark, join_path(csv_dir, f"{name}.csv"), name).write.mode("overwrite").parquet(path)
        reports.append(_column_report(spark.read.schema(RAW_SCHEMAS[name]).parquet(path), name))
    return reduce(DataFrame.unionByName, reports)


def _column_report(table: DataFrame, name: str) -> DataFrame:
    def facts(field: T.StructField) -> Column:
        value = F.col(field.name)
        chars = F.coalesce(F.sum(F.length(value)), F.lit(0)) if isinstance(field.dataType, T.StringType) else F.lit(None)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count("*").alias("n_rows"), F.count_if(value.isNull()).alias("n_null"),
            F.count_distinct(value).alias("n_distinct"), chars.cast("bigint").alias("n_chars"))

    return table.agg(F.array(*map(facts, table.schema.fields)).alias("facts")).select(
        F.lit(name).alias("table_name"), F.inline("facts"))
