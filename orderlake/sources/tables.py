"""Access to the intake's tables stored under one folder.

A table named ``t`` lives at ``<folder>/t.parquet`` (a file or a folder of part files).
Masters and ERP history may be header CSV exports instead, at ``<folder>/t.csv``. The
``_in_order`` reader adds the stored position of each row, which the de-duplication
rules use for "last stored row wins" without relying on partition order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake import schemas

STORED_ORDER = "_stored_order"
CSV_TABLES = ("customer_master", "product_catalog", "order_headers", "order_lines")
LINE_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in schemas.LINE_SCHEMA])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def missing_path(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
             multi_line: bool = True) -> DataFrame:
    """Header CSV with an explicit schema.

    An empty unquoted field reads as null and a quoted empty field (``""``) as
    an empty string: the null marker is a character that never occurs in text.
    With ``multi_line`` off, fields can't hold line breaks, and Spark splits large files.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )


def type_lines(lines_text: DataFrame) -> DataFrame:
    """Cast text line fields to the history's decimal types; bad numbers become null."""
    return lines_text.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schemas.LINE_SCHEMA])


def _read(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, str]:
    """A table as stored, and the expression of a row's place in its file."""
    reader = spark.read.schema(schemas.TABLES[name]) if name in schemas.TABLES else spark.read
    try:
        return reader.parquet(table_path(folder, name)), "_metadata.row_index"
    except AnalysisException as err:
        if not missing_path(err) or name not in CSV_TABLES:
            raise
    # Rows of one block are read in order by one task, so their ids increase.
    schema = LINE_TEXT_SCHEMA if name == "order_lines" else schemas.TABLES[name]
    return (read_csv(spark, f"{folder.rstrip('/')}/{name}.csv", schema),
            "struct(_metadata.file_block_start, monotonically_increasing_id())")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df, place = _read(spark, folder, name)
    return type_lines(df) if name == "order_lines" and place.startswith("struct") else df


def read_table_in_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table with a sortable struct (file path, place in the file) telling where each row is stored."""
    df, place = _read(spark, folder, name)
    return df.withColumn(STORED_ORDER, F.struct(F.col("_metadata.file_path").alias("file"), F.expr(place).alias("row")))


def read_silver(spark: SparkSession, validation_table: str = "silver_validation",
                correction_table: str = "silver_correction") -> tuple[DataFrame, DataFrame]:
    """The two Silver tables from the session catalog, by table name."""
    return spark.read.table(validation_table), spark.read.table(correction_table)
