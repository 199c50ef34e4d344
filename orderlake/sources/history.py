"""ERP order history: headers and lines exported as two header CSV files.

History is optional. A path that does not exist means "no history" and gives
an empty table with the right schema; any other read error is raised.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake import schemas
from orderlake.sources.tables import LINE_TEXT_SCHEMA, missing_path, read_csv, type_lines

def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return read_csv(spark, path, schema)
    except AnalysisException as err:
        if missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_history(spark: SparkSession, headers_path: str, lines_path: str) -> tuple[DataFrame, DataFrame]:
    """Headers (four strings) and typed lines; a missing path gives an empty table."""
    headers = _read_or_empty(spark, headers_path, schemas.HEADER_SCHEMA)
    lines = type_lines(_read_or_empty(spark, lines_path, LINE_TEXT_SCHEMA))
    return headers, lines
