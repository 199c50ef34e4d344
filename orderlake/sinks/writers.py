"""Distributed writers. Nothing passes through the Spark driver.

* Tables are written with ``mode("overwrite")`` so a rerun replaces the
  contents instead of adding to them; row counts are read back from storage.
* The service CSV dialect is ';'-separated UTF-8 with a byte-order mark, a
  header row, doubled quotes and numbers in plain notation. The mark is the
  first character of the first header name, so every part file starts with it.
* ERP files carry their own names: see ``named_files``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.names import sanitize_columns
from orderlake.functions.numbers import plain_double_text
from orderlake.sinks.named_files import write_named_files

BOM = "\ufeff"
CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
#: Most rows of a service CSV file; with those of the Gold fact it has about 90 MB.
ROWS_PER_FILE = 500_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, fully replacing what was there."""
    df.write.mode("overwrite").format(fmt).save(path)


def save_table(df: DataFrame, name: str, path: str) -> None:
    """Save ``df`` as catalog table ``name`` with its files at ``path``, replacing its contents."""
    sanitize_columns(df).write.mode("overwrite").option("path", path).saveAsTable(name)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str,
                   fmt: str = "parquet") -> DataFrame:
    """Write each table under ``folder/<name>`` and return (table_name, row_count) read back.

    Column names are sanitised first, as table formats such as Delta require.
    """
    counts = []
    for name, df in tables.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_table(sanitize_columns(df), path, fmt)
        counts.append(spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _as_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    t = field.dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        return plain_double_text(c.cast("double"))
    if isinstance(t, T.DecimalType):
        return c.cast("string")
    if isinstance(t, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(t, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(t, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


def service_csv_frame(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every column as text in the service dialect; the first header name carries the BOM."""
    fields = [f for f in df.schema.fields if f.name not in keep]
    cols = [_as_text(f).alias((BOM + f.name) if i == 0 else f.name) for i, f in enumerate(fields)]
    return df.select(*cols, *[F.col(k) for k in keep])


def write_service_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as service CSV files under ``path`` (replacing earlier contents).

    Fields may hold line breaks, so that each file is read as a whole by one task: large
    tables get more files, not larger ones.
    """
    service_csv_frame(df).write.mode("overwrite").options(**CSV_OPTIONS).option(
        "maxRecordsPerFile", rows_per_file).csv(path)


def read_service_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read service CSV files back with ``schema`` (all fields read as text, then cast)."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "lineSep"})
           .option("multiLine", "true").option("enforceSchema", "true")
           .option("nullValue", "\u0000").option("emptyValue", "").schema(text_schema).csv(path))
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_csv_per_key(df: DataFrame, key: str, order: list[str], columns: list[str], path: str) -> None:
    """One service-CSV file per value of ``key``, named by it, with ``columns`` and rows by ``order``.

    Files of earlier runs stay, unless they have the same name.
    """
    cells = F.struct(*[_as_text(df.schema[c]).alias(c) for c in columns])
    options = {k: v for k, v in CSV_OPTIONS.items() if k not in ("header", "encoding", "lineSep")}
    lines = df.select(key, *order, F.to_csv(cells, options).alias("line"))
    header = BOM + CSV_OPTIONS["sep"].join(columns) + CSV_OPTIONS["lineSep"]
    write_named_files(lines, key, "line", order, path, header)


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row as text lines; the folder must not exist yet."""
    df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")) \
        .write.mode("errorifexists").text(path)
