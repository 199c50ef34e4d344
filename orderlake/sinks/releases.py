"""Several tables published as one version that readers switch to at once.

Each run writes its tables to a folder of its own. The version exists from the moment when
its list of tables appears in ``versions``, under the next number; that is one file, moved
into place. So readers see all tables of the same run at any moment, a run that fails changes
nothing for them, and every version stays readable. One run may publish at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyarrow import fs as filesystems
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.names import sanitize_columns
from orderlake.sinks.named_files import open_folder


def published_versions(root: str) -> list[int]:
    """Numbers of the versions in folder ``root``, the current one last; they count from 1."""
    fs, folder = open_folder(root)
    found = fs.get_file_info(filesystems.FileSelector(f"{folder}/versions", allow_not_found=True))
    return sorted(int(f.base_name.removesuffix(".json")) for f in found if f.extension == "json")


def publish_version(tables: dict[str, DataFrame | Callable[[dict[str, DataFrame]], DataFrame]], root: str,
                    fmt: str = "parquet") -> int:
    """Write ``tables`` under ``root`` and make them the current version; return its number.

    A table may be given as a function of the tables before it, as they were written.
    """
    run = f"tables-{uuid.uuid4().hex}"
    written: dict[str, DataFrame] = {}
    for name, table in tables.items():
        df = table(written) if callable(table) else table
        sanitize_columns(df).write.mode("errorifexists").format(fmt).save(f"{root}/{run}/{name}")
        written[name] = df.sparkSession.read.format(fmt).load(f"{root}/{run}/{name}")
    number = max(published_versions(root), default=0) + 1
    fs, folder = open_folder(root)
    fs.create_dir(f"{folder}/versions")
    with fs.open_output_stream(f"{folder}/{run}/version") as file:
        file.write(json.dumps({"format": fmt, "tables": {name: f"{run}/{name}" for name in tables}}).encode())
    fs.move(f"{folder}/{run}/version", f"{folder}/versions/{number}.json")
    return number


def read_version(spark: SparkSession, root: str, number: int | None = None) -> dict[str, DataFrame]:
    """The tables of a version, by default the current one; none before the first."""
    number = max(published_versions(root), default=0) if number is None else number
    if not number:
        return {}
    fs, folder = open_folder(root)
    with fs.open_input_stream(f"{folder}/versions/{number}.json") as file:
        listed = json.loads(file.read())
    return {name: spark.read.format(listed["format"]).load(f"{root}/{path}") for name, path in listed["tables"].items()}


def version_changes(spark: SparkSession, root: str, number: int) -> DataFrame:
    """Per table of a version: ``row_count``, rows ``added`` since the version before, and rows ``removed``.

    Rows are compared in all columns, nulls being equal, and count as often as they occur. A
    column that one version lacks is null there. A table without a row in either version has
    only zeros.
    """
    tables, before = read_version(spark, root, number), read_version(spark, root, number - 1)
    changes = []
    for name, df in tables.items():
        if name not in before:  # all rows are new, so that none has to be compared
            n = F.count(F.lit(1))
            changes.append(df.agg(n.alias("row_count"), n.alias("added"), F.lit(0).cast("long").alias("removed")).select(
                F.lit(name).alias("table_name"), "*"))
            continue
        rows = df.withColumns({"_now": F.lit(1), "_before": F.lit(0)}).unionByName(
            before[name].withColumns({"_now": F.lit(0), "_before": F.lit(1)}), True)
        alike = rows.groupBy(*[F.col(f"`{c}`") for c in rows.columns if c not in ("_now", "_before")]).agg(
            F.sum("_now").alias("_now"), F.sum("_before").alias("_before"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
        changes.append(alike.agg(
            total(F.col("_now")).alias("row_count"), total(F.greatest(F.col("_now") - F.col("_before"), F.lit(0))).alias("added"),
            total(F.greatest(F.col("_before") - F.col("_now"), F.lit(0))).alias("removed"),
        ).select(F.lit(name).alias("table_name"), "*"))
    result = changes[0]
    for part in changes[1:]:
        result = result.unionByName(part)
    return result
