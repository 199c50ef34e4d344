"""End-to-end jobs with side outputs: the Gold build, publishing, files and the batch intake.

Each job takes an output folder; without one it writes under the session's
warehouse directory (``session.output_root``). Tables are fully replaced on
each run; audit records go to a new folder per run.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import config, schemas
from orderlake.operators import outbox, outcomes, validation, warehouse
from orderlake.operators.repair import validate_and_repair
from orderlake.plans import gold
from orderlake.plans.intake import priced_lines, routed
from orderlake.session import cut_lineage, output_root, scratch_path
from orderlake.sinks import releases, writers
from orderlake.sources.tables import missing_path, read_silver, read_table, read_table_in_order

#: Columns of the Silver tables that differ in name from the rows of ``outcomes.silver_tables``.
SILVER_TABLES = {
    "silver_validation": {"status": "validation_status"},
    "silver_correction": {"status": "correction_status", "order_json": "corrected_order_json"},
}


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out.rstrip("/") if out else f"{output_root(spark)}/{name}"


def _optional_table(spark: SparkSession, folder: str, name: str, schema, ordered: bool) -> DataFrame:
    """A history table, or an empty one with ``schema`` when its path does not exist."""
    try:
        return read_table_in_order(spark, folder, name) if ordered else read_table(spark, folder, name)
    except AnalysisException as err:
        if not missing_path(err):
            raise
        empty = spark.createDataFrame([], schema)
        if ordered:
            empty = empty.withColumn("_stored_order", F.struct(F.lit("").alias("file"), F.lit(0).cast("long")
                                                               .alias("row")))
        return empty


# ---------------------------------------------------------------- Gold

class GoldBuild:
    """The star schema over one folder of inputs, each part computed once."""

    def __init__(self, spark: SparkSession, folder: str, run_ts: str = config.DEFAULT_RUN_TS,
                 silver: tuple[DataFrame, DataFrame] | None = None):
        self.spark, self.folder, self.run_ts, self.silver = spark, folder, run_ts, silver

    @cached_property
    def customers(self) -> DataFrame:
        return gold.customers_unique(self.spark, self.folder)

    @cached_property
    def products(self) -> DataFrame:
        return gold.products_unique(self.spark, self.folder)

    @cached_property
    def accepted(self) -> DataFrame:
        if self.silver:
            return warehouse.accepted_orders(*self.silver)
        return gold.accepted(self.spark, self.folder)

    @cached_property
    def rejects(self) -> DataFrame:
        return warehouse.fact_rejects(self.accepted)

    @property
    def new_fact(self) -> DataFrame:
        """The fact rows, computed by each reader."""
        headers = _optional_table(self.spark, self.folder, "order_headers", schemas.HEADER_SCHEMA, True)
        lines = _optional_table(self.spark, self.folder, "order_lines", schemas.LINE_SCHEMA, False)
        docs = warehouse.fact_from_documents(self.accepted, self.customers, self.products, self.run_ts)
        return warehouse.fact_of_lines(docs, lines, warehouse.unique_headers(headers), self.customers, self.products)

    @cached_property
    def fact(self) -> DataFrame:
        return cut_lineage(self.new_fact, "fact")

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        return {
            config.FACT_TABLE: self.fact,
            config.CUSTOMER_DIM_TABLE: warehouse.dim_customers(self.customers),
            config.PRODUCT_DIM_TABLE: warehouse.dim_products(self.products),
            config.DATE_DIM_TABLE: warehouse.dim_dates(self.fact),
        }

    def to_publish(self) -> dict:
        """The tables for ``releases.publish_version``, which writes the fact only once."""
        return {
            config.FACT_TABLE: self.new_fact,
            config.CUSTOMER_DIM_TABLE: warehouse.dim_customers(self.customers),
            config.PRODUCT_DIM_TABLE: warehouse.dim_products(self.products),
            config.DATE_DIM_TABLE: lambda written: warehouse.dim_dates(written[config.FACT_TABLE]),
        }

    def quality(self) -> DataFrame:
        t = self.tables
        return warehouse.quality_counts(t[config.FACT_TABLE], t[config.CUSTOMER_DIM_TABLE],
                                        t[config.PRODUCT_DIM_TABLE], t[config.DATE_DIM_TABLE])


def gold_star_build(spark: SparkSession, folder: str, out: str | None = None,
                    run_ts: str = config.DEFAULT_RUN_TS) -> DataFrame:
    """Build and publish the star schema; returns the fact rows read back from storage.

    Side outputs, all replaced on each run: the four Gold tables, the rejected
    Silver orders and the quality counts.
    """
    target = _out(spark, out, "gold")
    build = GoldBuild(spark, folder, run_ts)
    writers.publish_tables(spark, build.tables, target)
    writers.write_table(build.rejects, f"{target}/fact_rejects")
    writers.write_table(build.quality(), f"{target}/quality_counts")
    return spark.read.parquet(f"{target}/{config.FACT_TABLE}")


def publish_gold_tables(spark: SparkSession, folder: str, out: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """Write the four Gold tables in ``fmt``, replacing earlier contents; row counts read back."""
    build = GoldBuild(spark, folder)
    return writers.publish_tables(spark, build.tables, _out(spark, out, "gold_published"), fmt)


def service_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write each Gold table as service CSV; returns the data rows found in each written folder."""
    build = GoldBuild(spark, folder)
    target = _out(spark, out, "service_csv")
    counts = []
    for name, df in build.tables.items():
        path = f"{target}/{name}"
        writers.write_service_csv(df, path)
        back = writers.read_service_csv(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ---------------------------------------------------------------- intake

class IntakeRun:
    """The batch intake over one folder: routing, validation and repair, computed once."""

    def __init__(self, spark: SparkSession, folder: str, max_attempts: int = config.MAX_REPAIR_ATTEMPTS):
        self.spark, self.folder, self.max_attempts = spark, folder, max_attempts

    @cached_property
    def routed(self) -> DataFrame:
        return routed(self.spark, self.folder)

    @cached_property
    def customers(self) -> DataFrame:
        return gold.customers_unique(self.spark, self.folder)

    @cached_property
    def products(self) -> DataFrame:
        return gold.products_unique(self.spark, self.folder)

    @cached_property
    def repairs(self):
        orders, lines = validation.order_state(self.routed)
        return validate_and_repair(orders, lines, self.customers, self.products, self.max_attempts)

    @cached_property
    def outcomes(self) -> DataFrame:
        return outcomes.intake_outcomes(self.routed, self.repairs)


def _write_silver(run: IntakeRun, target: str) -> DataFrame:
    silver = cut_lineage(outcomes.silver_tables(run.repairs), "silver")
    for table in SILVER_TABLES:
        writers.write_table(silver.where(F.col("table_name") == table).drop("table_name"), f"{target}/{table}")
    return silver


def silver_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the intake's two Silver tables; returns their rows, ``table_name`` telling which."""
    return _write_silver(IntakeRun(spark, folder), _out(spark, out, "silver"))


def renewed_silver(spark: SparkSession, folder: str,
                   earlier: tuple[DataFrame, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The Silver tables after this run: its orders replace their rows in those of earlier runs.

    ``earlier`` are the former validation and correction tables, by default the folder's.
    """
    earlier = earlier or tuple(read_table(spark, folder, name) for name in SILVER_TABLES)
    rows = cut_lineage(outcomes.silver_tables(IntakeRun(spark, folder).repairs), "silver")
    answered = read_table(spark, folder, "raw_extractions").select("document_id").distinct()
    renewed = {}
    for (name, names), before in zip(SILVER_TABLES.items(), earlier):
        new = rows.where(F.col("table_name") == name).withColumnsRenamed(names).drop("table_name")
        kept = before.join(answered, "document_id", "left_anti").select(*new.columns)
        renewed[name] = cut_lineage(kept.unionByName(new), name)  # ``before`` may be the table to replace
    return renewed


def documents_to_gold(spark: SparkSession, folder: str, out: str | None = None, database: str = "default",
                      run_ts: str = config.DEFAULT_RUN_TS,
                      earlier: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """From model answers to the star schema, all as catalog tables; returns the fact rows.

    The Silver tables (see ``renewed_silver``), the four Gold tables and the orders that
    couldn't be read (``fact_rejects``) are saved in ``database``, each replacing its
    former contents.
    """
    target = _out(spark, out, "catalog")
    for name, df in renewed_silver(spark, folder, earlier).items():
        writers.save_table(df, f"{database}.{name}", f"{target}/{name}")
    build = GoldBuild(spark, folder, run_ts, read_silver(spark, *[f"{database}.{name}" for name in SILVER_TABLES]))
    fact = f"{database}.{config.FACT_TABLE}"
    writers.save_table(build.new_fact, fact, f"{target}/{config.FACT_TABLE}")
    build.fact = spark.read.table(fact)  # the other tables read the saved one
    others = {name: df for name, df in build.tables.items() if name != config.FACT_TABLE}
    for name, df in {**others, "fact_rejects": build.rejects}.items():
        writers.save_table(df, f"{database}.{name}", f"{target}/{name}")
    return spark.read.table(fact)


def gold_versions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the star schema of the stored orders, then that with this run's orders; report what changed.

    Readers of ``out`` get all four tables of one version (``releases.read_version``).
    """
    target = out or scratch_path(spark, "gold-versions")
    silver = tuple(renewed_silver(spark, folder).values())
    numbers = [releases.publish_version(build.to_publish(), target)
               for build in (GoldBuild(spark, folder), GoldBuild(spark, folder, silver=silver))]
    report = [releases.version_changes(spark, target, n).select(
        F.lit(n).alias("versione"), "table_name", "row_count", F.col("added").alias("aggiunte"),
        F.col("removed").alias("tolte")) for n in numbers]
    return report[0].unionByName(report[1])


def _erp_file_frame(run: IntakeRun, run_ts: str) -> DataFrame:
    rows = outcomes.erp_rows(run.repairs, run.customers, run.products, run_ts)
    stamp = datetime.strptime(run_ts, "%Y-%m-%d %H:%M:%S").strftime("%Y%m%d_%H%M%S")
    return rows.withColumn(
        "file_name", F.concat(F.lit("ERP_ORDINE_"), F.col("Numero Ordine"), F.lit(f"_{stamp}.csv")))


def _write_erp(run: IntakeRun, target: str, run_ts: str) -> DataFrame:
    frame = cut_lineage(_erp_file_frame(run, run_ts), "erp-rows")
    writers.write_csv_per_key(frame, "file_name", ["document_id", "line_number"], schemas.ERP_COLUMNS, target)
    return frame.groupBy("file_name").agg(
        F.first("Numero Ordine").alias("numero_ordine"),
        F.count_distinct("document_id").alias("n_documents"),
        F.count(F.lit(1)).alias("line_count"))


def erp_file_export(spark: SparkSession, folder: str, out: str | None = None,
                    run_ts: str = config.DEFAULT_RUN_TS) -> DataFrame:
    """One ERP import CSV per order number of the finally VALID orders; one row per file."""
    return _write_erp(IntakeRun(spark, folder), _out(spark, out, "erp"), run_ts)


def _audit_records(run: IntakeRun) -> DataFrame:
    r = run.routed
    extraction = F.struct(
        "response_id", "parse_ok", F.col("tipo_raw").alias("tipo"), "confidenza", "cliente_raw",
        "riferimento_cliente", "data_ordine", "partita_iva", "note", "motivo", "risposta", "fonte",
        F.col("_obj").alias("risposta_json"))
    hist = run.repairs.history.groupBy("document_id").agg(F.array_sort(F.collect_list(F.struct(
        "tentativo", "has_correction", "correggibile", "validation_status"))).alias("storico"))
    final_json = outcomes.order_json(run.repairs.final_orders, run.repairs.final_lines)
    finals = (
        run.repairs.summary.select("document_id", F.col("final_status").alias("stato_finale"))
        .join(final_json.select("document_id", F.parse_json("order_json").alias("ordine_finale")).hint("merge"),
              "document_id")
        .join(run.repairs.final_reports.select(
            "document_id", F.parse_json("report_json").alias("validazione_finale")).hint("merge"), "document_id")
        .join(hist.hint("merge"), "document_id")
    )
    return r.select("document_id", F.col("route").alias("tipo"), extraction.alias("estrazione")).join(
        finals.hint("merge"), "document_id", "left")


def audit_json_export(spark: SparkSession, folder: str, run_id: str | None = None,
                      out: str | None = None) -> DataFrame:
    """One JSON record per document into a new folder named by ``run_id``; one summary row each."""
    run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    target = f"{_out(spark, out, 'audit')}/{run_id}"
    records = cut_lineage(_audit_records(IntakeRun(spark, folder)), "audit")
    writers.write_json_records(records, target)
    return records.select("document_id", "tipo", "stato_finale",
                          F.greatest(F.size("storico"), F.lit(0)).cast("int").alias("n_attempts"))


def order_intake_batch(spark: SparkSession, folder: str, out: str | None = None,
                       run_ts: str = config.DEFAULT_RUN_TS, run_id: str | None = None) -> DataFrame:
    """The whole intake: one final outcome per document, with every side output written.

    Side outputs under the output folder: ``silver_validation`` and
    ``silver_correction`` tables, the ``review_queue`` table, ERP files for
    finally VALID orders and one audit JSON record per document.
    """
    target = _out(spark, out, "intake")
    run = IntakeRun(spark, folder)
    _write_silver(run, target)
    writers.write_table(outcomes.review_queue(run.routed, run.repairs, run.max_attempts), f"{target}/review_queue")
    _write_erp(run, f"{target}/erp", run_ts)
    run_id = run_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    writers.write_json_records(_audit_records(run), f"{target}/audit/{run_id}")
    return run.outcomes


def request_outbox(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the outbox of drafted messages; return each request's delivery outcome."""
    r = routed(spark, folder)
    msgs = outbox.messages(outbox.info_outbox(r), outbox.quote_outbox(r, priced_lines(spark, folder)))
    writers.write_table(msgs, f"{_out(spark, out, 'outbox')}/messages")
    return outbox.delivery_outcomes(r, read_table(spark, folder, "delivery_receipts"))

