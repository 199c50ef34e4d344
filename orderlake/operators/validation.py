"""Order validation: issues, line reports, order status and the nested report.

An order is held as two DataFrames, so that validation can run again on a
repaired order without re-parsing JSON:

* order rows: ``document_id, file_name, tipo, confidenza, cliente_raw,
  riferimento_cliente, data_ordine, partita_iva, note, totale (variant),
  n_lines, fonte``
* line rows: ``document_id, line_number, descrizione_raw, codice,
  descrizione, quantita (variant), unita, prezzo_unitario (variant),
  importo (variant)``

All line rules are evaluated in one projection over the line rows joined once
with the catalog: each line gets an array of its issues. All order rules are
evaluated in one projection over the order rows joined with the customer
match. Reports aggregate those arrays per order, so a validation costs one
pass over the lines and one shuffle by document, whatever the number of rules.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions import jsonx
from orderlake.functions.dates import iso_date
from orderlake.functions.text import is_blank, strip_ws
from orderlake.operators.matching import answer_lines, resolve_customers
from orderlake.session import cut_lineage

NUMERIC_FIELDS = ["quantita", "prezzo_unitario", "importo"]
LINE_COLUMNS = ["document_id", "line_number", "descrizione_raw", "codice", "descrizione",
                "quantita", "unita", "prezzo_unitario", "importo"]
ORDER_COLUMNS = ["document_id", "file_name", "tipo", "confidenza", "cliente_raw",
                 "riferimento_cliente", "data_ordine", "partita_iva", "note", "totale",
                 "n_lines", "fonte"]
ISSUE_TYPE = "array<struct<issue:string,severity:string>>"


# ---------------------------------------------------------------- order state

def order_state(routed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order and line rows of documents routed 'ordine', from their parsed answers."""
    orders = routed.where(F.col("route") == "ordine")
    righe = F.try_variant_get(F.col("_obj"), "$.righe", "array<variant>")
    order_rows = orders.select(
        "document_id", "file_name", "tipo", "confidenza", "cliente_raw", "riferimento_cliente",
        "data_ordine", "partita_iva", "note",
        jsonx.field(F.col("_obj"), "totale").alias("totale"),
        F.greatest(F.size(righe), F.lit(0)).cast("int").alias("n_lines"),
        "fonte",
    )
    line_rows = answer_lines(orders)
    return order_rows, line_rows


def _blank_value(v: Column) -> Column:
    return jsonx.is_json_null(v) | is_blank(F.variant_get(v, "$", "string"))


def _unit_key(c: Column) -> Column:
    t = F.lower(strip_ws(c))
    return F.when(t != "", t)


def expected_amount(qty: Column, price: Column) -> Column:
    """quantity x price rounded half away from zero to 2 decimals."""
    return F.round(qty * price, 2)


def large_amount_differs(qty: Column, price: Column, amount: Column, tolerance: str) -> Column:
    """The amount rule for JSON numbers of which one is too large for the usual decimals.

    It is exact up to 32 digits before the point, and good to 15 digits beyond.
    """
    q, p, a = (jsonx.json_number(v, jsonx.LARGE_NUMBER) for v in (qty, price, amount))
    exact = F.try_subtract(a, F.round(F.try_multiply(q, p), 2))
    q, p, a = (jsonx.json_number(v, "double") for v in (qty, price, amount))
    return F.coalesce(F.abs(exact) > F.lit(tolerance).cast("decimal(10,4)"), F.abs(a - q * p) > F.abs(a) * 1e-15)


def price_issue(price: Column, list_price: Column, error_pct: int = config.PRICE_ERROR_PCT) -> Column:
    """None when equal to list, PRICE_MINOR under the error percentage, else PRICE_MAJOR."""
    return (F.when(price == list_price, F.lit(None).cast("string"))
            .when(F.abs(price - list_price) * 100 < list_price * error_pct, F.lit("PRICE_MINOR"))
            .otherwise(F.lit("PRICE_MAJOR")))


def _issues_array(cands: list[tuple[Column, Column, Column]]) -> Column:
    arr = F.array(*[F.when(cond, F.struct(code.alias("issue"), sev.alias("severity")))
                    for cond, code, sev in cands])
    return F.filter(arr, lambda x: x.isNotNull())


def line_facts(lines: DataFrame, products_unique: DataFrame,
               tolerance: str = config.AMOUNT_TOLERANCE,
               error_pct: int = config.PRICE_ERROR_PCT) -> DataFrame:
    """Line rows with derived values and the array of their issues (``_issues``)."""
    cat = products_unique.select(
        F.col("codice").alias("_cat_code"), F.col("unita_misura").alias("_cat_unit"),
        F.col("prezzo_listino").alias("_list_price"), F.col("descrizione").alias("_cat_desc"))
    empty = (
        is_blank(F.col("descrizione_raw")) & is_blank(F.col("codice")) & is_blank(F.col("descrizione"))
        & is_blank(F.col("unita")) & _blank_value(F.col("quantita"))
        & _blank_value(F.col("prezzo_unitario")) & _blank_value(F.col("importo"))
    )
    df = (
        lines.withColumn("_empty", empty)
        .withColumn("_code_t", strip_ws(F.col("codice")))
        .join(cat, (F.col("_code_t") == F.col("_cat_code")) & (F.col("_code_t") != config.UNMATCHED_CODE),
              "left")
        .withColumn("_known", F.col("_cat_code").isNotNull())
    )
    for f in NUMERIC_FIELDS:
        df = (df.withColumn(f"_{f}_num", jsonx.json_number(F.col(f)))
              .withColumn(f"_{f}_large", jsonx.is_large(F.col(f)))
              .withColumn(f"_{f}_present", ~jsonx.is_json_null(F.col(f)))
              .withColumn(f"_{f}_invalid", ~jsonx.is_json_null(F.col(f)) & ~jsonx.is_number(F.col(f))))
    # A later line repeating an earlier line's known code and quantity; the
    # window holds one order's lines, which all came from one answer text.
    df = df.withColumn("_quantita_key", jsonx.number_key(F.col("quantita")))
    keyed = F.col("_known") & F.col("_quantita_key").isNotNull()
    first = F.min(F.when(keyed, F.col("line_number"))).over(
        Window.partitionBy("document_id", "_code_t", "_quantita_key"))
    df = df.withColumn("_dup", keyed & (F.col("line_number") > first)).drop("_quantita_key")

    q, p, a = F.col("_quantita_num"), F.col("_prezzo_unitario_num"), F.col("_importo_num")
    not_empty = ~F.col("_empty")
    invalid = F.lit(False)
    for f in NUMERIC_FIELDS:
        invalid = invalid | F.col(f"_{f}_invalid")
    all_numbers, some_large = F.lit(True), F.lit(False)
    for f in NUMERIC_FIELDS:
        all_numbers = all_numbers & F.col(f"_{f}_present") & ~F.col(f"_{f}_invalid")
        some_large = some_large | F.col(f"_{f}_large")
    mismatch = all_numbers & F.when(some_large, large_amount_differs(
        F.col("quantita"), F.col("prezzo_unitario"), F.col("importo"), tolerance)).otherwise(
        F.abs(a - expected_amount(q, p)) > F.lit(tolerance).cast("decimal(10,4)"))
    doc_u, cat_u = _unit_key(F.col("unita")), _unit_key(F.col("_cat_unit"))
    # A list price is far smaller than a large number.
    pissue = F.when(F.col("_prezzo_unitario_large"), F.lit("PRICE_MAJOR")).when(
        p.isNotNull(), price_issue(p, F.col("_list_price"), error_pct))
    lit = F.lit
    cands = [
        (not_empty & ~is_blank(F.col("_code_t")) & ~F.col("_known"), lit("PRODUCT_UNKNOWN"), lit("ERROR")),
        (not_empty & is_blank(F.col("codice")), lit("PRODUCT_MISSING"), lit("ERROR")),
        (F.col("_known") & (doc_u.isNull() | ~doc_u.eqNullSafe(cat_u)), lit("UNIT_MISMATCH"), lit("WARNING")),
        (not_empty & ~F.col("_quantita_present"), lit("QTY_MISSING"), lit("ERROR")),
        (not_empty & invalid, lit("NUMBER_INVALID"), lit("ERROR")),
        (not_empty & (jsonx.json_number(F.col("quantita"), "double") <= 0), lit("QTY_INVALID"), lit("ERROR")),
        (not_empty & mismatch, lit("AMOUNT_MISMATCH"), lit("ERROR")),
        (F.col("_known") & pissue.isNotNull(), pissue,
         F.when(pissue == "PRICE_MINOR", lit("WARNING")).otherwise(lit("ERROR"))),
        (F.col("_empty"), lit("LINE_EMPTY"), lit("WARNING")),
        (F.col("_dup"), lit("LINE_DUPLICATE"), lit("WARNING")),
    ]
    df = df.withColumn("_issues", _issues_array(cands))
    codes = F.transform(F.col("_issues"), lambda x: x["issue"])
    sevs = F.transform(F.col("_issues"), lambda x: x["severity"])
    status = (F.when(F.array_contains(sevs, "ERROR"), lit("ERROR"))
              .when(F.array_contains(sevs, "WARNING"), lit("WARNING")).otherwise(lit("VALID")))
    return (df.withColumn("_status", status)
            .withColumn("_codes", F.array_sort(F.array_distinct(codes))))


def _vat(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"\s+", ""))


def stated_issues(orders: DataFrame) -> DataFrame:
    """Order rows with the issues that their own fields show, without looking at the masters."""
    return orders.withColumn("_order_issues", _issues_array([
        (is_blank(F.col("cliente_raw")), F.lit("CUSTOMER_MISSING"), F.lit("ERROR")),
        (iso_date(F.col("data_ordine")).isNull(), F.lit("DATE_INVALID"), F.lit("WARNING")),
        (F.col("n_lines") == 0, F.lit("LINE_EMPTY"), F.lit("WARNING")),
    ]))


def order_facts(orders: DataFrame, customers: DataFrame, customers_unique: DataFrame) -> DataFrame:
    """Order rows with the customer match, VAT comparison and the array of order-level issues."""
    master = customers_unique.select(F.col("id").alias("_vat_id"), F.col("partita_iva").alias("_master_vat"))
    df = (
        stated_issues(orders).withColumnRenamed("_order_issues", "_stated").join(customers, "document_id", "left")
        .join(master, F.col("matched_customer_id") == F.col("_vat_id"), "left")
    )
    resolved = F.col("status").isin("EXACT", "FUZZY")
    vat_checked = resolved & ~is_blank(F.col("partita_iva")) & F.col("_master_vat").isNotNull()
    df = (df.withColumn("_vat_checked", vat_checked)
          .withColumn("_vat_doc", _vat(F.col("partita_iva")))
          .withColumn("_vat_master", _vat(F.col("_master_vat"))))
    lit = F.lit
    cands = [
        (F.col("status") == "UNKNOWN", lit("CUSTOMER_UNKNOWN"), lit("ERROR")),
        (F.col("status") == "FUZZY", lit("CUSTOMER_FUZZY"), lit("INFO")),
        (F.col("_vat_checked") & (F.col("_vat_doc") != F.col("_vat_master")), lit("VAT_MISMATCH"), lit("ERROR")),
    ]
    return df.withColumn("_order_issues", F.concat("_stated", _issues_array(cands))).drop("_stated")


# ---------------------------------------------------------------- checks

def _line_issue_rows(facts: DataFrame, codes: list[str]) -> DataFrame:
    rows = facts.select("document_id", "line_number", F.explode("_issues").alias("_i"))
    return rows.where(F.col("_i.issue").isin(*codes)).select(
        "document_id", "line_number", F.col("_i.issue").alias("issue"), F.col("_i.severity").alias("severity"))


def _order_issue_rows(ofacts: DataFrame, codes: list[str]) -> DataFrame:
    rows = ofacts.select("document_id", F.explode("_order_issues").alias("_i"))
    return rows.where(F.col("_i.issue").isin(*codes)).select(
        "document_id", F.lit(None).cast("int").alias("line_number"),
        F.col("_i.issue").alias("issue"), F.col("_i.severity").alias("severity"))


def check_products(facts: DataFrame) -> DataFrame:
    """Non-empty lines with a non-blank code that is not in the catalog."""
    rows = facts.where(F.exists("_issues", lambda x: x["issue"] == "PRODUCT_UNKNOWN"))
    return rows.select("document_id", "line_number", "codice",
                       F.lit("PRODUCT_UNKNOWN").alias("issue"), F.lit("ERROR").alias("severity"))


def check_units(facts: DataFrame) -> DataFrame:
    """Known-product lines whose unit is blank or differs from the catalog's (case-insensitive)."""
    rows = facts.where(F.exists("_issues", lambda x: x["issue"] == "UNIT_MISMATCH"))
    return rows.select("document_id", "line_number", F.col("unita").alias("unit_document"),
                       F.col("_cat_unit").alias("unit_catalog"), F.lit("UNIT_MISMATCH").alias("issue"),
                       F.lit("WARNING").alias("severity"))


def check_numbers(facts: DataFrame) -> DataFrame:
    """Missing, non-numeric or non-positive quantities, non-numeric numbers and wrong amounts."""
    return _line_issue_rows(facts, ["QTY_MISSING", "NUMBER_INVALID", "QTY_INVALID", "AMOUNT_MISMATCH"])


def check_prices(facts: DataFrame) -> DataFrame:
    """Known-product lines with a numeric price that differs from the list price."""
    rows = facts.select("*", F.explode("_issues").alias("_i")).where(
        F.col("_i.issue").isin("PRICE_MINOR", "PRICE_MAJOR"))
    return rows.select("document_id", "line_number",
                       F.col("_prezzo_unitario_num").try_cast("decimal(14,4)").alias("price_received"),
                       F.col("_list_price").alias("price_expected"),
                       F.col("_i.issue").alias("issue"), F.col("_i.severity").alias("severity"))


def check_required(ofacts: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders without a customer name; non-empty lines without a product code."""
    return _order_issue_rows(ofacts, ["CUSTOMER_MISSING"]).unionByName(
        _line_issue_rows(facts, ["PRODUCT_MISSING"]))


def check_line_duplicates(ofacts: DataFrame, facts: DataFrame) -> DataFrame:
    """Empty orders and lines, and later lines repeating an earlier line's known code and quantity."""
    return _order_issue_rows(ofacts, ["LINE_EMPTY"]).unionByName(
        _line_issue_rows(facts, ["LINE_EMPTY", "LINE_DUPLICATE"]))


def check_dates(ofacts: DataFrame) -> DataFrame:
    """Orders whose date is missing or not a real yyyy-MM-dd date."""
    rows = ofacts.where(F.exists("_order_issues", lambda x: x["issue"] == "DATE_INVALID"))
    return rows.select("document_id", "data_ordine", F.lit("DATE_INVALID").alias("issue"),
                       F.lit("WARNING").alias("severity"))


def check_vat(ofacts: DataFrame) -> DataFrame:
    """Resolved orders stating a VAT number, compared with the matched customer's."""
    rows = ofacts.where(F.col("_vat_checked"))
    return rows.select("document_id", F.col("_vat_doc").alias("vat_document"),
                       F.col("_vat_master").alias("vat_master"),
                       F.when(F.col("_vat_doc") != F.col("_vat_master"), F.lit("VAT_MISMATCH")).alias("issue"))


# ---------------------------------------------------------------- reports

class Validation:
    """Lazy results of validating one order state.

    Line facts, order facts and order reports are each read by several
    consumers (reports, checks, the repair loop), so they are written once to
    the shared checkpoint folder when first needed; everything else stays a
    lazy plan over them.
    """

    def __init__(self, orders: DataFrame, lines: DataFrame, customers_unique: DataFrame,
                 products_unique: DataFrame, min_similarity: float = config.CUSTOMER_SIMILARITY,
                 materialize: bool = True):
        self.orders = orders
        self.lines = lines
        self.customers_unique = customers_unique
        self.products_unique = products_unique
        self.min_similarity = min_similarity
        self.materialize = materialize

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return cut_lineage(df, name) if self.materialize else df

    @cached_property
    def facts(self) -> DataFrame:
        return self._keep(line_facts(self.lines, self.products_unique), "line-facts")

    @cached_property
    def customers(self) -> DataFrame:
        return resolve_customers(self.orders.select("document_id", "cliente_raw"), self.customers_unique,
                                 self.min_similarity)

    @cached_property
    def order_facts(self) -> DataFrame:
        return self._keep(order_facts(self.orders, self.customers, self.customers_unique), "order-facts")

    @cached_property
    def line_reports(self) -> DataFrame:
        return self.facts.select(
            "document_id", "line_number", F.col("_status").alias("status"),
            F.col("codice").alias("product_code"),
            F.when(F.col("_known"), F.col("_code_t")).alias("matched_product_code"),
            F.when(F.col("_known"), F.col("_cat_desc")).alias("matched_product_description"),
            F.col("_list_price").alias("price_expected"),
            F.col("_prezzo_unitario_num").try_cast("decimal(14,4)").alias("price_received"),
            F.col("_codes").alias("issues"),
        )

    @cached_property
    def order_reports(self) -> DataFrame:
        return self._keep(_order_reports(self.order_facts, self.facts), "order-reports")

    def restrict(self, ids: DataFrame) -> "Validation":
        """The same validation limited to the documents in ``ids``."""
        out = Validation(self.orders.join(ids, "document_id", "left_semi"),
                         self.lines.join(ids, "document_id", "left_semi"),
                         self.customers_unique, self.products_unique, self.min_similarity,
                         self.materialize)
        for name in ("facts", "customers", "order_facts", "order_reports"):
            out.__dict__[name] = getattr(self, name).join(ids, "document_id", "left_semi")
        return out


def validate(orders: DataFrame, lines: DataFrame, customers_unique: DataFrame,
             products_unique: DataFrame, min_similarity: float = config.CUSTOMER_SIMILARITY,
             materialize: bool = True) -> Validation:
    """Validate an order state; results are computed when first read."""
    return Validation(orders, lines, customers_unique, products_unique, min_similarity, materialize)


def _labels(issues: Column, severity: str, prefix: Column | None) -> Column:
    picked = F.filter(issues, lambda x: x["severity"] == severity)
    if prefix is None:
        return F.transform(picked, lambda x: x["issue"])
    return F.transform(picked, lambda x: F.concat(prefix, x["issue"]))


def _order_reports(ofacts: DataFrame, facts: DataFrame) -> DataFrame:
    prefix = F.concat(F.lit("L"), F.col("line_number").cast("string"), F.lit(":"))
    line_struct = F.struct(
        F.col("line_number"), F.col("_status").alias("status"), F.col("codice").alias("product_code"),
        F.when(F.col("_known"), F.col("_code_t")).alias("matched_product_code"),
        F.when(F.col("_known"), F.col("_cat_desc")).alias("matched_product_description"),
        F.col("_list_price").alias("price_expected"),
        F.col("_prezzo_unitario_num").try_cast("decimal(14,4)").alias("price_received"),
        F.col("_codes").alias("issues"))
    per_lines = facts.groupBy("document_id").agg(
        F.count_if(F.col("_status") == "VALID").alias("valid_lines"),
        F.count_if(F.col("_status") == "WARNING").alias("warning_lines"),
        F.count_if(F.col("_status") == "ERROR").alias("error_lines"),
        F.flatten(F.collect_list(_labels(F.col("_issues"), "ERROR", prefix))).alias("_line_errors"),
        F.flatten(F.collect_list(_labels(F.col("_issues"), "WARNING", prefix))).alias("_line_warnings"),
        F.array_sort(F.collect_list(line_struct)).alias("line_validations"),
    )
    empty = F.array().cast("array<string>")
    df = ofacts.join(per_lines.hint("merge"), "document_id", "left")  # as texts, they would pass through the driver
    errors = F.array_sort(F.concat(_labels(F.col("_order_issues"), "ERROR", None),
                                   F.coalesce(F.col("_line_errors"), empty)))
    warnings = F.array_sort(F.concat(_labels(F.col("_order_issues"), "WARNING", None),
                                     F.coalesce(F.col("_line_warnings"), empty)))
    df = df.withColumn("blocking_issues", errors).withColumn("review_required", warnings)
    n_err, n_warn = F.size("blocking_issues"), F.size("review_required")
    status = F.when(n_err > 0, F.lit("INVALID")).when(n_warn > 0, F.lit("WARNING")).otherwise(F.lit("VALID"))
    action = F.when(n_err > 0, F.lit("REJECT")).when(n_warn > 0, F.lit("HUMAN_REVIEW")).otherwise(
        F.lit("AUTO_PROCESS"))
    out = df.select(
        "document_id",
        status.alias("validation_status"),
        action.alias("recommended_action"),
        F.col("status").alias("customer_status"),
        "matched_customer_id", "matched_customer_name", F.col("confidence").alias("customer_confidence"),
        _labels(F.col("_order_issues"), "INFO", None).alias("_customer_info"),
        n_err.cast("bigint").alias("n_errors"),
        n_warn.cast("bigint").alias("n_warnings"),
        F.col("n_lines").cast("int").alias("total_lines"),
        F.coalesce(F.col("valid_lines"), F.lit(0)).cast("int").alias("valid_lines"),
        F.coalesce(F.col("warning_lines"), F.lit(0)).cast("int").alias("warning_lines"),
        F.coalesce(F.col("error_lines"), F.lit(0)).cast("int").alias("error_lines"),
        n_warn.cast("int").alias("total_warnings"),
        n_err.cast("int").alias("total_errors"),
        "blocking_issues", "review_required",
        F.coalesce(F.col("line_validations"),
                   F.array().cast(per_lines.schema["line_validations"].dataType)).alias("line_validations"),
    )
    report = F.struct(
        F.col("validation_status"),
        F.struct(F.col("customer_status").alias("status"), "matched_customer_id", "matched_customer_name",
                 F.col("customer_confidence").alias("confidence"),
                 F.col("_customer_info").alias("issues")).alias("customer_validation"),
        F.col("line_validations"),
        F.col("review_required").alias("warnings"),
        F.col("blocking_issues").alias("errors"),
        F.struct("total_lines", "valid_lines", "warning_lines", "error_lines", "total_warnings",
                 "total_errors", "blocking_issues", "review_required", "recommended_action",
                 F.lit(None).cast("string").alias("notes")).alias("summary"),
    )
    return out.withColumn("report_json", F.to_json(report, {"ignoreNullFields": "false"}))


REPORT_COLUMNS = [
    "document_id", "validation_status", "recommended_action", "matched_customer_id", "total_lines",
    "valid_lines", "warning_lines", "error_lines", "total_warnings", "total_errors",
    "blocking_issues", "review_required", "report_json",
]
