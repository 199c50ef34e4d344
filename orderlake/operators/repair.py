"""Deterministic order repair and the bounded validate-and-repair loop.

A repair never touches a VALID line and never adds or removes a line. Only
errors that can be fixed without guessing are repaired: a price off list, a
wrong amount, a non-numeric price or amount, and a missing quantity that the
order notes state clearly. Any other error, or an empty line, blocks the
whole order, which is then returned unchanged.

The loop works on shrinking DataFrames: each round repairs and revalidates
only the orders still INVALID, so the work per round falls with the active
set. Each round's state is written to the session's checkpoint folder and
read back, so the plan does not grow with the number of rounds and a lost
executor never forces earlier rounds to be recomputed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import config
from orderlake.functions import jsonx
from orderlake.functions.dates import tidy_date
from orderlake.functions.numbers import plain_decimal_text
from orderlake.functions.text import collapse_spaces, is_blank, strip_ws
from orderlake.operators.validation import (LINE_COLUMNS, ORDER_COLUMNS, Validation,
                                            expected_amount, validate)
from orderlake.session import cut_lineage

FIXABLE_ERRORS = ("PRICE_MAJOR", "AMOUNT_MISMATCH")
QTY = "decimal(12,3)"
PRICE = "decimal(14,4)"
AMOUNT = "decimal(18,2)"


# ---------------------------------------------------------------- quantities

def repair_quantities(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantity of a line that has none, read from the order notes as ``<code> x <n>``.

    The code matches case-insensitively; ',' is a decimal mark. A value is
    taken only when exactly one distinct positive quantity is stated.
    """
    code = strip_ws(F.col("codice"))
    missing = lines.where(jsonx.is_json_null(F.col("quantita")) & ~is_blank(code)).select(
        "document_id", "line_number", code.alias("_code"))
    notes = orders.select("document_id", "note").where(F.col("note").isNotNull())
    quoted = F.replace(F.col("_code"), F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    pattern = F.concat(F.lit(r"(?i)\Q"), quoted, F.lit(r"\E *x *([0-9]+(?:[.,][0-9]+)?)"))
    found = F.regexp_extract_all(F.col("note"), pattern, F.lit(1))
    values = F.array_distinct(F.filter(
        F.transform(found, lambda v: F.regexp_replace(v, ",", ".").try_cast(QTY)),
        lambda q: q.isNotNull() & (q > 0)))
    return (
        missing.join(notes, "document_id")
        .withColumn("_values", values)
        .where(F.size("_values") == 1)
        .select("document_id", "line_number", F.col("_values")[0].alias("quantita"))
    )


# ---------------------------------------------------------------- correctability

def correctability(v: Validation, quantities: DataFrame) -> DataFrame:
    """For each INVALID order: can it be repaired without guessing, and if not, why not."""
    invalid = v.order_reports.where(F.col("validation_status") == "INVALID").select("document_id")
    facts = v.facts.join(quantities.select("document_id", "line_number",
                                           F.lit(True).alias("_qty_found")),
                         ["document_id", "line_number"], "left")
    qty_bad = F.col("_quantita_invalid")
    # No amount can be stated for a quantity beyond any real order.
    qty_fits = F.col("_quantita_num").isNull() & ~F.col("_quantita_large") | F.col("_quantita_num").try_cast(QTY).isNotNull()

    def blocking(x: Column) -> Column:
        fixable = (
            (x["issue"].isin(*FIXABLE_ERRORS) & qty_fits)
            | ((x["issue"] == "NUMBER_INVALID") & ~qty_bad)
            | ((x["issue"] == "QTY_MISSING") & F.coalesce(F.col("_qty_found"), F.lit(False)))
        )
        return ((x["severity"] == "ERROR") & ~fixable) | (x["issue"] == "LINE_EMPTY")

    line_block = facts.select(
        "document_id", F.transform(F.filter("_issues", blocking), lambda x: x["issue"]).alias("_b"))
    per_order = line_block.groupBy("document_id").agg(F.flatten(F.collect_list("_b")).alias("_line_b"))
    order_block = F.transform(
        F.filter("_order_issues", lambda x: (x["severity"] == "ERROR") | (x["issue"] == "LINE_EMPTY")),
        lambda x: x["issue"])
    df = (
        invalid.join(v.order_facts.select("document_id", order_block.alias("_order_b")), "document_id")
        .join(per_order, "document_id", "left")
    )
    codes = F.array_sort(F.array_distinct(F.concat(
        F.col("_order_b"), F.coalesce(F.col("_line_b"), F.array().cast("array<string>")))))
    return df.select(
        "document_id",
        (F.size(codes) == 0).alias("correggibile"),
        F.when(F.size(codes) > 0, F.array_join(codes, ", ")).alias("motivo"),
    )


# ---------------------------------------------------------------- repairs

def _text(v: Column, num: Column) -> Column:
    """A JSON value as text: numbers in plain notation, other values as given."""
    return F.when(num.isNotNull(), plain_decimal_text(num)).otherwise(F.variant_get(v, "$", "string"))


def repair_lines(v: Validation, correctable: DataFrame, quantities: DataFrame) -> DataFrame:
    """Repaired lines of correctable orders, with the new values as decimals and variants.

    Non-VALID lines of a known product get the catalog unit and list price, the
    quantity recovered from the notes when missing, and the amount
    recomputed. VALID lines are copied unchanged.
    """
    ok = correctable.where(F.col("correggibile")).select("document_id")
    facts = (
        v.facts.join(ok, "document_id", "left_semi")
        .join(quantities.select("document_id", "line_number", F.col("quantita").alias("_qty_notes")),
              ["document_id", "line_number"], "left")
    )
    fix = (F.col("_status") != "VALID") & F.col("_known")
    qty = F.when(fix, F.coalesce(F.col("_quantita_num"), F.col("_qty_notes"))).otherwise(F.col("_quantita_num"))
    price = F.when(fix, F.col("_list_price")).otherwise(F.col("_prezzo_unitario_num"))
    unit = F.when(fix, F.col("_cat_unit")).otherwise(F.col("unita"))
    df = (facts.withColumn("_new_unit", unit)
          .withColumn("_new_qty", qty.try_cast(QTY))
          .withColumn("_new_price", price.try_cast(PRICE)))
    amount = F.when(fix, expected_amount(F.col("_new_qty"), F.col("_new_price"))).otherwise(F.col("_importo_num"))
    df = df.withColumn("_new_amount", amount.try_cast(AMOUNT))
    old_texts = {
        "unita": F.col("unita"),
        "quantita": _text(F.col("quantita"), F.col("_quantita_num")),
        "prezzo_unitario": _text(F.col("prezzo_unitario"), F.col("_prezzo_unitario_num")),
        "importo": _text(F.col("importo"), F.col("_importo_num")),
    }
    new_texts = {
        "unita": F.col("_new_unit"),
        "quantita": plain_decimal_text(F.col("_new_qty")),
        "prezzo_unitario": plain_decimal_text(F.col("_new_price")),
        "importo": plain_decimal_text(F.col("_new_amount")),
    }
    changed_any = F.lit(False)
    for name in old_texts:
        df = df.withColumn(f"_old_{name}", F.when(fix, old_texts[name]))
        df = df.withColumn(f"_newt_{name}", F.when(fix, new_texts[name]))
        changed_any = changed_any | (fix & ~F.col(f"_old_{name}").eqNullSafe(F.col(f"_newt_{name}")))
    total = F.coalesce(F.sum("_new_amount").over(Window.partitionBy("document_id")), F.lit(0))
    return df.withColumn("changed", changed_any).withColumn("totale", total.try_cast(AMOUNT)).withColumn(
        "_fix", fix)


def repair_line_rows(repaired_lines: DataFrame) -> DataFrame:
    """The repaired line values in their published shape."""
    return repaired_lines.select(
        "document_id", "line_number", "codice", F.col("_new_unit").alias("unita"),
        F.col("_new_qty").alias("quantita"), F.col("_new_price").alias("prezzo_unitario"),
        F.col("_new_amount").alias("importo"), "totale", "changed")


def repair_formats(v: Validation, correctable: DataFrame) -> DataFrame:
    """Tidied date, trimmed reference and, for a certain customer match, the master name."""
    ok = correctable.where(F.col("correggibile")).select("document_id")
    o = v.order_facts.join(ok, "document_id", "left_semi")
    certain = F.col("status").isin("EXACT", "FUZZY")
    return o.select(
        "document_id",
        tidy_date(F.col("data_ordine")).alias("data_ordine"),
        collapse_spaces(F.col("riferimento_cliente")).alias("riferimento_cliente"),
        F.when(certain, strip_ws(F.col("matched_customer_name"))).otherwise(F.col("cliente_raw")).alias("cliente"),
        F.col("data_ordine").alias("_old_data_ordine"),
        F.col("riferimento_cliente").alias("_old_riferimento_cliente"),
        F.col("cliente_raw").alias("_old_cliente"),
        F.col("totale").alias("_old_totale"),
    )


def repaired_state(v: Validation, repaired_lines: DataFrame, formats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order and line rows after a repair, in the shape validation takes."""
    lines = repaired_lines.select(
        "document_id", "line_number", "descrizione_raw", "codice", "descrizione",
        F.when(F.col("_fix"), jsonx.number_variant(F.col("_new_qty"))).otherwise(F.col("quantita")).alias("quantita"),
        F.when(F.col("_fix"), F.col("_new_unit")).otherwise(F.col("unita")).alias("unita"),
        F.when(F.col("_fix"), jsonx.number_variant(F.col("_new_price"))).otherwise(
            F.col("prezzo_unitario")).alias("prezzo_unitario"),
        F.when(F.col("_fix"), jsonx.number_variant(F.col("_new_amount"))).otherwise(
            F.col("importo")).alias("importo"),
    ).select(*LINE_COLUMNS)
    totals = repaired_lines.groupBy("document_id").agg(F.first("totale").alias("_new_total"))
    orders = (
        v.orders.join(formats.select("document_id", F.col("data_ordine").alias("_d"),
                                     F.col("riferimento_cliente").alias("_r"), F.col("cliente").alias("_c")),
                      "document_id")
        .join(totals, "document_id", "left")
        .withColumn("data_ordine", F.col("_d"))
        .withColumn("riferimento_cliente", F.col("_r"))
        .withColumn("cliente_raw", F.col("_c"))
        .withColumn("totale", F.coalesce(jsonx.number_variant(F.col("_new_total")),
                                         jsonx.number_variant(F.lit(0).cast(AMOUNT))))
        .select(*ORDER_COLUMNS)
    )
    return orders, lines


def correction_log(repaired_lines: DataFrame, formats: DataFrame) -> DataFrame:
    """One row per value a repair changed: line fields, then order fields (line_number null)."""
    line_rows = []
    for name in ("unita", "quantita", "prezzo_unitario", "importo"):
        line_rows.append(repaired_lines.where(F.col("_fix")).select(
            "document_id", "line_number", F.lit(name).alias("field"),
            F.col(f"_old_{name}").alias("old_value"), F.col(f"_newt_{name}").alias("new_value")))
    totals = repaired_lines.groupBy("document_id").agg(F.first("totale").alias("_new_total"))
    f = formats.join(totals, "document_id", "left")
    old_total_num = jsonx.json_number(F.col("_old_totale"))
    order_fields = {
        "data_ordine": (F.col("_old_data_ordine"), F.col("data_ordine")),
        "riferimento_cliente": (F.col("_old_riferimento_cliente"), F.col("riferimento_cliente")),
        "cliente": (F.col("_old_cliente"), F.col("cliente")),
        "totale": (_text(F.col("_old_totale"), old_total_num),
                   plain_decimal_text(F.coalesce(F.col("_new_total"), F.lit(0).cast(AMOUNT)))),
    }
    order_rows = [
        f.select("document_id", F.lit(None).cast("int").alias("line_number"), F.lit(name).alias("field"),
                 old.alias("old_value"), new.alias("new_value"))
        for name, (old, new) in order_fields.items()
    ]
    out = line_rows[0]
    for part in line_rows[1:] + order_rows:
        out = out.unionByName(part)
    return out.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# ---------------------------------------------------------------- loop

@dataclass
class RepairOutcome:
    """Results of the validate-and-repair loop over a set of orders."""
    first: Validation
    summary: DataFrame          # document_id, first_status, final_status, attempts, correggibile, lines_final
    history: DataFrame          # document_id, tentativo, has_correction, correggibile, validation_status
    final_orders: DataFrame     # order rows after the last repair (unchanged when none)
    final_lines: DataFrame
    final_reports: DataFrame    # order reports of the last validation
    last_correctability: DataFrame  # document_id, correggibile, motivo (last decision)
    first_log: DataFrame        # correction_log of the first repair
    decisions: DataFrame        # document_id, tentativo, correggibile, motivo (every decision)


def _replace(base: DataFrame, newer: DataFrame) -> DataFrame:
    ids = newer.select("document_id").distinct()
    return base.join(ids, "document_id", "left_anti").unionByName(newer.select(*base.columns))


def validate_and_repair(orders: DataFrame, lines: DataFrame, customers_unique: DataFrame,
                        products_unique: DataFrame,
                        max_attempts: int = config.MAX_REPAIR_ATTEMPTS) -> RepairOutcome:
    """Validate; while INVALID and under ``max_attempts`` repairs, repair and revalidate.

    An order that cannot be corrected leaves the loop at once, unchanged.
    VALID and WARNING orders are never repaired.
    """
    v0 = validate(orders, lines, customers_unique, products_unique)
    reports0 = v0.order_reports
    status_cols = ["document_id", "validation_status"]
    history = reports0.select(
        "document_id", F.lit(0).alias("tentativo"), F.lit(False).alias("has_correction"),
        F.lit(None).cast("boolean").alias("correggibile"), "validation_status")
    final_orders, final_lines, final_reports = orders, lines, reports0
    attempts = reports0.select("document_id", F.lit(0).alias("attempts"))
    decisions = None
    every_decision = reports0.limit(0).select(
        "document_id", F.lit(0).alias("tentativo"), F.lit(None).cast("boolean").alias("correggibile"),
        F.lit(None).cast("string").alias("motivo"))
    first_log = None
    current = v0
    for attempt in range(1, max_attempts + 1):
        active = current.order_reports.where(F.col("validation_status") == "INVALID").select("document_id")
        if active.isEmpty():
            break
        cur = current.restrict(active)
        qty = cut_lineage(repair_quantities(cur.orders, cur.lines), "quantities")
        corr = cut_lineage(correctability(cur, qty), "correctability")
        fixed_lines = cut_lineage(repair_lines(cur, corr, qty), "repaired-lines")
        formats = cut_lineage(repair_formats(cur, corr), "repaired-formats")
        if first_log is None:
            first_log = correction_log(fixed_lines, formats)
        new_orders, new_lines = repaired_state(cur, fixed_lines, formats)
        new_orders, new_lines = cut_lineage(new_orders, "orders"), cut_lineage(new_lines, "lines")
        nv = validate(new_orders, new_lines, customers_unique, products_unique)
        new_reports = nv.order_reports
        history = history.unionByName(
            corr.join(new_reports.select(*status_cols), "document_id", "left").select(
                "document_id", F.lit(attempt).alias("tentativo"), F.lit(True).alias("has_correction"),
                "correggibile",
                F.when(F.col("correggibile"), F.col("validation_status")).alias("validation_status")))
        every_decision = every_decision.unionByName(
            corr.select("document_id", F.lit(attempt).alias("tentativo"), "correggibile", "motivo"))
        decisions = corr if decisions is None else _replace(decisions, corr)
        repaired_ids = corr.where(F.col("correggibile")).select("document_id")
        attempts = attempts.join(repaired_ids.withColumn("_inc", F.lit(1)), "document_id", "left").select(
            "document_id", (F.col("attempts") + F.coalesce(F.col("_inc"), F.lit(0))).alias("attempts"))
        final_orders = _replace(final_orders, new_orders)
        final_lines = final_lines.join(repaired_ids, "document_id", "left_anti").unionByName(new_lines)
        final_reports = _replace(final_reports, new_reports)
        current = nv
    if decisions is None:
        decisions = reports0.limit(0).select("document_id", F.lit(None).cast("boolean").alias("correggibile"),
                                             F.lit(None).cast("string").alias("motivo"))
        first_log = reports0.limit(0).select("document_id", F.lit(None).cast("int").alias("line_number"),
                                             F.lit(None).cast("string").alias("field"),
                                             F.lit(None).cast("string").alias("old_value"),
                                             F.lit(None).cast("string").alias("new_value"))
    summary = (
        reports0.select("document_id", F.col("validation_status").alias("first_status"),
                        F.col("total_lines").alias("lines_final"))
        .join(final_reports.select("document_id", F.col("validation_status").alias("final_status")), "document_id")
        .join(attempts, "document_id")
        .join(decisions.select("document_id", "correggibile"), "document_id", "left")
        .select("document_id", "first_status", "final_status", F.col("attempts").cast("int"),
                "correggibile", F.col("lines_final").cast("int"))
    )
    return RepairOutcome(v0, summary, history, final_orders, final_lines, final_reports, decisions, first_log,
                         every_decision)
