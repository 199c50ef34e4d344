"""Files written for other systems, compared with the rows they were made from."""

import csv
import os

from orderlake import schemas
from orderlake.operators import outcomes
from orderlake.plans import exports


def test_erp_files_carry_their_names_and_rows(spark, data_root, scratch):
    folder, stamp = f"{data_root}/sf0.001", "2025-03-04 05:06:07"
    listed = exports.erp_file_export(spark, folder, f"{scratch}/erp", stamp).collect()
    assert listed and sorted(r["file_name"] for r in listed) == sorted(os.listdir(f"{scratch}/erp"))
    run = exports.IntakeRun(spark, folder)
    valid = {r["document_id"] for r in run.repairs.summary.collect() if r["final_status"] == "VALID"}
    rows = outcomes.erp_rows(run.repairs, run.customers, run.products, stamp).collect()
    assert {r["document_id"] for r in rows} <= valid and sum(r["line_count"] for r in listed) == len(rows)
    for r in listed:
        assert r["file_name"] == f"ERP_ORDINE_{r['numero_ordine']}_20250304_050607.csv"
        with open(f"{scratch}/erp/{r['file_name']}", encoding="utf-8-sig", newline="") as file:
            header, *lines = csv.reader(file, delimiter=";")
        own = sorted((x for x in rows if x["Numero Ordine"] == r["numero_ordine"]),
                     key=lambda x: (x["document_id"], x["line_number"]))
        assert header == schemas.ERP_COLUMNS and len(lines) == r["line_count"] == len(own)
        at = header.index("Codice Articolo")
        assert [line[at] for line in lines] == [x["Codice Articolo"] or "" for x in own]
