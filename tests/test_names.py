from orderlake.functions.names import sanitize_columns, sanitized_names
from orderlake.sources.tables import read_silver


def test_sanitized_names_and_collisions():
    assert sanitized_names(["Numero Ordine", "Quantità", "Prezzo-Unitario", "ok_1"]) == [
        "Numero_Ordine", "Quantit_", "Prezzo_Unitario", "ok_1"]
    assert sanitized_names(["a b", "a-b", "A_B", "x"]) == ["a_b", "a_b_2", "A_B_3", "x"]


def test_sanitize_columns_keeps_rows(spark):
    df = spark.createDataFrame([(1, "x")], "`Cliente ID` int, `Città` string")
    out = sanitize_columns(df)
    assert out.columns == ["Cliente_ID", "Citt_"] and out.collect()[0][1] == "x"


def test_read_silver_from_catalog(spark):
    spark.createDataFrame([("D1", "VALID")], "document_id string, validation_status string") \
        .createOrReplaceTempView("sv_view")
    spark.createDataFrame([("D2", "MANUAL")], "document_id string, correction_status string") \
        .createOrReplaceTempView("sc_view")
    sv, sc = read_silver(spark, "sv_view", "sc_view")
    assert sv.first()["document_id"] == "D1" and sc.first()["correction_status"] == "MANUAL"
