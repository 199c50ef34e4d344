"""Explicit schemas of the inputs and outputs.

Masters and ERP history arrive as CSV exports; reading them with these schemas
avoids an inference pass and keeps postcodes and phone numbers as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

CUSTOMER_COLUMNS = [
    "id", "ragione_sociale", "partita_iva", "indirizzo", "cap",
    "citta", "provincia", "email", "telefono",
]
CUSTOMER_SCHEMA = T.StructType([T.StructField(c, S) for c in CUSTOMER_COLUMNS])

PRODUCT_COLUMNS = ["codice", "descrizione", "categoria", "unita_misura", "prezzo_listino"]
PRODUCT_SCHEMA = T.StructType([
    T.StructField("codice", S),
    T.StructField("descrizione", S),
    T.StructField("categoria", S),
    T.StructField("unita_misura", S),
    T.StructField("prezzo_listino", T.DecimalType(14, 4)),
])

HEADER_COLUMNS = ["id_ordine", "riferimento_cliente", "id_cliente", "data_ordine"]
HEADER_SCHEMA = T.StructType([T.StructField(c, S) for c in HEADER_COLUMNS])

LINE_SCHEMA = T.StructType([
    T.StructField("id_riga", S),
    T.StructField("id_ordine", S),
    T.StructField("codice_articolo", S),
    T.StructField("descrizione_articolo", S),
    T.StructField("quantita", T.DecimalType(12, 3)),
    T.StructField("prezzo_unitario", T.DecimalType(14, 4)),
    T.StructField("importo_riga", T.DecimalType(18, 2)),
])

RAW_EXTRACTION_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("document_id", S),
    T.StructField("file_name", S),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("raw_text", S),
])

AGENT_CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("document_id", S),
    T.StructField("agente", S),
    T.StructField("tentativo", T.IntegerType()),
    T.StructField("input_tokens", T.LongType()),
    T.StructField("output_tokens", T.LongType()),
    T.StructField("called_at", T.TimestampType()),
])

#: Tables that are read with an explicit schema, from Parquet or from header CSV exports.
TABLES = {
    "customer_master": CUSTOMER_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "order_headers": HEADER_SCHEMA,
    "order_lines": LINE_SCHEMA,
    "raw_extractions": RAW_EXTRACTION_SCHEMA,
    "agent_calls": AGENT_CALL_SCHEMA,
}

FACT_COLUMNS = [
    ("Riga_ID", "string"), ("Numero_Ordine", "string"), ("Data_Ordine", "string"),
    ("Data_ID", "int"), ("Cliente_ID", "string"), ("Codice_Articolo", "string"),
    ("Descrizione_Riga", "string"), ("Quantita", "double"), ("Prezzo_Unitario", "double"),
    ("Importo_Riga", "double"), ("Stato_Validazione", "string"), ("Origine_Dati", "string"),
    ("Dati_Incompleti", "boolean"), ("Scostamento_Prezzo_Pct", "double"),
    ("Data_Elaborazione", "string"), ("Documento_Origine", "string"), ("Pipeline", "string"),
    ("Versione", "string"),
]
FACT_NAMES = [n for n, _ in FACT_COLUMNS]

# Header of the ERP import file, in file order.
ERP_COLUMNS = [
    "Numero Ordine", "Data Ordine", "Cliente ID", "Cliente", "Partita IVA",
    "Codice Articolo", "Descrizione", "Categoria", "Quantità", "UM",
    "Prezzo Unitario", "Importo Riga", "Stato Validazione", "Data Elaborazione",
    "Documento Origine", "Pipeline", "Versione",
]
