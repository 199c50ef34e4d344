"""Business constants with their default values.

Every operator that uses one of these takes it as a parameter, so a caller can
change thresholds, rates or lineage tags without touching the code.
"""

from __future__ import annotations

# Default processing timestamp written on document fact rows and ERP files.
DEFAULT_RUN_TS = "2025-01-15 12:00:00"

# Extraction confidence below this value sends a document to human review.
CONFIDENCE_THRESHOLD = 0.80

# Token prices in US dollars per million tokens.
INPUT_RATE_PER_MILLION = "0.44"
OUTPUT_RATE_PER_MILLION = "1.76"

# Price deviation, in percent of the list price, that makes a price an error.
PRICE_ERROR_PCT = 5

# Largest allowed difference between a stated amount and quantity x price.
AMOUNT_TOLERANCE = "0.01"

# Repair attempts made on an order found INVALID.
MAX_REPAIR_ATTEMPTS = 2

# Customer name similarity (1 - edit distance / longer length) for a fuzzy match.
CUSTOMER_SIMILARITY = 0.85

# Jaccard similarity of description tokens for a product match.
PRODUCT_SIMILARITY = 0.5

# Token sets that may hold a token before it counts as common in product matching.
COMMON_TOKEN = 1000

# Code of a line whose product could not be identified.
UNMATCHED_CODE = "NON_TROVATO"

# Display value for a missing field in operator messages.
MISSING_DISPLAY = "N/D"

# Reason given to a human-review document that states none.
DEFAULT_REVIEW_REASON = "non specificato"

# Reason given to a document sent to review by the confidence gate.
LOW_CONFIDENCE_REASON = "confidenza sotto soglia"

# Request types an extraction answer may carry; anything else is passed through.
KNOWN_ROUTES = ("info", "quotazione", "ordine", "umano")
PASSTHROUGH_ROUTE = "altro"

# Legal-form words dropped from the end of a normalised company name.
LEGAL_SUFFIXES = ("srl", "spa", "snc", "sas")

# Lineage tags of fact rows built from documents and from ERP history.
DOCUMENT_ORIGIN = "Pipeline Agentica"
DOCUMENT_PIPELINE = "Agent1->Agent2->Agent3"
DOCUMENT_VERSION = "1.2"
HISTORY_ORIGIN = "Storico"
HISTORY_STATUS = "STORICO"
HISTORY_SOURCE_DOCUMENT = "Storico ERP"
HISTORY_PIPELINE = "Storico"
HISTORY_VERSION = "Pre-Pipeline"

# Lineage tags of the ERP import file.
ERP_PIPELINE = "Agent1->Agent2->Agent3->Agent2"
ERP_VERSION = "1.0"

# Operator mail defaults.
OPERATOR_ADDRESS = "operatore@example.com"
SUBJECT_PREFIX = "[Ordini]"

# Gold table names.
FACT_TABLE = "fact_ordini"
CUSTOMER_DIM_TABLE = "dim_clienti"
PRODUCT_DIM_TABLE = "dim_articoli"
DATE_DIM_TABLE = "dim_data"
