"""Writers for Gold tables, service CSV files, ERP import files and audit records."""
