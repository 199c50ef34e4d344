"""Purchase-order intake and order analytics on Spark.

The package turns extraction answers for inbound purchase documents and
historical ERP extracts into validated orders, repair histories, a star schema
and the measures built on it. Every operator is a DataFrame-to-DataFrame
function; the ``plans`` modules bind the operators to tables in a folder.
"""

__all__ = ["config"]
