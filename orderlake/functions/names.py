"""Column-name rules for table formats that accept only plain names."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def sanitized_names(names: list[str]) -> list[str]:
    """Each character outside A-Z, a-z, 0-9 and '_' becomes '_'.

    Names that collide case-insensitively after the replacement get a
    numeric suffix (``_2``, ``_3``...), so every column keeps its own name.
    """
    out, seen = [], set()
    for name in names:
        base = re.sub(r"[^A-Za-z0-9_]", "_", name)
        candidate, k = base, 1
        while candidate.lower() in seen:
            k += 1
            candidate = f"{base}_{k}"
        seen.add(candidate.lower())
        out.append(candidate)
    return out


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` to its sanitised name in one projection."""
    return df.toDF(*sanitized_names(df.columns))
