"""JSON text to typed columns and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def json_columns(text: Column, schema: DataType | str) -> Column:
    """Parse JSON text into a struct or map of ``schema``; unknown members are ignored."""
    return F.from_json(text, schema, {"mode": "PERMISSIVE"})


def to_json_text(col: Column, keep_nulls: bool = True) -> Column:
    """JSON text of a struct, map or array; NULL members kept as null by default."""
    return F.to_json(col, {"ignoreNullFields": str(not keep_nulls).lower()})
