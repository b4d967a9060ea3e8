"""Text column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping inner empty tokens and dropping
    trailing ones (``"a,,b,,"`` gives ``["a", "", "b"]``); an empty text gives none."""
    quoted = re.escape(sep)
    body = F.regexp_replace(text, f"(?:{quoted})+\\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, quoted, -1))
