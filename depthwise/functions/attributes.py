"""GTF attribute extraction."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def attribute_pattern(key: str, exact_key: bool = False) -> str:
    """Regular expression for the value of the last key ending in ``key``.

    The greedy ``.*`` makes the last occurrence win, and since the key only has
    to *end* in the name, ``legacy_gene_id "X";`` later on the line wins over
    ``gene_id``.  With ``exact_key`` the key must be a whole key: it starts the
    text or follows a ``;``, so ``legacy_gene_id`` no longer matches ``gene_id``.
    ``(?s)`` lets the search run across line breaks inside the text.
    """
    prefix = "(?s).*(?:^|;)\\s*" if exact_key else "(?s).*"
    return prefix + re.escape(key) + '\\s"([^"]+)";'


def extract_attribute(attributes, key: str, exact_key: bool = False) -> Column:
    """Value of an attribute in ``key "value";`` text, ``''`` when absent (never null)."""
    c = F.col(attributes) if isinstance(attributes, str) else attributes
    return F.coalesce(F.regexp_extract(c, attribute_pattern(key, exact_key), 1), F.lit(""))
