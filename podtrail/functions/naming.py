"""Kubernetes object-name rules (RFC 1123 labels)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DNS_LABEL = r"\A[a-z0-9]([a-z0-9-]*[a-z0-9])?\z"
MAX_NAME_LENGTH = 63


def is_valid_name(value: Column | str) -> Column:
    """1 to 63 characters of a-z, 0-9 and '-', starting and ending with a letter or digit."""
    c = F.col(value) if isinstance(value, str) else value
    return F.coalesce(c.rlike(_DNS_LABEL) & (F.length(c) <= MAX_NAME_LENGTH), F.lit(False))
