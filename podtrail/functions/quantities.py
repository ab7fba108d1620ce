"""Parsing of Kubernetes resource amounts such as ``500m``, ``2``, ``4Gi``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix multipliers: milli, decimal (k, M, G, T, P) and binary (Ki .. Pi) units.
SUFFIX_MULTIPLIERS = {
    "": 1.0,
    "m": 1e-3,
    "k": 1e3,
    "M": 1e6,
    "G": 1e9,
    "T": 1e12,
    "P": 1e15,
    "Ki": 1024.0,
    "Mi": 1024.0**2,
    "Gi": 1024.0**3,
    "Ti": 1024.0**4,
    "Pi": 1024.0**5,
}

_AMOUNT = r"\A([0-9]+(?:\.[0-9]*)?|\.[0-9]+)(m|k|M|G|T|P|Ki|Mi|Gi|Ti|Pi)?\z"


def parse_quantity(amount: Column | str) -> Column:
    """Amount as a double (cores or bytes), null when it is not a plain decimal with a known suffix.

    Leading and trailing ASCII spaces are removed first; suffixes are case-sensitive.
    """
    text = F.btrim(F.col(amount) if isinstance(amount, str) else amount, F.lit(" "))
    number = F.regexp_extract(text, _AMOUNT, 1)
    suffix = F.regexp_extract(text, _AMOUNT, 2)
    multiplier = F.create_map(*[x for k, v in SUFFIX_MULTIPLIERS.items() for x in (F.lit(k), F.lit(v))])
    return F.when(text.rlike(_AMOUNT), number.cast("double") * multiplier[suffix])
