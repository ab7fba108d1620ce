"""Column expressions that build, hash and render pod label maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podtrail.schemas import (
    APPLICATION_NAME_LABEL,
    DRIVER_ROLE,
    NAMESPACE_LABEL,
    POD_ID_LABEL,
    ROLE_LABEL,
)

# Namespace of name-based UUIDs for DNS names (RFC 4122, appendix C), as hex.
UUID_DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_labels(
    application_name: Column | str, namespace: Column | str, user_labels: Column | str
) -> Column:
    """The three default driver labels overlaid with the user's labels (user wins).

    ``map_concat`` rejects duplicate keys, so defaults the user overrides are
    dropped before the merge. A null user map counts as empty.
    """
    defaults = F.create_map(
        F.lit(APPLICATION_NAME_LABEL), _col(application_name),
        F.lit(NAMESPACE_LABEL), _col(namespace),
        F.lit(ROLE_LABEL), F.lit(DRIVER_ROLE),
    )
    user = F.coalesce(_col(user_labels), F.create_map().cast("map<string,string>"))
    kept = F.map_filter(defaults, lambda k, v: ~F.array_contains(F.map_keys(user), k))
    return F.map_concat(kept, user)


def _sorted_entries(labels: Column) -> Column:
    # Keys are unique, so sorting the (key, value) entries sorts by key in
    # code-point order (Spark compares strings by their UTF-8 bytes).
    return F.array_sort(F.map_entries(labels))


def fingerprint_text(labels: Column | str) -> Column:
    """The text that is hashed: ``key-value`` for each label, sorted by key, no separator."""
    return F.array_join(
        F.transform(_sorted_entries(_col(labels)), lambda e: F.concat(e["key"], F.lit("-"), e["value"])),
        "",
    )


def fingerprint(labels: Column | str) -> Column:
    """First 8 hex digits of the name-based (SHA-1, version 5) UUID of the label text.

    The version and variant bits of a UUID sit after its first 8 digits, so the
    prefix equals the first 8 hex digits of SHA-1(namespace bytes + UTF-8 text).
    """
    data = F.concat(F.unhex(F.lit(UUID_DNS_NAMESPACE_HEX)), F.encode(fingerprint_text(labels), "UTF-8"))
    return F.substring(F.sha1(data), 1, 8)


def with_pod_id(labels: Column | str, pod_id: Column) -> Column:
    """Labels with the pod id label set to ``pod_id``, replacing any value it had."""
    kept = F.map_filter(_col(labels), lambda k, v: k != F.lit(POD_ID_LABEL))
    return F.map_concat(kept, F.create_map(F.lit(POD_ID_LABEL), pod_id))


def selector(labels: Column | str) -> Column:
    """``key=value`` pairs sorted by key and joined with ','."""
    return F.array_join(
        F.transform(_sorted_entries(_col(labels)), lambda e: F.concat(e["key"], F.lit("="), e["value"])),
        ",",
    )
