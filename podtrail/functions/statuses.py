"""Column expressions over a pod reading's container status lists.

Every expression here is a built-in Spark expression, so it runs inside the
JVM; the higher-order ones (filter, transform, exists) are evaluated once per
list and guarded so that null lists, elements, states and fields count as
"no hit" rather than turning the result null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podtrail.schemas import FATAL_WAITING_REASONS, STRIPPED_WHITESPACE, FAILED_PHASE

UNKNOWN_NAME = "<unknown>"
HIT_SEPARATOR = "; "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space the way Python's str.strip() does."""
    return F.btrim(_col(c), F.lit(STRIPPED_WHITESPACE))


def _listed(statuses: Column | str) -> Column:
    """A status list with null read as empty."""
    return F.coalesce(_col(statuses), F.array())


def _is_fatal(s: Column) -> Column:
    return F.coalesce(s["state"]["waiting"]["reason"].isin(*FATAL_WAITING_REASONS), F.lit(False))


def _fatal_text(s: Column) -> Column:
    waiting = s["state"]["waiting"]
    return F.concat(
        F.coalesce(s["name"], F.lit(UNKNOWN_NAME)),
        F.lit(" reason="),
        waiting["reason"],
        F.lit(" message="),
        F.coalesce(strip_text(waiting["message"]), F.lit("")),
    )


def has_fatal_waiting(regular: Column | str, init: Column | str) -> Column:
    """True when any container in either list waits on a fatal reason."""
    return F.exists(_listed(regular), _is_fatal) | F.exists(_listed(init), _is_fatal)


def fatal_detail(
    regular: Column | str = "container_statuses", init: Column | str = "init_container_statuses"
) -> Column:
    """Text describing every container waiting on a fatal reason, or null.

    Regular containers come first, then init containers, each in list order;
    hits read ``<name> reason=<reason> message=<stripped message>`` and are
    joined with ``"; "``.
    """
    hits = F.concat(
        F.transform(F.filter(_listed(regular), _is_fatal), _fatal_text),
        F.transform(F.filter(_listed(init), _is_fatal), _fatal_text),
    )
    return F.when(has_fatal_waiting(regular, init), F.array_join(hits, HIT_SEPARATOR))


def first_fatal(regular: Column | str = "container_statuses", init: Column | str = "init_container_statuses") -> Column:
    """The waiting state (reason, message) that :func:`fatal_detail` lists first, or null."""
    hits = F.concat(F.filter(_listed(regular), _is_fatal), F.filter(_listed(init), _is_fatal))
    return F.try_element_at(hits, F.lit(1))["state"]["waiting"]


def first_exit(regular: Column | str = "container_statuses") -> Column:
    """The terminated state (exit_code, reason, message) that :func:`exit_detail` lists first, or null."""
    return F.try_element_at(F.filter(_listed(regular), _is_exit_hit), F.lit(1))["state"]["terminated"]


def _is_exit_hit(s: Column) -> Column:
    return F.coalesce(s["state"]["terminated"]["exit_code"] != 0, F.lit(False))


def _exit_text(s: Column) -> Column:
    term = s["state"]["terminated"]
    return F.concat(
        F.coalesce(s["name"], F.lit(UNKNOWN_NAME)),
        F.lit("=exit_code:"),
        term["exit_code"].cast("string"),
        F.lit(" reason:"),
        F.coalesce(term["reason"], F.lit("")),
        F.lit(" message:"),
        F.coalesce(strip_text(term["message"]), F.lit("")),
    )


def has_nonzero_exit(regular: Column | str = "container_statuses") -> Column:
    """True when a regular container terminated with a non-null, non-zero code."""
    return F.exists(_listed(regular), _is_exit_hit)


def exit_failed(phase: Column | str = "phase", regular: Column | str = "container_statuses") -> Column:
    """A reading fails when its phase is exactly Failed or a regular container exited non-zero.

    Init containers never count; a null phase or exit code alone never fails.
    """
    return _col(phase).eqNullSafe(F.lit(FAILED_PHASE)) | has_nonzero_exit(regular)


def exit_detail(phase: Column | str = "phase", regular: Column | str = "container_statuses") -> Column:
    """Non-zero exits joined with ``"; "``; '' when failed without one, null when not failed."""
    hits = F.transform(F.filter(_listed(regular), _is_exit_hit), _exit_text)
    return F.when(exit_failed(phase, regular), F.array_join(hits, HIT_SEPARATOR))


def driver_exit_code(regular: Column | str = "container_statuses", driver: str = "spark-driver") -> Column:
    """Exit code of the first regular status named ``driver`` whose terminated state is present."""
    found = F.filter(
        _listed(regular),
        lambda s: s["name"].eqNullSafe(F.lit(driver)) & s["state"]["terminated"].isNotNull(),
    )
    return F.try_element_at(found, F.lit(1))["state"]["terminated"]["exit_code"]


def waiting_reasons(statuses: Column | str) -> Column:
    """Array of the non-null waiting reasons in a status list (null list gives empty)."""
    return F.filter(
        F.transform(_listed(statuses), lambda s: s["state"]["waiting"]["reason"]),
        lambda r: r.isNotNull(),
    )
