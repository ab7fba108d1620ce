"""The telling line of a failure message, with its variable parts masked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from podtrail.functions.statuses import strip_text
from podtrail.schemas import STRIPPED_WHITESPACE


def message_template(message: Column) -> Column:
    """The last line that is neither blank nor indented, with quoted text and numbers masked; null for a message without text.

    ``Traceback:\\n  File "a.py", line 3\\nKeyError: 42`` gives ``KeyError: #``: indented
    lines continue the one before them, and the last message of a stack trace names the error.
    """
    lines = F.split(strip_text(message), "\n")
    white = [F.lit(c) for c in STRIPPED_WHITESPACE]
    telling = F.filter(lines, lambda line: (strip_text(line) != "") & ~F.substring(line, 1, 1).isin(*white))
    line = strip_text(F.try_element_at(telling, F.lit(-1)))
    return F.regexp_replace(F.regexp_replace(line, '"[^"]*"', '""'), "[0-9]+", "#")
