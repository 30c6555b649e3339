"""Name, reference and code rules of the ERP extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers that exclude a company name from reporting: deleted, on-hold and
# test companies.  Matched anywhere in the name, ignoring letter case.
NAME_MARKERS = ("delete", "on-hold", "prova")


def has_marker(name, marker: str) -> Column:
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(c).contains(marker.lower())


def clean_name(name="name", markers=NAME_MARKERS) -> Column:
    """True for a non-NULL name without any marker; NULL names are not clean."""
    c = F.col(name) if isinstance(name, str) else name
    cond = c.isNotNull()
    for m in markers:
        cond = cond & ~has_marker(c, m)
    return cond


def text_after(s, sep: str = ",") -> Column:
    """The substring after the first separator, or the whole string when absent."""
    c = F.col(s) if isinstance(s, str) else s
    return F.substr(c, F.instr(c, sep) + F.lit(1))


def ref_id(ref="partner_ref") -> Column:
    """Integer id of a polymorphic ``"model,id"`` reference.

    The text after the first comma, blanks ignored, read as a long; anything
    unreadable (empty, non-numeric, NULL) gives NULL so the row matches nothing.
    """
    c = F.col(ref) if isinstance(ref, str) else ref
    return F.trim(text_after(c)).try_cast("bigint")
