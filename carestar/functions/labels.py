"""Display labels, Y/N flags and the charge category, as Column expressions.

Concatenation uses ``F.concat``, so one NULL part makes the whole label NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestar.params import LABEL_ID_LENGTH


def cut_id(col: Column) -> Column:
    """An id as text, cut to its first 24 characters."""
    return F.substring(col.cast("string"), 1, LABEL_ID_LENGTH)


def bracket_label(name: Column, ident: Column) -> Column:
    """``name [id]``; NULL when either part is NULL."""
    return F.concat(name, F.lit(" ["), cut_id(ident), F.lit("]"))


def yes_no(flag_total: Column) -> Column:
    """'Y' when the summed 0/1 flags exceed 0, else 'N'."""
    return F.when(flag_total > 0, F.lit("Y")).otherwise(F.lit("N"))


def closed_yn(closed: Column) -> Column:
    """'Y' for closed = 1, 'N/A' for NULL, else 'N'."""
    return F.when(closed == 1, F.lit("Y")).when(closed.isNull(), F.lit("N/A")).otherwise(F.lit("N"))


def charge_category(hb_count: Column, pb_count: Column) -> Column:
    """Which billing systems carry non-zero charges; a NULL count reads as 0."""
    hb = F.coalesce(hb_count, F.lit(0)) > 0
    pb = F.coalesce(pb_count, F.lit(0)) > 0
    return (
        F.when(hb & pb, F.lit("2 - Both HB and PB"))
        .when(hb, F.lit("1 - HB Only"))
        .when(pb, F.lit("1 - PB Only"))
        .otherwise(F.lit("0 - Neither HB nor PB"))
    )


def null_as_zero_sum(a: Column, b: Column) -> Column:
    """a + b with NULL read as 0."""
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
