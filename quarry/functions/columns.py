"""Small column helpers shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_to_long(c: Column) -> Column:
    """A JSON number or digit string as long; null for anything else."""
    return F.when(F.trim(c).rlike(r"^-?[0-9]+$"), F.trim(c).try_cast("long"))


def digits_to_int(c: Column) -> Column:
    return F.when(F.trim(c).rlike(r"^-?[0-9]+$"), F.trim(c).try_cast("int"))


def topic_for(user: Column) -> Column:
    """The per-user delivery topic ``u/<id>``."""
    return F.concat(F.lit("u/"), user.cast("string"))


def label_of(fullname: Column, name: Column) -> Column:
    """Display label of a principal: full name, or the name when it has none."""
    return F.coalesce(fullname, name)


def format_millis_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.SSS`` without trailing zeros when the milliseconds are not zero."""
    ms = F.pmod(F.floor(F.unix_micros(ts) / 1000), F.lit(1000)).cast("int")
    frac = F.regexp_replace(F.lpad(ms.cast("string"), 3, "0"), "0+$", "")
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(ts.isNull(), None).when(ms == 0, base).otherwise(F.concat(base, F.lit("."), frac))
