"""Text clean-up expressions shared by the jobs."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# The seven payment channels of the core-banking feed, in their canonical spelling.
CHANNELS = ("card_pos", "card_online", "transfer", "direct_debit", "atm", "fee", "interest")
CARD_CHANNELS = ("card_pos", "card_online")


def norm_lower(c: str | Column) -> Column:
    """``lower(trim(c))``: how channel names and statuses are compared."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def norm_upper(c: str | Column) -> Column:
    """``upper(trim(c))``: how currency and country codes are compared."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def channel(c: str | Column = "channel") -> Column:
    return norm_lower(c)


def is_card(c: str | Column = "channel") -> Column:
    return channel(c).isin(*CARD_CHANNELS)


def is_eur(c: str | Column = "currency") -> Column:
    return norm_upper(c) == F.lit("EUR")


def _fold_name(s: str | None) -> str | None:
    if s is None:
        return None
    s = unicodedata.normalize("NFKC", s)
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch))
    return " ".join(s.lower().split())


# Ship this module's Python helpers to executors by value, so the UDF runs on workers
# where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Name key for matching: NFKC, accents removed, lower case, white space collapsed.

    Spark has no Unicode normalization function, so this one step runs as a vectorized
    pandas UDF; everything around it stays in the JVM.
    """
    return names.map(_fold_name)
