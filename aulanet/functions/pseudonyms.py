"""Lasting pseudonyms for ids."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(column: str, key: bytes) -> Column:
    """A pseudonym of 32 hex digits for each text (HMAC-SHA-256); NULL stays NULL.

    The same key gives the same pseudonyms.  Nobody can try out ids without it, so it should be long and
    random.  It is part of a Python function and not of the query's text: built-in functions would
    show it in plans and event logs.
    """

    def named(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: hmac.digest(key, x.encode(), "sha256").hex()[:32], na_action="ignore")

    return F.pandas_udf(named, "string")(column)
