"""User functions over visit columns, vectorised with Arrow (pandas UDFs).

They are pickled by value, so Python workers never need to import this
package: results do not depend on the process or folder a job runs from.
The native equivalents (``F.when``, arithmetic) are preferred in built-in
jobs; these show the user-function path.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ages up to and including this bound are 'young'.
YOUNG_MAX_AGE = 30


@F.pandas_udf(T.StringType())
def age_group(age: pd.Series) -> pd.Series:
    """'young' when age <= 30, else 'senior'; null stays null."""
    return pd.Series(np.where(age.isna(), None, np.where(age <= YOUNG_MAX_AGE, "young", "senior")), index=age.index, dtype=object)


@F.pandas_udf(T.IntegerType())
def years_left(age: pd.Series) -> pd.Series:
    """100 - age."""
    return (100 - age).astype("Int32")


@F.pandas_udf(T.DoubleType())
def times(a: pd.Series, b: pd.Series) -> pd.Series:
    """a * b as double."""
    return a.astype("float64") * b.astype("float64")


def on_lists(function: Callable[[list], object], returns: str) -> Callable[[Column], Column]:
    """A column function that applies a user's function to each row's list; null lists give null.

    ``returns`` is the type of one result. Explode an array to get many rows from one.
    """
    @F.pandas_udf(returns)
    def compute(lists: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else function(list(v)) for v in lists], index=lists.index, dtype=object)
    return compute


def runs_without(words: list[str], least: int = 2) -> Callable[[list[str]], list[str]]:
    """A function from tokens to their longest runs of ``least`` or more tokens that are none of ``words``."""
    left_out = {w.lower() for w in words}

    def runs(tokens: list[str]) -> list[str]:
        groups = (list(run) for stop, run in groupby(tokens, left_out.__contains__) if not stop)
        return [" ".join(run) for run in groups if len(run) >= least]
    return runs
