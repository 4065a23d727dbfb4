"""Small helpers for Arrow-batched functions over text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_udf(make: Callable[[], Callable[[str | None], object]], returns: T.DataType | str) -> Callable[[Column], Column]:
    """A column function from a text column to ``returns``.

    ``make`` runs once per task and returns the function applied to each text
    (null texts reach it as None); what is costly to build, such as an
    automaton or an index, is built there.
    """

    def batches(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = make()
        for texts in series:
            yield pd.Series([one(t) if isinstance(t, str) else one(None) for t in texts], dtype=object)

    return F.pandas_udf(batches, returns)
