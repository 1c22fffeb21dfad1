"""Small helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: str) -> Column:
    """Whether a vector is there, isn't empty and has neither null nor non-finite components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of doubles."""
    return np.stack(vectors.tolist()).astype(np.float64) if len(vectors) else np.empty((0, 0))
