"""Rows of documents whose other columns can't clash with an operator's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a struct ``row`` of all columns but the text."""
    others = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", F.struct(*others).alias("row"))


def unwrap_rows(wrapped: DataFrame, columns: list[str], text: Column | str = "text") -> DataFrame:
    """The rows as they were, with the given ``text``."""
    text = F.col(text) if isinstance(text, str) else text
    return wrapped.select(*((text if name == "text" else F.col("row").getField(name)).alias(name) for name in columns))
