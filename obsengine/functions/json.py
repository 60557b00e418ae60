"""JSON text in and out of columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_json_object(text) -> Column:
    """True when the text is one complete JSON object.

    `json_object_keys` tells an object from other JSON but reads only the
    first value. Inside an array, the text must be that array's only element,
    and the array must close where it should, so nothing can follow the object.
    """
    c = F.col(text) if isinstance(text, str) else text
    inside = F.concat(F.lit("[["), c, F.lit("],0]"))
    closes = F.try_parse_json(inside).isNotNull() & F.coalesce(F.json_array_length(inside) == 2, F.lit(False))
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1, F.lit(False))
    return F.json_object_keys(c).isNotNull() & closes & alone


def rows_to_json(df: DataFrame, column: str = "value") -> DataFrame:
    """Encode every row as JSON text in one column; null fields are omitted."""
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias(column))
