"""Clean the codes and labels of the input tables, so that zips, hubs and vendors match, and log every correction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.sources.schemas import SCHEMAS

#: Codes written in upper case.
UPPER_CASE = {("shipments", "hub"), ("customers", "hub_code"), ("distances", "hub_code"), ("fleet", "vendor_id"), ("rate_card", "vendor_id")}
#: Labels that take their most frequent spelling.
COMMON_SPELLING = {("products", "product_type")}
_NEW = "__new_"


def text_columns(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name] if f.dataType.typeName() == "string"]


def _trimmed(column: str):
    text = F.btrim(F.col(column), F.lit(" \t\n\r"))
    return F.when(text != "", text)


def _common_spellings(df: DataFrame, column: str) -> DataFrame:
    """The most frequent spelling of each label among those equal but for case; ties go to the first in binary order."""
    spellings = df.groupBy(_trimmed(column).alias("label")).agg(F.count(F.lit(1)).alias("n")).where("label IS NOT NULL")
    best = F.min(F.struct((-F.col("n")).alias("n"), "label"))["label"]
    return spellings.groupBy(F.lower("label").alias("__folded")).agg(best.alias(_NEW + column))


def corrected(name: str, df: DataFrame) -> DataFrame:
    """``df`` with the cleaned value of each text column beside it."""
    for c in text_columns(name):
        if (name, c) in COMMON_SPELLING:
            df = df.withColumn("__folded", F.lower(_trimmed(c))).join(_common_spellings(df, c), "__folded", "left").drop("__folded")
        else:
            df = df.withColumn(_NEW + c, F.upper(_trimmed(c)) if (name, c) in UPPER_CASE else _trimmed(c))
    return df


def cleaned(name: str, df: DataFrame) -> DataFrame:
    """The table with its text columns cleaned: same rows, same columns."""
    texts = text_columns(name)
    return corrected(name, df).select(*[F.col(_NEW + c).alias(c) if c in texts else F.col(c) for c in df.columns])


def corrections(name: str, df: DataFrame) -> DataFrame:
    """Every value that cleaning changes, with its new value and the number of rows that hold it."""
    values = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(_NEW + c).alias("new_value")) for c in text_columns(name)]
    changed = F.filter(F.array(*values), lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return (
        corrected(name, df)
        .select(F.inline(changed))
        .groupBy(F.lit(name).alias("table_name"), "column_name", "old_value", "new_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
