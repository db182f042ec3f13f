"""Steps that the text operators share: written tables, text keys and word patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.session import run_folder
from terrace.sources.tables import read_table

#: The ASCII white space that separates words.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread of files, and
    columns such as row numbers keep the values that were written.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """16 bytes that stand for a whole text; NULL stays NULL."""
    return F.unhex(F.md5(text))


def group_key(value: Column) -> Column:
    """A join key for a nullable string: NULL is one more group."""
    return F.coalesce(F.concat(F.lit("="), value), F.lit(""))


def n_words(text: Column) -> Column:
    """Words of the whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
