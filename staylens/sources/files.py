"""Delimited and Parquet folders.

CSV options are set for an exact round trip: quotes are escaped by doubling,
leading and trailing spaces are kept, NULL is written as an empty field and
the empty string as "" (and read back apart), and records may span lines
(``multiLine``) because text fields hold line breaks.  Reading always takes an explicit schema, so no
extra pass infers types.

``append_csv_checked`` refuses to add rows whose columns differ from those
already in a folder: the check runs before anything is written, so a refused
append leaves the folder as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class ColumnMismatchError(ValueError):
    """An append whose columns differ from the folder's."""


def _csv_options(sep: str, header: bool) -> dict[str, str]:
    return {
        "sep": sep,
        "header": str(header).lower(),
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "emptyValue": '""',
        "encoding": "UTF-8",
        "lineSep": "\n",
    }


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**_csv_options(sep, header)).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType | str,
                   sep: str = ",", header: bool = True) -> DataFrame:
    options = _csv_options(sep, header)
    # An unquoted empty field reads as ``nullValue`` and a quoted empty field
    # ("") as ``emptyValue``; Spark then turns any value equal to ``nullValue``
    # into NULL.  A NUL character as the null token keeps '' and NULL apart.
    options.update({"multiLine": "true", "nullValue": "\u0000", "emptyValue": "",
                    "mode": "FAILFAST"})
    return spark.read.schema(schema).options(**options).csv(path)


def _folder_has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    return any(not s.getPath().getName().startswith(("_", "."))
               for s in fs.listStatus(hadoop_path))


def folder_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str] | None:
    """Column names in the header of a CSV folder, or None when it holds no data yet."""
    if not _folder_has_data(spark, path):
        return None
    return spark.read.options(sep=sep, header="true").csv(path).columns


def append_csv_checked(df: DataFrame, path: str, sep: str = ",") -> None:
    """Append ``df`` with a header line; refuse it if the folder has other columns."""
    existing = folder_columns(df.sparkSession, path, sep)
    if existing is not None and existing != df.columns:
        raise ColumnMismatchError(
            f"folder {path} has columns {existing}, refusing to append {df.columns}")
    write_delimited(df, path, sep=sep, header=True, mode="append")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
