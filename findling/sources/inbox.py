"""Read inbox files from a directory tree or from a table of file paths and binary contents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findling.functions.text import sha256
from findling.settings import INBOX_TYPES
from findling.sources.folders import read_folder

PENDING = "pending/"
PROCESSED = "processed/"
FAILED = "failed/"
ANY_FOLDER = ""

_FILE_NAME_SQL = "substring_index(file_path, '/', -1)"


def scan_inbox(inbox: DataFrame, folder: str = PENDING) -> DataFrame:
    """Return files of supported types under ``folder``, with their name, type and SHA-256 hash."""
    return (
        inbox.filter(F.col("file_path").startswith(folder))
        .select(
            "file_path",
            F.expr(f"{_FILE_NAME_SQL} AS source_file"),
            _extension().alias("source_type"),
            sha256("content").alias("file_hash"),
            F.expr("bigint(octet_length(content)) AS size_bytes"),
            "modified_at",
            "content",
        )
        .filter(F.col("source_type").isin(*INBOX_TYPES))
    )


def read_inbox_folder(
    spark: SparkSession, root: str, folder: str = ANY_FOLDER
) -> DataFrame:
    """Read an inbox directory with ``read_folder``, without opening files of unsupported types."""
    return read_folder(spark, root, folder, wanted=_extension().isin(*INBOX_TYPES))


def _extension() -> Column:
    suffix_sql = "substring_index(file_path, '.', -1)"
    lowercase_sql = f"translate({suffix_sql}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return F.expr(f"if(contains({_FILE_NAME_SQL}, '.'), {lowercase_sql}, NULL)")
