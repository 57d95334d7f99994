"""Parse and validate documents posted as JSON payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import schemas
from findling.functions.text import is_blank, sha256, too_long
from findling.operators.shaping import optimization_barrier
from findling.settings import UNKNOWN_TYPE
from findling.sources.folders import read_folder

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "unparsed",
}

# from_json ignores anything after the first value. To detect trailing content, wrap the body in
# brackets and check that the array has one element, or two after another is appended.
_IS_SINGLE_OBJECT_SQL = r"""
    body RLIKE r'\A[ \t\r\n]*\{'
    AND json_array_length(concat('[', body, ']')) = 1
    AND json_array_length(concat('[', body, ',0]')) = 2"""


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each ``body`` into document columns, or set a rejection ``reason``.

    The reason is 'malformed', 'no text', 'no name', 'too long' or null. Rejected rows keep their
    raw ``body``; valid rows have the document columns instead. Duplicate deliveries are not
    removed.
    """
    document = F.from_json(
        "body", f"{schemas.PAYLOAD_BODY}, unparsed string", _STRICT_JSON_OPTIONS
    )
    well_formed_sql = f"{_IS_SINGLE_OBJECT_SQL} AND document IS NOT NULL AND document.unparsed IS NULL"
    # Prevent schema pruning, which would hide type mismatches in unused fields.
    parsed = payloads.withColumn("document", optimization_barrier(document)).selectExpr(
        "payload_id",
        "received_at",
        "body",
        f"coalesce({well_formed_sql}, false) AS well_formed",
        "document.content",
        "document.metadata.*",
    )
    reason = (
        F.when(~F.col("well_formed"), "malformed")
        .when(is_blank("content"), "no text")
        .when(F.isnull("source_file"), "no name")
        .when(too_long("source_file", "source_type", "category"), "too long")
    )
    is_valid = F.isnull("reason")
    document_columns = {
        "content": F.col("content"),
        "source_file": F.col("source_file"),
        "source_type": F.coalesce("source_type", F.lit(UNKNOWN_TYPE)),
        "category": F.col("category"),
        "tags": F.col("tags"),
        "file_hash": sha256("content"),
    }
    return parsed.withColumn("reason", reason).select(
        "payload_id",
        "received_at",
        "reason",
        F.when(~is_valid, F.col("body")).alias("body"),
        *(
            F.when(is_valid, value).alias(name)
            for name, value in document_columns.items()
        ),
    )


def read_payload_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a folder as the body of one payload.

    ``payload_id`` is a hash of the path and content, so it is stable across runs and changes when
    the content does. Unreadable files have a null body.
    """
    return read_folder(spark, path).selectExpr(
        "xxhash64(file_path, content) AS payload_id",
        "modified_at AS received_at",
        "make_valid_utf8(string(content)) AS body",
    )
