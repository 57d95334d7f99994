"""Read and write chunks in the serving database's tab-separated bulk load and dump format.

Each line holds one chunk in table column order. Embeddings are enclosed in square brackets and
quoted tags in braces. Backslashes, tabs and line breaks are escaped, and null is ``\\N``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findling import schemas
from findling.operators.shaping import (
    column_types,
    optimization_barrier,
    conform_to_schema,
)
from findling.storage.folder import Folder

_NULL_MARKER = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_TAG_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^",{}]++'
_REQUIRED_COLUMNS = (
    "id",
    "content",
    "content_hash",
    "source_file",
    "source_type",
    "chunk_index",
)


def export_chunks(chunks: DataFrame, path: str) -> str:
    """Write load files into the next numbered folder under ``path``, and return that folder.

    Once the write completes, ``get_latest_export`` returns the new folder. Deleting the previous
    export is left to its owner, since the database may still be loading it.
    """
    types = column_types(schemas.DOCUMENT_CHUNKS)
    folder = Folder(chunks.sparkSession, path)
    fields = [
        F.coalesce(_escape_field(_serialize_field(*column)), F.lit(_NULL_MARKER))
        for column in types.items()
    ]
    last_export = max(folder.find("export-*"), default="export-0")
    output_path = (
        f"{folder.uri}/export-{int(last_export.removeprefix('export-')) + 1:06d}"
    )
    conform_to_schema(chunks, schemas.DOCUMENT_CHUNKS).select(
        F.concat_ws("\t", *fields)
    ).write.text(output_path)
    return output_path


def get_latest_export(spark: SparkSession, path: str) -> str:
    """Return the latest completed export under ``path``, or ``path`` itself if there is none."""
    folder = Folder(spark, path)
    success_marker = max(folder.find("export-*/_SUCCESS"), default="")
    return f"{folder.uri}/{success_marker.removesuffix('/_SUCCESS')}".rstrip("/")


def read_load_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``line`` of the latest export with its raw ``fields`` and parsed chunk columns.

    Malformed lines have a ``reason``: 'field count', or the name of the first invalid column.
    """
    types = column_types(schemas.DOCUMENT_CHUNKS)
    lines = spark.read.text(get_latest_export(spark, path), lineSep="\n").toDF("line")
    split_lines = lines.withColumn("fields", F.split("line", "\t"))
    unescaped = split_lines.withColumn(
        "texts", optimization_barrier(F.transform("fields", _unescape_field))
    )
    text_columns = {name: F.get("texts", index) for index, name in enumerate(types)}
    chunk_struct = F.struct(
        *(
            _parse_field(text_columns[name], dtype).alias(name)
            for name, dtype in types.items()
        )
    )
    reason = F.when(F.size("fields") != len(types), "field count")
    for name, text in text_columns.items():
        expects_value = text.isNotNull() | F.lit(name in _REQUIRED_COLUMNS)
        reason = reason.when(expects_value & F.isnull(f"chunk.{name}"), name)
    parsed = unescaped.withColumn("chunk", optimization_barrier(chunk_struct))
    return parsed.select("line", "fields", "chunk.*", reason.alias("reason"))


def _serialize_field(name: str, dtype: str) -> Column:
    match dtype:
        case "array<float>":
            numbers = F.array_join(F.col(name).cast("array<string>"), ",", "NULL")
            return F.concat(F.lit("["), numbers, F.lit("]"))
        case "array<string>":
            quoted = F.transform(name, _quote_tag)
            return F.concat(F.lit("{"), F.array_join(quoted, ",", "NULL"), F.lit("}"))
        case "timestamp_ntz":
            seconds, fraction = (
                f"split_part(string({name}), '.', {part})" for part in (1, 2)
            )
            return F.expr(f"concat({seconds}, '.', rpad({fraction}, 6, '0'))")
    return F.col(name).cast("string")


def _parse_field(text: Column, dtype: str) -> Column:
    """Parse a field as ``dtype``, returning null if it is malformed."""
    match dtype:
        case "array<float>":
            inner_text = F.substring(text, 2, F.length(text) - 2)
            items = F.when(inner_text == "", F.array()).otherwise(
                F.split(inner_text, ",")
            )
            all_items_valid = F.forall(
                items, lambda x: x.try_cast("float").isNotNull() | (x == "NULL")
            )
            # Invalid items are cast to null, so only vectors with nulls need the per-item check.
            wrapped_vector = F.array(items.try_cast(dtype))
            valid_vectors = F.filter(
                wrapped_vector,
                lambda vector: ~F.exists(vector, F.isnull) | all_items_valid,
            )
            return F.when(
                text.startswith("[") & text.endswith("]"), F.get(valid_vectors, 0)
            )
        case "array<string>":
            items = F.regexp_extract_all(text, F.lit(_TAG_PATTERN), 0)
            is_well_formed = text == F.concat(
                F.lit("{"), F.array_join(items, ","), F.lit("}")
            )
            return F.when(is_well_formed, F.transform(items, _unquote_tag))
    return text.try_cast(dtype)


def _quote_tag(tag: Column) -> Column:
    return F.concat(F.lit('"'), F.regexp_replace(tag, r'["\\]', r"\\$0"), F.lit('"'))


def _unquote_tag(item: Column) -> Column:
    return F.when(item != "NULL", F.regexp_replace(item, r'(?s)\\(.)|"', "$1"))


def _escape_field(field: Column) -> Column:
    for character, escape in {"\\": r"\\", **_ESCAPES}.items():
        field = F.replace(field, F.lit(character), F.lit(escape))
    return field


def _unescape_field(field: Column) -> Column:
    def unescape_segment(segment: Column) -> Column:
        for character, escape in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape), F.lit(character))
        return segment

    segments = F.transform(F.split(field, r"\\\\"), unescape_segment)
    return F.when(field != _NULL_MARKER, F.array_join(segments, "\\"))
