"""Filter chunks by tag or file, without ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findling.operators.joins import lookup_join, push_down_key_filter
from findling.operators.sizing import measure


def filter_by_tags(chunks: DataFrame, tag_requests: DataFrame) -> DataFrame:
    """Return chunks with any of a request's ``tags``, or all of them if ``match_all`` is true.

    Adds ``tag_request_id``. Each (request, chunk) pair is kept only for its first shared tag,
    which deduplicates the result without a shuffle.
    """
    request_tags = tag_requests.selectExpr(
        "tag_request_id",
        "coalesce(match_all, false) AS match_all",
        "array_sort(array_distinct(array_compact(tags))) AS wanted",
    ).selectExpr("*", "explode(if(match_all, slice(wanted, 1, 1), wanted)) AS tag")
    chunk_tags = chunks.withColumn("tag", F.explode(F.array_distinct("tags")))
    return (
        lookup_join(chunk_tags, request_tags, "tag", salt_by="id")
        .filter("""if(match_all,
                  size(array_except(wanted, tags)) = 0,
                  tag = array_min(array_intersect(wanted, tags)))""")
        .select("tag_request_id", *chunks.columns)
    )


def lookup_file_chunks(chunks: DataFrame, calls: DataFrame) -> DataFrame:
    """Return chunks matching a call's ``file_hash`` and ``source_file``, whichever are provided.

    Adds ``call_id``. Identical calls are deduplicated, keeping the lowest id. Filters on the
    requested hashes and file names are pushed down to the scan.
    """
    lookups = measure(
        calls.groupBy("file_hash", "source_file").agg(F.min("call_id").alias("call_id"))
    )

    def join_on(key: str, other_key: str, requests: DataFrame) -> DataFrame:
        lookup = lookups.derive(
            requests.selectExpr(key, "call_id", f"{other_key} AS also")
        )
        joined = lookup_join(
            push_down_key_filter(chunks, lookup), lookup, key, salt_by="id"
        )
        return joined.filter(f"also IS NULL OR also = {other_key}").select(
            *chunks.columns, "call_id"
        )

    by_hash = join_on(
        "file_hash", "source_file", lookups.frame.filter("file_hash IS NOT NULL")
    )
    by_name = join_on(
        "source_file", "file_hash", lookups.frame.filter("file_hash IS NULL")
    )
    return by_hash.union(by_name)
