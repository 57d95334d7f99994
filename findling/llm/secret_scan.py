"""Detect and redact credentials using a trigram index and Spark's built-in functions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling.llm.frames import let, scan_array, sanitize_text
from findling.llm.scratch import stored
from findling.llm.trigram_queries import (
    MATCH_ALL,
    Query,
    min_match_length,
    build_trigram_query,
)
from findling.operators.joins import lookup_join
from findling.operators.sizing import measure

# Texts are chunked first so that exploded trigram rows do not each carry a long text.
_SLAB_BYTES = 512

_SPANS = "array<struct<start:int, rule:int, end:int, kind:string, start_byte:int, end_byte:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule whose regex must behave the same in Java and Python.

    Matches are leftmost-first and non-overlapping. The secret is capture group ``group``, which
    must end where the match ends; a match whose secret is shorter than ``min_length`` is dropped.
    A span covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def __post_init__(self):
        if not min_match_length(self.pattern):
            raise ValueError(f"The pattern of {self.kind!r} matches the empty text.")


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"Bearer ([A-Za-z0-9+/_.~=-]{20,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@]+)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def trigram_postings(
    documents: DataFrame, query_trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build a ``(trigram, text_key)`` inverted index of the byte trigrams in lowercased text.

    Duplicate texts share a ``text_key`` and therefore their postings. The full index can be reused
    with any rules; a single scan only needs the posting lists for ``query_trigrams``.
    """
    text = sanitize_text()
    texts = documents.select(
        F.xxhash64(text).alias("text_key"), F.lower(text).cast("binary").alias("bytes")
    )
    chunk_starts_sql = f"sequence(1, length(bytes) + 1, {_SLAB_BYTES})"
    chunks_sql = (
        f"transform({chunk_starts_sql}, at -> substring(bytes, at, {_SLAB_BYTES + 2}))"
    )
    trigrams = (
        texts.selectExpr("text_key", f"explode({chunks_sql}) AS slab")
        .selectExpr("text_key", "slab", f"explode(sequence(1, {_SLAB_BYTES})) AS at")
        .filter("at + 2 <= length(slab)")
        .selectExpr("CAST(substring(slab, at, 3) AS string) AS trigram", "text_key")
    )
    if query_trigrams is not None:
        trigrams = trigrams.filter(F.col("trigram").isin(sorted(query_trigrams)))
    return trigrams.distinct()


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column with the spans that the rules match in each full ``text``.

    Each pattern is compiled to a Boolean trigram query. A rule runs only on texts that satisfy its
    query, or on all texts if it has no required trigram. ``postings`` is an index of the documents
    from ``trigram_postings``; if omitted, the posting lists that the rules need are built.

    Each span has a ``kind``, a ``rule`` (index into ``rules``), ``start`` and ``end`` in code
    points, and ``start_byte`` and ``end_byte``. End offsets are exclusive. Spans are sorted by
    start, then rule, and spans from different rules may overlap. Null or empty text has no spans.
    All rows, including duplicates, and all columns are preserved, except that an existing
    ``secrets`` column is overwritten.
    """
    queries = {
        rule_id: build_trigram_query(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    prefilters = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    keyed = documents.select(
        F.struct("*").alias("row"), F.xxhash64(sanitize_text()).alias("text_key")
    )
    if prefilters:
        query_trigrams = sorted(
            set().union(*(query.trigrams() for query in prefilters.values()))
        )
        postings = (
            trigram_postings(documents, query_trigrams)
            if postings is None
            else postings
        )
        candidates = measure(_candidates(postings, query_trigrams, prefilters), stored)
        keyed = lookup_join(
            keyed, candidates, "text_key", "left", salt_by="string(row)"
        )

    def find_all_spans(text: Column) -> Column:
        spans = [_empty_spans()]
        for rule_id, rule in enumerate(rules):
            is_candidate = (
                F.array_contains("passed", rule_id)
                if rule_id in prefilters
                else F.lit(True)
            )
            spans.append(
                F.when(is_candidate, _find_spans(text, rule, rule_id)).otherwise(
                    _empty_spans()
                )
            )
        return F.sort_array(F.concat(*spans))

    row = F.col("row").withField(
        "secrets", let(sanitize_text("row.text"), find_all_spans)
    )
    return keyed.select(row.alias("row")).select("row.*")


def redact_secrets(scanned: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Mask the spans from ``scan_secrets`` in ``text``, using one mask for overlapping spans.

    Texts without secrets, including nulls, are unchanged.
    """
    spans = F.col("secrets")

    def redact(data: Column, max_ends: Column) -> Column:
        def redact_span(span: Column, index: Column) -> Column:
            gap = span["start_byte"] - max_ends[index]
            prefix = F.substring(data, max_ends[index] + 1, gap).cast("string")
            return F.when(gap >= 0, F.concat(prefix, F.lit(mask)))

        suffix = F.substr(data, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, redact_span), ""), suffix)

    running_max_ends = scan_array(spans["end_byte"], F.lit(0), F.greatest)
    text = let(
        sanitize_text().cast("binary"),
        lambda data: let(running_max_ends, lambda ends: redact(data, ends)),
    )
    return scanned.withColumn(
        "text", F.when(F.size(spans) > 0, text).otherwise(F.col("text"))
    )


def _candidates(
    postings: DataFrame, query_trigrams: list[str], queries: dict[int, Query]
) -> DataFrame:
    """Return the text keys that satisfy any query, with the matching rule ids in ``passed``."""
    trigrams_by_text = (
        postings.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("text_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
    )
    query_matches = [
        F.when(
            query.holds(lambda trigram: F.array_contains("trigrams", trigram)), rule_id
        )
        for rule_id, query in queries.items()
    ]
    rule_ids = F.array_compact(F.array(*query_matches)).alias("passed")
    return trigrams_by_text.select("text_key", rule_ids).filter("size(passed) > 0")


def _empty_spans() -> Column:
    return F.expr(f"CAST(array() AS {_SPANS})")


def _find_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Find a rule's spans by summing match and gap lengths, as Spark returns no match offsets."""
    pattern = F.lit(rule.pattern)

    def make_offset(char_offset: Column, byte_offset: Column) -> Column:
        return F.struct(char_offset.alias("chars"), byte_offset.alias("bytes"))

    def advance(offset: Column, chunk: Column) -> Column:
        return make_offset(
            offset["chars"] + F.length(chunk), offset["bytes"] + F.octet_length(chunk)
        )

    def make_span(span_text: Column, end: Column) -> Column:
        return F.struct(
            (end["chars"] - F.length(span_text)).alias("start"),
            F.lit(rule_id).alias("rule"),
            end["chars"].alias("end"),
            F.lit(rule.kind).alias("kind"),
            (end["bytes"] - F.octet_length(span_text)).alias("start_byte"),
            end["bytes"].alias("end_byte"),
        )

    def null_if_too_short(secret: Column, span: Column) -> Column:
        return F.when(F.length(secret) >= rule.min_length, span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        chunks = F.zip_with(gaps, matches, lambda gap, match: F.concat(gap, match))
        ends = F.slice(
            scan_array(chunks, make_offset(F.lit(0), F.lit(0)), advance),
            2,
            F.size(matches),
        )
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        spans = F.zip_with(matches if rule.whole_match else secrets, ends, make_span)
        valid_spans = F.filter(
            F.zip_with(secrets, spans, null_if_too_short), lambda x: x.isNotNull()
        )
        return F.when(F.size(matches) > 0, valid_spans).otherwise(_empty_spans())

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)
