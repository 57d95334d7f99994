"""Predefined queries that run each operator on a directory of ``<name>.parquet`` tables."""

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findling.llm import impact_search, lm_scoring, packing, secret_scan, toxicity
from findling.llm.chat import ChatTemplate, format_conversations
from findling.llm.decontamination import find_leaks
from findling.llm.jaccard import cluster_by_jaccard
from findling.llm.main_text import extract_main_text
from findling.llm.suffix_dedup import remove_duplicate_substrings
from findling.operators.sizing import spread
from findling.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"

# Documents at or above this probability are classified as toxic.
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def resolve_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and maximum overlap."""
    documents = _read_documents(spark, data_dir)
    return find_leaks(documents, read(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "coalesce(array_max(leaks.overlap), 0d) AS overlap",
        "array_contains(leaks.answered, true) AS answered",
        "array_join(CAST(leaks.item_id AS array<string>), ',') AS items",
    )


def compute_chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations and hash the parsed turns and loss text for round-trip validation."""
    formatted = format_conversations(turns, template)
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    parsed = formatted.withColumns(
        {
            "turns": template.parse(F.col("text")),
            "trained": template.unescape(F.array_join(loss_segments["text"], "")),
        }
    )
    turns_sql = r"array_join(transform(turns, one -> concat(one.role, '\n', one.text, '\n')), '')"
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({turns_sql}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
        "valid",
        "complete",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return cluster_by_jaccard(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base rules.

    Base rule spans cover the whole match, so an assignment span starts at the key name.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_spans = F.filter(
        "secrets", lambda span: span["rule"] < len(secret_scan.BASE_RULES)
    )
    counts = [
        F.expr(
            f"bigint(size(filter(secrets, span -> span.rule = {rule_id}))) AS n_{rule.kind}"
        )
        for rule_id, rule in enumerate(secret_scan.BASE_RULES)
    ]
    whole_match_rules = tuple(
        replace(rule, whole_match=True) for rule in secret_scan.BASE_RULES
    )
    rules = whole_match_rules + secret_scan.FORMAT_RULES
    return secret_scan.scan_secrets(_read_documents(spark, data_dir), rules).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with language models trained on six of seven folds."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, of=7)
    model = lm_scoring.train_language_model(documents.filter(~held_out))
    return lm_scoring.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding id."""
    vectors = impact_search.quantise_embeddings(read(spark, data_dir, "embeddings"))
    return impact_search.top_k_inner_products(
        spread(vectors), vectors.filter("vec_id % 100 = 0")
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    documents = _read_documents(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    model = toxicity.train_toxicity(
        documents, read(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("toxic_passages").cast("long").alias("n_passages"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = packing.tokenize_and_split(
        _read_documents(spark, data_dir), resolve_vocabulary_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    checksummed = pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_pieces(checksummed)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return remove_duplicate_substrings(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    articles = extract_main_text(spread(read(spark, data_dir, "pages")))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read(spark, data_dir, "documents").select("doc_id", "text"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id. Null ids match no fold, so stay in training."""
    return F.expr(f"crc32(binary(string(doc_id))) % {of} <=> {fold}")
