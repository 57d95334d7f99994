"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. Every stage but the last preserves its input
columns, regardless of their names. Null and empty texts pass every filter, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findling.llm.decontamination import find_leaks
from findling.llm.frames import deduplicate_by_id
from findling.llm.jaccard import cluster_by_jaccard
from findling.llm.packing import tokenize_and_split, pack_pieces
from findling.llm.queries import TOXICITY_THRESHOLD, read, resolve_vocabulary_path
from findling.llm.scratch import ScratchTables, stored
from findling.llm.secret_scan import redact_secrets, scan_secrets
from findling.llm.toxicity import score_toxicity, train_toxicity
from findling.operators.joins import lookup_join
from findling.operators.sizing import measure, spread


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop rows scored as toxic."""
    model = train_toxicity(docs, read(spark, sf_dir, "labels"))
    scored_df = score_toxicity(_wrap_in_document_struct(docs, "text"), model)
    return scored_df.filter(F.col("toxicity") < TOXICITY_THRESHOLD).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Rows that share an ID are deduplicated, keeping the row whose text sorts last. Rows with a
    null ID are all kept.
    """
    duplicate_ids_df = (
        cluster_by_jaccard(docs).filter("doc_id != component_id").select("doc_id")
    )
    keyed_df = docs.select(
        "doc_id", F.struct("text", F.struct("*").alias("document")).alias("row")
    )
    deduplicated_df = lookup_join(
        deduplicate_by_id(keyed_df),
        measure(duplicate_ids_df, stored),
        "doc_id",
        "anti",
        salt_by="row",
    )
    return deduplicated_df.select("row.document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a verbatim or paraphrased benchmark item."""
    scanned_df = find_leaks(
        _wrap_in_document_struct(docs, "text"), read(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter("size(leaks) = 0").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Update ``n_chars``, if present, for redacted rows."""
    redacted_df = redact_secrets(scan_secrets(_wrap_in_document_struct(docs, "text")))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.expr("if(size(secrets) > 0, length(text), document.n_chars)")
        document = document.withField("n_chars", length)
    return redacted_df.select(document.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split its token IDs into pieces and pack the pieces into sequences."""
    return pack_pieces(tokenize_and_split(docs, resolve_vocabulary_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = spread(read(spark, sf_dir, "documents"))
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchTables() as scratch:
        for _, stage in cleaning_stages:
            materialized_df = scratch.keep(stage(spark, docs, sf_dir))
            scratch.drop(docs)
            docs = materialized_df
        return stored(final_stage(spark, docs, sf_dir))


def _wrap_in_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Wrap each row in a ``document`` struct so operator output cannot overwrite its columns."""
    return docs.select(*columns, F.struct("*").alias("document"))
