"""Extract text from inbox files. Invalid files produce error rows instead of failing the job."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findling.functions.portions import TEXT_SLICE_BYTES, release_memory
from findling.functions.text import is_blank
from findling.operators.shaping import first_per_group
from findling.settings import PDF_MAX_TEXT_BYTES, PDF_TIMEOUT_SECONDS
from findling.sources.isolation import IsolatedCall
from findling.sources.pdf_readers import PdfReader, read_simple_pdf

_PAGE_BREAK = b"\n\n"
_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("pages", pa.int32()), ("error", pa.string())]
)


@dataclass(frozen=True)
class PdfExtractor:
    """Runs a PDF reader with a per-file timeout and text size limit.

    The default reader is ``read_simple_pdf``.
    """

    reader: PdfReader | None = None
    timeout: float = PDF_TIMEOUT_SECONDS
    max_text_bytes: int = PDF_MAX_TEXT_BYTES

    def extract(self, content: Column) -> Column:
        """Parse PDF bytes into a struct of ``text``, ``pages`` and ``error``.

        All three fields are null for null input.
        """

        @F.arrow_udf("struct<text: string, pages: int, error: string>")
        def read_pdfs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with IsolatedCall(self._read, self.timeout) as read_pdf:
                for batch in batches:
                    release_memory()
                    yield from _read_batch(read_pdf, batch)

        # Mark the UDF nondeterministic so a filter on its result does not parse each file twice.
        return read_pdfs.asNondeterministic()(content)

    def _read(self, data: bytes) -> tuple[bytes, int]:
        pages, total_bytes = [], -len(_PAGE_BREAK)
        reader = self.reader or partial(
            read_simple_pdf, max_text_bytes=self.max_text_bytes
        )
        for page in reader(data):
            pages.append(page.encode(errors="replace"))
            total_bytes += len(_PAGE_BREAK) + len(pages[-1])
            if total_bytes > self.max_text_bytes:
                raise ValueError(f"the text exceeds {self.max_text_bytes} bytes")
        return _PAGE_BREAK.join(pages), len(pages)


def extract_pdfs(
    files: DataFrame, extractor: PdfExtractor = PdfExtractor()
) -> DataFrame:
    """Replace PDF ``content`` with ``ok``, ``text``, ``pages`` and the reader's ``error``."""
    other_columns = [name for name in files.columns if name != "content"]
    return files.withColumn("pdf", extractor.extract(F.col("content"))).select(
        *other_columns, F.isnull("pdf.error").alias("ok"), "pdf.*"
    )


def extract_text(
    files: DataFrame, extractor: PdfExtractor = PdfExtractor()
) -> DataFrame:
    """Replace ``content`` with ``text``, ``pages`` and ``error``, based on ``source_type``.

    The error is 'unsupported', 'unreadable', 'no text' or null. In txt and md files, invalid
    UTF-8 is replaced with U+FFFD. Only PDF content is sent from the JVM to Python workers.
    """
    error = (
        F.when(F.expr("source_type NOT IN ('pdf', 'txt', 'md')"), "unsupported")
        .when(F.isnotnull("pdf.error"), "unreadable")
        .when(is_blank("raw_text"), "no text")
    )
    other_columns = [name for name in files.columns if name != "content"]
    return (
        files.withColumn(
            "pdf", extractor.extract(F.expr("if(source_type = 'pdf', content, NULL)"))
        )
        .withColumn(
            "raw_text",
            F.expr(
                "if(source_type = 'pdf', pdf.text, make_valid_utf8(string(content)))"
            ),
        )
        .withColumn("error", error)
        .selectExpr(
            *other_columns,
            "if(error IS NULL, raw_text, NULL) AS text",
            "if(error IS NULL, pdf.pages, NULL) AS pages",
            "error",
        )
    )


def extract_distinct_texts(
    files: DataFrame, extractor: PdfExtractor = PdfExtractor()
) -> DataFrame:
    """Deduplicate files on ``file_hash`` and ``source_type``, then run ``extract_text``."""
    contents = files.select("file_hash", "source_type", "file_path", "content")
    deduplicated = first_per_group(
        contents, ["file_hash", "source_type"], ["file_path"]
    )
    return extract_text(deduplicated, extractor).drop("pages")


def _read_batch(read_pdf: IsolatedCall, batch: pa.Array) -> Iterator[pa.Array]:
    """Parse a batch of PDFs, flushing results to Spark once they exceed ``TEXT_SLICE_BYTES``.

    This bounds memory use, since even small PDFs can contain a lot of text.
    """
    results, buffered_bytes = [], 0
    for content in batch:
        if buffered_bytes > TEXT_SLICE_BYTES:
            yield pa.array(results, _RESULT_TYPE)
            results, buffered_bytes = [], 0
        extracted, error = (
            read_pdf(content.as_py()) if content.is_valid else (None, None)
        )
        text, page_count = extracted or (None, None)
        results.append((text, page_count, error))
        buffered_bytes += len(text or b"")
    yield pa.array(results, _RESULT_TYPE)
