"""Helpers for building small test inputs and comparing results."""

import io
import uuid
import zlib
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Config overrides that force small inputs through the code paths meant for large datasets.
LARGE_DATA_CONFIG = {
    "spark.findling.broadcastBytes": "-1",
    "spark.findling.smallTableBytes": "-1",
    "spark.findling.hotKeyRows": "3",
    "spark.findling.tileRows": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.optimizer.windowGroupLimitThreshold": "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}
LARGE_STORE_CONFIG = {"spark.findling.smallTableBytes": "-1"}


def at(minutes):
    return datetime(2025, 6, 1) + timedelta(minutes=minutes)


def arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def write_files(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def get_query_plan(df):
    with settings_of(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_column(df, column):
    return [row[column] for row in df.collect()]


def assert_same_rows(actual, expected, columns):
    """Assert that rows match on the given columns, in any order and with a float tolerance."""

    def project_and_sort(rows):
        projected = [[row[column] for column in columns] for row in rows]
        return sorted(
            projected, key=lambda row: [repr(row[index]) for index in sort_indices]
        )

    actual, expected = list(actual), list(expected)
    float_columns = {
        c for c in columns for row in actual + expected if isinstance(row[c], float)
    }
    sort_indices = [
        index for index, column in enumerate(columns) if column not in float_columns
    ]
    for actual_row, expected_row in zip(
        project_and_sort(actual), project_and_sort(expected), strict=False
    ):
        if actual_row != expected_row and repr(actual_row) != repr(expected_row):
            approx_row = [
                pytest.approx(v, abs=2e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert actual_row == approx_row
    assert len(actual) == len(expected)


@contextmanager
def settings_of(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stages_of(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    attempts = map(scala_sc.statusStore().lastStageAttempt, stage_ids)
    stages += [stage for stage in attempts if stage.numCompleteTasks()]


def make_pdf(pages, compress=False, trailer=b""):
    """Build a PDF in which each page is given as a list of lines or a raw content stream."""
    page_refs = " ".join(f"{3 + 2 * index} 0 R" for index in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] /Count {len(pages)} >>".encode(),
    ]
    for page in pages:
        stream = page if isinstance(page, bytes) else _build_content_stream(page)
        stream = zlib.compress(stream) if compress else stream
        header = b"<< /Length %d%s >>" % (
            len(stream),
            b" /Filter /FlateDecode" * compress,
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(b"%s\nstream\n%s\nendstream" % (header, stream))
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % entry for entry in enumerate(objects, 1)
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R" + trailer + b" >>\n%%EOF\n"


def _build_content_stream(lines):
    escapes = str.maketrans({"\\": "\\\\", "(": "\\(", ")": "\\)", "ü": "\\374"})
    text_operators = "".join(f"({line.translate(escapes)}) Tj T*\n" for line in lines)
    return f"BT\n{text_operators}ET".encode("cp1252")
