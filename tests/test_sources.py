"""Tests for reading inbox folders, payload folders and PDFs. The corrupt files are synthetic."""

import os
import random
import time
from datetime import datetime

import pytest

from findling.sources.extraction import PdfExtractor, extract_pdfs, extract_text
from findling.sources.inbox import read_inbox_folder
from findling.sources.payloads import parse_payloads, read_payload_folder
from findling.sources.pdf_readers import read_simple_pdf
from tests.helpers import frame, make_pdf, collect_rows, write_files

VALID_PDF = make_pdf([["Tür (links)", "„C:\\neu“"], [], ["endobj /Encrypt trailer"]])


@pytest.mark.parametrize("compress", [False, True])
def test_pdf_round_trip(compress):
    pages = [
        ["Tür (links)", "", "„C:\\neu“"],
        [],
        ["endstream endobj 1 0 obj /Encrypt 2 0 R"],
    ]
    assert list(read_simple_pdf(make_pdf(pages, compress))) == [
        "\n".join(page) for page in pages
    ]


def test_pdf_string_syntax():
    content = b"% (comment) Tj\n(a (b (c)) d)Tj (unshown) (\\101\\7x\\t\\q\\\nz) Tj"
    assert list(read_simple_pdf(make_pdf([content]))) == ["a (b (c)) d\nA\x07x\tqz"]


def test_pdf_reader_parses_kerned_text_and_rejects_glyph_codes():
    assert list(read_simple_pdf(make_pdf([b"[(W) 80 (ort <])] TJ"]))) == ["Wort <]"]
    with pytest.raises(ValueError, match="full PDF reader"):
        list(read_simple_pdf(make_pdf([b"(Titel) Tj [<0041> 3 <0042>] TJ"])))


def test_pdf_pages_follow_page_tree_order():
    reordered_pdf = make_pdf([["eins"], ["zwei"]]).replace(
        b"[3 0 R 5 0 R]", b"[5 0 R 3 0 R]"
    )
    assert list(read_simple_pdf(reordered_pdf)) == ["zwei", "eins"]


def test_pdf_reader_handles_deeply_nested_strings():
    line = "(" * 50 + "tief" + ")" * 50
    pdf_with_title = make_pdf([f"(a) Tj ({line}) Tj (b) Tj".encode()]).replace(
        b"/Type /Catalog", f"/Title ({line} endobj)".encode()
    )
    assert list(read_simple_pdf(pdf_with_title)) == [f"a\n{line}\nb"]


def test_pdf_reader_handles_large_stream_with_little_text():
    content = b"(eins) Tj %" + b"x" * (130 * 1024 * 1024) + b"\n(zwei) Tj"
    assert list(read_simple_pdf(make_pdf([content], compress=True))) == ["eins\nzwei"]


@pytest.mark.parametrize("piece_bytes", [1, 2, 3, 7])
def test_pdf_tokens_can_span_buffer_boundaries(monkeypatch, piece_bytes):
    monkeypatch.setattr("findling.sources.pdf_readers._PIECE_BYTES", piece_bytes)
    content = b"% (no) Tj\n(a (b) \\) \\101)Tj [(c) 8 (d)] TJ (e)'"
    assert list(read_simple_pdf(make_pdf([content], compress=True))) == [
        "a (b) ) A\ncd\ne"
    ]


def extract_pdfs_by_name(spark, contents, extractor):
    rows = [{"name": name, "content": content} for name, content in contents.items()]
    files = frame(spark, "name string, content binary", rows)
    return {
        row.name: row for row in extract_pdfs(files.coalesce(1), extractor).collect()
    }


def test_invalid_pdfs_produce_error_rows(spark):
    contents = {
        "empty": b"",
        "cut off": VALID_PDF[:-8],
        "encrypted": make_pdf([["x"]], trailer=b" /Encrypt 9 0 R"),
        "cyclic": VALID_PDF.replace(b"/Kids [3 0 R", b"/Kids [2 0 R"),
        "garbled": make_pdf([["x"]], compress=True).replace(b"stream\nx", b"stream\ny"),
        "too long": make_pdf([["ä" * 49], ["x"]], compress=True),
        "just fits": make_pdf([["ä" * 49], []], compress=True),
    }
    rows = extract_pdfs_by_name(spark, contents, PdfExtractor(max_text_bytes=100))
    assert tuple(rows.pop("just fits"))[1:] == (True, "ä" * 49 + "\n\n", 2, None)
    assert len(rows) == 6
    for row in rows.values():
        assert row.error and (row.ok, row.text, row.pages) == (False, None, None)


def test_reader_timeout_or_crash_fails_only_affected_file(spark):
    def faulty_reader(data):
        if data == b"hang":
            time.sleep(600)
        if data == b"crash":
            os._exit(1)
        return [data.decode()]

    names = ["first", "hang", "second", "crash", "third"]
    contents = {name: name.encode() for name in names}
    rows = extract_pdfs_by_name(spark, contents, PdfExtractor(faulty_reader, timeout=3))
    assert [rows[name].text for name in names] == [
        "first",
        None,
        "second",
        None,
        "third",
    ]
    assert "3 seconds" in rows["hang"].error and "crashed" in rows["crash"].error


def test_invalid_utf8_is_replaced_as_unicode_recommends(spark):
    rng = random.Random(0)
    alphabet = bytes.fromhex("41 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff")
    contents = [bytes(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)]
    files = frame(
        spark,
        "source_type string, original binary, content binary",
        [
            {"source_type": "txt", "original": content, "content": content}
            for content in contents
        ],
    )
    for row in collect_rows(extract_text(files)):
        assert row["text"] == row["original"].decode(errors="replace")


def test_read_inbox_folder_lists_all_files(spark, tmp_path):
    files = {
        "pending/a b+50% #1 [x].txt": b"eins",
        "pending/.hidden.md": b"zwei",
        "pending/_drafts/süd/empty.txt": b"",
        "failed/b.pdf": VALID_PDF,
    }
    root = write_files(tmp_path / "in box", files)
    os.utime(root / "failed/b.pdf", (0, 86_400.5))
    rows_by_path = {
        row["file_path"]: row for row in collect_rows(read_inbox_folder(spark, root))
    }
    assert {path: row["content"] for path, row in rows_by_path.items()} == files
    assert rows_by_path["failed/b.pdf"]["modified_at"] == datetime(
        1970, 1, 2, 0, 0, 0, 500_000
    )
    assert read_inbox_folder(spark, root, "processed/").count() == 0


def test_read_payload_folder_returns_one_payload_per_file(spark, tmp_path):
    valid_body = b'{"content": "Text",\n "metadata": {"source_file": "a"}}'
    bodies = {"a.json": valid_body, "x/b.json": b"\xff"}
    root = write_files(tmp_path, bodies)
    os.utime(root / "a.json", (0, 86_400))
    parsed = (
        parse_payloads(read_payload_folder(spark, str(root)))
        .orderBy("received_at")
        .collect()
    )
    assert [(row.content, row.reason) for row in parsed] == [
        ("Text", None),
        (None, "malformed"),
    ]
    assert parsed[0].received_at == datetime(1970, 1, 2)
