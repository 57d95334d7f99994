"""End-to-end test of the store lifecycle through the CLI."""

import pytest

from findling.cli import main
from tests.brute_force.rules import sha256
from tests.helpers import write_files


def test_create_ingest_search_and_delete(spark, tmp_path, capsys):
    def run_cli(command, *args):
        main([command, str(tmp_path / "store"), *map(str, args)])
        return capsys.readouterr().out

    text = "Der Drucker braucht neuen Toner."
    inbox = write_files(
        tmp_path / "inbox", {"pending/a.md": text.encode(), "pending/b.docx": b"x"}
    )
    body = b'{"content": "Das Netzwerk ist langsam.", "metadata": {"source_file": "netz.md"}}'
    payload_dir = write_files(tmp_path / "posted", {"1.json": body})

    with pytest.raises(SystemExit, match="no store"):
        run_cli("summary")
    run_cli("create")
    assert "1 failed, 1 processed, 1 chunks inserted" in run_cli(
        "ingest", "--inbox", inbox
    )
    run_cli("watch", "payloads", payload_dir)
    assert text in run_cli("search", "Toner für Drucker", "--limit", 1)
    assert "netz.md" in run_cli(
        "sql", "SELECT source_file FROM fulltext_search('Netzwerke')"
    )
    assert "true" in run_cli("check", sha256(text))
    run_cli("delete", sha256(text))
    run_cli("maintain", "compact", "--output", tmp_path / "summary")
    assert spark.read.parquet(str(tmp_path / "summary")).first()[:3] == (
        1,
        1,
        "unknown",
    )
