"""End-to-end tests for the corpus pipeline. All text and credentials are synthetic."""

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from findling.llm.queries import read, resolve_vocabulary_path
from findling.llm.scratch import stored
from tests.helpers import arrow_table
from tests.llm.samples import edited, generate_text

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, n_chars bigint, toxicity string, leaks string,"
    " secrets string, row string, document string, component_id string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write(output_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def test_pipeline_filters_redacts_and_packs_documents(spark, tmp_path):
    benchmark_text = generate_text(500, 30, 10**6)
    clean = {n: generate_text(n, 120) for n in range(60)} | {
        60: None,
        61: "",
        None: "without an id",
    }
    toxic = {
        n: f"{generate_text(n, 50)} grub snarf {generate_text(-n, 50)}"
        for n in range(100, 120)
    }
    duplicates = {200: clean[1], 201: edited(clean[2], 100)}
    texts = clean | toxic | duplicates
    texts |= {
        300: f"{generate_text(300, 90)} {benchmark_text}",
        400: "a token=madeupmadeup b",
    }
    data_dir = write(
        tmp_path,
        documents=[
            {
                "doc_id": n,
                "text": text,
                "n_chars": -1,
                "toxicity": "kept",
                "leaks": "kept",
            }
            for n, text in [*texts.items(), (3, clean[3])]
        ],
        labels=[
            {"doc_id": n, "toxic": int(n in toxic)}
            for n in [*range(50), *range(100, 115)]
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    docs_df = read(spark, data_dir, "documents")
    remaining_ids = set(texts)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic, duplicates, [300], []], strict=False
    ):
        result_df = stored(stage(spark, docs_df, data_dir))
        remaining_ids -= set(dropped_ids)
        assert (
            result_df.dtypes == docs_df.dtypes
            and {row.doc_id for row in result_df.collect()} == remaining_ids
        )
        docs_df = result_df

    expected = clean | {400: "a token=[SECRET] b"}
    rows = docs_df.collect()
    assert {row.doc_id: row.text for row in rows} == expected and len(rows) == len(
        expected
    )
    assert {row[2:5] for row in rows} == {(-1, "kept", "kept"), (18, "kept", "kept")}

    tokenizer = Tokenizer.from_file(resolve_vocabulary_path())
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    token_ids_by_doc = {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    }
    decoded = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in expected.items()}


def test_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(tmp_path)).count() == 0
