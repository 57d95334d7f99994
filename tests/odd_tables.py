"""A small knowledge base of edge-case rows. All texts, files and payloads are synthetic."""

import json
import random

import numpy as np
import pyarrow.parquet as pq

from findling.sources.tables import TABLE_SCHEMAS
from tests.brute_force.rules import DIMENSION, cut, sha256
from tests.helpers import arrow_table, at, make_pdf

_TOPIC_WORDS = {
    "netz": "Netzwerk Netzwerke Router Leitung Verbindungen Kabel ERR_4711 net.proxy_port",
    "druck": "Drucker Druckern Toner Warteschlange Aufträge Papier E-100 10% Größe",
    "bau": "Häuser Haus Straße STRAẞE Lüftung Heizungen Türen m² Ergebnisse",
    "": "Журнал 設定 ΟΔΟΣ Tu\u0308r 🔧 Gerät Geräte C:\\Ablage a\u00a0b",
}
_FILLER_WORDS = "der die und mit für prüfen Anleitung schnell".split()
_UNUSABLE_VECTORS = [
    None,
    [],
    [1.0] * 768,
    [0.0] * DIMENSION,
    *(
        [invalid] + [1.0] * (DIMENSION - 1)
        for invalid in (None, float("nan"), float("inf"))
    ),
]
_SEARCH_TEXTS = [
    *(
        "Netzwerk",
        "DRUCKER toner drucker",
        "Häuser & !Straße:*",
        "Gerät prüfen Anleitung",
    ),
    *(
        "Router Toner",
        "Wartschlange",
        "net.proxy_port",
        "журнал",
        "der die und",
        "",
        None,
    ),
]


def write_tables(data_dir, tables):
    """Write every table in `TABLE_SCHEMAS` as Parquet, leaving those not in `tables` empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def build_edge_case_tables():
    chunks = _chunks()
    return {
        "document_chunks": chunks,
        "inbox_files": _make_inbox(),
        "webhook_payloads": _make_payloads(),
        "chunk_inserts": _make_inserts(chunks),
        "file_calls": _make_file_calls(),
        "documents": _make_documents(),
        "search_requests": _requests(),
        "search_log": _make_search_log(),
        "pattern_requests": _make_patterns(),
        "tag_requests": _make_tag_requests(),
        "relevance_labels": _make_labels(chunks),
    }


def generate_text(seed, min_length=1500):
    """Generate random sentences on the topic selected by `seed`."""
    rng = random.Random(seed)
    vocabulary = _TOPIC_WORDS[get_topic(seed)].split() + _FILLER_WORDS
    text = f"Notiz {seed}\n"
    while len(text) < min_length:
        text += " ".join(rng.choices(vocabulary, k=rng.randint(3, 12)))
        text += rng.choice([". ", "! ", "?\n", ".\r\n", ", "])
    return text


def get_topic(seed):
    return list(_TOPIC_WORDS)[seed % len(_TOPIC_WORDS)]


def vector(seed, variant):
    """Generate a quantized vector near the centroid of the topic selected by `seed`."""
    centroid = np.random.default_rng(seed % len(_TOPIC_WORDS)).normal(size=DIMENSION)
    noise = np.random.default_rng([seed, variant, 1]).normal(size=DIMENSION)
    return (np.round(2 * centroid + 1.5 * noise) / 4).tolist()


def _make_file_chunks(seed, min_length=1500, **overrides):
    text = generate_text(seed, min_length)
    file_metadata = {
        "source_file": f"notiz{seed % 9}.md",
        "source_path": f"pending/{seed}.md",
        "source_type": ["md", "txt", "MD"][seed % 3],
        "file_hash": sha256(text),
        "category": get_topic(seed),
        "tags": [get_topic(seed), f"stufe{seed % 2}"],
    }
    return [
        chunk
        | file_metadata
        | {"embedding": vector(seed, n), "ingested_at": at(-700 * seed + 400 * n)}
        | overrides
        for n, chunk in enumerate(cut(text))
    ]


def _chunks():
    rows = [chunk for seed in range(12) for chunk in _make_file_chunks(seed)]
    rows += _make_file_chunks(12, 14_000, total_chunks=None)
    rows += _make_file_chunks(13, 3000)[:2]
    rows += _make_file_chunks(14, source_path="pending/1.md")
    rows += _make_file_chunks(15, source_path="pending/13.md", ingested_at=None)
    rows += _make_file_chunks(
        16, file_hash=None, source_path=None, category=None, tags=None
    )
    rows += _make_file_chunks(
        17, chunk_index=1, tags=[None, "", "druck", "druck"], category="Druck "
    )
    rows += _make_file_chunks(18, 10_000, embedding=vector(18, 0), tags=[])
    rows += _make_file_chunks(
        19, 100, chunk_index=-1, total_chunks=-2, content_hash="F" * 64
    )
    for seed, invalid_vector in enumerate(_UNUSABLE_VECTORS, 20):
        rows += _make_file_chunks(seed, 100, embedding=invalid_vector)
    for content in ("", "ab", "der die das"):
        rows += _make_file_chunks(
            30, 100, content=content, content_hash=sha256(content), file_hash=""
        )
    return [row | {"id": 3 * i - 5} for i, row in enumerate(rows)]


def _make_inbox():
    pdf = make_pdf(
        [["Tür (links)", "C:\\Ablage „neu“"], [], generate_text(41).splitlines()],
        compress=True,
    )
    shared_prefix = generate_text(42, 1200)
    files = {
        "pending/known.txt": generate_text(0),
        "pending/half/stored.MD": generate_text(13, 3000),
        "pending/2.md": generate_text(2) + generate_text(43),
        "pending/3.md": " \r\n\t",
        "pending/4.md": generate_text(44),
        "pending/0 copy of 4.md": generate_text(44),
        **{f"pending/copies/{i}.txt": generate_text(45) for i in range(12)},
        "pending/.hidden+50% #1.md": shared_prefix + generate_text(46),
        "pending/_draft.txt": shared_prefix + generate_text(47) + "y" * 1300,
        "failed/again.txt": "y" * 2000,
        "pending/" + "n" * 497 + ".txt": generate_text(48),
        "pending/" + "d/" * 500 + "deep.txt": generate_text(48),
        "pending/z.txt": generate_text(48),
        "pending/empty.md": "",
        "pending/md": generate_text(49),
        "pending/table.csv": generate_text(49),
        "pending/letter.docx": generate_text(49),
        "pending/letter.txt": generate_text(49),
        "pending/latin.txt": "\ufeffGröße".encode() + "Größe der Tür".encode("latin-1"),
        "pending/scan.PDF": pdf,
        "pending/cut.pdf": pdf[:200],
        "pending/locked.pdf": make_pdf([["geheim"]], trailer=b" /Encrypt 9 0 R"),
        "pending/blank.pdf": make_pdf([[], []]),
        "failed/page.pdf": "<html></html>",
        "failed/known.md": generate_text(1),
        "processed/5.md": generate_text(5),
        "processed/6.md": generate_text(6),
        "processed/borrows.md": generate_text(5) + generate_text(50),
        "processed/borrows too.txt": generate_text(5) + generate_text(50),
        "processed/lost.pdf": pdf,
        "processed/letter.docx": generate_text(6),
    }
    contents = {
        path: c.encode() if isinstance(c, str) else c for path, c in files.items()
    }
    return [
        {"file_path": path, "modified_at": at(-i), "size_bytes": 1, "content": content}
        for i, (path, content) in enumerate(contents.items())
    ]


def _make_payloads():
    def make_body(content, **metadata):
        return json.dumps(
            {"content": content, "metadata": {"source_file": "post.md"} | metadata}
        )

    valid_body = make_body(
        generate_text(60), source_type="md", category="netz", tags=["a", None, "a", 7]
    )
    bodies = [
        *[valid_body] * 8,
        make_body(generate_text(60), source_file="other.md"),
        make_body(generate_text(0) + generate_text(61), category=2025, unparsed="x"),
        make_body(
            12345, source_file=True, source_type="", category={"a": [1]}, tags=[]
        ),
        make_body("x" * 2000, source_file="n" * 500),
        f"\n {json.dumps(json.loads(make_body(generate_text(62))), indent=2, ensure_ascii=False)}\n",
        *(make_body(blank) for blank in (None, "", " \n")),
        make_body("Text", source_file=None),
        make_body("Text", source_file="n" * 501),
        make_body("Text", category="🔧" * 101),
        *(make_body("Text", tags=invalid) for invalid in ("a,b", "", 5, {"a": 1})),
        *(
            json.dumps({"content": "Text", "metadata": invalid})
            for invalid in (None, "x", "", [])
        ),
        *(
            None,
            "",
            "null",
            "{}",
            "5",
            "content=Text",
            f"[{valid_body}]",
            valid_body[:50],
        ),
        *(
            valid_body + suffix
            for suffix in (" x", valid_body, f",{valid_body}", "]", "}")
        ),
        make_body("Text").replace('"', "'"),
        make_body(float("nan")),
    ]
    rows = [
        {"payload_id": i, "received_at": at(-25 * (i // 2)), "body": body}
        for i, body in enumerate(bodies)
    ]
    return rows + rows[::5]


def _make_inserts(chunks):
    def make_row(minute, seed, file_content="a", **overrides):
        row = _make_file_chunks(seed, 300)[0] | {
            "file_hash": sha256(file_content),
            "sent_at": at(minute),
        }
        return row | overrides

    deleted_content = next(
        c["content"] for c in chunks if c["file_hash"] == sha256(generate_text(5))
    )
    rows = [
        make_row(minute, 70, file_content)
        for minute, file_content in enumerate("abacbdcaee")
    ]
    rows += [
        make_row(2, 71, "a"),
        make_row(2, 71, "e"),
        make_row(3, 72, "e"),
        make_row(3, 72, "a"),
    ]
    rows += [make_row(minute, 73, "e", content=deleted_content) for minute in (0, 4, 9)]
    rows += [
        make_row(1, 74, "e", content=chunks[0]["content"]),
        make_row(1, 75, "e", content=""),
    ]
    rows += [
        make_row(5, 76 + n, "e", embedding=vector)
        for n, vector in enumerate(_UNUSABLE_VECTORS)
    ]
    rows += [
        make_row(
            6,
            90,
            source_type=None,
            chunk_index=None,
            file_hash=None,
            category="🔧" * 100,
        ),
        make_row(6, 91, content=None, source_file=None, category="c" * 101),
        make_row(
            -9, 72, source_path="p" * 1001, source_type="t" * 21, file_hash="h" * 65
        ),
    ]
    rows = [row | {"insert_id": i} for i, row in enumerate(rows)]
    return rows + rows[::4]


def _make_file_calls():
    large_file_hash = sha256(generate_text(12, 14_000))
    small_file_hash = sha256(generate_text(5))
    hashes = [
        large_file_hash,
        large_file_hash,
        large_file_hash,
        large_file_hash,
        small_file_hash,
        small_file_hash.upper(),
        f" {small_file_hash}",
        sha256(generate_text(15)),
        "",
        None,
    ]
    deletes = [
        (2, "a"),
        (4, "a"),
        (6, "b"),
        (7, "c"),
        (8, "a"),
        (9, generate_text(5)),
        (4, generate_text(5)),
    ]
    calls = [("check", 0, file_hash, None) for file_hash in hashes]
    calls += [
        ("delete", minute, sha256(file_content), None)
        for minute, file_content in deletes
    ]
    calls += [
        ("delete", 1, None, None),
        ("delete", 1, large_file_hash.upper(), None),
        ("Delete", 1, large_file_hash, None),
    ]
    names = (None, "notiz3.md", "notiz3.md")
    calls += [
        ("lookup", 0, file_hash, name) for file_hash in hashes[3:] for name in names
    ]
    rows = [
        {"call_id": n, "call_kind": kind, "called_at": at(minute)}
        | {"file_hash": file_hash, "source_file": name}
        for n, (kind, minute, file_hash, name) in enumerate(calls)
    ]
    return rows + rows[::3]


def _make_documents():
    texts = [None, "", " \n", "\u00a0", "x" * 800, "x" * 801, "x" * 1280, "🔧" * 1281]
    texts += [
        generate_text(1),
        generate_text(1),
        generate_text(1) + generate_text(2),
        generate_text(1).upper(),
        generate_text(3, 9000),
    ]
    return [{"doc_id": 20 - i, "text": text} for i, text in enumerate(texts)]


def _requests():
    rng = random.Random(0)
    vectors = [vector(seed, 99) for seed in range(24)] + [
        vector(18, 0),
        *_UNUSABLE_VECTORS,
    ]
    return [
        {
            "request_id": i,
            "search_text": _SEARCH_TEXTS[i % (4 if i < 12 else len(_SEARCH_TEXTS))],
            "query_embedding": embedding,
            "result_limit": [None, 3, 12, None, 1, 2**31 - 1, None, 0, 50, -1][i % 10],
            "min_similarity": rng.choice([None, None, -1.0, 0.64]),
            "vector_weight": rng.choice([None, None, 0.0, 0.3, 1.2]),
            "filter_category": rng.choice([None, None, None, get_topic(i), "kantine"]),
            "filter_source_type": rng.choice([None, None, "md"]),
        }
        for i, embedding in enumerate(vectors)
    ]


def _make_search_log():
    searches = _requests()
    kinds = ["semantic", "fulltext", "hybrid"]
    rows = [
        search | {"search_id": i, "called_at": at(-i), "search_kind": kinds[i % 3]}
        for i, search in enumerate(searches + searches + [searches[1]] * 30)
    ]
    return rows + rows[::7]


def _make_patterns():
    patterns = [
        None,
        "",
        "%",
        "__",
        "%\\",
        "%\\\\Ablage%",
        "%ERR\\_4711%",
        "%E_100%",
        "%10\\%%",
    ]
    patterns += [
        "Notiz 1_\n%",
        "%STRAßE%",
        "%strasse%",
        "%.*%",
        "%\\Kabel%Router%",
        "%🔧_G%",
    ]
    patterns += ["%設定%", "%ΟΔΟΣ%", "%Σ d%", "%?\n", "%nirgends%", "%ERR\\_4711%"]
    return [
        {
            "pattern_id": 3 * i + offset,
            "like_pattern": pattern,
            "ignore_case": ignore_case,
        }
        for i, pattern in enumerate(patterns)
        for offset, ignore_case in enumerate((False, True, None))
    ]


def _make_tag_requests():
    tag_lists = [
        None,
        [],
        [None],
        [""],
        ["druck"],
        ["Druck"],
        ["druck", "stufe1", "druck", None],
    ]
    tag_lists += [["netz", "stufe1"], ["bau", "nirgends"]]
    return [
        {
            "tag_request_id": 3 * n + offset,
            "tags": tags,
            "match_all": flag,
            "request_id": request_id,
        }
        for n, tags in enumerate(tag_lists)
        for offset, (flag, request_id) in enumerate(
            [(True, 1), (False, n), (None, [None, 99][n % 2])]
        )
    ]


def _make_labels(chunks):
    rng = random.Random(1)
    pairs = [(rng.randrange(34), rng.choice(chunks)) for _ in range(900)]
    return [
        {
            "label_id": i,
            "request_id": request_id,
            "chunk_id": chunk["id"] + (i % 50 == 0),
            "grade": rng.choice(
                [2, 2, 1]
                if chunk["category"] == get_topic(request_id)
                else [0, 7, None]
            ),
            "judged_at": at(rng.randrange(3)),
        }
        for i, (request_id, chunk) in enumerate(pairs)
    ]
