"""Brute-force reference implementations of chunk preparation, ingestion and deletion."""

from collections import Counter
from datetime import datetime

from tests.brute_force import rules
from tests.brute_force.data import (
    calls,
    get_deleted_file_hashes,
    group_rows,
    read_logged_searches,
    read_deduplicated,
    sort_rows,
    select_columns,
    stored,
    table,
    values,
)


def files(data_dir, folder="pending/"):
    rows = []
    for file in sort_rows(table(data_dir, "inbox_files"), "file_path"):
        name = file["file_path"].rpartition("/")[2]
        extension = name.rpartition(".")[2].lower() if "." in name else None
        if file["file_path"].startswith(folder) and extension in (
            "pdf",
            "txt",
            "docx",
            "md",
        ):
            metadata = {
                "file_path": file["file_path"],
                "source_path": file["file_path"],
                "source_file": name,
                "source_type": extension,
                "source_modified_at": file["modified_at"],
                "file_hash": rules.sha256(file["content"]),
                "size_bytes": len(file["content"]),
            }
            rows.append(metadata | rules.extract(extension, file["content"]))
    return rows


def classify_inbox_files(data_dir, known, folder="pending/"):
    return judge(files(data_dir, folder), known, folder)


def judge(found, known, folder="pending/", is_refused=lambda text: False):
    processed_hashes, outcomes = set(), []
    for file in found:
        too_long = len(file["source_file"]) > 500 or len(file["file_path"]) > 1000
        if file["file_hash"] in known:
            status, reason = "skipped", "known"
        elif file["error"] or too_long:
            status = "failed"
            reason = file["error"] or "too long"
        elif is_refused(file["text"]):
            status, reason = "failed", "embedding"
        elif file["file_hash"] in processed_hashes:
            status, reason = "skipped", "copy"
        else:
            status, reason = "processed", None
            processed_hashes.add(file["file_hash"])
        target = (
            None
            if status == "skipped"
            else f"{status}/{file['file_path'][len(folder) :]}"
        )
        outcomes.append(
            file | {"status": status, "reason": reason, "target_path": target}
        )
    return outcomes


def ingest(documents, store, *chunk_args):
    """Return the new chunks of processed documents, deduplicated by content hash.

    Sets total_chunks and chunks_inserted on every document in place.
    """
    seen_hashes = values(store, "content_hash")
    new_chunks = []
    for doc in documents:
        chunks = (
            rules.cut(doc["text"], *chunk_args) if doc["status"] == "processed" else []
        )
        doc.update(total_chunks=len(chunks), chunks_inserted=0)
        for chunk in chunks:
            if chunk["content_hash"] not in seen_hashes:
                seen_hashes.add(chunk["content_hash"])
                new_chunks.append(doc | chunk)
                doc["chunks_inserted"] += 1
    return new_chunks


def posted(data_dir):
    payloads = sort_rows(payload_parse(data_dir), "received_at", "payload_id")
    return [
        p | {"text": p["content"], "status": "failed" if p["reason"] else "processed"}
        for p in payloads
    ]


def is_complete(chunks):
    count = len(chunks)
    indexes = sorted(chunk["chunk_index"] for chunk in chunks)
    return all(chunk["total_chunks"] == count for chunk in chunks) and indexes == list(
        range(count)
    )


def apply_deletes(data_dir, chunks):
    deleted_hashes = get_deleted_file_hashes(data_dir)
    return [chunk for chunk in chunks if chunk["file_hash"] not in deleted_hashes]


def inbox_scan(data_dir):
    pending_files = files(data_dir)
    stored_hashes = values(stored(data_dir), "file_hash")
    hash_counts = Counter(file["file_hash"] for file in pending_files)
    return [
        f
        | {
            "is_ingested": f["file_hash"] in stored_hashes,
            "copies": hash_counts[f["file_hash"]],
        }
        for f in pending_files
    ]


def text_extract(data_dir):
    return files(data_dir)


def pdf_extract(data_dir):
    for file in table(data_dir, "inbox_files"):
        if file["file_path"].lower().endswith(".pdf"):
            text, pages = rules.read_pdf(file["content"]) or (None, None)
            yield file | {"ok": text is not None, "text": text, "pages": pages}


def payload_parse(data_dir):
    return [
        p | rules.parse_payload(p["body"])
        for p in read_deduplicated(data_dir, "webhook_payloads")
    ]


def chunk_documents(data_dir):
    return [
        doc | chunk
        for doc in table(data_dir, "documents")
        for chunk in rules.cut(doc["text"])
    ]


def chunk_validate(data_dir):
    return [
        rules.validate(insert)
        for insert in read_deduplicated(data_dir, "chunk_inserts")
    ]


def embed_chunks(data_dir):
    return [
        chunk | {"embedding": rules.embed("search_document: " + chunk["content"])}
        for chunk in stored(data_dir)
    ]


def embed_queries(data_dir, name="search_log"):
    return [
        call | {"query_embedding": rules.embed("search_query: " + call["search_text"])}
        for call in read_deduplicated(data_dir, name)
        if call["search_text"] is not None
    ]


def text_analyze(data_dir):
    return [
        select_columns(chunk, "id", "file_hash")
        | {"lexeme": lexeme, "positions": positions}
        for chunk in stored(data_dir)
        for lexeme, positions in rules.analyse(chunk["content"]).items()
    ]


def stem_dictionary(data_dir):
    counts = Counter(
        word for chunk in stored(data_dir) for word in rules.words(chunk["content"])
    )
    for word in counts.keys() - rules.stop_words():
        yield {"word": word, "lexeme": rules.stem(word), "occurrences": counts[word]}


def query_terms(data_dir):
    for call in read_logged_searches(data_dir, "fulltext", "hybrid"):
        terms = sorted(rules.analyse(call["search_text"]))
        yield call | {"terms": terms, "is_searchable": bool(terms)}


def ingest_files(data_dir):
    return ingest(
        classify_inbox_files(data_dir, values(stored(data_dir), "file_hash")),
        stored(data_dir),
    )


def ingest_file_outcomes(data_dir, folder="pending/"):
    outcomes = classify_inbox_files(
        data_dir, values(stored(data_dir), "file_hash"), folder
    )
    ingest(outcomes, stored(data_dir))
    return outcomes


def retry_failed_files(data_dir):
    return ingest_file_outcomes(data_dir, "failed/")


def resume_interrupted_files(data_dir):
    stored_hashes = values(stored(data_dir), "file_hash")
    return ingest(
        [
            f
            for f in classify_inbox_files(data_dir, ())
            if f["file_hash"] in stored_hashes
        ],
        stored(data_dir),
    )


def replace_edited_files(data_dir):
    chunks_by_path = group_rows(stored(data_dir), "source_path")
    edited_files = [
        file | {"chunks_deleted": len(chunks_by_path.pop(file["file_path"]))}
        for file in ingest_file_outcomes(data_dir)
        if file["status"] == "processed" and file["file_path"] in chunks_by_path
    ]
    ingest(
        edited_files, [chunk for chunks in chunks_by_path.values() for chunk in chunks]
    )
    return edited_files


def ingest_payloads(data_dir):
    return ingest(posted(data_dir), stored(data_dir))


def ingest_payload_responses(data_dir):
    responses = posted(data_dir)
    ingest(responses, stored(data_dir))
    return responses


def ingest_both_entry_points(data_dir):
    file_chunks = ingest_files(data_dir)
    payload_chunks = ingest(posted(data_dir), stored(data_dir) + file_chunks)
    chunks_by_origin = {
        "stored": stored(data_dir),
        "file": file_chunks,
        "payload": payload_chunks,
    }
    for origin, chunks in chunks_by_origin.items():
        for source_type, group in group_rows(chunks, "source_type").items():
            yield {
                "origin": origin,
                "source_type": source_type,
                "total_chunks": len(group),
                "total_files": len(values(group, "file_hash")),
                "embedded_chunks": sum(
                    chunk.get("embedding", []) is not None for chunk in group
                ),
            }


def ingest_document_table(data_dir):
    seen, outcomes = set(), []
    for doc in sort_rows(table(data_dir, "documents"), "doc_id"):
        text = doc["text"]
        status = (
            "failed"
            if rules.is_blank(text)
            else "skipped" if text in seen else "processed"
        )
        seen.add(text)
        outcomes.append(doc | {"status": status, "file_hash": rules.sha256(text)})
    ingest(outcomes, [])
    return outcomes


def chunk_table_setup(data_dir):
    for chunk in stored(data_dir):
        size = None if chunk["embedding"] is None else len(chunk["embedding"])
        yield chunk | {
            "embedding_size": size,
            "lexeme_count": len(rules.analyse(chunk["content"])),
        }


def get_valid_inserts(data_dir):
    return sort_rows(
        [i for i in chunk_validate(data_dir) if i["is_valid"]], "sent_at", "insert_id"
    )


def chunk_append(data_dir):
    stored_hashes = values(stored(data_dir), "content_hash")
    inserts_by_hash = group_rows(get_valid_inserts(data_dir), "content_hash")
    new_inserts = [
        rows[0] for key, rows in inserts_by_hash.items() if key not in stored_hashes
    ]
    return [
        insert | {"has_embedding": insert["embedding"] is not None}
        for insert in new_inserts
    ]


def delete_file_chunks(data_dir):
    chunk_counts = Counter(chunk["file_hash"] for chunk in stored(data_dir))
    del chunk_counts[None]
    deletes = sort_rows(calls(data_dir, "delete"), "called_at", "call_id")
    return [
        call | {"deleted_count": chunk_counts.pop(call["file_hash"], 0)}
        for call in deletes
    ]


def stream_file_deletes(data_dir):
    return apply_deletes(data_dir, stored(data_dir))


def restore_after_delete(data_dir):
    deleted_hashes = get_deleted_file_hashes(data_dir) & values(
        stored(data_dir), "file_hash"
    )
    return ingest(
        classify_inbox_files(data_dir, deleted_hashes, "processed/"),
        stream_file_deletes(data_dir),
    )


def compact_store(data_dir):
    chunks = apply_deletes(data_dir, stored(data_dir) + chunk_append(data_dir))
    return [
        chunk | {"lexeme_count": len(rules.analyse(chunk["content"]))}
        for chunk in chunks
    ]


def purge_superseded_versions(data_dir):
    for path, chunks in group_rows(stored(data_dir), "source_path").items():
        versions = group_rows(chunks, "file_hash")
        version_history = sorted(
            (
                max(values(versions[file_hash], "ingested_at"), default=datetime.min),
                file_hash,
            )
            for file_hash in values(chunks, "file_hash")
        )
        for _, superseded_hash in version_history[:-1] if path is not None else []:
            yield {
                "source_path": path,
                "file_hash": superseded_hash,
                "current_hash": version_history[-1][1],
                "chunk_count": len(versions[superseded_hash]),
                "is_deleted": is_complete(versions[version_history[-1][1]]),
            }


def backfill_missing_embeddings(data_dir):
    pairs = zip(stored(data_dir), embed_chunks(data_dir), strict=True)
    return [embedded for original, embedded in pairs if original["embedding"] is None]


def reassemble_documents(data_dir):
    for file_hash, chunks in group_rows(stored(data_dir), "file_hash").items():
        if file_hash is not None and is_complete(chunks):
            first, *rest = sort_rows(chunks, "chunk_index")
            text = first["content"] + "".join(chunk["content"][320:] for chunk in rest)
            yield select_columns(first, "file_hash", "source_file") | {
                "chunk_count": len(chunks),
                "text": text,
                "hash_matches": rules.sha256(text) == file_hash,
            }


def rechunk_stored_files(data_dir):
    documents = [
        doc | {"status": "processed"} for doc in reassemble_documents(data_dir)
    ]
    return ingest(sort_rows(documents, "file_hash"), [], 1200, 200)


def replay_store_changes(data_dir, as_of=None):
    store = {
        chunk["content_hash"]: chunk | {"insert_id": None} for chunk in stored(data_dir)
    }
    changes = [(call["called_at"], call) for call in calls(data_dir, "delete")]
    changes += [(insert["sent_at"], insert) for insert in get_valid_inserts(data_dir)]
    for event_time, change in sorted(changes, key=lambda event: event[0]):
        if as_of and event_time > as_of:
            break
        if "insert_id" in change:
            store.setdefault(change["content_hash"], change)
        elif change["file_hash"] is not None:
            store = {
                h: row
                for h, row in store.items()
                if row["file_hash"] != change["file_hash"]
            }
    return store.values()


def ingest_with_model_failures(data_dir):
    def make_token_limit_check(store):
        stored_hashes = values(store, "content_hash")
        return lambda text: any(
            len(rules.words("search_document: " + chunk["content"])) > 120
            for chunk in rules.cut(text)
            if chunk["content_hash"] not in stored_hashes
        )

    store = stored(data_dir)
    file_outcomes = judge(
        files(data_dir),
        values(store, "file_hash"),
        is_refused=make_token_limit_check(store),
    )
    store = store + ingest(file_outcomes, store)
    payload_outcomes = posted(data_dir)
    exceeds_token_limit = make_token_limit_check(store)
    for payload in payload_outcomes:
        if payload["status"] == "processed" and exceeds_token_limit(payload["text"]):
            payload.update(status="failed", reason="embedding")
    ingest(payload_outcomes, store)
    return [
        file | {"origin": "file", "input_key": file["file_path"]}
        for file in file_outcomes
    ] + [
        payload | {"origin": "payload", "input_key": str(payload["payload_id"])}
        for payload in payload_outcomes
    ]


def store_export_import(data_dir):
    def escape_field(text):
        escapes = str.maketrans({"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"})
        return r"\N" if text is None else text.translate(escapes)

    def quote_tag(tag):
        return (
            "NULL"
            if tag is None
            else '"' + tag.replace("\\", r"\\").replace('"', r"\"") + '"'
        )

    for chunk in stored(data_dir):
        tags = chunk["tags"]
        timestamp = chunk["ingested_at"]
        array_literal = (
            None if tags is None else "{" + ",".join(map(quote_tag, tags)) + "}"
        )
        yield chunk | {
            "content_field": escape_field(chunk["content"]),
            "tags_field": escape_field(array_literal),
            "ingested_at_field": escape_field(
                timestamp and timestamp.isoformat(" ", "microseconds")
            ),
        }
