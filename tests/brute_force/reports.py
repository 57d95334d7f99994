"""Brute-force reference implementations of the reports."""

from collections import Counter

from tests.brute_force import rules
from tests.brute_force.data import (
    calls,
    get_deleted_file_hashes,
    group_rows,
    sort_rows,
    select_columns,
    stored,
    table,
    values,
)
from tests.brute_force.ingestion import apply_deletes, chunk_append, files, text_analyze


def totals(chunks):
    return {
        "total_chunks": len(chunks),
        "total_files": len(values(chunks, "file_hash")),
        "embedded_chunks": sum(chunk["embedding"] is not None for chunk in chunks),
        "newest": max(values(chunks, "ingested_at"), default=None),
    }


def get_content_hashes(file):
    return values(rules.cut(file["text"]), "content_hash")


def ingest_summary(data_dir):
    source_types = ", ".join(sorted(values(stored(data_dir), "source_type")))
    return [
        totals(stored(data_dir)) | {"types": source_types if stored(data_dir) else None}
    ]


def ingest_summary_by_group(data_dir):
    null_keys = {"category": None, "source_type": None}
    yield null_keys | totals(stored(data_dir)) | {"grouped_by": "none"}
    for level in ("both", *null_keys):
        columns = list(null_keys) if level == "both" else [level]
        for chunks in group_rows(stored(data_dir), *columns).values():
            yield null_keys | select_columns(chunks[0], *columns) | totals(chunks) | {
                "grouped_by": level
            }


def stream_ingest_summary(data_dir):
    return [
        row
        for row in ingest_summary_by_group(data_dir)
        if row["grouped_by"] == "source_type"
    ]


def stream_payload_traffic(data_dir):
    deliveries = [
        row | {"hour": row["received_at"].replace(minute=0, second=0, microsecond=0)}
        for row in table(data_dir, "webhook_payloads")
    ]
    for hour, rows in group_rows(deliveries, "hour").items():
        bodies = {row["payload_id"]: row["body"] for row in rows}
        reasons = [rules.parse_payload(body)["reason"] for body in bodies.values()]
        yield {
            "hour_start": hour,
            "deliveries": len(rows),
            "payloads": len(reasons),
            "accepted": reasons.count(None),
            "rejected": len(reasons) - reasons.count(None),
            "malformed": reasons.count("malformed"),
        }


def daily_ingest_growth(data_dir):
    rows = [
        c | {"day": c["ingested_at"].date()}
        for c in stored(data_dir)
        if c["ingested_at"]
    ]
    chunk_count, seen_files = 0, set()
    for day, chunks in sorted(group_rows(rows, "day").items()):
        new_files = values(chunks, "file_hash") - seen_files
        chunk_count = chunk_count + len(chunks)
        seen_files = seen_files | new_files
        yield {
            "ingest_day": day,
            "new_chunks": len(chunks),
            "new_files": len(new_files),
            "total_chunks": chunk_count,
            "total_files": len(seen_files),
        }


def tag_catalog(data_dir):
    tag_rows = [
        c | {"tag": tag}
        for c in stored(data_dir)
        for tag in set(c["tags"] or ()) - {None}
    ]
    for tag, chunks in group_rows(tag_rows, "tag").items():
        counts = Counter(chunk["category"] for chunk in chunks)
        yield {
            "tag": tag,
            "chunk_count": len(chunks),
            "file_count": len(values(chunks, "file_hash")),
            "top_category": max(
                sorted(values(chunks, "category")), key=counts.get, default=None
            ),
            "newest": totals(chunks)["newest"],
        }


def store_integrity_audit(data_dir):
    by_position = group_rows(stored(data_dir), "file_hash", "chunk_index")
    for chunk in stored(data_dir):
        file_hash = chunk["file_hash"]
        index = chunk["chunk_index"]
        total = chunk["total_chunks"]
        vector = chunk["embedding"]
        findings = {
            "hash mismatch": chunk["content_hash"] != rules.sha256(chunk["content"]),
            "no embedding": vector is None,
            "unusable embedding": vector is not None and not rules.is_usable(vector),
            "no file hash": file_hash is None,
            "index out of range": index < 0 or (total is not None and index >= total),
            "repeated index": file_hash is not None
            and len(by_position[file_hash, index]) > 1,
        }
        yield from (chunk | {"finding": name} for name in findings if findings[name])


def check_file_ingested(data_dir):
    chunks_by_file = group_rows(stored(data_dir), "file_hash") | {None: []}
    for call in calls(data_dir, "check"):
        chunks = chunks_by_file.get(call["file_hash"], [])
        first_ingested_at = min(values(chunks, "ingested_at"), default=None)
        yield call | {
            "is_ingested": bool(chunks),
            "chunk_count": len(chunks),
            "ingested_at": first_ingested_at,
        }


def file_catalog(data_dir):
    for file_hash, chunks in group_rows(
        sort_rows(stored(data_dir), "id"), "file_hash"
    ).items():
        total_chunks = max(values(chunks, "total_chunks"), default=None)
        missing_indexes = set(range(total_chunks or 0)) - values(chunks, "chunk_index")
        if file_hash is not None:
            yield chunks[0] | {
                "chunk_count": len(chunks),
                "unembedded_chunks": sum(
                    chunk["embedding"] is None for chunk in chunks
                ),
                "total_chunks": total_chunks,
                "missing_chunks": (
                    None if total_chunks is None else len(missing_indexes)
                ),
                "first_ingested_at": min(values(chunks, "ingested_at"), default=None),
                "last_ingested_at": max(values(chunks, "ingested_at"), default=None),
            }


def reconcile_processed_files(data_dir):
    owner_by_hash = {
        chunk["content_hash"]: chunk["file_hash"] for chunk in stored(data_dir)
    }
    for file in files(data_dir, "processed/"):
        content_hashes = get_content_hashes(file)
        owners = [owner_by_hash[h] for h in content_hashes if h in owner_by_hash]
        status = (
            "complete"
            if len(owners) == len(content_hashes)
            else "partial" if owners else "absent"
        )
        yield file | {
            "own_chunks": owners.count(file["file_hash"]),
            "borrowed_chunks": len(owners) - owners.count(file["file_hash"]),
            "missing_chunks": len(content_hashes) - len(owners),
            "verdict": "unreadable" if file["error"] else status,
        }


def delete_impact_preview(data_dir):
    owner_by_hash = {
        chunk["content_hash"]: chunk["file_hash"] for chunk in stored(data_dir)
    }
    deleted_hashes = get_deleted_file_hashes(data_dir)
    for file in files(data_dir, "processed/"):
        content_hashes = (
            set() if file["file_hash"] in deleted_hashes else get_content_hashes(file)
        )
        for owner_hash, chunk_count in Counter(
            map(owner_by_hash.get, content_hashes)
        ).items():
            if owner_hash in deleted_hashes:
                counts = {
                    "lost_chunks": chunk_count,
                    "file_chunks": len(content_hashes),
                }
                yield file | {"deleted_hash": owner_hash} | counts


def linked_file_groups(data_dir):
    readable_files = group_rows(
        [f for f in files(data_dir, "") if not f["error"]], "file_hash"
    )
    chunk_hashes = {
        key: get_content_hashes(copies[0]) for key, copies in readable_files.items()
    }
    file_counts = Counter(h for hashes in chunk_hashes.values() for h in hashes)
    unvisited = set(chunk_hashes)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if chunk_hashes[other] & chunk_hashes[member]
            }
            unvisited -= neighbours
            component += neighbours
        for member in component:
            yield {
                "file_hash": member,
                "group_hash": min(component),
                "group_size": len(component),
                "shared_chunks": sum(file_counts[h] > 1 for h in chunk_hashes[member]),
            }


def postings_index_build(data_dir):
    for lexeme, postings in group_rows(text_analyze(data_dir), "lexeme").items():
        yield {
            "lexeme": lexeme,
            "chunk_count": len(postings),
            "occurrences": sum(len(posting["positions"]) for posting in postings),
            "file_count": len(values(postings, "file_hash")),
        }


def postings_index_refresh(data_dir):
    before, after = (
        Counter(
            lexeme for chunk in chunks for lexeme in rules.analyse(chunk["content"])
        )
        for chunks in (stored(data_dir), get_updated_chunks(data_dir))
    )
    for lexeme in before | after:
        if before[lexeme] != after[lexeme]:
            yield {
                "lexeme": lexeme,
                "chunks_before": before[lexeme],
                "chunks_after": after[lexeme],
            }


def get_updated_chunks(data_dir):
    return apply_deletes(data_dir, stored(data_dir) + chunk_append(data_dir))


def trigram_index_build(data_dir):
    ids_by_trigram = {}
    for chunk in stored(data_dir):
        text = chunk["content"].lower()
        for trigram in {text[start : start + 3] for start in range(len(text) - 2)}:
            ids_by_trigram.setdefault(trigram, []).append(chunk["id"])
    for trigram, ids in ids_by_trigram.items():
        id_range = {"first_id": min(ids), "last_id": max(ids)}
        yield {"trigram": trigram, "chunk_count": len(ids)} | id_range


def metadata_lookup_index(data_dir):
    def build_index(chunks):
        index = {}
        for chunk in chunks:
            fields = ("source_file", "file_hash", "category", "source_type")
            index_keys = {(name, chunk[name]) for name in fields}
            index_keys |= {("tag", tag) for tag in chunk["tags"] or ()}
            for name, value in index_keys:
                if value is not None:
                    index.setdefault((name, value), []).append(chunk["content_hash"])
        return index

    before = build_index(stored(data_dir))
    after = build_index(get_updated_chunks(data_dir))
    for key in before | after:
        yield {
            "field_name": key[0],
            "field_value": key[1],
            "chunks_before": len(before.get(key, ())),
            "chunks_after": len(after.get(key, ())),
            "first_hash": min(after.get(key, ()), default=None),
        }
