"""Brute-force reference searches that compare every request against every chunk."""

import math
from collections import Counter
from functools import cache

import numpy as np

from tests.brute_force import ingestion, rules
from tests.brute_force.data import (
    calls,
    group_rows,
    read_logged_searches,
    sort_rows,
    select_columns,
    stored,
    table,
    values,
)

PERCENTS = range(0, 101, 10)


def option(request, name):
    defaults = {"result_limit": 5, "min_similarity": 0.3, "vector_weight": 0.7}
    return defaults.get(name) if request.get(name) is None else request[name]


def passes(request, chunk, *columns):
    return all(
        option(request, f"filter_{column}") in (None, chunk[column])
        for column in columns
    )


def rank_hits(request, scored_rows, score, tie_break="id"):
    ranked = sorted(scored_rows, key=lambda row: (-row[score], row[tie_break]))
    limit = max(option(request, "result_limit"), 0)
    return [
        request | row | {"hit_rank": rank} for rank, row in enumerate(ranked[:limit], 1)
    ]


class Corpus:
    """In-memory chunk collection that evaluates one search request at a time."""

    def __init__(self, chunks, tie_break="id"):
        self.chunks, self.tie_break = chunks, tie_break
        self.embedded = [
            chunk for chunk in chunks if rules.is_usable(chunk.get("embedding"))
        ]
        self.matrix = np.array([c["embedding"] for c in self.embedded]).reshape(
            -1, rules.DIMENSION
        )
        self.squares = (self.matrix**2).sum(axis=1)

    def cosines(self, vector):
        return self.matrix @ vector / np.sqrt(self.squares * np.dot(vector, vector))

    def similar(self, request):
        """Yield chunks that pass the filters and similarity threshold, most similar first."""
        if rules.is_usable(request["query_embedding"]):
            similarities = self.cosines(request["query_embedding"])
            for index in np.argsort(-similarities):
                chunk = self.embedded[index]
                similarity = rules.round_score(similarities[index])
                if similarity < option(request, "min_similarity"):
                    return
                if passes(request, chunk, "category", "source_type"):
                    yield chunk | {"similarity": similarity}

    def semantic(self, request):
        scored = []
        for chunk in self.similar(request):
            limit_reached = scored and len(scored) >= option(request, "result_limit")
            if limit_reached and chunk["similarity"] < scored[-1]["similarity"]:
                break
            scored.append(chunk)
        return rank_hits(request, scored, "similarity", self.tie_break)

    def matching(self, request):
        matches = [
            c
            for c in self.chunks
            if rules.matches(request["search_text"], c["content"])
        ]
        return [chunk for chunk in matches if passes(request, chunk, "category")]

    def fulltext(self, request):
        scored = [
            chunk
            | {"text_rank": rules.text_rank(request["search_text"], chunk["content"])}
            for chunk in self.matching(request)
        ]
        return rank_hits(request, scored, "text_rank", self.tie_break)

    def candidates(self, request):
        if not rules.is_usable(request["query_embedding"]):
            return []
        candidate_request = request | {"min_similarity": -2, "filter_source_type": None}
        candidate_request["result_limit"] = 3 * option(request, "result_limit")
        defaults = {
            "vector_place": None,
            "text_place": None,
            "vector_similarity": 0,
            "text_rank": 0,
        }
        merged = {}
        for hit in self.semantic(candidate_request):
            vector_fields = {
                "vector_place": hit["hit_rank"],
                "vector_similarity": hit["similarity"],
            }
            merged[hit[self.tie_break]] = hit | defaults | vector_fields
        for hit in self.fulltext(candidate_request):
            key = hit[self.tie_break]
            merged[key] = (
                merged.get(key, defaults) | hit | {"text_place": hit["hit_rank"]}
            )
        return list(merged.values())

    def hybrid(self, request):
        scored = fuse_ranks(self.candidates(request), request)
        return rank_hits(request, scored, "combined_score", self.tie_break)


def fuse_ranks(candidates, request):
    weight = option(request, "vector_weight")
    for row in candidates:
        vector_score = weight / (60 + (row["vector_place"] or 1000))
        text_score = (1 - weight) / (60 + (row["text_place"] or 1000))
        yield row | {"combined_score": rules.round_score(vector_score + text_score)}


def rank_hits_by_weight(data_dir, request):
    candidates = corpus(data_dir).candidates(request)
    return {
        percent: rank_hits(
            request,
            fuse_ranks(candidates, {"vector_weight": percent / 100}),
            "combined_score",
        )
        for percent in PERCENTS
    }


@cache
def corpus(data_dir):
    return Corpus(stored(data_dir))


def requests(data_dir):
    return table(data_dir, "search_requests")


def answers(search, asked):
    return [hit for request in asked for hit in search(request)]


def get_search_methods(data_dir):
    search_corpus = corpus(data_dir)
    return [
        ("semantic", search_corpus.semantic, "similarity"),
        ("fulltext", search_corpus.fulltext, "text_rank"),
        ("hybrid", search_corpus.hybrid, "combined_score"),
    ]


def semantic_search(data_dir):
    return answers(corpus(data_dir).semantic, requests(data_dir))


def fulltext_search(data_dir):
    return answers(corpus(data_dir).fulltext, requests(data_dir))


def hybrid_search(data_dir):
    return answers(corpus(data_dir).hybrid, requests(data_dir))


def hybrid_candidates(data_dir):
    for request in requests(data_dir):
        candidates = list(fuse_ranks(corpus(data_dir).candidates(request), request))
        returned_ids = values(rank_hits(request, candidates, "combined_score"), "id")
        yield from (
            row | {"is_returned": row["id"] in returned_ids} for row in candidates
        )


def rejected_search_requests(data_dir):
    for call in read_logged_searches(data_dir, "semantic", "hybrid"):
        if option(call, "result_limit") < 0:
            yield call | {"problem": "negative limit"}
        elif not rules.is_usable(call["query_embedding"]):
            yield call | {"problem": "unusable vector"}


def plain_text_search(data_dir):
    embedded_queries = ingestion.embed_queries(data_dir, "search_requests")
    return answers(Corpus(ingestion.embed_chunks(data_dir)).hybrid, embedded_queries)


def sql_search_functions(data_dir):
    for kind, search, score_column in get_search_methods(data_dir):
        for hit in answers(search, requests(data_dir)):
            yield hit | {"search_kind": kind, "score": hit[score_column]}


def search_after_ingest(data_dir):
    updated_corpus = Corpus(
        stored(data_dir) + ingestion.ingest_payloads(data_dir), "content_hash"
    )
    hits = answers(updated_corpus.fulltext, requests(data_dir))
    return [hit | {"is_new": "id" not in hit} for hit in hits]


def search_after_delete(data_dir):
    return answers(
        Corpus(ingestion.stream_file_deletes(data_dir)).hybrid, requests(data_dir)
    )


def get_point_in_time_results(data_dir):
    """Yield each logged search, the store snapshot as of its call time, and its exact hits."""
    score_columns = {
        "semantic": "similarity",
        "fulltext": "text_rank",
        "hybrid": "combined_score",
    }
    for as_of, searches in group_rows(
        read_logged_searches(data_dir, *score_columns), "called_at"
    ).items():
        snapshot = Corpus(
            list(ingestion.replay_store_changes(data_dir, as_of)), "content_hash"
        )
        for call in searches:
            hits = getattr(snapshot, call["search_kind"])(call)
            yield call, snapshot.chunks, [
                h | {"score": h[score_columns[call["search_kind"]]]} for h in hits
            ]


def search_with_context(data_dir):
    file_chunks = [
        c for c in sort_rows(stored(data_dir), "id") if c["file_hash"] is not None
    ]
    by_position = group_rows(file_chunks, "file_hash", "chunk_index")
    for hit in semantic_search(data_dir):
        prev_chunk, next_chunk = (
            by_position.get((hit["file_hash"], hit["chunk_index"] + offset), [{}])[0]
            for offset in (-1, 1)
        )
        first, *rest = (
            chunk["content"] for chunk in (prev_chunk, hit, next_chunk) if chunk
        )
        passage = first + "".join(content[320:] for content in rest)
        neighbours = {
            "previous_id": prev_chunk.get("id"),
            "next_id": next_chunk.get("id"),
        }
        yield hit | neighbours | {"passage": passage}


def file_level_search(data_dir):
    for request in requests(data_dir):
        top_hits = [
            rank_hits({}, chunks, "similarity")[0] | {"matching_chunks": len(chunks)}
            for file_hash, chunks in group_rows(
                corpus(data_dir).similar(request), "file_hash"
            ).items()
            if file_hash is not None
        ]
        yield from (
            hit | {"best_id": hit["id"]}
            for hit in rank_hits(request, top_hits, "similarity")
        )


def has_tags(tag_request, chunk):
    query_tags = set(tag_request["tags"] or ()) - {None}
    chunk_tags = set(chunk["tags"] or ())
    return bool(query_tags & chunk_tags) and (
        not tag_request["match_all"] or query_tags <= chunk_tags
    )


def tag_filter(data_dir):
    for request in table(data_dir, "tag_requests"):
        yield from (
            request | chunk for chunk in stored(data_dir) if has_tags(request, chunk)
        )


def tagged_semantic_search(data_dir):
    for tag_request in table(data_dir, "tag_requests"):
        for request in group_rows(requests(data_dir), "request_id").get(
            tag_request["request_id"], []
        ):
            scored = [
                c for c in corpus(data_dir).similar(request) if has_tags(tag_request, c)
            ]
            yield from rank_hits(tag_request | request, scored, "similarity")


def file_lookup(data_dir):
    lookups = group_rows(
        sort_rows(calls(data_dir, "lookup"), "call_id"), "file_hash", "source_file"
    )
    lookups.pop((None, None), None)
    for (file_hash, name), lookup_calls in lookups.items():
        for chunk in stored(data_dir):
            if file_hash in (None, chunk["file_hash"]) and name in (
                None,
                chunk["source_file"],
            ):
                yield lookup_calls[0] | chunk


def pattern_search(data_dir):
    for pattern in table(data_dir, "pattern_requests"):
        for chunk in stored(data_dir):
            if rules.like(
                pattern["like_pattern"], chunk["content"], pattern["ignore_case"]
            ):
                yield pattern | chunk


def trigram_search(data_dir):
    matches_by_pattern = group_rows(pattern_search(data_dir), "pattern_id")
    for pattern in table(data_dir, "pattern_requests"):
        chunks = matches_by_pattern.get(pattern["pattern_id"], [])
        yield pattern | {
            "match_count": len(chunks),
            "file_count": len(values(chunks, "file_hash")),
            "first_id": min(values(chunks, "id"), default=None),
        }


def postings_search(data_dir):
    for request in requests(data_dir):
        for chunk in corpus(data_dir).matching(request):
            positions = map(
                rules.analyse(chunk["content"]).get,
                rules.analyse(request["search_text"]),
            )
            yield request | chunk | {"occurrences": sum(map(len, positions))}


def search_facets(data_dir):
    for request in requests(data_dir):
        facets = {}
        for chunk in corpus(data_dir).matching(select_columns(request, "search_text")):
            tags = {("tag", tag) for tag in chunk["tags"] or ()}
            for facet in (
                tags | select_columns(chunk, "category", "source_type").items()
            ):
                facets.setdefault(facet, []).append(chunk)
        for (facet, value), chunks in facets.items():
            if value is not None:
                file_hashes = values(chunks, "file_hash")
                counts = {"chunk_count": len(chunks), "file_count": len(file_hashes)}
                yield request | {"facet": facet, "facet_value": value} | counts


def fuzzy_word_suggestions(data_dir):
    @cache
    def get_trigrams(word):
        return {f"  {word} "[start : start + 3] for start in range(len(word) + 1)}

    counts = Counter(
        word for c in stored(data_dir) for word in set(rules.words(c["content"]))
    )
    query_words = {
        w for request in requests(data_dir) for w in rules.words(request["search_text"])
    }
    for query_word in query_words - counts.keys():
        trigrams = get_trigrams(query_word)
        jaccard = {
            w: len(trigrams & get_trigrams(w)) / len(trigrams | get_trigrams(w))
            for w in counts
        }
        ranked = sorted(
            (-jaccard[w], -counts[w], w) for w in counts if jaccard[w] >= 0.3
        )
        for rank, (_, _, word) in enumerate(ranked[:3], 1):
            yield {
                "query_word": query_word,
                "suggestion_rank": rank,
                "suggestion": word,
                "similarity": jaccard[word],
                "chunk_count": counts[word],
            }


def unanswered_searches(data_dir):
    vocabulary = values(ingestion.text_analyze(data_dir), "lexeme")
    searches = [
        c | {"terms": " ".join(c["terms"])} for c in ingestion.query_terms(data_dir)
    ]
    for terms, search_calls in group_rows(searches, "terms").items():
        if terms and not corpus(data_dir).matching(
            select_columns(search_calls[0], "search_text")
        ):
            yield {
                "terms": terms,
                "call_count": len(search_calls),
                "unknown_terms": len(set(terms.split(" ")) - vocabulary),
                "first_called_at": min(values(search_calls, "called_at")),
                "last_called_at": max(values(search_calls, "called_at")),
            }


def stream_search_calls(data_dir):
    return answers(
        corpus(data_dir).fulltext, read_logged_searches(data_dir, "fulltext")
    )


def stream_saved_searches(data_dir):
    appended_corpus = Corpus(ingestion.chunk_append(data_dir), "content_hash")
    overrides = {"result_limit": len(appended_corpus.chunks), "filter_category": None}
    return answers(
        appended_corpus.fulltext,
        [request | overrides for request in requests(data_dir)],
    )


def get_latest_grades(data_dir):
    """Return the latest valid relevance grades, keyed by request ID and then chunk ID."""
    grades = {}
    for label in sort_rows(
        table(data_dir, "relevance_labels"), "judged_at", "label_id"
    ):
        if label["grade"] in (0, 1, 2):
            grades.setdefault(label["request_id"], {})[label["chunk_id"]] = label[
                "grade"
            ]
    return grades


def get_labelled_requests(data_dir):
    stored_ids = values(stored(data_dir), "id")
    labels = get_latest_grades(data_dir)
    for request in requests(data_dir):
        grades = {
            i: g
            for i, g in labels.get(request["request_id"], {}).items()
            if i in stored_ids
        }
        if any(grades.values()) and option(request, "result_limit") > 0:
            yield request, grades


def compute_ranking_metrics(request, grades, hits):
    def compute_dcg(ranked_grades):
        return sum(
            grade / math.log2(rank + 1) for rank, grade in enumerate(ranked_grades, 1)
        )

    hit_grades = [grades.get(hit["id"], 0) for hit in hits]
    ideal_grades = sorted(grades.values(), reverse=True)[
        : option(request, "result_limit")
    ]
    return {
        "hit_count": len(hit_grades),
        "relevant_hits": len(hit_grades) - hit_grades.count(0),
        "ndcg": compute_dcg(hit_grades) / compute_dcg(ideal_grades),
        "reciprocal_rank": next(
            (1 / rank for rank, grade in enumerate(hit_grades, 1) if grade), 0
        ),
    }


def search_quality_report(data_dir):
    for request, grades in get_labelled_requests(data_dir):
        for kind, search, _ in get_search_methods(data_dir):
            yield request | {"search_kind": kind} | compute_ranking_metrics(
                request, grades, search(request)
            )


def hybrid_weight_sweep(data_dir):
    metrics = ("hit_count", "both_sides", "vector_only", "text_only", "kept_hits")
    rows = {
        percent: dict.fromkeys(metrics, 0) | {"weight_percent": percent}
        for percent in PERCENTS
    }
    for request in requests(data_dir):
        hits_by_weight = rank_hits_by_weight(data_dir, request)
        for percent, row in rows.items():
            for hit in hits_by_weight[percent]:
                source_key = "vector_only" if hit["vector_place"] else "text_only"
                row[
                    (
                        "both_sides"
                        if hit["vector_place"] and hit["text_place"]
                        else source_key
                    )
                ] += 1
                row["hit_count"] += 1
                row["kept_hits"] += hit["id"] in values(hits_by_weight[70], "id")
    return rows.values()


def fusion_weight_tuning(data_dir):
    scores = {percent: [] for percent in PERCENTS}
    for request, grades in get_labelled_requests(data_dir):
        for percent, hits in rank_hits_by_weight(data_dir, request).items():
            scores[percent].append(
                compute_ranking_metrics(request, grades, hits)["ndcg"]
            )
    mean_ndcg = {
        p: rules.round_score(np.mean(scores[p])) if scores[p] else None
        for p in PERCENTS
    }
    best_percent = min(PERCENTS, key=lambda p: (-(mean_ndcg[p] or 0), abs(p - 70), p))
    for percent in PERCENTS:
        yield {
            "weight_percent": percent,
            "request_count": len(scores[percent]),
            "mean_ndcg": mean_ndcg[percent],
            "is_chosen": percent == best_percent,
        }
