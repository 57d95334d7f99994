"""What a task of an indexed text search does with the searches and its share of the postings.

Matches grow with searches times chunks, so they never become rows. Only the best leave the task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from findling.functions.ranking import proximity_ranks, term_frequency_ranks

TEXT_HIT = "request_id bigint, result_limit int, id bigint, text_rank double"

# About this many postings, positions of candidates, and matches are held at a time.
_POSTINGS_PER_BLOCK = 200_000
_POSITIONS_PER_STEP = 500_000
_MOST_UNCUT_MATCHES = 500_000

_BEST_FIRST = [
    ("search", "ascending"),
    ("text_rank", "descending"),
    ("id", "ascending"),
]


def best_matches(
    searches: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each search's ``result_limit`` best matches among postings that are sorted by ``id``."""
    searches = searches.filter(pc.greater(pc.list_value_length(searches["terms"]), 0))
    if not searches.num_rows:
        return
    asked = _EncodedSearches(searches)
    limits = searches["result_limit"].to_numpy()
    floors = np.full(len(limits), -np.inf)
    best = []
    uncut = 0
    for postings in _iter_chunk_aligned_blocks(batches):
        for search, ids, ranks in _PostingsBlock(postings, asked).matches():
            kept = ranks >= floors[search]
            found = {
                "search": search[kept],
                "id": ids.filter(kept),
                "text_rank": ranks[kept],
            }
            best.append(pa.table(found))
            uncut += len(best[-1])
            if uncut > _MOST_UNCUT_MATCHES:
                best, uncut = [_cut(best, limits, floors)], 0
    if best:
        hits = _cut(best, limits, floors)
        named = searches.select(["request_id", "result_limit"]).take(hits["search"])
        for name in ("id", "text_rank"):
            named = named.append_column(name, hits[name])
        yield from named.to_batches()


class _EncodedSearches:
    """The terms and category filters of searches, as numbers."""

    def __init__(self, searches: pa.Table):
        encoded = searches["terms"].combine_chunks().flatten().dictionary_encode()
        self.lexemes = encoded.dictionary
        self.terms = encoded.indices.to_numpy().astype(np.int64)
        self.term_counts = pc.list_value_length(searches["terms"]).to_numpy()
        self.first_terms = np.cumsum(self.term_counts) - self.term_counts
        self.categories = pc.unique(searches["filter_category"]).drop_null()
        self.wanted = _dictionary_encode(searches["filter_category"], self.categories)


class _PostingsBlock:
    """The postings of some chunks, ordered by lexeme and then by chunk."""

    def __init__(self, postings: pa.Table, asked: _EncodedSearches):
        chunks = (
            postings["id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._asked, self._ids = asked, chunks.dictionary
        keys = _dictionary_encode(postings["lexeme"], asked.lexemes) * len(self._ids)
        self._keys, order = np.unique(
            keys + chunks.indices.to_numpy(), return_index=True
        )
        self._lexemes, self._chunks = np.divmod(self._keys, len(self._ids))
        self._categories = _dictionary_encode(postings["category"], asked.categories)[
            order
        ]
        counts = pc.list_value_length(postings["positions"]).to_numpy()
        self._spots = pc.list_flatten(postings["positions"]).to_numpy()
        self._spot_counts = counts[order]
        self._first_spots = (np.cumsum(counts) - counts)[order]

    def matches(self) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """The search, id and rank of every match. A search starts from its rarest term."""
        asked = self._asked
        lexemes = len(self._asked.lexemes)
        sizes = np.bincount(self._lexemes, minlength=lexemes)
        most_spots = np.zeros(lexemes, int)
        np.maximum.at(most_spots, self._lexemes, self._spot_counts.astype(int))
        rarest = np.minimum.reduceat(
            sizes[asked.terms] * lexemes + asked.terms, asked.first_terms
        )
        counts, anchors = np.divmod(rarest, lexemes)
        starts = (np.cumsum(sizes) - sizes)[anchors]
        active = np.flatnonzero(counts)
        weights = counts * np.add.reduceat(most_spots[asked.terms], asked.first_terms)
        steps = np.cumsum(weights[active]) // _POSITIONS_PER_STEP
        for some in np.split(active, np.flatnonzero(np.diff(steps)) + 1):
            owner, posting = _expand_ranges(starts[some], counts[some])
            wanted = asked.wanted[some[owner]]
            passes = (wanted < 0) | (wanted == self._categories[posting])
            search = some[owner[passes]]
            posting = posting[passes]
            single = asked.term_counts[search] == 1
            ranks = term_frequency_ranks(self._spot_counts[posting[single]])
            yield search[single], self._ids.take(self._chunks[posting[single]]), ranks
            yield self._with_all_terms(search[~single], self._chunks[posting[~single]])

    def _with_all_terms(
        self, search: np.ndarray, chunk: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        pair, term = _expand_ranges(
            self._asked.first_terms[search], self._asked.term_counts[search]
        )
        keys = self._asked.terms[term] * len(self._ids) + chunk[pair]
        posting = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        is_match = np.ones(len(search), bool)
        is_match[pair[self._keys[posting] != keys]] = False
        pair, posting = pair[is_match[pair]], posting[is_match[pair]]
        entry, spot = _expand_ranges(
            self._first_spots[posting], self._spot_counts[posting]
        )
        match = (np.cumsum(is_match) - 1)[pair[entry]]
        ranks = proximity_ranks(match, entry, self._spots[spot])
        return search[is_match], self._ids.take(chunk[is_match]), ranks


def _iter_chunk_aligned_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Blocks of postings that never end in the middle of a chunk."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= _POSTINGS_PER_BLOCK:
            postings = pa.Table.from_batches(held)
            if (end := pc.index(postings["id"], postings["id"][-1]).as_py()) > 0:
                yield postings.slice(0, end)
                held = postings.slice(end).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def _cut(matches: list[pa.Table], limits: np.ndarray, floors: np.ndarray) -> pa.Table:
    """Keep each search's best. Once it has enough, the last of them is its floor."""
    ranked = pa.concat_tables(matches).combine_chunks().sort_by(_BEST_FIRST)
    search = ranked["search"].to_numpy()
    place = np.arange(len(search)) - np.searchsorted(search, search) + 1
    is_last = place == limits[search]
    floors[search[is_last]] = ranked["text_rank"].to_numpy()[is_last]
    return ranked.filter(place <= limits[search])


def _dictionary_encode(values: pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    return pc.index_in(values, known).fill_null(-1).to_numpy().astype(np.int64)


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each number of some ranges: which range it lies in, and the number."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) + (starts - np.cumsum(counts) + counts)[owner]
