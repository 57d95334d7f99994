"""Brute-force reference implementations of the operators, independent of the library."""

import hashlib
import html
import math
import re
import string
import zlib
from collections import Counter, defaultdict

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Each entry is (kind, regex, capture group containing the secret, minimum secret length).
_SECRETS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def shingles(text, size=5):
    tokens = words(text)
    return {
        tuple(tokens[i : i + size]) for i in range(max(1, len(tokens) - size + 1))
    } - {()}


def compute_jaccard_components(texts, threshold_pct=75):
    """Return each document's shingle count, connected component and similarity graph degree."""
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    edges = {}
    for doc_id, doc_shingles in sets.items():
        overlaps = Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        )
        edges[doc_id] = [
            other
            for other, overlap in overlaps.items()
            if other != doc_id
            and 100 * overlap
            >= threshold_pct * (len(doc_shingles) + len(sets[other]) - overlap)
        ]
    component = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = root
                stack += edges[node]
    return {
        doc_id: (len(sets[doc_id]), component[doc_id], len(edges[doc_id]))
        for doc_id in sets
    }


def find_base_secrets(text, whole_match=False):
    spans = [
        (match.start(0 if whole_match else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(_SECRETS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def unigram_scores(texts, training_texts):
    """Return (token count, known token count, training token count, log10 probability) per text."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    total = counts.total()
    return [
        (
            len(tokens),
            sum(counts[token] > 0 for token in tokens),
            total,
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for tokens in ([*words(text), None] for text in texts)
    ]


def top_k_dot_products(vectors, query_ids, k=10):
    """Return top-k (query ID, rank, vector ID, score) rows from float vectors keyed by ID."""
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query in sorted(set(query_ids) & set(quantised)):
        scores = [
            (-sum(a * b for a, b in zip(quantised[query], vector)), other)
            for other, vector in quantised.items()
            if other != query
        ]
        rows += [
            (query, rank, o, -score)
            for rank, (score, o) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def remove_repeated_substrings(texts, min_length=100):
    """Return (byte count, removed byte count, removed span count, remaining bytes) per document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            window = data[start : start + min_length]
            if window in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        remaining = bytes(
            byte for byte, removed in zip(data, mask, strict=True) if not removed
        )
        results[doc_id] = (
            len(data),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            remaining,
        )
    return results


def common_subsequence(first, second):
    lengths = [0] * (len(second) + 1)
    for item in first:
        prev_row = lengths.copy()
        for i, other in enumerate(second):
            lengths[i + 1] = (
                prev_row[i] + 1 if item == other else max(prev_row[i + 1], lengths[i])
            )
    return lengths[-1]


def article_element_text(page):
    """Extract the text of a page's single <article>, assuming <b> is the only inline tag."""
    inner_html = re.search(
        r"<article>(.*)</article>", page or "<article></article>", re.DOTALL
    )[1]
    text = html.unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?b>", "", inner_html)))
    return re.sub(r"[ \t-\r]+", " ", text).strip(" ")
