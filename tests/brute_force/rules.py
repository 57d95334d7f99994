"""Plain Python reference rules for processing a single text, vector, file or payload."""

import hashlib
import itertools
import json
import math
import re
import unicodedata
import zlib
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from pyspark.ml.feature import StopWordsRemover

DIMENSION = 1024
VOWELS = "aeiouyäöü"


def sha256(value):
    if value is None:
        return None
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def round_score(score):
    return float(Decimal(repr(float(score))).quantize(Decimal("1e-9"), ROUND_HALF_UP))


def is_blank(text):
    return not (text or "").strip(" \t\r\n")


def exceeds_length(value, limit):
    return value is not None and len(value) > limit


@cache
def words(text):
    runs = itertools.groupby(
        text or "", lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(chars).lower() for is_word, chars in runs if is_word]


@cache
def stop_words():
    return set(StopWordsRemover.loadDefaultStopWords("german"))


@cache
def stem(word):
    letters = list(word.replace("ß", "ss"))
    for i in range(1, len(letters) - 1):
        if letters[i] in "uy" and letters[i - 1] in VOWELS and letters[i + 1] in VOWELS:
            letters[i] = letters[i].upper()
    word = "".join(letters)
    starts = [
        i + 1
        for i in range(1, len(word))
        if word[i - 1] in VOWELS and word[i] not in VOWELS
    ]
    r1, r2 = [*starts, len(word), len(word)][:2]
    r1 = max(r1, 3)

    def find_suffix(suffixes, region_start):
        longest = max(
            (s for s in suffixes.split() if word.endswith(s)), key=len, default=""
        )
        return longest if len(word) - len(longest) >= region_start else ""

    suffix = find_suffix("em ern er e en es s", r1)
    if suffix != "s" or word[-2] in "bdfghklmnrt":
        word = word.removesuffix(suffix)
    if suffix in ("e", "en", "es") and word.endswith("niss"):
        word = word[:-1]
    suffix = find_suffix("en er est st", r1)
    if suffix != "st" or (len(word) >= 6 and word[-3] in "bdfghklmnt"):
        word = word.removesuffix(suffix)
    suffix = find_suffix("end ung ig ik isch lich heit keit", r2)
    if not word.endswith(("eig", "eik", "eisch")):
        word = word.removesuffix(suffix)
    if suffix in ("end", "ung") and not word.endswith("eig"):
        word = word.removesuffix(find_suffix("ig", r2))
    elif suffix in ("lich", "heit"):
        word = word.removesuffix(find_suffix("er en", r1))
    elif suffix == "keit":
        word = word.removesuffix(find_suffix("lich ig", r2))
    return word.translate(str.maketrans("UYäöü", "uyaou"))


@cache
def analyse(text):
    positions = {}
    for position, word in enumerate(words(text), 1):
        if word not in stop_words():
            positions.setdefault(stem(word), []).append(position)
    return positions


def matches(search_text, content):
    return (
        bool(analyse(search_text))
        and analyse(search_text).keys() <= analyse(content).keys()
    )


def text_rank(search_text, content):
    positions = [analyse(content)[term] for term in analyse(search_text)]
    if len(positions) == 1:
        return round_score(
            sum(0.1 / j**2 for j in range(1, len(positions[0]) + 1)) / 1.64493406685
        )
    rank_complement = 1.0
    for left, right in itertools.combinations(positions, 2):
        for distance in (abs(a - b) for a in left for b in right if abs(a - b) <= 100):
            rank_complement *= 1 - 0.1 * math.sqrt(
                1 / (1.005 + 0.05 * math.exp(distance / 1.5 - 2))
            )
    return round_score(1 - rank_complement)


def embed(text):
    counts = [0.0] * DIMENSION
    for word in words(text):
        counts[int(sha256(word)[:8], 16) % DIMENSION] += 1
    return counts


def is_well_formed(vector):
    return (
        len(vector or ()) == DIMENSION
        and None not in vector
        and math.isfinite(sum(vector))
    )


def is_usable(vector):
    return is_well_formed(vector) and any(vector)


def cut(text, size=800, overlap=320):
    """Split text into overlapping chunks and return one row per chunk."""
    chunks, start = [], 0
    while not is_blank(text):
        window = text[start : start + size]
        is_last = len(text) - start <= size
        sentence_ends = [
            length
            for length in range(1, len(window))
            if window[length - 1] in ".!?"
            and window[length] in " \t\r\n"
            and length >= (size + overlap) / 2
        ]
        content = (
            window if is_last or not sentence_ends else window[: sentence_ends[-1]]
        )
        chunks.append((start, content))
        if is_last:
            break
        start += len(content) - overlap
    return [
        {
            "chunk_index": index,
            "total_chunks": len(chunks),
            "start_offset": offset,
            "content": content,
            "content_hash": sha256(content),
        }
        for index, (offset, content) in enumerate(chunks)
    ]


def like(pattern, text, ignore_case):
    if pattern is None:
        return False
    if ignore_case:
        pattern, text = pattern.lower(), text.lower()
    return bool(_like_regex(pattern).fullmatch(text))


@cache
def _like_regex(pattern):
    token_regex = {"%": ".*", "_": ".", "\\": "(?!)"}
    tokens = re.findall(r"\\.|.", pattern, re.DOTALL)
    return re.compile(
        "".join(token_regex.get(t) or re.escape(t[-1]) for t in tokens), re.DOTALL
    )


@cache
def read_pdf(data):
    """Return a PDF's text and page count, or None if it is unreadable or the text is too large.

    Assumes page streams are stored in reading order.
    """
    if not data.startswith(b"%PDF-") or b"%%EOF" not in data or b"/Encrypt" in data:
        return None
    pages = []
    for header in re.finditer(
        rb"<< /Length (\d+)( /Filter /FlateDecode)? >>\nstream\n", data
    ):
        stream = data[header.end() : header.end() + int(header[1])]
        lines = re.findall(
            rb"^\((.*)\) Tj", zlib.decompress(stream) if header[2] else stream, re.M
        )
        text = re.sub(
            rb"\\(\d{3})|\\(.)",
            lambda match: match[2] or bytes([int(match[1], 8)]),
            b"\n".join(lines),
        )
        pages.append(text.decode("cp1252"))
    text = "\n\n".join(pages)
    return (text, len(pages)) if len(text.encode()) <= 10 * 1024 * 1024 else None


def extract(source_type, data):
    failure = {"text": None, "pages": None}
    if source_type == "docx":
        return failure | {"error": "unsupported"}
    extracted = (
        read_pdf(data)
        if source_type == "pdf"
        else (data.decode(errors="replace"), None)
    )
    if extracted is None or is_blank(extracted[0]):
        return failure | {"error": "no text" if extracted else "unreadable"}
    return {"text": extracted[0], "pages": extracted[1], "error": None}


def parse_payload(body):
    def as_text(value):
        if value is None or isinstance(value, str):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    metadata_keys = ("source_file", "source_type", "category")
    null_row = dict.fromkeys(("content", *metadata_keys, "tags", "file_hash"))
    try:
        document = json.loads(body, parse_constant=int)
        metadata = {} if document.get("metadata") is None else document["metadata"]
        tags = (
            None
            if metadata.get("tags") is None
            else [as_text(t) for t in [] + metadata["tags"]]
        )
    except (ValueError, TypeError, AttributeError):
        return null_row | {"reason": "malformed"}
    content = as_text(document.get("content"))
    name, source_type, category = (as_text(metadata.get(key)) for key in metadata_keys)
    if is_blank(content):
        return null_row | {"reason": "no text"}
    if name is None:
        return null_row | {"reason": "no name"}
    if (
        exceeds_length(name, 500)
        or exceeds_length(source_type, 20)
        or exceeds_length(category, 100)
    ):
        return null_row | {"reason": "too long"}
    values = (
        content,
        name,
        "unknown" if source_type is None else source_type,
        category,
        tags,
        sha256(content),
    )
    return dict(zip(null_row, values, strict=True)) | {"reason": None}


def validate(insert):
    violations = {
        "content": insert["content"] is None,
        "embedding": insert["embedding"] is not None
        and not is_well_formed(insert["embedding"]),
        "source_file": insert["source_file"] is None
        or exceeds_length(insert["source_file"], 500),
        "source_path": exceeds_length(insert["source_path"], 1000),
        "source_type": exceeds_length(insert["source_type"], 20),
        "file_hash": exceeds_length(insert["file_hash"], 64),
        "category": exceeds_length(insert["category"], 100),
    }
    return insert | {
        "faults": [column for column in violations if violations[column]],
        "is_valid": not any(violations.values()),
        "source_type": (
            "unknown" if insert["source_type"] is None else insert["source_type"]
        ),
        "chunk_index": insert["chunk_index"] or 0,
        "ingested_at": insert["sent_at"],
        "content_hash": sha256(insert["content"]),
    }
