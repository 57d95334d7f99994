"""PDF readers: callables that take a file's bytes and yield each page's text, raising on failure."""

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

from findling.settings import PDF_MAX_TEXT_BYTES

PdfReader = Callable[[bytes], Iterable[str]]

_PIECE_BYTES = 1024 * 1024

# Literal strings may contain escape sequences and balanced unescaped parentheses.
_STRING_DELIMITER_RE = re.compile(rb"\\.|[()]", re.DOTALL)
_DEPTH_CHANGE = {b"(": 1, b")": -1}
_MAX_ESCAPE_LENGTH = 4
_TOKEN_RE = re.compile(
    rb"""%[^\r\n]*+ | \((?:[^\\()]++|\\.)*+\) | <[\dA-Fa-f\s]*+>? | [(\[\]] | [A-Za-z*'"]++""",
    re.DOTALL | re.VERBOSE,
)
_SHOW_TEXT_OPERATORS = (b"Tj", b"TJ", b"'", b'"')
_ESCAPE_RE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
_ESCAPE_SEQUENCES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_OBJECT_RE = re.compile(rb"\b(\d+)\s+\d+\s+obj")
_BODY_DELIMITER_RE = re.compile(rb"\(|endobj|(stream)\r?\n")
_REFERENCE_RE = re.compile(rb"(\d+)\s+\d+\s+R")


def read_any_pdf(data: bytes) -> Iterator[str]:
    """Yield each page's text, supporting embedded fonts, multi-column layouts and object streams.

    Requires ``pypdf`` on the executors.
    """
    import pypdf

    for page in pypdf.PdfReader(io.BytesIO(data)).pages:
        yield page.extract_text()


def read_simple_pdf(
    data: bytes, max_text_bytes: int = PDF_MAX_TEXT_BYTES
) -> Iterator[str]:
    """Yield each page's text from a PDF that encodes its lines as WinAnsi literal strings.

    Content streams may be uncompressed or Flate-compressed. They are decompressed incrementally
    and can be any size; the limit applies only to the extracted text.
    """
    if not data.startswith(b"%PDF-"):
        raise ValueError("not a PDF")
    if not data.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
        raise ValueError("the file is cut off")
    trailer = data.rpartition(b"trailer")[2]
    if b"/Encrypt" in trailer:
        raise ValueError("the file is encrypted")

    objects, streams = _parse_objects(data)
    [catalog] = _parse_references(trailer, b"Root")
    [page_tree] = _parse_references(objects[catalog], b"Pages")
    stack = [page_tree]
    while stack:
        # Remove visited nodes so a cyclic page tree raises instead of looping forever.
        node = objects.pop(stack.pop())
        if b"/Kids" in node:
            stack += reversed(_parse_references(node, b"Kids"))
        else:
            decoded_streams = (
                _decode_stream(objects[ref], streams[ref])
                for ref in _parse_references(node, b"Contents")
            )
            yield _extract_stream_text(
                chain.from_iterable(decoded_streams), max_text_bytes
            )


def _parse_objects(data: bytes) -> tuple[dict[int, bytes], dict[int, bytes]]:
    """Return the bodies and raw streams of indirect objects, each keyed by object number."""
    objects, streams, offset = {}, {}, 0
    while header := _OBJECT_RE.search(data, offset):
        number = int(header[1])
        delimiter = _BODY_DELIMITER_RE.search(data, header.end())
        while delimiter and delimiter[0] == b"(":
            delimiter = _BODY_DELIMITER_RE.search(
                data, _find_string_end(data, delimiter.start()) or delimiter.end()
            )
        if not delimiter:
            break
        objects[number], offset = (
            data[header.end() : delimiter.start()],
            delimiter.end(),
        )
        if delimiter[1]:
            length_match = re.search(
                rb"/Length\s+(\d++)(?!\s+\d+\s+R)", objects[number]
            )
            end = data.index(
                b"endstream", offset + (int(length_match[1]) if length_match else 0)
            )
            streams[number], offset = data[offset:end], end
    return objects, streams


def _find_string_end(data: bytes, start: int) -> int | None:
    """Return the offset just past the literal string at ``start``, or None if it is unterminated."""
    depth = 0
    for delimiter in _STRING_DELIMITER_RE.finditer(data, start):
        depth += _DEPTH_CHANGE.get(delimiter[0], 0)
        if not depth:
            return delimiter.end()
    return None


def _parse_references(dictionary: bytes, key: bytes) -> list[int]:
    value_match = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", dictionary)
    return (
        [int(number) for number in _REFERENCE_RE.findall(value_match[1])]
        if value_match
        else []
    )


def _decode_stream(dictionary: bytes, stream: bytes) -> Iterator[bytes]:
    """Yield a stream's decoded content in blocks, then a newline to terminate its last token."""
    filters = re.findall(rb"/(\w+)Decode\b", dictionary)
    if not filters:
        yield stream
    elif filters != [b"Flate"]:
        raise ValueError("unsupported stream filter")
    else:
        decompressor = zlib.decompressobj()
        while not decompressor.eof:
            block = decompressor.decompress(stream, _PIECE_BYTES)
            stream = decompressor.unconsumed_tail
            if not block and not decompressor.eof:
                raise ValueError("a page's stream is incomplete")
            yield block
    yield b"\n"


def _tokenize(blocks: Iterable[bytes], max_text_bytes: int) -> Iterator[bytes]:
    """Yield strings, brackets and operators, buffering tokens that span a block boundary."""
    remainder = b""
    for block in blocks:
        content = remainder + block
        remainder = b""
        offset = 0
        while token_match := _TOKEN_RE.search(content, offset):
            start, offset = token_match.span()
            if token_match[0] == b"(":
                offset = _find_string_end(content, start) or len(content)
            is_comment = content.startswith(b"%", start)
            if offset == len(content):
                remainder = b"%" if is_comment else content[start:]
            elif not is_comment:
                yield content[start:offset]
        _check_size(len(remainder) // _MAX_ESCAPE_LENGTH, max_text_bytes)


def _extract_stream_text(blocks: Iterable[bytes], max_text_bytes: int) -> str:
    text, operand, in_array = bytearray(), None, False
    for token in _tokenize(blocks, max_text_bytes):
        if token == b"[":
            operand, in_array = [], True
        elif token == b"]":
            in_array = False
        elif token.startswith((b"(", b"<")):
            operand = operand if in_array else []
            operand.append(token)
        else:
            if token in _SHOW_TEXT_OPERATORS and operand is not None:
                text += b"\n" + _decode_line(operand)
                _check_size(len(text) - 1, max_text_bytes)
            operand, in_array = None, False
    return text[1:].decode("cp1252", errors="replace")


def _check_size(size: int, max_text_bytes: int) -> None:
    if size > max_text_bytes:
        raise ValueError(f"the text exceeds {max_text_bytes} bytes")


def _decode_line(strings: list[bytes]) -> bytes:
    if any(string.startswith(b"<") for string in strings):
        raise ValueError(
            "text in the codes of an embedded font needs a full PDF reader"
        )
    return b"".join(_ESCAPE_RE.sub(_unescape, string[1:-1]) for string in strings)


def _unescape(escape: re.Match) -> bytes:
    code = escape[1]
    if code[:1] in b"01234567":
        return bytes([int(code, 8) % 256])
    return _ESCAPE_SEQUENCES.get(code, code.strip(b"\r\n"))
