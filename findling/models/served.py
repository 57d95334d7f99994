"""Client for a neural embedding model served over HTTP."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass

# Transient errors that indicate a busy or restarting server rather than an invalid request.
_RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)

# Permanent errors that indicate the server rejects this input.
_REJECTED_INPUT_STATUSES = (400, 413, 422)


def post_json(url: str, body: dict, timeout: float) -> dict:
    request = urllib.request.Request(
        url, json.dumps(body).encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=timeout) as response:
        return json.load(response)


@dataclass(frozen=True)
class ServedModel:
    """Posts ``{"model": name, "input": [texts]}``, retrying transient errors with backoff.

    Supports the common response formats: ``{"embeddings": [vectors]}``,
    ``{"data": [{"index": i, "embedding": vector}]}``, and ``{"embedding": vector}`` from a server
    that accepts one text per request. Each task sends requests sequentially and sleeps ``pause``
    seconds after each, so setting ``concurrency`` on the ``Embedder`` limits the total load.
    """

    url: str
    name: str = "mxbai-embed-large"
    timeout: float = 120.0
    pause: float = 0.0
    retries: int = 6
    first_backoff: float = 0.5
    transport: Callable[[str, dict, float], dict] = post_json

    def __call__(self, texts: list[str]) -> list[list[float]]:
        try:
            response = self._post({"model": self.name, "input": texts})
        except urllib.error.HTTPError as error:
            if error.code in _REJECTED_INPUT_STATUSES:
                raise ValueError(f"{self.url} refused a text: {error}") from error
            raise
        time.sleep(self.pause)
        match response:
            case {"embeddings": vectors}:
                return vectors
            case {"embedding": vector} if len(texts) == 1:
                return [vector]
            case {"embedding": _}:
                return [self([text])[0] for text in texts]
            case {"data": items}:
                return [
                    item["embedding"]
                    for item in sorted(items, key=lambda i: i["index"])
                ]
        raise ConnectionError(
            f"{self.url} answered without vectors: {str(response)[:200]}"
        )

    def _post(self, body: dict) -> dict:
        for attempt in range(self.retries):
            try:
                return self.transport(self.url, body, self.timeout)
            except OSError as error:
                is_http_error = isinstance(error, urllib.error.HTTPError)
                if is_http_error and error.code not in _RETRYABLE_STATUSES:
                    raise
                time.sleep(self.first_backoff * 2**attempt)
        return self.transport(self.url, body, self.timeout)
