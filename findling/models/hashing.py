"""An embedding model with no learned weights, for experiments and setups without a model server."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from findling.functions.text import tokenize


@dataclass(frozen=True)
class HashingModel:
    """Feature hashing (Weinberger et al., 2009): each word is counted in its hash bucket.

    Similarity is lexical rather than semantic. As with a neural model, a context length can be
    set, in which case any call containing a longer text raises ``ValueError``.
    """

    dimension: int = 1024
    max_tokens: int | None = None

    def __call__(self, texts: list[str]) -> np.ndarray:
        nonzero_indices, occurrences = np.unique(self._cells(texts), return_counts=True)
        counts = np.zeros(len(texts) * self.dimension, np.float32)
        counts[nonzero_indices] = occurrences
        return counts.reshape(-1, self.dimension)

    def _cells(self, texts: list[str]) -> np.ndarray:
        """Return each token's flat output index. Tokens are freed before vectors are allocated."""
        tokens = tokenize(pa.array(texts, pa.large_string()))
        if (
            self.max_tokens is not None
            and tokens.position.max(initial=0) > self.max_tokens
        ):
            raise ValueError(f"A text has more than {self.max_tokens} tokens.")
        buckets = np.array([self._index(word) for word in tokens.vocabulary], np.int64)
        return tokens.text * self.dimension + buckets[tokens.word]

    def _index(self, word: str) -> int:
        return (
            int.from_bytes(hashlib.sha256(word.encode()).digest()[:4]) % self.dimension
        )
