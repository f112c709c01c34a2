"""Encode texts with a tokenizer file of the ``tokenizers`` library that drops white space."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from rillet.llm.piececache import PieceCache


@lru_cache(maxsize=2)
def word_encoder(path: str) -> PieceCache:
    """The worker's cache for the tokenizer file at ``path``; special tokens in a text are ordinary text.

    The tokenizer must fold case, split at white space and drop it, and split
    letters, digits and punctuation from each other.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def encode(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        out: list = [None] * len(found)
        rest = []
        for i, piece in enumerate(found):
            if piece.isalpha() and len(piece) < 200:  # ASCII letters only: the model's own input form
                out[i] = [token.id for token in model.tokenize(piece.decode())]
            else:
                rest.append(i)
        texts = [found[i].decode("utf-8", "replace") for i in rest]
        for i, encoding in zip(rest, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            out[i] = encoding.ids
        length = np.fromiter(map(len, out), np.int64, len(out))
        return length, np.fromiter((x for ids in out for x in ids), np.int32, int(length.sum()))

    return PieceCache(encode, keep_space=False)
