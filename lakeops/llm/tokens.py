"""Token ids of a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

END_OF_DOCUMENT = 1
VOCABULARY = "byte_bpe_50k"
# The vocabulary's one special token, which texts may hold.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space so long that matching it needs too much memory; it is a piece of its own.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a vocabulary's rank file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file; each worker process loads it once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_ids(text: str | None, path: str) -> list[int]:
    """Ids of a text of any length; NULL has none."""
    codec, ids, at = encoding(path), [], 0
    for run in _LONG_SPACE.finditer(text or ""):
        # The last space belongs to what follows it, unless that is the end or a special token.
        last = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
        end = run.end() if last else run.end() - 1
        ids += codec.encode(text[at : run.start()], allowed_special="all")
        ids += codec._encode_single_piece(text[run.start() : end])
        at = end
    return ids + codec.encode((text or "")[at:], allowed_special="all")
