"""Byte-level BPE ids of texts, from a vocabulary file of ranks."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from functools import cache

# How byte_bpe vocabularies split a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The fast encoder's stack is too small for longer runs of white space.
LONG_BLANK = re.compile(r"\s{100000}")


@cache
def encoder(ranks: str, added_tokens: bool = True) -> Callable[[str], list[int]]:
    """The function from a text to its ids; one for each Python worker and vocabulary file.

    Added tokens, such as ``<|endoftext|>``, are listed in the tokenizer file of
    the same name that ends in .json. Where a text has one, it is a single id,
    or ordinary text if ``added_tokens`` is false. Texts with very long runs of
    white space are encoded by that file too, which gives the same ids but takes
    longer.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer_file = os.path.splitext(ranks)[0] + ".json"
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(tokenizer_file, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    own = {token: i for token, i in table.items() if i not in added.values()}
    fast = tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKENS, mergeable_ranks=own, special_tokens=added)

    @cache
    def thorough() -> Tokenizer:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = not added_tokens
        return tokenizer

    def encode(text: str) -> list[int]:
        if len(text) >= 100_000 and LONG_BLANK.search(text):
            return thorough().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all") if added_tokens else fast.encode_ordinary(text)

    return encode


def token_bytes(ranks: str) -> list[bytes]:
    """The bytes that each id stands for; ids that the file lacks have none."""
    with open(ranks, "rb") as lines:
        table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [table.get(i, b"") for i in range(max(table) + 1)]
