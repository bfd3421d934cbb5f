"""Public tokenizers, loaded once in each process from files that the caller names."""

from __future__ import annotations

import json
from functools import cache
from typing import NamedTuple

# File names in a folder of tokenizers.
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# How byte-level vocabularies cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer(NamedTuple):
    encode: object  # texts -> id lists
    tokens: list[bytes]  # the bytes of each id


@cache
def byte_tokenizer(path: str) -> Tokenizer:
    """A byte-level vocabulary.  Its special tokens' strings are plain text here."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Printable stand-ins of the bytes: printable ones stand for themselves, others follow from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): n for token, n in vocabulary.items() if not (token.startswith("<|") and token.endswith("|>"))}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, n in ranks.items():
        tokens[n] = token
    return Tokenizer(lambda texts: [encoding.encode_ordinary(t) for t in texts], tokens)


@cache
def piece_tokenizer(path: str) -> Tokenizer:
    """A piece model that puts a space before each text and falls back to bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(n) else piece.replace("▁", " ").encode()
              for n, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Tokenizer(lambda texts: model.encode(texts, num_threads=1), tokens)
