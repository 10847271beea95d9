"""Reference tokenizers from upstream libraries, run on unsplit text, and hard-to-split fuzz inputs."""

import os
import random
from base64 import b64decode
from functools import cache
from pathlib import Path

from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from springshed.llm.queries import BYTE_TOKENIZER, PIECE_TOKENIZER

RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
WORD_TOKENIZER = "word_bpe_49k.json"

# The pre-tokenization regex that both rank files were built with.
PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Synthetic fragments: whitespace variants, contractions, special tokens and rare characters.
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u180e\u2003\u2028\u3000\u200b\ufeff\ufffd\x00",
    *["  ", "   ", " " * 19, "\r\n", ";\r", "'s", "'ll", "'S", " '", "''"],
    *["<|endoftext|>", "<|endoftext", "<s>", "</s>", "<unk>", "<0x41>"],
    *[
        "the",
        " the",
        "ing",
        "A",
        "aaaa",
        "2024",
        " 7",
        "...",
        "==",
        "à",
        "é",
        "e\u0301",
        "ß",
    ],
    *["文字", "язык", "😀", "\U00010ffd", "²", "Ⅷ"],
]


def make_fuzz_texts(count: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14))) for _ in range(count)]


@cache
def byte_library(special_as_text: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER))
    )
    tokenizer.encode_special_tokens = special_as_text
    return tokenizer


@cache
def word_library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)))


@cache
def piece_library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))
    )


@cache
def rank_library(name: str) -> Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
