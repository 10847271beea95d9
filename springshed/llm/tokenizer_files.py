"""BPE tokenizer loaders for the tokenizers, sentencepiece and tiktoken file formats.

Each file is read once on the driver and serialised with the tasks, so executors need no local copy.
Tokenizers whose tokens can cross a text chunk boundary are rejected.
"""

import json
import os
from abc import ABC, abstractmethod
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import AnyStr

import regex
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from springshed.llm.chunks import SENTENCEPIECE_SPACE

MAX_FILE_BYTES = 2**26

# tiktoken's regex engine overflows its stack on very long runs of whitespace.
_MAX_RANKED_CHARS = 2**12

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
)

# The pre-tokenization regex that byte-level tokenizers use to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class TokenizerFile(ABC):
    """Tokenizer interface used by the operators. Larger structures are built inside each task."""

    # Whether the library prepends a space to every text. If so, inputs must already include it.
    adds_blank = False

    # Whether tokenization is lossless. If not, tokens can be counted but not aligned to the text.
    keeps_text = True

    def __init__(self, content: bytes):
        self.content = content

    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @abstractmethod
    def encoder(self) -> Callable[[list[str]], Iterable[list[int]]]:
        """Return a batch encoder that adds no special tokens and treats any in the input as text."""

    @abstractmethod
    def merges(self) -> Iterator[tuple[int, int, int, int]]:
        """Yield each BPE merge as ``(left, right, rank, merged)``, with symbols as integer ids."""

    @abstractmethod
    def splitter(self) -> Callable[[str], list[Sequence[int]]]:
        """Return a pre-tokenizer that splits text into words, each as its unmerged symbols."""


def load_tokenizer(name: str, folder: str | None = None) -> TokenizerFile:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to ``TOKENIZER_DIR``."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], name)
    loaders = {
        ".json": _parse_json_tokenizer,
        ".model": SentencePieceFile,
        ".tiktoken": RankFile,
    }
    if path.suffix not in loaders or path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{name} is no {' or '.join(loaders)} file of up to {MAX_FILE_BYTES} bytes"
        )
    return loaders[path.suffix](path.read_bytes())


def _parse_json_tokenizer(content: bytes) -> TokenizerFile:
    end_of_word_suffix = json.loads(content)["model"].get("end_of_word_suffix")
    return (EndOfWordFile if end_of_word_suffix else ByteLevelFile)(content)


class ByteLevelFile(TokenizerFile):
    """A byte-level BPE tokenizer that pre-tokenizes with a fixed regex."""

    def __init__(self, content: bytes):
        super().__init__(content)
        config = json.loads(content)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        bpe_flags = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        token_flags = ("lstrip", "rstrip", "single_word")
        if (
            (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, bpe_flags))
            or any(" " in token["content"] for token in added_tokens)
            or any(token[flag] for token in added_tokens for flag in token_flags)
        ):
            raise ValueError("only plain byte-level byte-pair tokenizers are supported")
        self.added = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        # If ids match merge ranks, tiktoken gives the same ids several times faster. It merges in
        # id order, and merges any two symbols whose concatenation is in the vocabulary.
        merged_ids = [merged_id for *_, merged_id in self.merges()]
        tokenize = Tokenizer.from_buffer(content).model.tokenize
        self.ids_are_ranks = merged_ids == sorted(set(merged_ids)) and all(
            len(tokenize(token)) == 1 for token in model["vocab"].keys() - self.added
        )

    def token_bytes(self) -> list[bytes]:
        config = json.loads(self.content)
        id_to_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for token, token_id in config["model"]["vocab"].items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = _token_to_bytes(token)
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]

    def encoder(self) -> Callable[[list[str]], Iterable[list[int]]]:
        tokenizer = _load_plain_tokenizer(self.content)

        def encode_with_hf(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if not self.ids_are_ranks:
            return lambda texts: map(encode_with_hf, texts)
        ranks = {
            _token_to_bytes(token): rank
            for token, rank in tokenizer.get_vocab(False).items()
        }
        encoding = Encoding(
            "own",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        def encode(text: str) -> list[int]:
            use_tiktoken = len(text) <= _MAX_RANKED_CHARS and _has_only_stable_chars(
                text
            )
            return (
                encoding.encode_ordinary(text) if use_tiktoken else encode_with_hf(text)
            )

        return lambda texts: map(encode, texts)

    def merges(self) -> Iterator[tuple[int, int, int, int]]:
        model = json.loads(self.content)["model"]
        symbol_ids = {
            token: _token_to_bytes(token)[0] if len(token) == 1 else 256 + token_id
            for token, token_id in model["vocab"].items()
        }
        return _parse_merges(model["merges"], symbol_ids)

    def splitter(self) -> Callable[[str], list[Sequence[int]]]:
        split_on_added = regex.compile(
            "|".join(map(regex.escape, self.added)) or "(?!)"
        ).split
        pattern = regex.compile(_PRETOKENIZE_PATTERN)
        byte_level = ByteLevel(add_prefix_space=False)

        def split(text: str) -> list[Sequence[int]]:
            if len(segments := split_on_added(text)) > 1:
                # Represent each special token as a single-symbol placeholder word.
                return [
                    word for segment in segments for word in (b"?", *split(segment))
                ][1:]
            if _has_only_stable_chars(text):
                return list(map(str.encode, pattern.findall(text)))
            return [
                _token_to_bytes(word) for word, _ in byte_level.pre_tokenize_str(text)
            ]

        return split


def _load_plain_tokenizer(content: bytes) -> Tokenizer:
    """Load a tokenizer that encodes special tokens as text, with no truncation or padding."""
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _parse_merges(
    merges: Iterable[str | list[str]], symbol_ids: Mapping[str, int]
) -> Iterator[tuple[int, int, int, int]]:
    for rank, merge in enumerate(merges):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        yield symbol_ids[left], symbol_ids[right], rank, symbol_ids[left + right]


def _has_only_stable_chars(text: str) -> bool:
    """Check that text has no recent Unicode additions, which libraries may classify differently."""
    return text.isascii() or text.replace("\n", "").isprintable()


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class EndOfWordFile(TokenizerFile):
    """A BPE tokenizer that normalises text, drops whitespace and adds an end-of-word suffix."""

    keeps_text = False

    def __init__(self, content: bytes):
        super().__init__(content)
        config = json.loads(content)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.suffix = model["end_of_word_suffix"]
        self.added = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        alphabet = {
            byte + suffix
            for byte in ByteLevel.alphabet()
            for suffix in ("", self.suffix)
        }
        flags = ("lstrip", "rstrip", "single_word", "normalized")
        if (
            any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or not alphabet <= model["vocab"].keys()
            or any(
                " " in token["content"] or any(map(token.get, flags))
                for token in added_tokens
            )
            or not (config["normalizer"] and config["pre_tokenizer"])
            or self._words()(" a  b\n. . 1 2") != [*"ab..12"]
        ):
            raise ValueError(
                "only byte-level tokenizers that end words at blanks are supported"
            )

    def token_bytes(self) -> list[bytes]:
        tokenizer = Tokenizer.from_buffer(self.content)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return [_token_to_bytes(token.removesuffix(self.suffix)) for token in tokens]

    def encoder(self) -> Callable[[list[str]], Iterable[list[int]]]:
        tokenizer = _load_plain_tokenizer(self.content)
        return lambda texts: (
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts
        )

    def merges(self) -> Iterator[tuple[int, int, int, int]]:
        model = json.loads(self.content)["model"]
        return _parse_merges(model["merges"], model["vocab"])

    def splitter(self) -> Callable[[str], list[Sequence[int]]]:
        split_on_added = regex.compile(
            "|".join(map(regex.escape, self.added)) or "(?!)"
        ).split
        to_words = self._words()
        vocab = json.loads(self.content)["model"]["vocab"]

        def split(text: str) -> list[Sequence[int]]:
            if len(segments := split_on_added(text)) > 1:
                return [
                    word for segment in segments for word in (b"?", *split(segment))
                ][1:]
            return [
                tuple(map(vocab.get, [*w[:-1], w[-1] + self.suffix]))
                for w in to_words(text)
            ]

        return split

    def _words(self) -> Callable[[str], list[str]]:
        tokenizer = Tokenizer.from_buffer(self.content)
        normalise = tokenizer.normalizer.normalize_str
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        return lambda text: [word for word, _ in split(normalise(text))]


class SentencePieceFile(TokenizerFile):
    """A character-level SentencePiece BPE tokenizer with byte fallback for unknown characters."""

    adds_blank = True

    def __init__(self, content: bytes):
        super().__init__(content)
        processor = self._processor()
        scores = self._scores()
        probe = "A  \ufb01\t"
        if (
            processor.normalize(probe) != f" {probe}".replace(" ", SENTENCEPIECE_SPACE)
            or not processor.is_byte(processor.piece_to_id("<0x00>"))
            or any(
                SENTENCEPIECE_SPACE in piece.lstrip(SENTENCEPIECE_SPACE)
                for piece in scores
            )
            or any(score % 1 for score in scores.values())
        ):
            raise ValueError(
                "only lossless byte-pair models that split at blanks are supported"
            )

    def token_bytes(self) -> list[bytes]:
        processor = self._processor()
        pieces = processor.id_to_piece(list(range(len(processor))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(piece_id)
                else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        ]

    def encoder(self) -> Callable[[list[str]], Iterable[list[int]]]:
        processor = self._processor()
        space_ids = [processor.piece_to_id(SENTENCEPIECE_SPACE)]

        def encode(texts: list[str]) -> Iterable[list[int]]:
            encoded = processor.encode([text[1:] for text in texts], num_threads=1)
            return (ids or space_ids for ids in encoded)

        return encode

    def merges(self) -> Iterator[tuple[int, int, int, int]]:
        scores = self._scores()
        symbol_ids = {
            piece: symbol_id for symbol_id, piece in enumerate(scores, start=256)
        }
        return _derive_merges_from_ranks(
            {piece: -int(score) for piece, score in scores.items()}, symbol_ids
        )

    def splitter(self) -> Callable[[str], list[Sequence[int]]]:
        vocab = {
            piece: [symbol_id]
            for symbol_id, piece in enumerate(self._scores(), start=256)
        }
        vocab[" "] = vocab[SENTENCEPIECE_SPACE]
        return lambda text: [tuple(s for c in text for s in vocab.get(c) or c.encode())]

    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    def _scores(self) -> dict[str, float]:
        """Return the score of each regular text piece. In BPE models it is the negated rank."""
        processor = self._processor()
        exclusions = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in exclusions)
        ]
        return dict(
            zip(processor.id_to_piece(piece_ids), processor.get_score(piece_ids))
        )


class RankFile(TokenizerFile):
    """A tiktoken rank file: a list of byte strings whose merge ranks are also their token ids.

    The format defines no special tokens or pre-tokenization pattern. Text is split with the same
    pattern as :class:`ByteLevelFile`, using the regex package's Unicode letter and digit classes.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        if sum(len(token) == 1 for token in self._ranks()) != 256:
            raise ValueError(
                "only rank files with an entry for every byte are supported"
            )

    def token_bytes(self) -> list[bytes]:
        id_to_bytes = {rank: token for token, rank in self._ranks().items()}
        return [id_to_bytes.get(rank, b"") for rank in range(max(id_to_bytes) + 1)]

    def encoder(self) -> Callable[[list[str]], Iterable[list[int]]]:
        to_words = regex.compile(_PRETOKENIZE_PATTERN).findall
        encoding = Encoding(
            "own", pat_str="(?s).+", mergeable_ranks=self._ranks(), special_tokens={}
        )

        def encode(text: str) -> list[int]:
            return [
                rank
                for word in to_words(text)
                for rank in encoding.encode_ordinary(word)
            ]

        return lambda texts: map(encode, texts)

    def merges(self) -> Iterator[tuple[int, int, int, int]]:
        ranks = self._ranks()
        symbol_ids = {
            token: token[0] if len(token) == 1 else 256 + ranks[token]
            for token in ranks
        }
        return _derive_merges_from_ranks(ranks, symbol_ids)

    def splitter(self) -> Callable[[str], list[Sequence[int]]]:
        to_words = regex.compile(_PRETOKENIZE_PATTERN).findall
        ranks = self._ranks()

        def split(text: str) -> list[Sequence[int]]:
            # A word in the vocabulary is a single symbol, even if no merge sequence produces it.
            return [
                b"?" if word in ranks else word
                for word in map(str.encode, to_words(text))
            ]

        return split

    def _ranks(self) -> dict[bytes, int]:
        fields = self.content.split()
        return dict(
            zip(map(b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
        )


def _derive_merges_from_ranks(
    ranks: Mapping[AnyStr, int], symbol_ids: Mapping[AnyStr, int]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield a merge for each pair of tokens that concatenate to a third, at that token's rank."""
    for token, rank in ranks.items():
        for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
            if left in symbol_ids and right in symbol_ids:
                yield symbol_ids[left], symbol_ids[right], rank, symbol_ids[token]
