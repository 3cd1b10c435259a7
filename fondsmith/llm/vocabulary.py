"""Byte-level BPE vocabularies, applied to Arrow batches through the tokenizers library."""

import base64
import json
import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from fondsmith.llm.batches import to_binary_array, lengths_to_offsets, to_byte_buffer

# The dtype of token ids packed into a binary column.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 500_000
_WORDS_PER_CALL = 64


def _byte_characters() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


BYTE_CHARACTERS = _byte_characters()
_CHARACTER_BYTES = {character: byte for byte, character in enumerate(BYTE_CHARACTERS)}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. It is serialized with the tasks, so executors need no file.

    Special token strings that appear in the input are encoded as ordinary text.

    Attributes:
        definition: The tokenizer in the JSON format of the tokenizers library.
        size: The largest token id plus one.
    """

    definition: str = field(repr=False)
    size: int

    @classmethod
    def load(cls, name: str, folder: str | os.PathLike | None = None) -> "Vocabulary":
        """Read a `.json` tokenizer or `.tiktoken` ranks from `folder`, or from `$TOKENIZER_DIR`."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix != ".tiktoken":
            return cls.from_json(path.read_text("utf-8"))
        lines = map(bytes.split, filter(None, path.read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_json(cls, definition: str) -> "Vocabulary":
        """Parse a tokenizer, validating that it is lossless and uses the byte-level split regex."""
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
            or not all(token["special"] for token in config["added_tokens"])
            or not _CHARACTER_BYTES.keys() <= set(config["model"]["vocab"])
        ):
            raise ValueError("The tokenizer is not a plain byte-level BPE")
        ids = chain(
            config["model"]["vocab"].values(), (t["id"] for t in config["added_tokens"])
        )
        return cls(definition, max(ids) + 1)

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from token ranks, ordering merges by the rank of the merged token."""
        vocab = {
            "".join(BYTE_CHARACTERS[byte] for byte in token): ranks[token]
            for token in sorted(ranks, key=ranks.get)
        }
        merges = [
            (token[:i], token[i:])
            for token in vocab
            for i in range(1, len(token))
            if token[:i] in vocab and token[i:] in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return cls.from_json(tokenizer.to_str())

    @property
    def codec(self) -> "Codec":
        """The codec for this vocabulary, cached per process."""
        return _cached_codec(self.definition)


class Codec:
    """Batch encoder and decoder. Token ids are stored as one flat array with per-text offsets.

    Tokens never cross word boundaries, so each distinct word is tokenized once and its ids are
    cached. This gives the same ids as tokenizing whole texts, several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        vocab = self._tokenizer.get_vocab()
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        tokens = [None] * (max(vocab.values()) + 1)
        for token, token_id in vocab.items():
            raw = (
                token.encode()
                if token_id in special_tokens
                else map(_CHARACTER_BYTES.get, token)
            )
            tokens[token_id] = bytes(raw)
        self._tokens = pa.array([*tokens, None], pa.large_binary()).fill_null(
            "\ufffd".encode()
        )
        self.token_lengths = np.diff(to_byte_buffer(self._tokens)[1])
        self._remembered: dict[str, bytes] = {}

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into token ids and offsets, appending `end_id` to each text if given."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _word_offsets(data, text_offsets)
        words = (
            to_binary_array(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        id_bytes, byte_offsets = to_byte_buffer(
            self._word_ids(words.dictionary).take(words.indices)
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = (
            byte_offsets[np.searchsorted(word_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids into bytes. Unknown ids decode to U+FFFD."""
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        data, token_offsets = to_byte_buffer(tokens)
        return to_binary_array(data, token_offsets[offsets])

    def forget_beyond(self, words: int) -> None:
        """Clear the word cache if it has more than `words` entries."""
        if len(self._remembered) > words:
            self._remembered.clear()

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        self.forget_beyond(_REMEMBERED_WORDS)
        cache = self._remembered
        cache_misses = [word for word in words if word not in cache]
        cache.update(zip(cache_misses, self._tokenize(cache_misses), strict=True))
        return pa.array([cache[word] for word in words], pa.large_binary())

    def _tokenize(self, words: list[str]) -> np.ndarray:
        batches = (
            words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            ).ids
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), ID_TYPE)
        word_offsets = to_byte_buffer(pa.array(words, pa.large_string()))[1]
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_lengths[ids]), word_offsets
        )
        return to_binary_array(ids, offsets).to_numpy(zero_copy_only=False)


_cached_codec = lru_cache(maxsize=2)(Codec)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer regex splits regardless of wider context.

    It always splits between non-whitespace and a following space or newline, and between a letter
    and a following comma or full stop. The tokenizer finds any remaining boundaries.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    prev_is_non_space = prev_bytes > 0x20
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    for byte in (0x80, 0x81, 0x9A, 0xC2):
        prev_is_non_space[1:] &= data[:-2] != byte
    next_is_space = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    prev_is_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    next_is_punctuation = (next_bytes == ord(",")) | (next_bytes == ord("."))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        prev_is_non_space & next_is_space | prev_is_letter & next_is_punctuation
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
