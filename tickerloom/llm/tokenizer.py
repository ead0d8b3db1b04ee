"""Broadcast a public tokenizer file and use it to encode full texts on the executors."""

import hashlib
import importlib.metadata
import json
import os
import re
import string
import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.documents import ASCII_WHITE_SPACE, lower_ascii
from tickerloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Token ids are serialized as little-endian unsigned 32-bit integers.
ID_BYTES = 4

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Tokenizer pipeline steps that never cross a word boundary.
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORDWISE_NORMALIZERS = ({"type": "NFC"}, _LOWERCASE, _COLLAPSE_WHITESPACE)
_WORDWISE_PRE_TOKENIZERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Approximate memory limit for each worker's cache of encoded words.
_MAX_MEMO_BYTES = 110 * 2**20
_CACHE_ENTRY_BYTES = 120

# Encode in small batches because the library's result objects use a lot of memory.
_ENCODE_BATCH_SIZE = 64

Encoder = Callable[[Sequence[bytes]], list[bytes]]


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast ``tokenizers`` JSON file or SentencePiece model for use in Spark tasks.

    ``version`` is a digest of the file and the library version, as either can change token ids.
    """

    version: str
    normalizers: Sequence[dict]
    shared: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, file: str, folder: str | None = None
    ) -> "SharedTokenizer":
        """Load ``file``, given as a path or a name in ``folder`` (default ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer file")
        model = path.read_bytes()
        is_json = path.suffix == ".json"
        library_version = importlib.metadata.version(
            "tokenizers" if is_json else "sentencepiece"
        )
        return cls(
            hashlib.sha256(library_version.encode() + model).hexdigest(),
            _get_stage_steps(json.loads(model)["normalizer"]) if is_json else [],
            spark.sparkContext.broadcast({"model": model, "is_json": is_json}),
        )

    def normalized(self, text: Column) -> Column:
        """Normalize the ASCII case and whitespace differences that this tokenizer ignores."""
        if not all(step in _WORDWISE_NORMALIZERS for step in self.normalizers):
            return text
        if _COLLAPSE_WHITESPACE in self.normalizers:
            text = F.regexp_replace(text, r"\s+", " ")
        if _LOWERCASE in self.normalizers:
            # Special tokens are matched before lowercasing, so they are case-sensitive.
            added_tokens = json.loads(self.shared.value["model"])["added_tokens"]
            pattern = (
                "|".join(re.escape(token["content"]) for token in added_tokens)
                or "(?!)"
            )
            text = F.when(text.rlike(f"(?i){pattern}"), text).otherwise(
                lower_ascii(text)
            )
        return text

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode UTF-8 texts as token ids without adding special tokens, truncating or padding."""
        # Workers reuse broadcast values across tasks, which preserves the encoder and its cache.
        state = self.shared.value
        if "encoder" not in state:
            state["encoder"] = _build_encoder(state["model"], state["is_json"])
        return state["encoder"](texts)


class _WordwiseEncoder:
    """Encode each distinct word in a batch once, reusing cached results where available.

    A word ends where ASCII whitespace begins, or where ASCII punctuation follows a letter or
    digit, but never inside a special token.
    """

    def __init__(
        self, encode: Encoder, special_tokens: Sequence[str], ignores_case: bool
    ):
        self.encode = encode
        self.ignores_case = ignores_case
        self.specials = [token.encode().lower() for token in special_tokens]
        self.memo: dict[bytes, bytes] = {}
        self.memo_bytes = 0

        alphanumerics = string.ascii_letters + string.digits
        self.ends_word = np.zeros((256, 256), bool)
        self.ends_word[:, _to_byte_values(ASCII_WHITE_SPACE)] = True
        self.ends_word[_to_byte_values(ASCII_WHITE_SPACE), :] = False
        self.ends_word[
            np.ix_(_to_byte_values(alphanumerics), _to_byte_values(string.punctuation))
        ] = True
        for token_bytes in map(_to_byte_values, special_tokens):
            self.ends_word[token_bytes[:-1], token_bytes[1:]] = False

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        data = b"".join(map(self._lowered, texts) if self.ignores_case else texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._word_edges(np.frombuffer(data, np.uint8), text_offsets)
        words = _slice_at_offsets(pa.py_buffer(data), word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded_words = pa.array(self._ids_of(distinct_words), pa.large_binary())
        _, id_offsets, ids = encoded_words.take(words.indices).buffers()
        start_indices = np.searchsorted(word_offsets, text_offsets)
        return _slice_at_offsets(
            ids, np.frombuffer(id_offsets, np.int64)[start_indices]
        ).to_pylist()

    def _lowered(self, text: bytes) -> bytes:
        lowercased = text.lower()
        return (
            text if any(token in lowercased for token in self.specials) else lowercased
        )

    def _word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.ends_word[data[:-1], data[1:]]
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[multibyte_ends] = ~np.isin(
            data[multibyte_ends - 2], _WIDE_SPACE_BYTES
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        encoded_words = list(map(self.memo.get, words))
        miss_indices = [i for i, ids in enumerate(encoded_words) if ids is None]
        for i, ids in zip(miss_indices, self.encode([words[i] for i in miss_indices])):
            encoded_words[i] = self.memo[words[i]] = ids
            self.memo_bytes += _CACHE_ENTRY_BYTES + len(words[i]) + len(ids)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self.memo_bytes > _MAX_MEMO_BYTES:
            self.memo_bytes -= _CACHE_ENTRY_BYTES + sum(map(len, self.memo.popitem()))
        return encoded_words


def _build_encoder(model: bytes, is_json: bool) -> Encoder:
    if not is_json:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [
            _pack_ids(processor.encode(_decode_utf8(text))) for text in texts
        ]

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    config = json.loads(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: Sequence[bytes]) -> list[bytes]:
        batches = (
            texts[i : i + _ENCODE_BATCH_SIZE]
            for i in range(0, len(texts), _ENCODE_BATCH_SIZE)
        )
        return [
            _pack_ids(encoding.ids)
            for batch in batches
            for encoding in tokenizer.encode_batch_fast(
                [*map(_decode_utf8, batch)], add_special_tokens=False
            )
        ]

    if not _supports_wordwise_encoding(config):
        return encode
    special_tokens = [token["content"] for token in config["added_tokens"]]
    return _WordwiseEncoder(
        encode, special_tokens, _LOWERCASE in _get_stage_steps(config["normalizer"])
    )


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"])
    has_no_token_options = not any(
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    )
    return (
        has_no_token_options
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"])
        )
        and bool(pre_tokenizers)
        and pre_tokenizers[0] in _WORDWISE_PRE_TOKENIZERS
    )


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _decode_utf8(text: bytes) -> str:
    return text.decode(errors="replace")


def _to_byte_values(text: str) -> list[int]:
    return list(text.encode())


def _slice_at_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
