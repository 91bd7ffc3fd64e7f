"""Byte-pair encoding and decoding with a byte-level vocabulary in the `tokenizers` library's JSON format.

Normalization and pre-tokenization are delegated to that library, since their results depend on its
Unicode tables. Merging and decoding are implemented here. Texts are first split into chunks at
whitespace, and each task caches encoded chunks to avoid encoding them again.
"""

import json
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from bunkhouse.llm.arrays import Lists, get_lengths, map_slices, cache_per_task
from bunkhouse.llm.merges import MergeTable, apply_merges

# Approximate memory limit of the per-task chunk cache, and the estimated overhead of each entry.
_CACHE_BYTES = 48 << 20
_ENTRY_BYTES = 120

# Merging the uncached words of a slice takes tens of bytes of memory per input byte.
_SLICE_BYTES = 1 << 19

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to U+0100 onward.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}

# UTF-8 lead bytes of all whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """The parsed contents of a tokenizer file.

    Ids decode to their `spellings`, joined by `separator`. A byte's initial id comes from `inner_ids`, or from
    `last_ids` at the end of a word. `text_steps` is the tokenizer JSON with its model and added tokens emptied.
    """

    spellings: pa.BinaryArray
    separator: bytes
    added: dict[str, int]
    merges: MergeTable
    inner_ids: np.ndarray
    last_ids: np.ndarray
    text_steps: str


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file on the driver. Executors do not need access to the file.

    Raises `ValueError` if the tokenizer requires more than plain byte-level merges within words.
    """
    spec = json.loads(Path(path).read_bytes())
    _check_supported(spec)
    vocab = spec["model"]["vocab"]
    suffix = spec["model"].get("end_of_word_suffix") or ""
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    to_bytes, separator = (
        (_token_to_bytes, b"") if spec["decoder"] else (str.encode, b" ")
    )
    id_to_bytes = {
        token_id: to_bytes(token) for token, token_id in (vocab | added_tokens).items()
    }
    merge_pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )

    def build_code_point_lookup(token_suffix: str) -> np.ndarray:
        return np.array(
            [
                vocab.get(chr(code) + token_suffix, -1)
                for code in range(ord(max(_CHAR_TO_BYTE)) + 1)
            ]
        )

    return Vocabulary(
        spellings=pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.binary(),
        ),
        separator=separator,
        added=added_tokens,
        merges=MergeTable.of(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        ),
        inner_ids=build_code_point_lookup(""),
        last_ids=build_code_point_lookup(suffix),
        text_steps=json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        ),
    )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode all of `text` as token ids, mapping added tokens to their own ids. Null yields an empty array."""
    get_encoder = cache_per_task(lambda: _Encoder(vocabulary))

    def encode_texts(texts: pa.Array) -> pa.Array:
        return get_encoder().encode(texts)

    return map_slices(text, encode_texts, "array<int>", _SLICE_BYTES)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token `ids` to text, including added tokens and skipping null or unknown ids.

    A null array yields an empty string. If the tokenizer has no decoder, the raw tokens are joined by spaces.
    """

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, vocabulary)

    return map_slices(ids, decode_ids, "string")


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode and decode `text` in a single Python pass, returning a struct of `token_ids` and `decoded`."""
    get_encoder = cache_per_task(lambda: _Encoder(vocabulary))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = get_encoder().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(ids, vocabulary)], ["token_ids", "decoded"]
        )

    return map_slices(
        text,
        encode_and_decode,
        "struct<token_ids: array<int>, decoded: string>",
        _SLICE_BYTES,
    )


def tokenize_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_tokens` and the `round_trip` fields of `text` for each row of `docs`, which may be empty.

    Other columns are ignored, and ids may be null or duplicated. Texts are never truncated. A null or
    empty text has no tokens and decodes to an empty string.
    """
    tokenized = docs.select("doc_id", round_trip("text", vocabulary).alias("tokens"))
    return tokenized.selectExpr(
        "doc_id", "bigint(size(tokens.token_ids)) AS n_tokens", "tokens.*"
    )


class _Encoder:
    def __init__(self, vocabulary: Vocabulary):
        tokenizer = Tokenizer.from_str(vocabulary.text_steps)
        self._vocabulary = vocabulary
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._starts_word = ~np.isin(
            np.arange(256),
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in longest_first)],
        )
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data = Lists.of_bytes(texts)
        bounds = _find_chunk_boundaries(data, self._starts_word)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data.values)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()

        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        self._learn([chunk for chunk in distinct_chunks if chunk not in self._cache])
        encoded = pa.array(
            map(self._cache.__getitem__, distinct_chunks),
            pa.large_binary(),
            size=len(distinct_chunks),
        )
        packed = Lists.of_bytes(encoded.take(chunks.indices))
        return Lists(
            packed.values.view(np.int32),
            packed.offsets[np.searchsorted(bounds, data.offsets)] // 4,
        ).to_arrow()

    def _learn(self, chunks: list[bytes]) -> None:
        """Encode each chunk and cache its token ids as packed 32-bit integers."""
        words, chunk_offsets, added_ids = [], [0], {}
        for chunk in chunks:
            for index, segment in enumerate(
                self._added.split(chunk.decode(errors="replace"))
            ):
                if index % 2:
                    # Use a single-byte word as a placeholder for the added token.
                    added_ids[len(words)] = self._vocabulary.added[segment]
                    words.append("!")
                else:
                    words += [word for word, _ in self._split(self._normalize(segment))]
            chunk_offsets.append(len(words))

        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        ids = Lists.of_lengths(
            self._vocabulary.inner_ids[code_points],
            np.fromiter(map(len, words), np.int64),
        )
        ids.values[ids.offsets[1:] - 1] = self._vocabulary.last_ids[
            code_points[ids.offsets[1:] - 1]
        ]
        ids.values[ids.offsets[list(added_ids)]] = list(added_ids.values())
        merged = apply_merges(ids.where(ids.values >= 0), self._vocabulary.merges)

        packed = merged.values.astype(np.int32).tobytes()
        byte_offsets = (4 * merged.offsets[chunk_offsets]).tolist()
        self._cache.update(
            zip(chunks, (packed[start:end] for start, end in pairwise(byte_offsets)))
        )
        self._cached_bytes += (
            len(packed) + len(code_points) + _ENTRY_BYTES * len(chunks)
        )


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = Lists.of_lengths(
        pc.list_flatten(id_lists).fill_null(-1).to_numpy(), get_lengths(id_lists)
    )
    is_unknown = (ids.values < 0) | (ids.values >= len(vocabulary.spellings))
    tokens = vocabulary.spellings.take(pa.array(ids.values, mask=is_unknown))
    valid_tokens = pa.ListArray.from_arrays(
        ids.where(np.asarray(tokens.is_valid())).offsets, tokens.drop_null()
    )
    joined = pc.binary_join(valid_tokens, vocabulary.separator)
    return pa.array(
        [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
    )


def _find_chunk_boundaries(data: Lists, starts_word: np.ndarray) -> np.ndarray:
    """Return offsets that no token can span: between texts, and before a space or newline that precedes a word."""
    is_boundary = np.zeros(len(data.values) + 1, bool)
    space_offsets = np.flatnonzero(
        (data.values[:-1] == ord(" ")) | (data.values[:-1] == ord("\n"))
    )
    is_boundary[space_offsets[starts_word[data.values[space_offsets + 1]]]] = True
    # Don't split before a text's last byte, since the word after it belongs to the next text.
    is_boundary[data.offsets - 1] = False
    is_boundary[data.offsets] = True
    return np.flatnonzero(is_boundary)


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )


def _check_supported(spec: dict) -> None:
    def get_steps(section: str, key: str) -> list[dict]:
        return (spec[section] or {key: []}).get(key, [spec[section]])

    model = spec["model"]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    *word_splitters, last_step = pre_tokenizers or [{"type": None}]
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip", "normalized")
    requirements = {
        "a plain BPE model": model["type"] == "BPE"
        and not any(map(model.get, unsupported_options)),
        "a last step to bytes that adds no space": last_step["type"] == "ByteLevel"
        and not last_step["add_prefix_space"],
        "words that end at white space": (
            all(step.get("behavior") == "Removed" for step in word_splitters)
            and bool(word_splitters or last_step.get("use_regex"))
        ),
        "a normalizer that works within words": all(
            step["type"] in ("NFC", "NFD", "Lowercase")
            or step.get("pattern") == {"Regex": r"\s+"}
            and word_splitters
            for step in get_steps("normalizer", "normalizers")
        ),
        "added tokens that match as they are spelt": not any(
            any(map(token.get, token_flags)) or re.search(r"\s", token["content"])
            for token in spec["added_tokens"]
        ),
        "a byte-level decoder or none": (spec["decoder"] or {"type": "ByteLevel"})[
            "type"
        ]
        == "ByteLevel",
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {' and '.join(unmet)}")
