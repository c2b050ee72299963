"""Encodes text with a ``tokenizers`` file, calling the library once per distinct word rather than once per occurrence."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from failwatch.llm.words import (
    PREFIX_BYTES,
    pack_prefix_bytes,
    name_pairs,
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
    slice_text_batches,
)

# Each worker's cache uses 48 MB for hash table slots and another 32 MB for token ids.
_SLOT_BITS = 21
_MAX_CACHED_IDS = 2**23
# End of the Latin, Greek and Cyrillic code points. Their letters never combine with each other during normalization.
_SIMPLE_SCRIPTS_END = 0x530

# Pipeline steps that never look across a word boundary. A step matches if it has all the listed settings.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
# Steps that also split pre-tokens at word boundaries, so that no merge can cross one.
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size depends on the vocabulary, not on the corpus."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def encode_batches(
    batches: Iterable[pa.RecordBatch], tokenizer: Broadcast, end_id: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of the batches, each with a flat array of its token ids and each text's offsets into that array."""
    # Workers keep broadcast values between tasks, so later tasks reuse the encoder's word cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"])
    for batch in slice_text_batches(batches):
        ids, offsets = worker_state["encoder"].encode(batch["text"])
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
        yield batch, ids, offsets


def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each offset range of ids into one binary value of little-endian unsigned 32-bit integers."""
    offsets_buffer = pa.array(offsets * 4, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False).ids``, without truncation or padding.

    Texts are split where the tokenizer would split them anyway, and the ids of short pieces are cached in a fixed-size
    hash table keyed by their exact bytes. If a tokenizer step might look across a boundary, texts are encoded whole.
    """

    def __init__(
        self,
        definition: str,
        slot_bits: int = _SLOT_BITS,
        remembered_ids: int = _MAX_CACHED_IDS,
    ):
        self.cuts_words = _supports_wordwise_encoding(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        char_map = _spellings(self._tokenizer) if self.cuts_words else {}
        self._spellings = pa.array(
            map(char_map.get, range(_SIMPLE_SCRIPTS_END)), pa.large_string()
        )
        letters = "".join(filter(str.isalpha, map(chr, char_map)))
        self._plain_word = f"^ ?[{letters}]+$" if letters else r"^[^\s\S]"

        # Each slot holds a piece's bytes as two integers, then the packed offset and count of its ids in the store.
        self._slots = np.zeros((2**slot_bits, 3), np.uint64)
        self._slot_bits = slot_bits
        self._store = np.zeros(remembered_ids, np.uint32)
        self._stored = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the offsets that delimit each text's ids."""
        data, text_offsets = get_text_buffers(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self.cuts_words
            else np.unique(text_offsets)
        )
        sizes = np.diff(boundaries)
        # UTF-8 never contains 0xFF, so inverted bytes cannot collide with the zeros in key padding or empty slots.
        head, tail = pack_prefix_bytes(~data, boundaries[:-1], sizes)
        slots = (name_pairs(head, tail) >> 64 - self._slot_bits).view(np.int64)
        cached = self._slots.take(slots, axis=0)
        packed_spans = cached[:, 2].astype(np.int64)

        (misses,) = (
            (cached[:, 0] != head) | (cached[:, 1] != tail) | (sizes > PREFIX_BYTES)
        ).nonzero()
        pieces = pa.Array.from_buffers(
            pa.large_string(),
            len(sizes),
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        uncached_pieces = pieces.take(misses).dictionary_encode()
        packed_spans[misses] = self._encode_into_store(uncached_pieces.dictionary)[
            uncached_pieces.indices.to_numpy()
        ]
        cacheable = misses[sizes[misses] <= PREFIX_BYTES]
        cacheable = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._slots[slots[cacheable]] = np.column_stack(
            [head[cacheable], tail[cacheable], packed_spans[cacheable].view(np.uint64)]
        )

        counts = packed_spans & 0xFFFFFFFF
        ids = self._store.take(concat_ranges(packed_spans >> 32, counts))
        if self._stored > len(self._store) * 7 // 8:
            self._slots[:], self._stored = 0, 0
        return (
            ids,
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _encode_into_store(self, pieces: pa.Array) -> np.ndarray:
        """Append the pieces' ids to the store and return each piece's packed offset and count.

        A plain word maps to a single known pre-token, so it can be passed directly to the tokenizer's model.
        """
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        is_plain = pc.match_substring_regex(pieces, self._plain_word).to_numpy(False)
        ids, ends = [], [0]
        for tokens in map(tokenize, self._spelled(pieces.filter(is_plain))):
            for token in tokens:
                ids.append(token.id)
            ends.append(len(ids))
        for piece in pieces.filter(~is_plain).to_numpy(False):
            ids += encode(piece, add_special_tokens=False).ids
            ends.append(len(ids))
        offsets = self._stored + np.array(ends)
        if offsets[-1] > len(self._store):
            self._store = np.resize(self._store, offsets[-1])
        self._store[self._stored : offsets[-1]] = ids
        self._stored = offsets[-1]
        packed_spans = np.empty(len(pieces), np.int64)
        packed_spans[np.argsort(~is_plain, stable=True)] = offsets[:-1] << 32 | np.diff(
            offsets
        )
        return packed_spans

    def _spelled(self, words: pa.Array) -> np.ndarray:
        """Convert plain words to pre-tokens in bulk. Matching and converting them one by one would be as slow as the model."""
        data, _ = get_text_buffers(words)
        mapped_chars = self._spellings.take(
            np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        )
        mapped_data, char_offsets = get_text_buffers(mapped_chars)
        buffers = [
            None,
            pa.py_buffer(
                char_offsets[lengths_to_offsets(pc.utf8_length(words).to_numpy())]
            ),
            pa.py_buffer(mapped_data),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(words), buffers).to_numpy(
            False
        )


def _spellings(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the code point of each simple-script letter, and of a leading space, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    char_map = {ord(" "): pre_tokenize(" a")[0][:-1]}
    for letter in filter(str.isalpha, map(chr, range(_SIMPLE_SCRIPTS_END))):
        if len(pre_tokens := pre_tokenize(f"a{letter}a")) == 1:
            char_map[ord(letter)] = pre_tokens[0][1:-1]
    return char_map


def _supports_wordwise_encoding(definition: dict) -> bool:
    def flatten_steps(step: dict | None) -> list[dict]:
        if step is None or step["type"] != "Sequence":
            return [step] if step else []
        return [
            leaf
            for child in step.get("normalizers", step.get("pretokenizers"))
            for leaf in flatten_steps(child)
        ]

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in spec.items())
            for spec in specs
        )

    pipeline = flatten_steps(definition["normalizer"]) + flatten_steps(
        definition["pre_tokenizer"]
    )
    added_tokens = definition["added_tokens"]
    return (
        all(matches_any(step, _WORDWISE_STEPS + _WORD_SPLITTERS) for step in pipeline)
        and any(
            matches_any(step, _WORD_SPLITTERS)
            for step in flatten_steps(definition["pre_tokenizer"])[:1]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(
            re.fullmatch("<[A-Za-z|>]+", token["content"]) for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that delimit pieces.

    Boundaries lie between texts, before a space or line feed that ends a word, between such a line feed and a letter,
    and between a letter and an ASCII non-letter. ``|`` and ``>`` stay attached because they close special tokens.
    """
    current = data[2:]
    prev = data[1:-1]
    prev2 = data[:-2]
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # 0xC3 is the lead byte of the accented Latin-1 letters, but also of the multiplication and division signs.
    after_letter = is_letter[1:-1] | ((prev2 == 0xC3) & (prev | 0x20 != 0xB7))
    # In UTF-8, every non-ASCII whitespace character has 0x80, 0x81, 0x9A or 0xC2 as its second-to-last byte.
    after_word = (prev > 0x20) & ((prev < 0x80) | ((prev2 > 0x9A) & (prev2 != 0xC2)))
    ends_line = after_word & (current == ord("\n"))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = ends_line | (after_word & (current == ord(" ")))
    is_boundary[2:-1] |= (
        after_letter
        & (current < 0x80)
        & ~is_letter[2:]
        & (current != ord("|"))
        & (current != ord(">"))
    )
    is_boundary[3:-1] |= ends_line[:-1] & is_letter[3:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
