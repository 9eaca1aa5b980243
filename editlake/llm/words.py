"""Vectorized tokenization and token hashing for Arrow string arrays, without creating a Python object per text."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from editlake.llm.batches import to_list_array, to_struct_array
from editlake.llm.hashing import concat_ranges, mix_bits


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)
    )


# Token byte masks: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_WHITESPACE = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")

# Whitespace and punctuation in the Latin-1, General Punctuation and CJK Symbols and Punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Tokens are hashed eight bytes per pass. Tokens longer than this are rare and are hashed individually.
_LONG_WORD_BYTES = 48


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace common non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")


def concat_utf8_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, with the final end offset appended."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data_buffer[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


class TokenizedTexts:
    """Tokens of a batch of texts, indexed consecutively across the whole batch."""

    def __init__(self, texts: pa.Array, byte_mask: bytes):
        self.data, self.origins = concat_utf8_bytes(texts)
        in_token = np.frombuffer(b"\0" + self.data.translate(byte_mask) + b"\0", bool)
        is_boundary = in_token[1:] != in_token[:-1]
        is_boundary[self.origins] = True
        self.starts = np.flatnonzero(is_boundary & in_token[1:])
        self.ends = np.flatnonzero(is_boundary & in_token[:-1])

        token_bounds = np.searchsorted(self.starts, self.origins)
        self.first = token_bounds[:-1]
        self.counts = np.diff(token_bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each token, optionally truncated to its first ``max_bytes`` bytes."""
        lengths = (self.ends - self.starts).clip(max=max_bytes)
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix_bits(lengths.astype(np.uint64))
        pending = np.arange(len(lengths))
        for byte_offset in range(0, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            chunk = (
                uint64_view[self.starts[pending] + byte_offset]
                & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix_bits(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for token_index, start in zip(pending, self.starts[pending]):
            hashes[token_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[token_index]]
            )
        return hashes

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` tokens. N-grams never cross text boundaries."""
        return concat_ranges(self.first, np.maximum(self.counts - length + 1, 0))

    def spans(self, start_indices: np.ndarray, end_indices: np.ndarray) -> pa.ListArray:
        """Convert ascending token ranges to :data:`editlake.llm.columns.SPANS_TYPE`, with one list per text."""
        text_indices = self.owners[start_indices]
        spans = to_struct_array(
            first_word=(start_indices - self.first[text_indices]).astype(np.int32),
            end_word=(end_indices - self.first[text_indices]).astype(np.int32),
            start=(self.starts[start_indices] - self.origins[text_indices]).astype(
                np.int32
            ),
            end=(self.ends[end_indices - 1] - self.origins[text_indices]).astype(
                np.int32
            ),
        )
        return to_list_array(spans, text_indices, len(self.counts))


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split the texts into lowercase tokens, dropping punctuation."""
    return TokenizedTexts(normalize_texts(texts), ALPHANUMERIC)
