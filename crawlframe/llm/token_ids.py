"""Batch text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

import codecs
import json
import re
import string
from itertools import chain, count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from crawlframe.llm.words import sizes_to_offsets, mix_bits, concat_ranges

# Encoded pieces are cached in a 64 MiB direct-mapped hash table. Each slot holds four uint64 values:
# three for the piece's bytes and length, and one for the offset and count of its token ids.
_SLOTS = 1 << 21
_MAX_PIECE_BYTES = 23

# The cache is cleared when its token id buffer exceeds this size.
_MAX_ID_BYTES = 1 << 25

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_DELIMITERS = ".,!?;:\n"
_IS_DELIMITER = bytes(chr(byte) in _DELIMITERS for byte in range(256))
_IS_LETTER = bytes(bytes([byte]).isalpha() for byte in range(256))

# Matches text that the byte-level pre-tokenizer treats as a single word in every Unicode version.
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")


def _byte_symbols() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    substitutes = map(chr, count(256))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(substitutes)
        for byte in range(256)
    )


class TextEncoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE never merges across pre-tokenizer word boundaries, so texts are split into pieces
    at guaranteed boundaries and only cache misses are tokenized. Other tokenizer types receive
    unsplit texts. Truncation and padding are disabled.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._table = np.zeros((_SLOTS, 4), np.uint64)
        self._ids = bytearray()

        config = json.loads(definition)
        self._cuts_words = _is_plain_byte_level(config)
        ambiguous_bytes = _UNICODE_SPACE_LEAD_BYTES + b"".join(
            token["content"].encode()[:1] for token in config["added_tokens"]
        )
        self._model = self._tokenizer.model
        self._byte_symbols = _byte_symbols()
        self._opens_word = bytes(
            byte > 0x20 and byte not in ambiguous_bytes for byte in range(256)
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and each text's end offset.

        Null texts are treated as empty.
        """
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = b"".join(encoded)
        text_offsets = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words and len(data) > 3:
            is_boundary[2:-2] = self._sure_cuts(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        starts, counts = self._locate_ids(data, piece_offsets)
        ids = np.frombuffer(self._ids, self.id_type)[concat_ranges(starts, counts)]
        ends = sizes_to_offsets(counts)[
            np.searchsorted(piece_offsets, text_offsets[1:])
        ]
        return np.insert(ids, ends, self.id_type.type(end_id)), ends + np.arange(
            1, len(ends) + 1
        )

    def _sure_cuts(self, data: bytes) -> np.ndarray:
        """Return a mask over ``data[2:-1]`` of the bytes that start a pre-tokenizer word in any context."""
        codes = np.frombuffer(data, np.uint8)
        tables = self._opens_word, _IS_LETTER, _IS_DELIMITER
        can_start_word, is_letter, is_delimiter = (
            np.frombuffer(data.translate(table), bool) for table in tables
        )
        before_previous = codes[:-3]
        previous = codes[1:-2]
        current = codes[2:-1]
        space_before_word = (current == ord(" ")) & can_start_word[3:]
        delimiter_after_letter = is_letter[1:-2] & is_delimiter[2:-1]
        word_after_single_newline = (
            (before_previous > 0x20)
            & (before_previous < 0x7F)
            & (previous == ord("\n"))
            & can_start_word[2:-1]
        )
        return space_before_word | delimiter_after_letter | word_after_single_newline

    def _locate_ids(
        self, data: bytes, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of each piece's cached token ids, encoding any cache misses first."""
        if len(self._ids) > _MAX_ID_BYTES:
            self._table.fill(0)
            self._ids.clear()
        key0, key1, key2 = _pack_piece_keys(data, piece_offsets)
        slots = (mix_bits(mix_bits(key1 + key2) + key0) & _SLOTS - 1).view(np.int64)
        entries = self._table.take(slots, axis=0)
        key_diff = (
            (entries[:, 0] ^ key0) | (entries[:, 1] ^ key1) | (entries[:, 2] ^ key2)
        )
        misses = np.flatnonzero(
            (key_diff != 0) | (np.diff(piece_offsets) > _MAX_PIECE_BYTES)
        )

        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        distinct = pieces.take(misses).dictionary_encode()
        packed_spans = self._encode_pieces(distinct.dictionary.to_pylist())[
            distinct.indices.to_numpy()
        ]
        entries[misses] = np.column_stack(
            [key0[misses], key1[misses], key2[misses], packed_spans]
        )
        unique_slots, first_indices = np.unique(slots[misses], return_index=True)
        self._table[unique_slots] = entries[misses[first_indices]]
        return (entries[:, 3] >> 32).view(np.int64), (entries[:, 3] & 0xFFFFFFFF).view(
            np.int64
        )

    def _encode_pieces(self, pieces: list[str]) -> np.ndarray:
        """Append each piece's token ids to the buffer and return its offset and count packed into one uint64."""
        start = len(self._ids) // self.id_type.itemsize
        piece_ids = list(map(self._encode_piece, pieces))
        self._ids += np.fromiter(chain.from_iterable(piece_ids), self.id_type).tobytes()
        counts = np.fromiter(map(len, piece_ids), np.int64)
        return ((start + sizes_to_offsets(counts)[:-1]) << 32 | counts).view(np.uint64)

    def _encode_piece(self, piece: str) -> list[int]:
        """Encode one piece. Single words skip pre-tokenization, which costs more than the BPE merges."""
        if self._cuts_words and _LATIN_WORD_PATTERN.fullmatch(piece):
            symbols, _ = codecs.charmap_decode(
                piece.encode(), "strict", self._byte_symbols
            )
            return [token.id for token in self._model.tokenize(symbols)]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids


def _pack_piece_keys(data: bytes, piece_offsets: np.ndarray) -> list[np.ndarray]:
    """Pack each piece's bytes and length into a cache key of three uint64 values.

    Distinct pieces can only collide if both exceed ``_MAX_PIECE_BYTES``. No key is all zeros.
    """
    uint64_windows = np.ndarray(len(data) + 17, "<u8", data + bytes(24), strides=(1,))
    lengths = np.minimum(np.diff(piece_offsets), _MAX_PIECE_BYTES + 1)
    key_parts = []
    for byte_offset in (0, 8, 16):
        byte_counts = [
            min(max(min(length, _MAX_PIECE_BYTES) - byte_offset, 0), 8)
            for length in range(_MAX_PIECE_BYTES + 2)
        ]
        masks = np.array([(1 << 8 * count) - 1 for count in byte_counts], np.uint64)
        key_parts.append(
            uint64_windows[byte_offset:][piece_offsets[:-1]] & masks[lengths]
        )
    key_parts[-1] |= lengths.view(np.uint64) << 56
    return key_parts


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the only preprocessing is the standard byte-level pre-tokenizer.

    Also requires that dropout is disabled and that no added token affects words or their boundaries.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and not any(
            set(token["content"]) & set(string.whitespace + _DELIMITERS)
            for token in config["added_tokens"]
        )
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )
