"""Batch-encode texts into Arrow list arrays with a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

import json
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from tillhouse.llm.words import cut, flatten, to_list_array, offsets, segment_sums

# Lookup table of UTF-8 leading bytes that never start a whitespace character.
_STARTS_WORD = np.array(
    [
        0x21 <= byte <= 0x7E or 0xC3 <= byte <= 0xE0 or byte >= 0xE4
        for byte in range(256)
    ]
)
_SPACE = ord(" ")
_REMEMBERED_BYTES = 12 << 20

# Pre-tokenization regex used by byte-level BPE tokenizers.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Words that keep their boundaries when concatenated, in scripts classified the same in all Unicode versions.
_PLAIN_WORD = r"\A [!-~\x{c0}-\x{52f}][\x00-\x1f!-\x{52f}]*\z"
_MAX_PLAIN_WORD_LENGTH = 200


@dataclass(frozen=True)
class TokenizerFiles:
    """Contents of both tokenizer files, so executors do not need access to the paths."""

    byte_bpe: str
    piece_bpe: bytes

    @staticmethod
    def read(byte_bpe_path: str, sentencepiece_path: str) -> "TokenizerFiles":
        """Read a ``tokenizers`` JSON file and a SentencePiece model."""
        return TokenizerFiles(
            Path(byte_bpe_path).read_text(encoding="utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )

    @cached_property
    def pair(self) -> "TokenizerPair":
        """The lazily loaded tokenizers. On a broadcast instance, they are shared by all tasks of a Python worker."""
        return TokenizerPair(self)


class TokenizerPair:
    """Both tokenizers and their token-to-bytes lookup tables.

    Neither produces tokens that cross the boundary at the space before a word, so texts are split there
    and each distinct word is encoded once. A size-bounded cache reuses encodings across batches.
    If A's ids follow its merge order, plain words are encoded with ``tiktoken``, which gives the same tokens faster.
    """

    def __init__(self, files: TokenizerFiles):
        self._a = Tokenizer.from_str(files.byte_bpe)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=files.piece_bpe)
        token_bytes = _byte_level_token_bytes(self._a), _sentencepiece_token_bytes(
            self._b
        )
        config = json.loads(files.byte_bpe)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if not pre_tokenizer.get("use_regex") or any(
            re.search(b"[^ ] ", piece) for piece in token_bytes[1]
        ):
            raise ValueError(
                "the tokenizers must be byte-level BPE and SentencePiece, and keep words apart"
            )
        self._spellings = [pa.array(vocab, pa.binary()) for vocab in token_bytes]
        self.widths = [
            pc.binary_length(vocab).cast(pa.int64()) for vocab in self._spellings
        ]
        self._ranked = _build_ranked_encoding(config["model"], token_bytes[0])
        self._forget()

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return the A and B token ids for each text, encoded with a leading space.

        Both lists are empty if the text is null or empty, or fails to round-trip through either tokenizer.
        """
        texts = texts.cast(pa.string()).fill_null("")
        data, text_offsets = flatten(
            pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        )
        byte_values = np.frombuffer(data, np.uint8)
        starts = np.zeros(len(data) + 1, bool)
        starts[1:-2] = (
            (byte_values[1:-1] == _SPACE)
            & (byte_values[:-2] != _SPACE)
            & _STARTS_WORD[byte_values[2:]]
        )
        starts[text_offsets] = True
        starts = np.flatnonzero(starts)
        words, bounds = pc.dictionary_encode(cut(data, starts)), np.searchsorted(
            starts, text_offsets
        )

        slots = self._slots_of(words.dictionary)[words.indices.to_numpy()]
        is_lossless = segment_sums(self._misspelt[slots], bounds) == 0
        slots, bounds = slots[np.repeat(is_lossless, np.diff(bounds))], offsets(
            np.diff(bounds) * is_lossless
        )
        ids_by_word = (ids.take(slots) for ids in self._ids)
        return [
            to_list_array(ids.offsets.to_numpy()[bounds], ids.values)
            for ids in ids_by_word
        ]

    def _forget(self) -> None:
        self._words, self._misspelt = pa.array([], pa.string()), np.zeros(0, bool)
        self._ids = [pa.array([], pa.list_(pa.int32()))] * 2

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_idx = pc.index_in(self._words, words)
        slots = np.full(len(words), -1)
        slots[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        ).to_numpy()
        uncached = words.filter(slots < 0)
        if len(uncached):
            slots[slots < 0] = len(self._words) + np.arange(len(uncached))
            unprefixed = pc.utf8_slice_codeunits(uncached, 1).to_numpy(False).tolist()
            encoded = [
                self._encode_a(uncached),
                _to_id_list_array(self._b.encode(unprefixed, num_threads=1)),
            ]
            mismatches = (
                pc.not_equal(_decode_ids(*args), uncached.cast(pa.binary()))
                for args in zip(encoded, self._spellings)
            )
            self._misspelt = np.append(
                self._misspelt, pc.or_(*mismatches).to_numpy(False)
            )
            self._ids = [pa.concat_arrays(arrays) for arrays in zip(self._ids, encoded)]
            self._words = pa.concat_arrays([self._words, uncached])
        return slots

    def _encode_a(self, words: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(False) & (
            sizes <= _MAX_PLAIN_WORD_LENGTH
        )
        is_plain &= self._ranked is not None
        fallback_words = words.filter(~is_plain).to_pylist()
        fallback_ids = _to_id_list_array(
            [
                self._a.encode(word, add_special_tokens=False).ids
                for word in fallback_words
            ]
        )
        if not is_plain.any():
            return fallback_ids
        text = flatten(words.filter(is_plain))[0].decode()
        ids = self._ranked.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        bounds = np.searchsorted(
            offsets(self.widths[0].to_numpy()[ids]), offsets(sizes[is_plain])
        )
        order = (
            np.where(
                is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([fallback_ids, to_list_array(bounds, ids)]).take(order)


def _build_ranked_encoding(model: dict, token_bytes: list[bytes]) -> Encoding | None:
    """Build an equivalent ``tiktoken`` encoding that uses token ids as merge ranks.

    Return ``None`` unless the merged tokens follow the 256 byte tokens in merge order.
    """
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    ranks = {
        token: rank for rank, token in enumerate(token_bytes[: 256 + len(merge_ids)])
    }
    return Encoding(
        "ranked", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )


def _to_id_list_array(ids: list[list[int]]) -> pa.ListArray:
    return to_list_array(
        offsets(np.fromiter(map(len, ids), np.int64)),
        np.fromiter(chain.from_iterable(ids), np.int32),
    )


def _decode_ids(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, token_bytes.take(ids.values)), b""
    )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    Visible Latin-1 characters map to their own byte; code points from U+0100 map to the remaining bytes in order.
    """
    code_points = count(256)
    char_to_byte = {
        chr(
            byte if chr(byte).isprintable() and byte != _SPACE else next(code_points)
        ): byte
        for byte in range(256)
    }
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        bytes(char_to_byte[char] for char in token if char in char_to_byte)
        for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in pieces
    ]
