"""Divide-and-conquer byte-pair encoding (BPE) and decoding.

The ``tokenizers`` library handles normalisation and pre-tokenization; this module applies the merges.
Each pre-token is split in half recursively into short leaves, and all leaves in a batch are merged with
vectorised array operations. The halves are then combined bottom-up: a window of tokens around each
boundary is re-encoded, doubling in size until its first and last tokens are unchanged. The result is exact,
because a sequence in which every adjacent token pair re-encodes to itself is the BPE encoding of its text.
"""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col
from tokenizers import Tokenizer

from tillhouse.llm.tasks import Columns, make_struct_udf, with_struct_fields
from tillhouse.llm.words import (
    cut,
    flatten,
    to_list_array,
    offsets,
    parent_indices,
    concat_ranges,
    run_starts,
    segment_sums,
)

_LEAF_SYMBOLS = 16
_MAX_CACHED_CHUNKS = 400_000
_NO_TOKEN = -1

# Text can be split safely between a character that ends a word and one that cannot continue it.
_WHITESPACE_MASK = bytes(byte in b" \t\n\r" for byte in range(256))
_PUNCTUATION_MASK = bytes(byte in b".,;:!?" for byte in range(256))


def encode(df: DataFrame, tokenizer_file: str, round_trip: bool = False) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column. If ``round_trip`` is set, also add the ``decoded`` text.

    The ids match the ``tokenizers`` output with no special tokens added, truncation or padding. The file must
    contain a byte-level BPE model whose pre-tokens never extend from a word into the following whitespace or
    sentence punctuation. Null text is treated as empty and yields no tokens. Each row is encoded in full and
    independently. Input columns are preserved unless they share a name with an output column.
    """
    tokenizer = _load(tokenizer_file)
    encoder = _Encoder(tokenizer)
    decoder = _Decoder(tokenizer)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for ids in encoder.encode(batches):
            yield {"token_ids": ids} | (
                {"decoded": decoder.decode(ids)} if round_trip else {}
            )

    result = make_struct_udf(encode_batches, "token_ids array<int>, decoded string")(
        col("text").cast("string")
    )
    return with_struct_fields(df, result, "token_ids", *["decoded"] * round_trip)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, including special tokens.

    A null array is treated as empty. Null and out-of-vocabulary ids are skipped.
    """
    decoder = _Decoder(_load(tokenizer_file))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        return ({"decoded": decoder.decode(ids)} for ids in batches)

    ids = coalesce(array_compact("token_ids"), array()).cast("array<int>")
    return with_struct_fields(
        df, make_struct_udf(decode_batches, "decoded string")(ids), "decoded"
    )


def _load(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if (
        model["type"] != "BPE"
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or not any(
            step.get("type") == "ByteLevel" and not step["add_prefix_space"]
            for step in steps
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    return tokenizer


class Merges:
    """BPE merge rules, vectorised over many symbol sequences."""

    def __init__(self, vocabulary: dict[str, int], rules: list[list[str]]):
        self.pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in rules],
            dtype=np.int64,
        )
        self.merged = np.array(
            [vocabulary[left + right] for left, right in rules], np.int64
        )

    def by_tree(
        self, symbols: np.ndarray, bounds: np.ndarray, leaf_size: int = _LEAF_SYMBOLS
    ) -> np.ndarray:
        """Encode the pre-tokens delimited by ``bounds``. Store each id at its first symbol's index, -1 elsewhere."""
        tokens = np.full(len(symbols), _NO_TOKEN)
        low = bounds[:-1]
        high = bounds[1:]
        leaves = []
        levels = []
        while len(low):
            is_leaf = high - low <= leaf_size
            leaves.append((low[is_leaf], high[is_leaf]))
            low, high = low[~is_leaf], high[~is_leaf]
            middle = (low + high) // 2
            levels.append((low, middle, high))
            low = np.append(low, middle)
            high = np.append(middle, high)
        if leaves:
            positions, ids = self._merge(
                symbols, *(np.concatenate(leaf_bounds) for leaf_bounds in zip(*leaves))
            )
            tokens[positions] = ids
        for level in reversed(levels):
            self._join(symbols, tokens, *level)
        return tokens

    def _join(
        self,
        symbols: np.ndarray,
        tokens: np.ndarray,
        low: np.ndarray,
        middle: np.ndarray,
        high: np.ndarray,
    ):
        """Combine the encodings of adjacent halves in place by re-encoding around their boundary."""
        starts = np.append(np.flatnonzero(tokens != _NO_TOKEN), len(tokens))
        low, middle, high = (
            np.searchsorted(starts, bound) for bound in (low, middle, high)
        )
        for radius in (2**step for step in count(1)):
            if not len(middle):
                return
            first = np.maximum(middle - radius, low)
            end = np.minimum(middle + radius, high)
            left, right = starts[first], starts[end]
            positions, ids = self._merge(symbols, left, right)
            reencoded = np.full(len(tokens), _NO_TOKEN)
            reencoded[positions] = ids
            converged = (first == low) | (reencoded[left] == tokens[left])
            converged &= (end == high) | (
                reencoded[starts[end - 1]] == tokens[starts[end - 1]]
            )
            update_positions = concat_ranges(left[converged], (right - left)[converged])
            tokens[update_positions] = reencoded[update_positions]
            low, middle, high = low[~converged], middle[~converged], high[~converged]

    def _merge(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token positions and ids. Each iteration merges all occurrences of each range's lowest-rank pair."""
        positions = concat_ranges(low, high - low)
        range_ids = parent_indices(high - low)
        ids = symbols[positions]
        sentinel_rank = len(self.merged)
        results = [(positions[:0], ids[:0])]
        while len(ids):
            range_starts = run_starts(range_ids)
            ranks = np.append(self.pairs.get_indexer(ids[:-1] << 32 | ids[1:]), -1)
            ranks[range_starts - 1] = -1
            ranks[ranks < 0] = sentinel_rank
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, range_starts),
                np.diff(range_starts, append=len(ids)),
            )
            active = min_ranks < sentinel_rank
            results.append((positions[~active], ids[~active]))

            # Resolve overlapping matches, as in "aaa", by taking every other one from the left.
            matches = np.flatnonzero((ranks == min_ranks) & active)
            starts = run_starts(matches - np.arange(len(matches)))
            matches = matches[
                concat_ranges(
                    np.zeros_like(starts), np.diff(starts, append=len(matches))
                )
                % 2
                == 0
            ]
            ids[matches] = self.merged[ranks[matches]]
            active[matches + 1] = False
            positions = positions[active]
            range_ids = range_ids[active]
            ids = ids[active]
        return tuple(np.concatenate(column) for column in zip(*results))


class _Encoder:
    """Encodes each distinct text chunk (roughly a word) once, keeping the results in a bounded cache."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocabulary = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        self.merges = Merges(vocabulary, config["model"]["merges"])
        characters = [chr(code_point) for code_point in range(512)]
        self.inner = np.array(
            [vocabulary.get(character, _NO_TOKEN) for character in characters]
        )
        self.final = np.array(
            [
                vocabulary.get(character + word_suffix, _NO_TOKEN)
                for character in characters
            ]
        )

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids for each batch. ``cached_chunks[i]`` maps to ``ids[bounds[i]:bounds[i + 1]]``."""
        cached_chunks = pa.array([], pa.string())
        ids = np.empty(0, np.int32)
        bounds = np.zeros(1, np.int64)
        for texts in batches:
            if len(cached_chunks) > _MAX_CACHED_CHUNKS:
                cached_chunks = cached_chunks[:0]
                ids = ids[:0]
                bounds = bounds[:1]
            data, text_bounds = flatten(texts)
            chunk_bounds = _find_chunk_boundaries(data, text_bounds)
            dict_encoded = pa.concat_arrays(
                [cached_chunks, cut(data, chunk_bounds)]
            ).dictionary_encode()
            indices = dict_encoded.indices.to_numpy()[len(cached_chunks) :]

            new_ids, new_sizes = self._encode_chunks(
                dict_encoded.dictionary[len(cached_chunks) :].to_pylist()
            )
            cached_chunks = dict_encoded.dictionary
            ids = np.append(ids, new_ids)
            bounds = np.append(bounds, bounds[-1] + np.cumsum(new_sizes))
            sizes = bounds[indices + 1] - bounds[indices]
            yield to_list_array(
                offsets(sizes)[np.searchsorted(chunk_bounds, text_bounds)],
                ids[concat_ranges(bounds[indices], sizes)],
            )

    def _encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all chunks and the token count per chunk."""
        normalize = self.normalizer.normalize_str if self.normalizer else str
        split = self.splitter.pre_tokenize_str
        pre_tokens, chunk_bounds, added_ids = [], [0], {}
        for chunk in chunks:
            for part in self.added_pattern.split(chunk):
                if part in self.added:
                    added_ids[len(pre_tokens)] = self.added[part]
                    pre_tokens.append("?")
                else:
                    pre_tokens += [pre_token for pre_token, _ in split(normalize(part))]
            chunk_bounds.append(len(pre_tokens))

        bounds = offsets(np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens)))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols = self.inner[code_points]
        symbols[bounds[1:] - 1] = self.final[code_points[bounds[1:] - 1]]
        symbols[bounds[list(added_ids)]] = list(added_ids.values())
        tokens = self.merges.by_tree(symbols, bounds)
        return tokens[tokens != _NO_TOKEN].astype(np.int32), segment_sums(
            tokens != _NO_TOKEN, bounds[chunk_bounds]
        )


def _find_chunk_boundaries(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the texts can be split without changing their pre-tokenization."""
    byte = np.frombuffer(data, np.uint8)
    is_letter = (byte | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (byte > 0x20) & (byte < 0x7F)
    # Two-byte UTF-8 characters at or above U+00C0 are never whitespace.
    is_visible[1:] |= (byte[:-1] >= 0xC3) & (byte[:-1] <= 0xDF)
    is_boundary = np.zeros(len(byte) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & np.frombuffer(data.translate(_WHITESPACE_MASK), bool)[1:]
    )
    is_boundary[1:-1] |= (
        is_letter[:-1] & np.frombuffer(data.translate(_PUNCTUATION_MASK), bool)[1:]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class _Decoder:
    """Decodes token ids. If no decoder is configured, joins tokens with spaces in Arrow, matching ``tokenizers``."""

    def __init__(self, tokenizer: Tokenizer):
        self.library = tokenizer if tokenizer.decoder else None
        self.names = pa.array(
            [
                tokenizer.id_to_token(token_id)
                for token_id in range(tokenizer.get_vocab_size())
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().to_numpy()
        valid = (flat_ids >= 0) & (flat_ids < len(self.names))
        bounds = offsets(
            segment_sums(valid, offsets(pc.list_value_length(ids).to_numpy()))
        )
        if self.library:
            return pa.array(
                self.library.decode_batch(
                    to_list_array(bounds, flat_ids[valid]).to_pylist(), False
                ),
                pa.string(),
            )
        return pc.binary_join(
            to_list_array(bounds, self.names.take(flat_ids[valid])), " "
        )
