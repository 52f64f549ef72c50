"""Linear-time WordPiece token counting, based on Song et al., "Fast WordPiece Tokenization" (2021).

The vocabulary is stored in a trie. When a node has no edge for the next byte, greedy matching would emit
some pieces and continue with the remaining suffix. Each node stores a failure link to that suffix's node
and the number of pieces popped. Each word is thus scanned once, without backtracking or building any piece.
"""

import json
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.tasks import Columns, make_struct_udf, with_struct_fields
from tillhouse.llm.words import split_words, segment_sums

WORD_START = b" "

_ROOT, _STUCK = 0, -1


def count_tokens(df: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` columns computed from ``text``.

    Words are split on ASCII whitespace and prefixed with a space, so a piece with a leading space only
    matches at the start of a word. A word that greedy matching cannot tokenize counts as one unknown token.

    Null and blank texts have no words. Rows are counted independently and without truncation. Input
    columns are preserved unless they share a name with an output column.
    """
    trie = LongestMatchTrie(pieces)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in batches:
            words = split_words(texts)
            encoded = words.strings().cast(pa.binary()).dictionary_encode()
            unique_word_counts = np.array(
                [trie.count(word) for word in encoded.dictionary.to_pylist()], np.int64
            )
            token_counts = unique_word_counts[encoded.indices.to_numpy()]
            yield {
                "n_words": words.counts(),
                "n_tokens": segment_sums(np.maximum(token_counts, 1), words.bounds),
                "n_unknown": segment_sums(token_counts == 0, words.bounds),
            }

    counts_col = make_struct_udf(
        count_batch_tokens, "n_words long, n_tokens long, n_unknown long"
    )(col("text").cast("string"))
    return with_struct_fields(df, counts_col, "n_words", "n_tokens", "n_unknown")


def read_pieces(tokenizer_file: str) -> list[bytes]:
    """Read the vocabulary of a WordPiece or byte-level BPE tokenizer file, excluding special tokens."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    special_tokens = {token["content"] for token in config["added_tokens"]}
    tokens = [token for token in model["vocab"] if token not in special_tokens]
    if model["type"] == "WordPiece":
        prefix = model["continuing_subword_prefix"]
        return [
            (
                t.removeprefix(prefix).encode()
                if t.startswith(prefix)
                else WORD_START + t.encode()
            )
            for t in tokens
        ]
    if model["type"] != "BPE" or model.get("end_of_word_suffix"):
        raise ValueError(f"{tokenizer_file} does not mark the beginnings of words")

    # Byte-level vocabularies map printable bytes to themselves and the rest to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    return [bytes(char_to_byte[char] for char in token) for token in tokens]


class LongestMatchTrie:
    """Vocabulary trie with failure links. Node ids are multiples of 256, so ``edges[node + byte]`` is a child."""

    def __init__(self, pieces: Iterable[bytes]):
        self.edges: dict[int, int] = {}
        children: dict[int, list[int]] = {_ROOT: []}
        terminal_nodes = set()
        for piece in pieces:
            node = _ROOT
            for byte in piece:
                if node + byte not in self.edges:
                    self.edges[node + byte] = 256 * len(children)
                    children[node].append(byte)
                    children[self.edges[node + byte]] = []
                node = self.edges[node + byte]
            terminal_nodes.add(node)

        self.failures: dict[int, tuple[int, int]] = {_ROOT: (_STUCK, 0)}
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte in children[parent]:
                node = self.edges[parent + byte]
                self.failures[node] = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._failure(parent, byte)
                )
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in the word's greedy tokenization, or zero if tokenization fails."""
        edges, failures = self.edges, self.failures
        node = total = 0
        for byte in WORD_START + word:
            while node + byte not in edges:
                node, n_popped = failures[node]
                if node == _STUCK:
                    return 0
                total += n_popped
            node = edges[node + byte]
        while node != _ROOT:
            node, n_popped = failures[node]
            if node == _STUCK:
                return 0
            total += n_popped
        return total

    def _failure(self, parent: int, byte: int) -> tuple[int, int]:
        node, total = self.failures[parent]
        while node != _STUCK and node + byte not in self.edges:
            node, n_popped = self.failures[node]
            total += n_popped
        return (_STUCK, 0) if node == _STUCK else (self.edges[node + byte], total)
