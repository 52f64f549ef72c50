"""Test tokenizer alignment against a brute-force reference that encodes full texts with the tokenizer libraries."""

import hashlib
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, generate_text
from tests.support import data_folder
from tillhouse.llm import alignment, jobs, tokenizer_pair
from tillhouse.llm.corpus import BYTE_BPE, PIECE_BPE, tokenizer_path
from tillhouse.llm.tokenizer_pair import TokenizerFiles, TokenizerPair

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + i): byte
    for i, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id % 9, 60)) for doc_id in range(20)),
    (30, "special <|endoftext|> and <s> and </s> and <unk> and <0x41> are text"),
    (31, "a lower block ▁ is read as a space"),
    (32, "  two  spaces \n and  others 　 it's 1234567 "),
    (33, generate_text(1, 30_000)),
]


@cache
def files():
    return TokenizerFiles.read(tokenizer_path(BYTE_BPE), tokenizer_path(PIECE_BPE))


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=tokenizer_path(PIECE_BPE))


def reference_token_groups(text):
    if not text:
        return []
    a_tokenizer, b_tokenizer = libraries()
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_bytes = [
        bytes(map(CHAR_TO_BYTE.get, a_tokenizer.id_to_token(token_id)))
        for token_id in a_ids
    ]
    b_bytes = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in b_tokenizer.id_to_piece(b_ids)
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    a_index, b_index = (
        {end: i for i, end in enumerate(accumulate(map(len, s), initial=0))}
        for s in (a_bytes, b_bytes)
    )
    spans = pairwise(sorted(a_index.keys() & b_index.keys()))
    return [
        (a_ids[a_index[start] : a_index[end]], b_ids[b_index[start] : b_index[end]])
        for start, end in spans
    ]


def brute_force(rows):
    groups_by_doc = [reference_token_groups(text) for _, text in rows]
    links_by_doc = [
        Counter((x, y) for a, b in groups for x in a for y in b)
        for groups in groups_by_doc
    ]
    doc_freq = Counter(pair for links in links_by_doc for pair in links)
    max_doc_freq = Counter()
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        yield (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
            sum(
                n_links
                for pair, n_links in links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            ),
            sum(n_links * doc_freq[pair] for pair, n_links in links.items()),
            ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in groups
            ),
        )


def run_alignment(df, **options):
    return alignment.align(df, files(), alignment.count_pairs(df, files()), **options)


@pytest.mark.parametrize("common_pairs", [10, 100_000])
def test_alignment_matches_brute_force_regardless_of_common_pairs_limit(
    spark, common_pairs
):
    df = documents(spark, ROWS, "groups", "pair", "row", "n_best")
    assert sorted_rows(
        run_alignment(df, common_pairs=common_pairs).collect()
    ) == sorted_rows(brute_force(ROWS))


def test_counts_billions_of_links_without_materializing_them(spark):
    repetitive_texts = (
        prefix + unit * 200
        for unit in ("a", "ha", "ab", "er", "o", "la")
        for prefix in ("", "x", "h")
    )
    short_text = max(
        repetitive_texts,
        key=lambda text: max(len(a) * len(b) for a, b in reference_token_groups(text)),
    )
    assert sorted_rows(
        run_alignment(documents(spark, [(1, short_text)], partitions=1)).collect()
    ) == sorted_rows(brute_force([(1, short_text)]))

    text = short_text + short_text[-100:] * 4000
    (row,) = run_alignment(
        documents(spark, [(1, text)], partitions=1), form=alignment.as_arrays
    ).collect()
    assert [tuple(group) for group in row.groups] == reference_token_groups(text)
    assert (
        row.n_links
        == row.n_best
        == row.count_sum
        == sum(len(a) * len(b) for a, b in row.groups)
        > 2e9
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_tables_without_tokens(spark, rows):
    result_df = run_alignment(
        documents(spark, rows, partitions=1), form=alignment.as_arrays
    )
    assert sorted_rows(result_df.collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, []) for doc_id, _ in rows
    ]


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "_REMEMBERED_BYTES", 500)
    pair = TokenizerPair(files())
    fragments = st.sampled_from(
        [
            " ",
            " ",
            "  ",
            "\n",
            "\t",
            "\x85",
            "\xa0",
            " ",
            "\x1c",
            "'s",
            "the",
            "é",
            "1",
            ".",
        ]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(fragments | st.text(max_size=3), max_size=12).map("".join),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        for i, ids in enumerate(pair.encode(pa.array(texts, pa.string()))):
            assert ids.to_pylist() == [
                [
                    token_id
                    for group in reference_token_groups(text)
                    for token_id in group[i]
                ]
                for text in texts
            ]

    assert_matches_reference()


def test_pre_tokenization_matches_library_across_code_points():
    texts = [
        f"a{char}b 1{char}2 .{char}{char}. x{char} y" for char in map(chr, range(0x560))
    ]
    a_ids, _ = TokenizerPair(files()).encode(pa.array(texts))
    assert a_ids.to_pylist() == [
        libraries()[0].encode(f" {text}").ids for text in texts
    ]


def test_job_matches_brute_force_on_sample_corpus(spark):
    folder = data_folder("sf0.001")
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]
    expected = [
        (*row, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *row, groups in brute_force(rows)
    ]
    assert sorted_rows(jobs.align_tokenizers(spark, folder).collect()) == sorted_rows(
        expected
    )
