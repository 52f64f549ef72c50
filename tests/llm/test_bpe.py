import json
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, sorted_rows, documents, generate_text
from tillhouse.llm import bpe
from tillhouse.llm.corpus import BYTE_BPE, WORD_BPE, tokenizer_path

FRAGMENTS = [
    *"abetAZ09.,;:!?'-<|> \t\n\r\v\x1c\x85  　éßİΣ日🙂̸́;",
    *(
        "'s",
        "'ll",
        "the",
        "  ",
        "é",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ),
]


def texts():
    rng = random.Random(1)
    mixed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(1500)
    ]
    long_words = [
        "".join(rng.choices(letters, k=size))
        for letters in ("ab", "ethans")
        for size in (17, 33, 500, 9000)
    ]
    repetitive_texts = [
        prefix + unit * size
        for prefix in ("", "x")
        for unit in ("a", "ha", "!", "é")
        for size in (31, 64, 20_001)
    ]
    return [
        *mixed_texts,
        *long_words,
        *repetitive_texts,
        generate_text(1, 400_000),
        generate_text(2, 20_000).replace(" ", ""),
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_token_ids_and_decoded_text_match_reference_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rows = [*enumerate(texts()), *EDGE_CASE_ROWS]
    result = bpe.encode(
        documents(spark, rows, "token_ids", "decoded"),
        tokenizer_path(name),
        round_trip=True,
    ).collect()
    assert sorted_rows((row.doc_id, row.text) for row in result) == sorted_rows(rows)
    for row in result:
        expected_ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected_ids, row.text[:80]
        assert row.decoded == tokenizer.decode(expected_ids, skip_special_tokens=False)


def test_byte_level_encoding_round_trips(spark):
    encoded_df = bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer_path(BYTE_BPE))
    assert all(
        row.decoded == (row.text or "")
        for row in bpe.decode(encoded_df, tokenizer_path(BYTE_BPE)).collect()
    )


def test_null_and_unknown_ids_are_skipped(spark):
    df = spark.createDataFrame(
        [(None,), ([320, None, -1, 10**6, 49407],)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode(df, tokenizer_path(WORD_BPE)).collect()
    ] == ["", "a</w> <|endoftext|>"]


def test_empty_input_returns_no_rows(spark):
    assert bpe.encode(documents(spark, []), tokenizer_path(WORD_BPE)).collect() == []


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    config = json.loads(Tokenizer.from_file(tokenizer_path(BYTE_BPE)).to_str()) | {
        "pre_tokenizer": None
    }
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))
