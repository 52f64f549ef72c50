from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sorted_rows,
    documents,
    generate_text,
    words,
)
from tillhouse.llm.corpus import BYTE_BPE, tokenizer_path
from tillhouse.llm.token_counts import LongestMatchTrie, count_tokens, read_pieces


def greedy_count(pieces, word):
    remaining, count, max_length = b" " + word, 0, max(map(len, pieces), default=0)
    while remaining:
        size = next(
            (
                size
                for size in range(min(max_length, len(remaining)), 0, -1)
                if remaining[:size] in pieces
            ),
            None,
        )
        if size is None:
            return 0
        remaining, count = remaining[size:], count + 1
    return count


@given(
    st.sets(st.from_regex(rb" ?[abc]{0,4}", fullmatch=True)),
    st.from_regex(rb"[abc]{1,12}", fullmatch=True),
)
def test_trie_count_matches_greedy_reference(pieces, word):
    assert LongestMatchTrie(pieces).count(word) == greedy_count(pieces, word)


def test_document_token_counts_match_greedy_reference(spark):
    pieces = set(read_pieces(tokenizer_path(BYTE_BPE)))
    rows = [
        (1, generate_text(1, 300)),
        (2, "Unbelievably, tokenization works."),
        (3, generate_text(3, 5) * 400),
        *EDGE_CASE_ROWS,
    ]
    counts = {
        word: greedy_count(pieces, word.encode())
        for word in {word for _, text in rows for word in words(text)}
    }
    result = count_tokens(documents(spark, rows, "n_tokens"), pieces)
    expected = [
        (doc_id, len(words(text)), sum(map(counts.get, words(text))), 0)
        for doc_id, text in rows
    ]
    assert sorted_rows(
        result.select("doc_id", "n_words", "n_tokens", "n_unknown").collect()
    ) == sorted_rows(expected)


def test_wordpiece_counts_match_huggingface_tokenizer(spark, tmp_path):
    vocabulary = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é"]
    tokenizer = Tokenizer(
        models.WordPiece(
            {piece: i for i, piece in enumerate(vocabulary)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    text = "abcdz abcdx abcd b ébc abcdy " * 100_000
    row = count_tokens(
        documents(spark, [(1, text)]), read_pieces(str(tmp_path / "pieces.json"))
    ).first()
    tokens = tokenizer.encode(text).tokens
    assert (row.n_tokens, row.n_unknown) == (len(tokens), tokens.count("[UNK]"))


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), [b" a"]).collect() == []
