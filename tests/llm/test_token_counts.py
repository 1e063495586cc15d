"""Tests for the token-counting automaton against naive greedy matching and a WordPiece tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece
from isotherm.llm.token_counts import (
    build_automaton,
    count_tokens,
    aggregate_token_counts,
    count_word_tokens,
)
from isotherm.llm.tokenizer_files import read_vocabulary
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_edge_case_rows,
    with_clashing_columns,
)


def greedy_token_count(vocabulary: set[bytes], word: bytes) -> int:
    remaining, n_tokens = b" " + word, 0
    while remaining:
        size = next(
            (
                size
                for size in range(len(remaining), 0, -1)
                if remaining[:size] in vocabulary
            ),
            0,
        )
        if not size:
            return 0
        remaining, n_tokens = remaining[size:], n_tokens + 1
    return n_tokens


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    st.sets(
        st.tuples(st.sampled_from(["", " "]), st.text("ab", min_size=1, max_size=4)),
        min_size=4,
    ),
    st.lists(st.text("ab", min_size=1, max_size=12), min_size=5),
)
def test_automaton_matches_greedy_reference(pieces, words):
    vocabulary = {"".join(piece).encode() for piece in pieces}
    automaton = build_automaton(vocabulary)
    for word in map(str.encode, words):
        assert count_word_tokens(automaton, word) == greedy_token_count(
            vocabulary, word
        )


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    letters = "abcdefghilmnoprstuwy"
    pieces = [
        "[UNK]",
        "win",
        "wind",
        "##ter",
        "##ow",
        "##ing",
        "Stra",
        "##ße",
        *letters,
        *(f"##{c}" for c in letters),
    ]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    rows = [(1, "winter window winding windy quiz"), *make_edge_case_rows()]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    result_rows = count_tokens(
        docs_df, read_vocabulary(str(tmp_path / "vocab.txt"))
    ).collect()
    assert len(result_rows) == len(rows)
    assert_extra_columns_preserved(result_rows, "n_tokens", "n_words")
    for row in result_rows:
        words = (row.text or "").encode().split()
        ids = [token.id for word in words for token in model.tokenize(word.decode())]
        assert (row.n_words, row.n_tokens, row.n_unknown) == (
            len(words),
            len(ids),
            ids.count(0),
        )


def test_long_word_with_repeated_partial_matches_runs_in_linear_time():
    automaton = build_automaton([b" a", b"a", b"a" * 5_000 + b"b"])
    assert count_word_tokens(automaton, b"a" * 500_000) == 500_000


def test_aggregates_counts_per_key_and_handles_empty_corpus(spark):
    docs_df = make_documents(
        spark, [(1, "aa a", "en"), (2, "aaa", "en"), (3, None, None)]
    )
    vocabulary = [b" a", b"a"]
    totals_df = aggregate_token_counts(count_tokens(docs_df, vocabulary), "lang")
    assert_same_rows(totals_df, [("en", 2, 3, 6, 0, 2.0), (None, 1, 0, 0, 0, None)])
    assert count_tokens(make_documents(spark, []), vocabulary).isEmpty()
