import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shipmeter.llm.words import LETTER_OR_SYMBOL_RUNS, split_words

TEXTS = st.lists(
    st.none() | st.text("aB \n\x00!é\N{NO-BREAK SPACE}") | st.text("ab", min_size=30)
)


@settings(max_examples=200)
@given(TEXTS)
def test_split_words_matches_bytes_split_and_hashes_by_content(texts):
    words = split_words(pa.array(["skipped", *texts]).slice(1))
    expected = [(text or "").encode().split() for text in texts]
    flat_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.to_arrow().to_pylist() == flat_words
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_symbol_runs_are_separate_tokens():
    words = split_words(pa.array(["WOW!! É|x"]), LETTER_OR_SYMBOL_RUNS, lower=True)
    assert [word.decode() for word in words.to_arrow().to_pylist()] == [
        "wow",
        "!!",
        "É",
        "|",
        "x",
    ]
