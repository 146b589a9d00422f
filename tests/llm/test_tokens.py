"""Token ids and counts against the tokenizers library."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from llm_rows import ODD_ROWS
from zonelens.llm import bpe, tokens
from zonelens.llm.lexicon import Lexicon, compile_lexicon
from zonelens.llm.text import ROWS_AT_ONCE, few_rows

VOCABULARY = tokens.vocabulary_text()
LIBRARY = Tokenizer.from_str(VOCABULARY)


def library_ids(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \n\t'stabé1.½"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_parts_encode_like_the_whole(text):
    parts = tokens.pre_tokens(text)
    assert "".join(parts) == text
    merge = tokens.merger(VOCABULARY).ids
    assert [i for part in parts for i in merge(part)] == library_ids(text)


def test_counts_of_odd_rows(documents):
    """Equal to the library's, whether pre-tokens are joined within tasks or by a shuffle; rows are repeated."""
    rows = [*ODD_ROWS, *ODD_ROWS, (None, "seldom seen"), (None, "seldom seen"), (None, "seen seldom"), (7, "x" * 700 + " y")]
    expected = Counter((i, len((t or "").encode()), len(library_ids(t)), len(library_ids(t)) > 5) for i, t in rows)
    for sent in (0, 6, tokens.SENT):
        assert Counter(map(tuple, tokens.count_tokens(documents(rows), VOCABULARY, 5, sent).collect())) == expected
    assert tokens.count_tokens(documents([]), VOCABULARY).count() == 0


def test_rare_pre_tokens_are_shuffled_once(documents):
    counts = tokens.count_tokens(documents([(1, "some rare words"), (2, "y" * 900)]), VOCABULARY, sent=0)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(part") == 1


def test_tasks_turn_few_rows_into_objects_at_once():
    batch = pa.RecordBatch.from_pydict({"n": range(2 * ROWS_AT_ONCE + 5)})
    small = list(few_rows(iter([batch, batch.slice(0, 0)])))
    assert [b.num_rows for b in small] == [ROWS_AT_ONCE, ROWS_AT_ONCE, 5]
    assert [n for b in small for n in b.column("n").to_pylist()] == batch.column("n").to_pylist()


def test_each_pre_token_is_counted_once(documents):
    counts = tokens.pre_token_counts(documents([(1, "a b a"), (2, " b a"), (3, None)])).collect()
    assert sorted(map(tuple, counts)) == [(" a", 2), (" b", 2), ("a", 1)]


def test_ids_of_odd_rows(documents):
    docs = documents(ODD_ROWS)
    encoded = bpe.encode(docs, VOCABULARY, words=3)
    decoded = encoded.select("ids", bpe.decode("ids", VOCABULARY).alias("text")).collect()
    for (_, text), row in zip(ODD_ROWS, decoded):
        assert row.ids == library_ids(text)
        assert row.text == (text or "")
    assert bpe.encode(documents([]), VOCABULARY).count() == 0


def test_lexicon_finds_its_words_only_and_shares_endings():
    words = [b"walking", b"talking", b"talk", b"walk", b"king", "naïve".encode()]
    lexicon = Lexicon(compile_lexicon([(w, [i, i + 1]) for i, w in enumerate(words)]))
    ranks = lexicon.find([*words, b"", b"wal", b"walkings", b"x"]).tolist()
    assert [lexicon.ids_at(r).tolist() for r in ranks[:6]] == [[i, i + 1] for i in range(6)]
    assert ranks[6:] == [-1] * 4
    assert len(lexicon.finals) < sum(map(len, words)) / 2 + 6
    assert Lexicon(compile_lexicon([])).find([b"a"]).tolist() == [-1]
