import os
import random
from itertools import product
from types import SimpleNamespace

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tests.support import collect_dicts, stored, tuples
from thermogate.llm import jobs
from thermogate.llm.pieces import (
    DEFAULT_MODEL,
    decode_ids,
    encode_texts,
    load_vocabulary,
)
from thermogate.llm.viterbi import Segmenter

FRAGMENTS = [
    " ",
    "  ",
    " " * 19,
    "\n",
    "\r\n",
    ");\r",
    "\t",
    "the",
    "ing",
    "é",
    "▁",
    "<s>",
    "<0x41>",
    "==",
    "7",
    "aaa",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_token_ids_match_sentencepiece(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts)
    assert vocabulary.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_word_cache_persists_across_batches_within_size_limit(library, monkeypatch):
    monkeypatch.setattr("thermogate.llm.pieces._REMEMBERED_BYTES", 10_000)
    vocabulary, cache_sizes = load_vocabulary(), []
    for seed in range(20):
        texts = [random_text(50, seed), random_text(50, seed + 1)]
        assert vocabulary.encode(pa.array(texts)).to_pylist() == library.encode(texts)
        cache_sizes.append(vocabulary._remembered.nbytes)
    assert 5_000 < max(cache_sizes) <= 10_000 and cache_sizes != sorted(cache_sizes)


def test_large_partition_is_encoded_in_small_batches(spark):
    texts_df = spark.range(0, 1000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )
    stub_vocabulary = SimpleNamespace(
        encode=lambda texts: pa.array([[texts.nbytes]] * len(texts))
    )
    batch_sizes = [
        row["ids"][0]
        for row in collect_dicts(encode_texts(texts_df, stub_vocabulary, []))
    ]
    assert len(batch_sizes) == 1000 and max(batch_sizes) < 1_100_000


def test_unigram_model_finds_highest_scoring_segmentation():
    rng = random.Random(2)
    words = [
        "".join(letters)
        for length in range(1, 8)
        for letters in product("ab", repeat=length)
    ]
    pieces = ["a", "b", *rng.sample(words[2:30], 14)]
    scores = {piece: -rng.uniform(1, 5) for piece in pieces}

    def best_score(word):
        return max(
            (
                scores[head] + best_score(word[len(head) :])
                for head in filter(word.startswith, pieces)
            ),
            default=0,
        )

    segmenter = Segmenter(
        scores,
        {piece: i for i, piece in enumerate(pieces)},
        range(100, 356),
        merges=False,
    )
    ids, offsets = segmenter.segment(sorted(words))
    for word, start, end in zip(sorted(words), offsets, offsets[1:]):
        segmentation = [pieces[piece_id] for piece_id in ids[start:end]]
        assert "".join(segmentation) == word and sum(
            map(scores.get, segmentation)
        ) == pytest.approx(best_score(word))
    assert segmenter.segment(["aé"])[0].tolist() == [0, 100 + 0xC3, 100 + 0xA9]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    texts = [*EDGE_CASE_TEXTS, "x"]
    docs_df = documents(
        spark, texts, [None, *[1] * len(EDGE_CASE_TEXTS)], clashing=True
    )
    encoded_df = encode_texts(docs_df, vocabulary, docs_df.columns)
    actual = collect_dicts(decode_ids(encoded_df, vocabulary, encoded_df.columns))
    assert [row["text"] for row in actual] == [text or "" for text in texts]
    assert [row["ids"] for row in actual] == library.encode(
        [text or "" for text in texts]
    )
    assert all(row["a.b"] == 7 and row["n_tokens"] == len(row["ids"]) for row in actual)
    assert tuples(encode_texts(documents(spark, []), vocabulary)) == []


def test_invalid_ids_decode_to_replacement_characters(spark, vocabulary, library):
    lead_byte_id = library.piece_to_id("<0xC3>")
    ids_df = spark.createDataFrame(
        [(None,), ([1, 2],), ([-1, None, 10**6, lead_byte_id],)], "ids array<int>"
    )
    assert tuples(decode_ids(ids_df, vocabulary, [])) == [("",), ("",), ("�" * 4,)]


def test_job_encodes_every_document(spark, tiny_dir, library):
    actual = collect_by_id(jobs.piece_encoding(spark, tiny_dir))
    expected = {
        row["doc_id"]: (library.encode(row["text"]), True)
        for row in stored(tiny_dir, "documents")
    }
    assert {
        doc_id: (row["ids"], row["round_trip"]) for doc_id, row in actual.items()
    } == expected
