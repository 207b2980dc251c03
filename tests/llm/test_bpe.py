"""Test that the streaming BPE transducer encodes and decodes like the ``tokenizers`` library."""

from __future__ import annotations

import json
import random
from array import array
from itertools import islice, repeat
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curbpulse.llm.bpe import decode_ids, encode_texts
from curbpulse.llm.bpe_transducer import BpeTransducer, compute_lookahead
from curbpulse.llm.bpe_words import WordSplitter
from curbpulse.llm.queries import token_round_trip, get_tokenizer_path
from tests.llm import corpus
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    *"' 's 're 'l l r e the ing A 7 42 ! . - é 語 😀 ́ ½ <|endoftext|> <|end oftext|>".split(),
    *" \n\t\0\x1c\x85 　",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def transducer():
    return BpeTransducer(get_tokenizer_path())


def encode_in_chunks(transducer: BpeTransducer, text: str, size: int) -> list[int]:
    chunks = (text[i : i + size] for i in range(0, len(text), size))
    return array("i", b"".join(transducer.encode(chunks))).tolist()


def test_document_token_ids_match_library(spark, tmp_path, library):
    rows = corpus.edge_case_documents() + corpus.sample_rows(
        "documents", "doc_id", "text"
    )
    expected = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (doc_id, len(ids), corpus.sha256(ids_csv), corpus.sha256(text or ""))
        )
    data_dir = corpus.write_tables(tmp_path, documents=rows)
    assert to_multiset(token_round_trip(spark, data_dir)) == to_multiset(expected)


@pytest.mark.parametrize("size", [1, 2, 7, 150, 10_000])
def test_token_ids_are_independent_of_chunk_boundaries(library, transducer, size):
    rng = random.Random(size)
    for _ in range(150):
        counts = rng.choices([1, 2, 140, 300], [30, 5, 1, 1], k=25)
        text = "".join(rng.choice(TEXT_FRAGMENTS) * count for count in counts)
        assert (
            encode_in_chunks(transducer, text, size) == library.encode(text).ids
        ), text


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_word_splitting_matches_library_for_every_code_point(library, plane):
    code_points = (
        n for n in range(plane << 16, plane + 1 << 16) if not 0xD800 <= n < 0xE000
    )
    text = "".join(f"a{char}1{char}!" for char in map(chr, code_points))
    expected = [
        text[start:end]
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert WordSplitter().split(text) == expected


def test_unbounded_word_is_encoded_incrementally(transducer):
    emitted_ids = array(
        "i", b"".join(islice(transducer.encode(repeat("theing" * 10)), 400))
    )
    text = "".join(transducer.decode([pa.array(emitted_ids)]))
    assert 200 * 60 - 3 * transducer.lookahead < len(text)


def test_lookahead_covers_merges_cascading_through_a_word(tmp_path):
    # Synthetic merge rules where a word's last letter determines how all earlier letters merge.
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [list(pair) for pair in zip(letters, letters[1:])][::-1]
    config = json.loads(Path(get_tokenizer_path()).read_text("utf-8"))
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    vocabulary = {
        token: n for n, token in enumerate(tokens + list(map("".join, merges)))
    }
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    assert compute_lookahead(merges) == len(letters) - 1
    transducer = BpeTransducer(path)
    library = Tokenizer.from_file(str(path))
    for prefix_length in range(30):
        text = "q" * prefix_length + (letters + letters[:-1]) * 3
        assert encode_in_chunks(transducer, text, 1) == library.encode(text).ids


def test_incremental_decoding_of_random_ids_matches_library(library, transducer):
    rng = random.Random(0)
    for _ in range(200):
        ids = [*map(rng.randrange, rng.choices([256, 256, 50_300], k=20)), 50_256, 160]
        text = "".join(transducer.decode(pa.array([token_id]) for token_id in ids))
        assert text == library.decode(ids, skip_special_tokens=False)


def test_decode_ids_restores_text_and_skips_invalid_ids(spark):
    texts = [None, "", "Twice 😀", "Twice 😀"]
    docs = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, enumerate(texts)), "token_ids", "decoded_text"
    )
    decoded = decode_ids(encode_texts(docs, get_tokenizer_path()), get_tokenizer_path())
    assert to_multiset(decoded.select("text", "decoded_text")) == to_multiset(
        (text, text or "") for text in texts
    )
    invalid_df = spark.createDataFrame(
        [(None,), ([None, -1, 64, 10**9],)], "token_ids ARRAY<INT>"
    )
    assert to_multiset(
        decode_ids(invalid_df, get_tokenizer_path()).select("decoded_text")
    ) == to_multiset([("",), ("a",)])


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTransducer(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="one merge"):
        compute_lookahead([["ab", "a"], ["a", "b"]])
