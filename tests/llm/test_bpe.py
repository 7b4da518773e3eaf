"""Test BPE encoding and decoding against the tokenizers library."""

import os
import random
import unicodedata

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paystrata.llm import queries
from paystrata.llm.bpe import DEFAULT_TOKENIZER, BytePairCodec, decode_ids, encode_texts
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.texts import digest, documents, generate_text


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


def encode_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_stored_documents_round_trip_without_shuffle(
    spark, medium_data, stored_documents, library
):
    result = queries.token_round_trip(spark, medium_data)
    expected_ids = encode_token_ids(library, [row["text"] for row in stored_documents])
    expected = [
        (row["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(row["text"]))
        for row, ids in zip(stored_documents, expected_ids)
    ]
    assert_rows_equal(result, expected)
    assert "Exchange" not in get_physical_plan(result)


def test_encode_matches_reference_on_random_texts(codec, library):
    fragments = [
        *"astremdlv'''   \n\t.!07é²中😀 \u0085\x1c\x00́",
        "'re",
        "'ll",
        "aaa",
        "the",
        "<|endoftext|>",
        "<|end",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(5000)]
    assert codec.encode(pa.array(texts)).to_pylist() == encode_token_ids(library, texts)


def test_encode_matches_reference_across_unicode_code_points(codec, library):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    texts = [f"{c}'s \n\n{c}" for c in characters]
    mismatches = [
        text
        for text, actual, expected in zip(
            texts,
            codec.encode(pa.array(texts)).to_pylist(),
            encode_token_ids(library, texts),
        )
        if actual != expected
    ]
    assert (len(mismatches), mismatches[:5]) == (0, [])


def test_decode_handles_arbitrary_token_ids(codec, library):
    rng = random.Random(2)
    sequences = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(rng.randrange(12))]
        for _ in range(2000)
    ]
    assert codec.decode(pa.array(sequences)).to_pylist() == library.decode_batch(
        sequences, skip_special_tokens=False
    )
    assert codec.decode(pa.array([None, [None, -1, 64]])).to_pylist() == ["", "a"]


def test_edge_case_rows_round_trip(spark, codec, library):
    texts = [
        None,
        "",
        "a",
        "a",
        "a" * 100_001,
        generate_text(1, 3000).replace(" ", "").replace(".", ""),
        generate_text(2, 100_000),
    ]
    docs = documents(spark, [(None, text) for text in texts]).withColumns(
        {"token_ids": F.lit("x"), "decoded": F.lit(0)}
    )
    result = decode_ids(encode_texts(docs, codec), codec).select("token_ids", "decoded")
    assert_rows_equal(
        result, zip(encode_token_ids(library, texts), [text or "" for text in texts])
    )
    assert codec.encode(pa.array([""])).to_pylist() == [[]]


def test_empty_table(spark, codec):
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
