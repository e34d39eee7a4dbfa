"""Test BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import os
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pairstats.llm.bpe import (
    DEFAULT_TOKENIZER_FILE,
    Vocabulary,
    decoded,
    encode,
    make_text_encoder,
    token_digests,
)
from pairstats.sources.tables import create_literal_df
from tests.llm.support import documents, collect_by_doc_id, read_table_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def assert_agrees(library, vocabulary):
    encode_texts = make_text_encoder(vocabulary)

    def assert_matches_reference(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_texts(texts).to_pylist() == expected

    return assert_matches_reference


def test_encodes_whitespace_contractions_and_special_tokens(assert_agrees):
    rng = random.Random(1)
    fragments = [*"   '''\n\t\r\x1c\x85\xa0\0stmdSe1²!é中\U0001f600", "re", "ve", "ll"]
    fragments += ["<|endoftext|>", "<|"]
    assert_agrees(
        ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)]
    )
    assert_agrees([""])


@settings(deadline=None)
@given(texts=st.lists(st.text(), min_size=1, max_size=5))
def test_encodes_arbitrary_text(assert_agrees, texts):
    assert_agrees(texts)


def test_encodes_every_token_alone_and_with_random_suffix(assert_agrees, vocabulary):
    rng = random.Random(2)
    tokens = [
        token_bytes.decode(errors="ignore") for token_bytes in vocabulary.spellings
    ]
    assert_agrees(tokens + [token + rng.choice(tokens).strip() for token in tokens])


def test_encodes_repeated_characters_and_very_long_words(assert_agrees):
    rng = random.Random(3)
    runs = [character * length for character in "a0=. \n" for length in range(1, 140)]
    assert_agrees([*runs, "a" * 200_001, "".join(rng.choices("etaoin", k=200_000))])


def test_encode_decode_round_trip_preserves_text(spark, vocabulary):
    texts = [None, "", " it's \U0001f600\n\n", "a<|endoftext|>b", "word " * 300_000]
    encoded_df = encode(documents(spark, texts), vocabulary)
    decoded_df = encoded_df.withColumn("returned", decoded(col("ids"), vocabulary))
    assert collect_by_doc_id(decoded_df, "returned") == [text or "" for text in texts]


def test_decodes_invalid_utf8_and_unknown_ids(spark, library, vocabulary):
    rng = random.Random(4)
    id_lists = [
        rng.choices([*range(256), 50256, 60000], k=rng.randint(0, 8))
        for _ in range(500)
    ]
    rows = enumerate([*id_lists, [None, -1, 64], None])
    df = create_literal_df(spark, rows, "doc_id int, ids array<int>")
    texts = collect_by_doc_id(
        df.withColumn("text", decoded(col("ids"), vocabulary)), "text"
    )
    assert texts == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "a",
        None,
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for row in read_table_rows(sample_dir):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(token_digests(spark, sample_dir).collect()) == sorted(expected)
