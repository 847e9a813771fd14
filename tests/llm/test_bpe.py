from __future__ import annotations

import os
import random
import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.bpe import BytePairCodec, Merges
from rollbook.llm.recipe import load_standard_codec
from tests.llm.corpus import in_order, make_documents, generate_text

FRAGMENTS = (
    "'",
    "s",
    "re",
    "ll",
    "'t",
    "'S",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "\x85",
    "7",
    "½",
)
FRAGMENTS += ("the", "é", "é", "!", "\U0001f600", "語", "<|endoftext|>", "<|", "\x00")


@pytest.fixture(scope="module")
def codec():
    return load_standard_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode_texts(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.decode_ids(ids).to_pylist() == texts


def test_encode_matches_reference_for_long_words_and_rare_characters(codec, library):
    code_points = random.Random(0).sample(range(0xE000, sys.maxunicode // 4), 20_000)
    long_word = generate_text(9_000, 0).replace(" ", "")
    sizes = (63, 64, 65, 255, 256, 257, None)
    texts = [*(long_word[:size] for size in sizes), "=" * 30_001, " " * 500]
    texts.append("".join(f"a{chr(code_point)}'s1" for code_point in code_points))
    assert codec.encode_texts(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_encode_matches_reference_for_script_without_spaces(codec, library):
    rng = random.Random(0)
    clauses = (
        "".join(rng.choices("のはをにがとでしたアイ日本語", k=size))
        for size in range(150)
    )
    texts = ["。".join(clauses)]
    assert codec.encode_texts(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_caches_merged_words_across_batches(codec, library, monkeypatch):
    merged_word_counts = []
    original_apply = Merges.apply

    def count_and_apply(merges, ids, bounds):
        merged_word_counts.append(len(bounds) - 1)
        return original_apply(merges, ids, bounds)

    monkeypatch.setattr(Merges, "apply", count_and_apply)
    texts = ["Registers are taken twice daily"]
    for ids in codec.encode_batches(iter([pa.array(texts)] * 3)):
        assert ids.to_pylist() == reference_token_ids(library, texts)
    assert merged_word_counts == [6, 0, 0]


def test_cache_distinguishes_words_with_common_prefix(codec, library):
    words = [char * size for char in ("a", "=", "\x00", "語") for size in range(1, 40)]
    batches = [
        words[::2],
        words,
        [generate_text(50_000, 2)],
        words[::-1],
        [generate_text(50_000, 3)],
        [],
    ]
    encoded = codec.encode_batches(pa.array(texts, pa.string()) for texts in batches)
    assert [ids.to_pylist() for ids in encoded] == [
        reference_token_ids(library, b) for b in batches
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference(codec, library, ids):
    (decoded,) = codec.decode_ids(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert decoded == library.decode(ids, skip_special_tokens=False)


def test_decode_ignores_null_and_invalid_ids(codec):
    assert codec.decode_ids(pa.array([None, [None, 64, -1]])).to_pylist() == ["", "a"]


def test_dataframe_round_trip(spark, codec):
    texts = [generate_text(200_000, 1, "east"), "", None, "it's\r\n"]
    decoded = codec.decode(codec.encode(make_documents(spark, texts)).drop("text"))
    assert [row.text for row in in_order(decoded)] == [text or "" for text in texts]


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
