"""Tests for token counting and byte-level BPE against the tokenizers and tiktoken libraries."""

import base64
import json
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, nullif
from tokenizers import Tokenizer

from hoopmill.llm import bpe, token_counts
from hoopmill.llm.pretokens import SPLIT_PATTERN
from hoopmill.llm.queries import (
    COUNTING_TOKENIZER,
    ENCODING_RANKS,
    resolve_tokenizer_path,
)
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_DOCS, sort_rows

FRAGMENTS = [
    *(
        "'",
        "'s",
        "'re",
        "'l",
        "'T",
        "l",
        "e",
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\u3000",
        "\x85",
    ),
    *(
        "\x1c",
        "\x00",
        "the",
        "é",
        "\u0301",
        "1",
        "²",
        "!",
        "中",
        "😀",
        "<|endoftext|>",
        "<|end",
    ),
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)
# Cover every length near the matrix widths, plus pre-tokens far longer than the maximum width.
REPEATED_CHAR_TEXTS = [
    unit * size for unit in ("a", " ", "!?", "0") for size in (*range(1, 270), 20_001)
]
UNICODE_SAMPLE_TEXTS = [
    f"a{character}'s1{character}'t {character}"
    for character in map(chr, [*range(0, 0xD800, 11), *range(0xE000, 0x34000, 11)])
]


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def library_counts():
    return make_token_counter(resolve_tokenizer_path(COUNTING_TOKENIZER))


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(resolve_tokenizer_path(ENCODING_RANKS))


def make_token_counter(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda texts: [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]


def write_modified_tokenizer(output_dir, modify_spec):
    spec = json.loads(
        Path(resolve_tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    modify_spec(spec)
    (output_dir / "tokenizer.json").write_text(json.dumps(spec))
    return str(output_dir / "tokenizer.json")


@settings(deadline=None)
@given(texts=TEXTS)
def test_counts_and_encodings_match_reference_libraries(
    counter, library_counts, codec, library_encoding, texts
):
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_encoding.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize(
    "texts", [REPEATED_CHAR_TEXTS, UNICODE_SAMPLE_TEXTS], ids=["runs", "unicode"]
)
def test_long_runs_and_rare_characters(
    counter, library_counts, codec, library_encoding, texts
):
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)
    expected = list(map(library_encoding.encode_ordinary, texts))
    assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_unreachable_vocab_entry_is_excluded_from_fast_path(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, lambda spec: spec["model"]["merges"].remove(["Ġt", "he"])
    )
    counter = token_counts.TokenCounter(path)
    assert b" the" not in counter.whole_tokens.to_pylist()
    assert (
        counter.count(pa.array([" the"])).tolist()
        == make_token_counter(path)([" the"])
        == [2]
    )


def test_rejects_tokenizer_with_normalizer(tmp_path):
    path = write_modified_tokenizer(
        tmp_path, lambda spec: spec.update(normalizer={"type": "Lowercase"})
    )
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.TokenCounter(path)


def test_encoding_follows_ranks_that_are_out_of_merge_order(tmp_path):
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        b"aab",
        b"xyz",
        b"ba",
        b"aa",
        b"ab",
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    lines = [
        b"%b %d" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    ]
    (tmp_path / "ranks").write_bytes(b"\n".join(lines))
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["xyz", "xyzxyz", "aaab", "aabaab", "abaaab" * 100]
    actual = bpe.BpeCodec(str(tmp_path / "ranks")).encode(pa.array(texts))
    assert actual.to_pylist() == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize("unknown", [-1, 10**6, None])
def test_decode_rejects_unknown_token_id(codec, unknown):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[1, unknown]]))


def test_counts_tokens_in_edge_case_documents(documents, library_counts):
    texts = [text or "" for _, text in EDGE_CASE_DOCS]
    counts = library_counts(texts)
    result_df = token_counts.count_tokens(
        documents(EDGE_CASE_DOCS), resolve_tokenizer_path(COUNTING_TOKENIZER), counts[4]
    )
    assert values(result_df) == sort_rows(
        (doc_id, len(text.encode()), count, count > counts[4])
        for (doc_id, _), text, count in zip(EDGE_CASE_DOCS, texts, counts)
    )


def test_edge_case_documents_round_trip(documents, codec, library_encoding):
    expected = sort_rows(
        (doc_id, library_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCS
    )
    assert (
        values(
            bpe.encode_and_decode(
                documents(EDGE_CASE_DOCS), resolve_tokenizer_path(ENCODING_RANKS)
            )
        )
        == expected
    )
    encoded_df = documents(EDGE_CASE_DOCS).select(
        "doc_id", bpe.encode("text", codec).alias("ids")
    )
    decoded_col = bpe.decode(nullif(col("ids"), array()), codec)
    assert values(encoded_df.withColumn("decoded", decoded_col)) == expected
