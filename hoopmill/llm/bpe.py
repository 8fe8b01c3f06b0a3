"""Byte-level BPE encoding and decoding using a ranks file.

Each task splits a few megabytes of text into pre-tokens, applies the merges once per distinct
pre-token using padded matrices, and copies the tokens to every occurrence. No shuffle is needed.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col

from hoopmill.llm.arrays import (
    build_binary_array,
    unpack_binary_array,
    distinct,
    build_list_array,
    unpack_list_array,
    iter_row_slices,
    small_batches,
    iter_text_slices,
)
from hoopmill.llm.corpus import sanitize_text
from hoopmill.llm.merges import MergeTable
from hoopmill.llm.pretokens import LETTER, NUMBER, SPACE, SYMBOL, split_pretokens

_SLICE_BYTES = 4 << 20
_SLICE_TOKENS = 1 << 20


class BpeCodec:
    """A ``tiktoken``-compatible codec, without special tokens, for the ranks file at ``path``.

    Each line of the file holds a Base64-encoded token and its rank, which is also its token id.
    """

    def __init__(self, path: str):
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        merge_ranks = {
            (ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        self._merges = MergeTable(byte_ids, merge_ranks, range(len(self._tokens)))

    def encode(self, strings: pa.Array) -> pa.Array:
        """Encode each string as a list of token ids."""
        pretokens, offsets = split_pretokens(strings, _classify_characters)
        unique_pretokens, inverse = distinct(pretokens)
        # A pre-token in the vocabulary maps directly to its id, even if no merges would produce it.
        vocab_ids = pc.index_in(unique_pretokens, self._tokens)
        needs_merge = vocab_ids.is_null().to_numpy(zero_copy_only=False)
        direct = build_list_array(
            vocab_ids.drop_null(), np.arange((~needs_merge).sum() + 1)
        )
        merged = build_list_array(
            *self._merges.apply(unique_pretokens.filter(needs_merge))
        )
        positions = (
            np.where(
                needs_merge,
                len(direct) + np.cumsum(needs_merge),
                np.cumsum(~needs_merge),
            )
            - 1
        )
        ids, id_offsets = unpack_list_array(
            pa.concat_arrays([direct, merged]).take(positions.take(inverse))
        )
        return build_list_array(ids, id_offsets[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Out-of-vocabulary ids raise ``IndexError``."""
        ids, offsets = unpack_list_array(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is null or not in the vocabulary")
        data, byte_offsets = unpack_binary_array(tokens)
        return build_binary_array(data, byte_offsets[offsets])


def encode(text: Column | str, codec: BpeCodec) -> Column:
    """Encode a text column as token ids. Null text gives an empty array."""

    @arrow_udf("array<int>")
    def to_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            for row_slice in iter_text_slices(strings, _SLICE_BYTES):
                yield codec.encode(strings[row_slice])

    return to_ids(sanitize_text(text))


def decode(ids: Column | str, codec: BpeCodec) -> Column:
    """Decode token ids to bytes, empty for null. A truncated list may give invalid UTF-8."""

    @arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in iter_row_slices(
                unpack_list_array(id_lists)[1], _SLICE_TOKENS
            ):
                yield codec.decode(id_lists[row_slice])

    return to_bytes(coalesce(ids, array()))


def encode_and_decode(
    docs: DataFrame, ranks_path: str, *passthrough_cols: str
) -> DataFrame:
    """Return ``doc_id``, any ``passthrough_cols``, the token ``ids`` and their ``decoded`` bytes.

    Encoding and decoding run in one pass, so checking the ids needs no second transfer to Python.
    Each row is encoded independently and in full, so null and duplicate document ids pass through.
    Null or empty text has no tokens, other columns are ignored, and empty input gives empty output.
    """
    codec = BpeCodec(ranks_path)

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", _SLICE_BYTES):
            ids = codec.encode(batch["text"])
            metadata = batch.drop_columns("text")
            yield metadata.append_column("ids", ids).append_column(
                "decoded", codec.decode(ids)
            )

    metadata_cols = col("doc_id").cast("long").alias("doc_id"), *passthrough_cols
    schema = (
        f"{docs.select(*metadata_cols).schema.toDDL()}, ids array<int>, decoded binary"
    )
    return docs.select(*metadata_cols, sanitize_text().alias("text")).mapInArrow(
        round_trip, schema
    )


def _classify_characters(characters: str) -> list[int]:
    """Classify characters with tiktoken's regex engine, relying on it encoding only the matches."""
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = {}
    for char_class, pattern in {
        LETTER: r"\p{L}",
        NUMBER: r"\p{N}",
        SPACE: r"\s",
    }.items():
        matcher = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        char_classes |= dict.fromkeys(
            bytes(matcher.encode_ordinary(characters)).decode(), char_class
        )
    return [char_classes.get(character, SYMBOL) for character in characters]
