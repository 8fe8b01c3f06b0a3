"""Count byte-level BPE tokens without materializing them.

Most pre-tokens match a vocabulary entry. That does not guarantee a single token, because the merge
rules may never produce that entry, so BPE is run on every entry when the vocabulary is loaded. A
pre-token that matches an entry known to encode to one token counts as one; only the rest need BPE.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from hoopmill.llm.arrays import distinct, unpack_list_array, row_sums, iter_text_slices
from hoopmill.llm.corpus import select_texts, sanitize_text
from hoopmill.llm.merges import MergeTable
from hoopmill.llm.pretokens import LETTER, NUMBER, SPACE, SYMBOL, split_pretokens

_SLICE_BYTES = 4 << 20


class TokenCounter:
    """Token counter that matches the ``tokenizers`` library for the byte-level BPE at ``path``.

    No BOS or EOS token is added, and a special token's string in a text counts as that token.
    Raises ``ValueError`` if the tokenizer file has unsupported settings.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        merge_rules = [
            r.split(" ") if isinstance(r, str) else r for r in config["model"]["merges"]
        ]
        alphabet = _byte_alphabet()
        self._merges = MergeTable(
            [vocabulary[character] for character in alphabet],
            {
                (vocabulary[a], vocabulary[b]): rank
                for rank, (a, b) in enumerate(merge_rules)
            },
            [vocabulary[a + b] for a, b in merge_rules],
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special_pattern = "|".join(map(re.escape, reversed(special_tokens)))

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        entries = pa.array(
            [
                entry.translate(byte_decoder).encode("latin-1")
                for entry in vocabulary.keys() - special_tokens
            ]
        )
        self.whole_tokens = entries.filter(np.diff(self._merges.apply(entries)[1]) == 1)

    def count(self, strings: pa.Array) -> np.ndarray:
        """Return the number of tokens in each string."""
        if not self._special_pattern:
            return self._count_ordinary(strings)
        parts, offsets = unpack_list_array(
            pc.split_pattern_regex(strings, self._special_pattern)
        )
        return row_sums(self._count_ordinary(parts), offsets) + np.diff(offsets) - 1

    def _count_ordinary(self, strings: pa.Array) -> np.ndarray:
        pretokens, offsets = split_pretokens(strings, _classify_characters)
        unique_pretokens, inverse = distinct(pretokens)
        needs_bpe = ~pc.is_in(unique_pretokens, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(unique_pretokens), np.int32)
        counts[needs_bpe] = np.diff(
            self._merges.apply(unique_pretokens.filter(needs_bpe))[1]
        )
        return row_sums(counts.take(inverse), offsets)


def token_count(text: Column | str, counter: TokenCounter) -> Column:
    """Return the token count of a text column, or 0 for null."""

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            for row_slice in iter_text_slices(strings, _SLICE_BYTES):
                yield pa.array(counter.count(strings[row_slice]))

    return count(sanitize_text(text))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per row, without a shuffle.

    Rows are counted independently and without truncation, so null and duplicate ids pass through.
    Null or empty text has no tokens, other columns are ignored, and empty input gives empty output.
    """
    return (
        select_texts(docs)
        .select(
            "doc_id",
            octet_length("text").cast("long").alias("n_bytes"),
            token_count("text", TokenCounter(tokenizer_path)).alias("n_tokens"),
        )
        .withColumn("over_limit", col("n_tokens") > limit)
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    is_visible = [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
    fallback_code_points = iter(range(256, 512))
    return [
        chr(byte if is_visible[byte] else next(fallback_code_points))
        for byte in range(256)
    ]


def _classify_characters(characters: str) -> list[int]:
    """Classify each character by which probe character the pre-tokenizer groups it with."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
    return [
        next(
            (
                kind
                for kind, probe in probes.items()
                if len(pre_tokenize(probe + char)) == 1
            ),
            SPACE,
        )
        for char in characters
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
