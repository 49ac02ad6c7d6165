"""Token counts of whole texts, for budgets and length limits.

Each Arrow batch is encoded in groups of about equal bytes and only the lengths of
the encodings are kept. Long texts are cut where no token can cross: before white
space that follows something else. Byte-level vocabularies run on a fast encoder
built from the vocabulary file; other kinds run on the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.texts import parts, read_table

GROUP_BYTES = 1 << 20
PIECE_CHARS = 1 << 15

#: The fixed pattern by which byte-level vocabularies of this kind cut a text into words.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CUT = re.compile(r"(?<=\S)[ \n]")


def printable_bytes() -> dict[str, int]:
    """The characters by which byte-level vocabulary files write the 256 byte values:
    visible Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def cut_text(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of ``size`` characters or little more, cut where the tokens of
    the pieces are those of the whole. A text without such a place stays whole."""
    start = 0
    while len(text) - start > size:
        found = _CUT.search(text, start + size)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


@lru_cache(maxsize=2)
def length_counter(vocabulary: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to numbers of tokens for a ``tokenizers`` file, and whether
    texts may be cut. Special tokens written out in a text count as one token."""
    spec = json.loads(vocabulary)

    @lru_cache(maxsize=1)
    def library():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    model, words = spec["model"], spec.get("pre_tokenizer") or {}
    plain = not any(spec.get(k) for k in ("normalizer", "truncation", "padding")) and not any(
        model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    )
    if not (plain and model["type"] == "BPE" and words.get("type") == "ByteLevel" and words.get("use_regex") and not words.get("add_prefix_space")):
        return lambda texts: [len(x) for x in library().encode_batch_fast(texts, add_special_tokens=False)], False

    import tiktoken

    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    codes = printable_bytes()
    encoder = tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_WORDS,
        mergeable_ranks={bytes(map(codes.__getitem__, t)): i for t, i in model["vocab"].items() if t not in special},
        special_tokens=special,
    )

    def length(text: str) -> int:
        try:
            return len(encoder.encode_to_numpy(text, allowed_special="all"))
        except ValueError:  # more white space in a row than its pattern can take
            return len(library().encode(text, add_special_tokens=False))

    return lambda texts: [length(t) for t in texts], True


def text_lengths(texts: list[str], vocabulary: str) -> np.ndarray:
    """The number of tokens of each text, encoded in groups of about equal bytes."""
    count, may_cut = length_counter(vocabulary)
    totals = np.zeros(len(texts), np.int64)
    rows: list[int] = []
    pieces: list[str] = []
    held = 0

    def encode() -> None:
        np.add.at(totals, rows, count(pieces))

    for row, text in enumerate(texts):
        for piece in cut_text(text) if may_cut else (text,):
            rows.append(row)
            pieces.append(piece)
            held += len(piece)
            if held >= GROUP_BYTES:
                encode()
                rows, pieces, held = [], [], 0
    if pieces:
        encode()
    return totals


def token_counter(spark: SparkSession, tokenizer_file: str) -> Callable[[Column], Column]:
    """A column function giving the number of tokens of a text; null counts as empty."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        found = [text_lengths(x.fill_null("").to_pylist(), vocabulary.value) for x in parts(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *found]))

    return tokens.asNondeterministic()  # so that no filter on the result computes it again


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit``).

    One row per input row: repeated rows repeat, a null doc_id stays null, and a null
    or empty text has no bytes and no tokens. An empty table gives no rows.
    """
    count = token_counter(documents.sparkSession, tokenizer_file)
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        count(F.col("text")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents under the byte-level vocabulary of ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
