"""Storing the token ids of a corpus in compact files, in document order.

A file is Parquet. Each row, a segment, holds whole documents of one task in ascending
doc_id: their ids (``doc_ids``), token counts (``lengths``), and all their token ids
behind each other in the coding of ``range_coder``. ``part`` numbers the tasks in document
order and ``before`` counts the ids of the same part in earlier segments, so the place
of every document in the whole corpus follows from one small sum per part.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadcount.llm.range_coder import decode, encode
from roadcount.llm.texts import Recent, parts, read_table
from roadcount.llm.token_counts import printable_bytes
from roadcount.session import new_run_folder

SEGMENT_IDS = 1 << 20
ROW_GROUP_BYTES = 32 << 20

CODED = "symbols binary, freqs binary, blocks array<struct<n_ids: int, checkpoint: binary, stream: binary, crc32: bigint>>"
SEGMENTS = f"part int, before bigint, n_ids bigint, doc_ids array<bigint>, lengths array<int>, {CODED}"
_SEGMENT_TYPE = pa.schema(
    [
        ("part", pa.int32()),
        ("before", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("symbols", pa.binary()),
        ("freqs", pa.binary()),
        ("blocks", pa.list_(pa.struct([("n_ids", pa.int32()), ("checkpoint", pa.binary()), ("stream", pa.binary()), ("crc32", pa.int64())]))),
    ]
)

_PLAIN = re.compile("[ \t\n\r\x0b\x0c!-~À-ÖØ-öø-ÿ]*")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zà-öø-ÿß]+|[0-9]|[^ \t\n\r\x0b\x0ca-z0-9à-öø-ÿß]+")


class WordEncoder:
    """Token ids of texts, word by word, as little-endian 32-bit integers.

    It fits vocabularies that drop white space and lower the case, so that the words of
    a text are encoded one by one, and each only once for a while. Texts of common Latin
    letters are cut here and their words go straight to the library's merge step; of
    other texts, words with other characters take the library's whole way.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.letters = {b: c for c, b in printable_bytes().items()}
        self.pieces, self.words = Recent(self.piece, 200_000), Recent(self.word, 50_000)

    def piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.merge(piece)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def plain(self, text: str) -> bytes | None:
        if _PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text.lower())))
        return None

    def word(self, word: bytes) -> bytes:
        found = self.plain(word.decode())
        return found if found is not None else np.array(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def text(self, text: bytes) -> bytes:
        found = self.plain(text.decode())
        return found if found is not None else b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    return WordEncoder(vocabulary)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every text, add ``end_id`` after it, and write all ids to ``path``.

    Documents are stored in ascending doc_id, null first; rows of one id are kept, in
    the order of their texts' hashes. A null or empty text leaves the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = word_encoder(vocabulary.value), TaskContext.get().partitionId(), 0
        names: list[int | None] = []
        coded: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            row = {"part": part, "before": before, "n_ids": held, "doc_ids": names, "lengths": [len(x) // 4 for x in coded]}
            return pa.RecordBatch.from_pylist([row | encode(np.frombuffer(b"".join(coded), "<u4"))], _SEGMENT_TYPE)

        for batch in batches:
            ids, start = batch.column(0).to_pylist(), 0
            for texts in parts(batch.column(1).fill_null("")):
                for name, text in zip(ids[start : start + len(texts)], texts.cast(pa.large_binary()).to_pylist()):
                    names.append(name)
                    coded.append(encoder.text(text) + end)
                    held += len(coded[-1]) // 4
                    if held >= SEGMENT_IDS:
                        yield segment()
                        names, coded, before, held = [], [], before + held, 0
                start += len(texts)
        if names:
            yield segment()

    order = ["doc_id", F.xxhash64("text")]
    placed = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    placed.mapInArrow(segments, SEGMENTS).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document, from the files: doc_id, start (ids of all documents before it) and
    ids (binary, little-endian unsigned 32-bit integers)."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per task that wrote: small whatever the size of the corpus
    bases = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum([0, *row["lengths"]])
                data = decode(row).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["base"] + row["before"] + ends[:-1]),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return files.join(F.broadcast(bases), "part").mapInArrow(texts, "doc_id bigint, start bigint, ids binary")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents and read them back: doc_id, start, n_tokens
    (with the end id) and ids_crc32, each taken from the files."""
    path = new_run_folder(spark, "token_files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file, 2, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
