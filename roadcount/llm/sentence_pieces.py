"""Encoding texts as SentencePiece ids and decoding them, from a model file's pieces.

An Aho-Corasick automaton over all pieces runs along a text once and reports, at every
position, each piece that ends there; the best way to reach that position follows from
the best ways to reach the pieces' beginnings. How two ways compare is the model's own:

- In a unigram model the piece scores add up.
- In a merge (BPE) model a piece may follow another only if merging their joint text by
  the model's rules gives back these two. Exactly one way fulfils this at each
  position, and it is the one that merging the whole text arrives at.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcount.llm.texts import Recent, parts, read_table

SPACE = "▁"
LETTER = "[A-Za-zÀ-ÖØ-öø-ɏ]"
SIGNS = "\n!-/:-@\\[-`{-~"
PAIR = 1 << 24


class PieceModel:
    """Pieces with their scores. ``pieces`` are ordinary ones, as (text, score) by id;
    ``byte_ids`` the ids of single bytes, if the model has them; ``prefix`` tells whether
    a space is added before a text."""

    def __init__(self, pieces: dict[int, tuple[str, float]], merges: bool, unknown: int = 0, byte_ids: list[int] | None = None, prefix: bool = True):
        self.pieces, self.merges, self.unknown, self.byte_ids, self.prefix = pieces, merges, unknown, byte_ids, prefix
        self.scores = {text: score for text, score in pieces.values()}
        self.single = {text for text in self.scores if len(text) == 1}
        if not all(self.single.issuperset(text) for text in self.scores):
            raise ValueError("each character of a piece must be a piece itself")
        self.automaton = ahocorasick.Automaton()
        for number, (text, score) in pieces.items():
            self.automaton.add_word(text, (len(text), number, score))
        self.automaton.make_automaton()
        self.follows = Recent(self.may_follow, longest=None)
        self.known = Recent(self.chunk_ids)
        # if no piece goes on after a word or a line, these can be encoded one by one
        self.chunks = re.compile(f"{SPACE}*(?:{LETTER}+(?=[{SPACE}{SIGNS}]|$)|[^{SPACE}\n]*\n?)")
        self.by_chunk = not any(re.search(f"[^{SPACE}]{SPACE}|{LETTER}[{SIGNS}]|\n.", text, re.DOTALL) for text in self.scores)

    @classmethod
    def read(cls, data: bytes) -> PieceModel:
        """The model in a SentencePiece file. Texts must be taken as they are: a file that
        asks for normalised characters or white space is refused."""
        from sentencepiece import sentencepiece_model_pb2 as format

        model = format.ModelProto()
        model.ParseFromString(data)
        kinds, rules, how = format.ModelProto.SentencePiece, model.normalizer_spec, model.trainer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or how.treat_whitespace_as_suffix:
            raise ValueError("only models that take texts as they are can be used")
        of_kind = lambda kind: [i for i, p in enumerate(model.pieces) if p.type == kind]
        byte_ids = sorted(of_kind(kinds.BYTE), key=lambda i: int(model.pieces[i].piece[3:-1], 16))
        pieces = {i: (model.pieces[i].piece, model.pieces[i].score) for i in of_kind(kinds.NORMAL)}
        return cls(pieces, how.model_type == how.BPE, of_kind(kinds.UNKNOWN)[0], byte_ids or None, rules.add_dummy_prefix)

    def merged(self, text: str) -> list[str]:
        """``text`` after merging, always the neighbours that form the best piece."""
        symbols = list(text)
        while True:
            found = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.scores]
            if not found:
                return symbols
            i = min(found)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]

    def may_follow(self, pair: int) -> bool:
        """Whether merging keeps a piece whole after another (-1: at the start), given as
        one number: the id of the other times ``PAIR`` plus the piece's."""
        texts = [self.pieces[i][0] for i in divmod(pair, PAIR) if i >= 0]
        return self.merged("".join(texts)) == texts

    def merge_pieces(self, text: str) -> list[int]:
        """The ids for a text of known characters in a merge model."""
        last = [-1] + [-2] * len(text)
        follows = self.follows
        for end, (length, piece, _) in self.automaton.iter(text):
            before = last[end + 1 - length]
            if before == -2 or last[end + 1] != -2:
                continue
            if follows[before * PAIR + piece]:
                last[end + 1] = piece
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= len(self.pieces[last[at]][0])
        return ids[::-1]

    def unigram_pieces(self, text: str) -> list[int]:
        """The ids for a text of known characters in a unigram model."""
        best = [0.0] + [-np.inf] * len(text)
        last = [-1] * (len(text) + 1)
        for end, (length, piece, score) in self.automaton.iter(text):
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], last[end + 1] = total, piece
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= len(self.pieces[last[at]][0])
        return ids[::-1]

    def chunk_ids(self, chunk: str) -> bytes:
        best_pieces = self.merge_pieces if self.merges else self.unigram_pieces
        if self.single.issuperset(chunk):
            return np.array(best_pieces(chunk), np.int32).tobytes()
        ids: list[int] = []
        for is_known, letters in groupby(chunk, self.single.__contains__):
            run = "".join(letters)
            if is_known:
                ids += best_pieces(run)
            elif self.byte_ids:
                ids += map(self.byte_ids.__getitem__, run.encode())
            else:
                ids.append(self.unknown)
        return np.array(ids, np.int32).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        if not text:
            return b""
        text = (SPACE if self.prefix else "") + text.replace(" ", SPACE)
        return b"".join(map(self.known.__getitem__, self.chunks.findall(text))) if self.by_chunk else self.chunk_ids(text)

    def piece_bytes(self) -> pa.Array:
        """What each id stands for in a text; control pieces stand for nothing."""
        table = [b""] * (1 + max([*self.pieces, *(self.byte_ids or ()), self.unknown]))
        table[self.unknown] = " ⁇ ".encode()
        for i, (text, _) in self.pieces.items():
            table[i] = text.replace(SPACE, " ").encode()
        for value, i in enumerate(self.byte_ids or ()):
            table[i] = bytes([value])
        return pa.array(table, pa.large_binary())


@lru_cache(maxsize=1)
def _model(data: bytes) -> tuple[PieceModel, pa.Array]:
    model = PieceModel.read(data)
    return model, model.piece_bytes()


def decode_ids(ids: pa.Array, table: pa.Array, prefix: bool) -> pa.Array:
    """The texts of lists of ids; bytes that form no character become U+FFFD."""
    flat, ends = ids.flatten(), np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
    pieces = table.take(flat)
    _, offsets, data = pieces.buffers()
    places = np.frombuffer(offsets, np.int64)[ends] if len(flat) else np.zeros(len(ends), np.int64)
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(places.tobytes()), data or pa.py_buffer(b"")])
    try:
        texts = texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())
    if prefix:
        texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
    return texts.cast(pa.string())


def piece_coder(spark: SparkSession, model_file: str) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """Column functions from texts to {ids, restored} and from ids to texts. ``restored``
    tells whether decoding the ids gives the text again; null counts as empty."""
    with open(model_file, "rb") as f:
        data = spark.sparkContext.broadcast(f.read())

    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def encode(texts: pa.Array) -> pa.Array:
        model, table = _model(data.value)
        found = [pa.array([], pa.struct([("ids", pa.list_(pa.int32())), ("restored", pa.bool_())]))]
        for column in parts(texts):
            column = column.fill_null("")
            coded = [model.encode(t) for t in column.to_pylist()]
            ends = np.cumsum([0, *(len(c) // 4 for c in coded)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(coded), np.int32)))
            found.append(pa.StructArray.from_arrays([ids, pc.equal(decode_ids(ids, table, model.prefix), column)], ["ids", "restored"]))
        return pa.concat_arrays(found)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        model, table = _model(data.value)
        return decode_ids(ids, table, model.prefix)

    return encode.asNondeterministic(), decode.asNondeterministic()


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id, ids, n_pieces, and restored: whether decoding gives the text.

    Only texts with the character that stands for a space in pieces are not restored:
    it comes back as a space. A null or empty text has no ids; repeated rows repeat.
    """
    encode, _ = piece_coder(documents.sparkSession, model_file)
    coded = documents.select("doc_id", encode(F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.ids", F.size("coded.ids").cast("bigint").alias("n_pieces"), "coded.restored")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of all documents under the model in ``TOKENIZER_DIR``."""
    return encode_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
