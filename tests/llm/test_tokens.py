"""Token counts, SentencePiece ids and token files against the libraries themselves."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadcount.llm import range_coder
from roadcount.llm.sentence_pieces import PieceModel, decode_ids, encode_documents, piece_coder
from roadcount.llm.token_counts import count_tokens, cut_text, text_lengths
from roadcount.llm.token_files import WordEncoder, read_token_files, write_token_files
from tests.llm.conftest import odd_rows

TEXTS = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aeioust  \n'.,")), max_size=60)


def test_counts_equal_the_library(documents, tokenizer_dir):
    file = f"{tokenizer_dir}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    rows = [*odd_rows(), (60, "ends <|endoftext|> here")]
    found = count_tokens(documents(rows), file).collect()
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in rows]
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.n_bytes, r.n_tokens)) for r in found)
    assert all(r.over_limit == (r.n_tokens > 512) for r in found)
    assert count_tokens(documents([]), file).count() == 0


def test_very_long_white_space(tokenizer_dir):
    with open(f"{tokenizer_dir}/byte_bpe_50k.json", encoding="utf-8") as f:
        vocabulary = f.read()
    text = f"a{' ' * 1_000_000}b"
    assert text_lengths([text, "a b"], vocabulary).tolist() == [len(Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False)), 2]


def test_counts_by_other_vocabularies(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        vocabulary = f.read()
    library = Tokenizer.from_str(vocabulary)
    texts = ["", "Some Words, e.g. these", "x " * 500]
    assert text_lengths(texts, vocabulary).tolist() == [len(library.encode(t, add_special_tokens=False)) for t in texts]


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_pieces_of_a_text_keep_its_tokens(text):
    assert "".join(cut_text(text, 3)) == text


@pytest.fixture(scope="module")
def piece_file(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def piece_model(piece_file):
    with open(piece_file, "rb") as f:
        return PieceModel.read(f.read()), sentencepiece.SentencePieceProcessor(model_file=piece_file)


@given(TEXTS)
@settings(max_examples=500, deadline=None)
def test_piece_ids_equal_the_library(piece_model, text):
    own, library = piece_model
    assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode(text)


def test_unigram_pieces_have_the_best_score():
    pieces = {1: ("▁", -3.0), 2: ("a", -3.0), 3: ("b", -3.0), 4: ("ab", -4.0), 5: ("aba", -7.5), 6: ("▁a", -3.5), 7: ("ba", -3.8)}
    model = PieceModel(pieces, merges=False)

    def best(text):
        if not text:
            return 0.0
        return max((s + best(text[len(p) :]) for p, s in pieces.values() if text.startswith(p)), default=-np.inf)

    for text in ("a", "abab", "babaab", "aabbaababa"):
        ids = np.frombuffer(model.encode(text), np.int32).tolist()
        assert "".join(pieces[i][0] for i in ids) == "▁" + text
        assert sum(pieces[i][1] for i in ids) == pytest.approx(best("▁" + text))
    assert np.frombuffer(model.encode("a?!b"), np.int32).tolist() == [6, 0, 3]


def test_documents_are_restored(spark, documents, piece_file, piece_model):
    rows = [*odd_rows(), (61, "a ▁ b")]
    found = encode_documents(documents(rows), piece_file).collect()
    assert len(found) == len(rows)
    library = piece_model[1]
    texts = {i: t for i, t in rows if i is not None}
    for r in found:
        assert r.n_pieces == len(r.ids) and r.restored == (r.doc_id != 61)
        if r.doc_id is not None:
            assert r.ids == library.encode(texts[r.doc_id] or "")
    _, decode = piece_coder(spark, piece_file)
    ids = library.encode("some text")
    assert encode_documents(documents([]), piece_file).count() == 0
    assert spark.createDataFrame([(ids,), ([],)], "ids array<int>").select(decode("ids")).collect() == [("some text",), ("",)]


def test_broken_bytes_decode_to_the_replacement_character(piece_model):
    model = piece_model[0]
    lone = pa.array([[model.byte_ids[0xE9]], None], pa.list_(pa.int32()))
    assert decode_ids(lone, model.piece_bytes(), model.prefix).to_pylist() == ["�", ""]


@pytest.mark.parametrize("size", [0, 1, range_coder.LANES, range_coder.LANES + 1, range_coder.BLOCK_IDS + 77])
def test_coded_ids_come_back(size):
    ids = (np.random.default_rng(size).zipf(1.3, size) % 49_000).astype(np.uint32)
    coded = range_coder.encode(ids)
    assert (range_coder.decode(coded) == ids).all()
    # each block can be read alone
    assert all((range_coder.decode(coded | {"blocks": [b]}) == ids[i * range_coder.BLOCK_IDS :][: b["n_ids"]]).all() for i, b in enumerate(coded["blocks"]))


def test_damage_is_noticed():
    coded = range_coder.encode(np.arange(50_000) % 700)
    block = coded["blocks"][0]
    # deliberately corrupted for the test
    block["stream"] = block["stream"][:100] + bytes([block["stream"][100] ^ 1]) + block["stream"][101:]
    with pytest.raises(ValueError):
        range_coder.decode(coded)


@given(TEXTS)
@settings(max_examples=300, deadline=None)
def test_word_ids_equal_the_library(word_encoder, text):
    assert np.frombuffer(word_encoder.text(text.encode()), "<u4").tolist() == word_encoder.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def word_encoder(tokenizer_dir):
    with open(f"{tokenizer_dir}/word_bpe_49k.json", encoding="utf-8") as f:
        return WordEncoder(f.read())


def test_token_files_in_document_order(spark, documents, tokenizer_dir, word_encoder, tmp_path):
    rows = [(i, t) for i, t in odd_rows() if i is not None]
    write_token_files(documents(rows), f"{tokenizer_dir}/word_bpe_49k.json", 2, str(tmp_path / "files"))
    found = read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    start = 0
    for (doc_id, text), r in zip(sorted(rows, key=lambda x: x[0]), found, strict=True):
        ids = np.array([*word_encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.doc_id, r.start, zlib.crc32(r.ids)) == (doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents_give_no_token_files(spark, documents, tokenizer_dir, tmp_path):
    write_token_files(documents([]), f"{tokenizer_dir}/word_bpe_49k.json", 2, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
