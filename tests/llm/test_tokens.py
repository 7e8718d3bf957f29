"""Token ids, their files, word-piece counts and packing against the tokenizers library and plain versions."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ripplerank.llm import token_files, wordpiece
from ripplerank.llm.tokens import Encoder, tokenizer_file
from tests.llm.texts import corpora, no_documents, rows_of, texts_of

BYTES, WORDS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("word_bpe_49k.json")


def whole_text_ids(path, text):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def both():
    plain = {p: Tokenizer.from_file(p) for p in (BYTES, WORDS)}
    for t in plain.values():
        t.encode_special_tokens = True
    return [(plain[p], Encoder(p)) for p in plain]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(list("ab'sS.,!?|1 \n\t\r") + ["é", "é", " ", " ", "漢", "🙂", "Σ", "_", "  ", "\x1c"]), max_size=25).map("".join))
def test_ids_word_by_word_are_those_of_the_whole_text(both, text):
    for plain, encoder in both:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_file_round_trip(spark, scratch_dir):
    for n, docs in enumerate(corpora(spark)):
        folder = f"{scratch_dir}/{n}"
        token_files.write_token_file(docs, BYTES, 2, folder)
        got = {r["doc_id"]: r for r in rows_of(token_files.read_token_index(spark, folder))}
        texts, start = texts_of(docs), 0
        assert len(got) == len(texts)
        for doc in sorted(texts):
            ids = whole_text_ids(BYTES, texts[doc]) + [2] if n == 0 else None
            if ids:
                assert (got[doc]["n_tokens"], got[doc]["ids_crc32"]) == (len(ids), crc(ids))
                assert token_files.document_ids(spark, folder, doc) == ids
            assert got[doc]["start"] == start
            start += got[doc]["n_tokens"]


def test_empty_token_file(spark, scratch_dir):
    token_files.write_token_file(no_documents(spark), BYTES, 2, scratch_dir + "/none")
    assert token_files.read_token_index(spark, scratch_dir + "/none").count() == 0


@given(st.integers(1, 32), st.data())
def test_bit_packing_reads_back_from_any_place(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2**bits - 1), min_size=1, max_size=60)), np.uint32)
    start = data.draw(st.integers(0, len(ids) - 1))
    end = data.draw(st.integers(start + 1, len(ids)))
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert token_files.unpack_ids(packed, bits, start, end).tolist() == ids[start:end].tolist()


@given(st.sets(st.text("abc", min_size=1, max_size=4), min_size=1), st.text("abc", min_size=1, max_size=12))
def test_piece_counter_takes_the_longest_pieces(pieces, word):
    total, at = 0, 0
    while at < len(word):
        fit = max((len(p) for p in pieces if word.startswith(p, at)), default=0)
        if not fit:
            total = 1
            break
        total, at = total + 1, at + fit
    assert wordpiece.PieceCounter([list(map(ord, p)) for p in sorted(pieces)]).count(list(map(ord, word))) == total


def test_token_counts_of_whole_texts(spark):
    docs = next(corpora(spark))
    got = {r["doc_id"]: r for r in rows_of(wordpiece.count_tokens(docs, WORDS))}
    for doc, text in texts_of(docs).items():
        assert got[doc]["n_words"] == len((text or "").split())
        assert (got[doc]["n_tokens"] >= got[doc]["n_words"]) and (got[doc]["n_tokens"] == 0) == (got[doc]["n_words"] == 0)
    assert wordpiece.count_tokens(no_documents(spark), WORDS).count() == 0


def test_a_word_of_letters_is_kept_once():
    encoder = Encoder(BYTES)
    encoder.encode("an alpha beta, alpha")
    assert (set(encoder.words.new), set(encoder.tails.new)) == ({"alpha", "beta", "beta,"}, {","})
