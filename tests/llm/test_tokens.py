"""Encoding, decoding and packing against the tokenizers library."""

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpus_rows import documents, stored_documents
from visitml.llm.bpe import ByteBpe, default_vocabulary, encode_documents
from visitml.llm.packing import Bins, pack_documents, pack_group, token_pieces
from visitml.llm.word_ids import WordTokenizer

TEXTS = ["", " ", "  x", "a  ", "a \n b", "a\n\n b   c  d \n", "it's I'LL <|endoftext|>  done", "\x1c \x85x\xa0y", "İΣ ΑΣ. ß １２３ é",
         "aaaa" * 30, "naïve 日本語 🙂🙂 %%% ### 3.14", "Σ" * 60]
BYTES = ByteBpe(open(default_vocabulary(), encoding="utf-8").read())
BYTES_LIBRARY = Tokenizer.from_file(default_vocabulary())
WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = WordTokenizer(open(WORD_FILE, encoding="utf-8").read())
WORDS_LIBRARY = Tokenizer.from_file(WORD_FILE)
ANY_TEXT = st.text(st.characters(exclude_categories=["Cs", "Cn"]), max_size=40) | st.text("ab '.\n\tsS1", max_size=40)


@settings(max_examples=300, deadline=None)
@given(ANY_TEXT)
def test_byte_tokens_are_the_librarys(text):
    ids = BYTES.encode(text)
    assert ids.tolist() == BYTES_LIBRARY.encode(text, add_special_tokens=False).ids
    assert BYTES.decode(ids).decode() == text


@settings(max_examples=300, deadline=None)
@given(ANY_TEXT)
def test_word_tokens_are_the_librarys(text):
    ids = np.frombuffer(next(WORDS.encode([text])), "<u4").tolist()
    assert ids == WORDS_LIBRARY.encode(text, add_special_tokens=False).ids


def test_word_tokens_of_many_texts():
    texts = [None, *TEXTS, "'tis John's, we'll 'Set ''s", None]
    ids = [np.frombuffer(i, "<u4").tolist() for i in WORDS.encode(texts)]
    assert ids == [WORDS_LIBRARY.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_word_parts_are_merged_once():
    list(WORDS.encode(["remembered words, it's"]))
    before = set(WORDS.known)
    list(WORDS.encode(["Remembered,words", "It'S WORDS", "REMEMBERED it,"]))
    assert set(WORDS.known) == before


def test_encode_documents(documents):
    texts = [*enumerate(TEXTS), (100, None), (0, "")]
    rows = encode_documents(documents(texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = dict(texts)[row["doc_id"]] or ""
        ids = BYTES_LIBRARY.encode(text, add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert encode_documents(documents([])).count() == 0


def test_packing_places_every_piece_once(stored_documents):
    texts = [(k, "word " * (k * 37 % 90)) for k in range(60)] + [(70, None), (71, "long " * 700), (71, "long " * 700), *((200 + k, t) for k, t in enumerate(TEXTS))]
    docs = stored_documents(texts)
    packed = pack_documents(docs, sequence_tokens=64).toPandas()
    ids = {i: np.array(WORDS_LIBRARY.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts}
    assert len(packed) == sum(-(-len(ids[i]) // 64) for i, _ in texts)
    for row in packed.itertuples():
        part = ids[row.doc_id][row.start:row.start + row.length]
        assert row.start == 64 * row.piece and row.length == len(part) and row.ids_crc32 == zlib.crc32(part.tobytes())
    total = 0
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64
        total += 1
    assert total <= -(-packed["length"].sum() // 64) + 1
    assert token_pieces(docs, with_ids=True).filter("doc_id = 70").first()["ids"] == [0]
    assert pack_documents(stored_documents([])).count() == 0


def test_search_empties_a_sequence_that_best_fit_needs():
    lengths = np.array([27, 19, 11, 38, 30, 21, 45, 18, 6, 22, 27, 12, 15, 8])
    bins = Bins(lengths, 60)
    before = len(bins.members)
    bins.search()
    after = [m for m in bins.members if m]
    assert len(after) == 5 < before
    assert sorted(sum(after, [])) == list(range(len(lengths)))
    assert all(lengths[m].sum() <= 60 for m in after)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=60))
def test_groups_stay_within_sequences(lengths):
    packed = pack_group(pd.DataFrame({"length": lengths}), 100)
    assert packed["length"].tolist() == lengths
    for _, slot in packed.sort_values(["slot", "offset"]).groupby("slot"):
        assert slot["length"].sum() <= 100 and slot["offset"].tolist() == [0, *slot["length"].cumsum()[:-1]]
    assert packed["slot"].nunique() <= Bins(np.array(lengths), 100).members.__len__()
