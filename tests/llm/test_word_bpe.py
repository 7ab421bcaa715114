"""Encoding, decoding and the lexicon against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.word_bpe import Decoder, Encoder, WordBpe, decode_documents, encode_documents, pack
from adpulse.llm.word_lexicon import Lexicon, compile_lexicon

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids, tokenizer


# Made up for the tests: contractions, special tokens, scripts, and white space of all kinds.
TEXTS = [
    "It's we'll THE'RE 'd 's' don't stop-it!!! #a_b", "Éa ÀB ΑΣ ΣΑΣ İI ǅ ß", "<|endoftext|>hello<|startoftext|> a<|endoftext|",
    "a\x1cb \x85c  d e​f", "１２ ½ ² Ⅷ 12345 ١٢", "日本語 テキスト 😀👍🏽 한국어", "ﬁ ŉ éå", "x" * 5000, "ab" * 300 + " ab",
]


def random_texts(count: int) -> list[str]:
    rng = random.Random(3)
    ranges = [(32, 127), (32, 0x250), (0x300, 0x370), (0x370, 0x2100), (0x2100, 0xD7FF), (0x1F300, 0x1F700), (32, 40)]
    return ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(50)) for _ in range(count)]


def test_ids_and_text_equal_the_library(library, odd_texts):
    encode, tokenizer = library
    bpe = WordBpe(VOCABULARY)
    texts = odd_texts + TEXTS + random_texts(500)
    for text, ids in zip(texts, Encoder(bpe, memory=50).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encode(text)
        assert Decoder(bpe).decode(ids) == tokenizer.decode(encode(text), skip_special_tokens=False)


def test_queue_and_matrix_merge_alike():
    bpe, rng = WordBpe(VOCABULARY), random.Random(4)
    pieces = ["".join(rng.choice("abcetinoaaa") for _ in range(rng.randint(1, 40))).encode() for _ in range(800)]
    assert bpe.merge(pieces) == [bpe.merge_long(p) for p in pieces]


def test_lexicon_finds_its_words_only(tmp_path):
    rng = random.Random(2)
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 7))).encode() for _ in range(600)}
    held = {w: pack(list(w)) for w in words if rng.random() < 0.5}
    compile_lexicon(held, str(tmp_path / "lexicon"))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    asked = sorted(words) + [b"", b"abcd", b"zz"]
    found = {w: lexicon.ids_of(n) for w, n in zip(asked, lexicon.numbers(asked).tolist(), strict=True) if n >= 0}
    assert found == held
    assert len(lexicon.final) < sum(map(len, held)) / 2, "endings are shared"
    compile_lexicon({}, str(tmp_path / "empty"))
    assert Lexicon(str(tmp_path / "empty")).numbers([b"a", b""]).tolist() == [-1, -1]


def test_documents(documents, library, odd_texts):
    encode, tokenizer = library
    docs = documents(odd_texts + TEXTS).withColumn("ids", F.lit("clash"))
    rows = decode_documents(encode_documents(docs, VOCABULARY, lexicon_words=5), VOCABULARY).collect()
    texts = dict(enumerate(odd_texts + TEXTS))
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {i: encode(t) for i, t in texts.items()}
    assert all(r.decoded == tokenizer.decode(encode(texts[r.doc_id]), skip_special_tokens=False) for r in rows)
    assert encode_documents(docs.limit(0), VOCABULARY).count() == 0
