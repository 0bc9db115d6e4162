"""Speculative byte-pair encoding gives what the tokenizers library gives."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtside.llm import bpe


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[str | None]:
    """Invented strings: likely and unlikely letters, long runs, marks and odd white space."""
    rng = random.Random(8)
    letters = ["aaabbcnthe ingEX éß1234.,'ś \x1c日本<|>", "aehinst", "x \n\t  \x85\x1f.", "éö ΑΣ İi"]
    texts = ["".join(rng.choices(kind, k=rng.randint(1, 60))) for kind in letters for _ in range(1500)]
    return [*texts, *("a" * n for n in range(1, 200)), "the<|endoftext|>the", "A<|ENDOFTEXT|>", None, "", " ", "ab" * 5000, "\0a\0"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_equal_the_library_s(name, monkeypatch):
    monkeypatch.setattr(bpe, "SLICE_CHARS", 5000)
    plain, texts = Tokenizer.from_file(tokenizer_file(name)), made_up_texts()
    definition = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder, decoder = bpe.SpeculativeEncoder(definition), bpe.Decoder(definition)
    for text, ids in zip(texts, encoder.encode_all(texts), strict=True):
        wanted = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == wanted, repr(text)
        assert decoder.decode(ids) == plain.decode(wanted, skip_special_tokens=False)
    assert 0 < encoder.merged < encoder.proposed


def test_what_an_encoder_remembers_is_bounded(monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_BYTES", 20_000)
    monkeypatch.setattr(bpe, "SLICE_CHARS", 3_000)
    encoder = bpe.SpeculativeEncoder(Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8"))
    rng = random.Random(9)
    for _ in range(200):
        encoder.encode_all(["".join(rng.choices("天地玄黃宇宙洪荒", k=1500))])
        assert sum(map(len, encoder._known)) <= 20_000 + 3_000


def test_merges_out_of_order_are_not_speculated_on():
    """A made-up merge list whose parts are made after the whole."""
    vocab = {t: i for i, t in enumerate(["a", "b", "c", "ab", "abc"])}
    assert bpe.MergeTable({"vocab": vocab, "merges": [["a", "b"], ["ab", "c"]]}).in_order
    assert not bpe.MergeTable({"vocab": vocab, "merges": [["ab", "c"], ["a", "b"]]}).in_order


def test_every_row_is_encoded(spark):
    rows = [(1, "Hello there", "x"), (1, "Hello there", "x"), (2, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode_texts(docs, tokenizer_file("word_bpe_49k.json"))
    found = [tuple(r) for r in bpe.decode_ids(encoded, tokenizer_file("word_bpe_49k.json")).select("doc_id", "text").collect()]
    assert sorted(found, key=str) == sorted([(1, "hello</w> there</w>")] * 2 + [(2, ""), (None, "")], key=str)
    assert bpe.encode_texts(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0
