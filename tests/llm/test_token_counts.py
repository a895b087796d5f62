import os

import pytest
from tokenizers import Tokenizer

from marketlens.llm.pieces import tokenizer_path
from marketlens.llm.token_counts import TokenTransducer, count_tokens

from .texts import ODD_ROWS, documents, prose


@pytest.fixture(scope="module")
def transducer():
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        return TokenTransducer(f.read())


@pytest.mark.parametrize("chunk_chars", [1, 2, 3, 7, 64, 1000])
def test_chunks_count_as_the_whole_text(transducer, chunk_chars):
    plain = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = [prose(9, 300), "river  stone\n\n window \t\n garden   ", "a" * 200, " " * 50, "é ü 日本 語\r\nend", "", "x"]
    for text in texts:
        assert transducer.count(text, chunk_chars) == len(plain.encode(text, add_special_tokens=False).ids), text


def test_counts_are_those_of_the_library(spark):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = count_tokens(documents(spark, ODD_ROWS), tokenizer_path("byte_bpe_50k.json"))
    expected = sorted((str(i), len((t or "").encode()), n := len(plain.encode(t or "", add_special_tokens=False).ids), n > 1024)
                      for i, t in ODD_ROWS)
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens, r.over_limit) for r in found.collect()) == expected
    assert count_tokens(documents(spark, ODD_ROWS).where("false"), tokenizer_path("byte_bpe_50k.json")).count() == 0
