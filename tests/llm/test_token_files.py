import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlens.llm.perfect_hash import PerfectHash
from marketlens.llm.pieces import PieceEncoder, tokenizer_path
from marketlens.llm.token_files import END_ID, TokenShard, read_manifest, read_token_documents, write_token_files

from .texts import ODD_ROWS, documents, prose

TOKENIZER = "byte_bpe_50k.json"


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.random.default_rng(1).choice(1 << 40, 5000, replace=False)
    assert sorted(PerfectHash.build(keys).slots(keys)) == list(range(5000))


def test_files_hold_the_library_s_ids(spark, scratch):
    plain = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    folder = f"file://{scratch}/set"
    write_token_files(documents(spark, ODD_ROWS), folder, tokenizer_path(TOKENIZER))
    found = sorted(read_token_documents(spark, folder).collect(), key=lambda r: r.start)
    ids = {}
    for doc_id, text in ODD_ROWS:
        ids.setdefault(doc_id, []).append(np.array([*plain.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4"))
    assert [r.doc_id for r in found] == sorted((i for i, _ in ODD_ROWS), key=lambda i: (i is not None, i))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found) == sorted(
        (str(doc_id), len(x), zlib.crc32(x.tobytes())) for doc_id, rows in ids.items() for x in rows)
    # Access by key, also for one that no document has.
    shards = [TokenShard(folder, r.shard, r.dtype) for r in read_manifest(spark, folder).collect()]
    assert [x.tolist() for s in shards for x in s.get(3)] == [x.tolist() for x in ids[3]]
    assert not [x for s in shards for x in s.get(999)]


def test_empty_table(spark, scratch):
    write_token_files(documents(spark, ODD_ROWS).where("false"), f"file://{scratch}/none", tokenizer_path(TOKENIZER))
    assert read_token_documents(spark, f"file://{scratch}/none").count() == 0


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_words_in_use_are_encoded_once(name):
    encoder, plain, sent = PieceEncoder(Path(tokenizer_path(name)).read_text(), kept=400), Tokenizer.from_file(tokenizer_path(name)), []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder._tokenizer = Recorder()
    marks = ["#", "\n", "\t", "\x1c", "\xa0", "'s ", "...\n", "# #", " <|", "é", "\u0301 ", "7", "  "]
    for i in range(200):
        text = f"The Overcoat {prose(i, 30)}{marks[i % len(marks)]}{prose(1000 + i, 5)}"
        assert encoder.encode(text) == np.array(plain.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text
    assert sum(text.count(" Overcoat") for text in sent) == 1
