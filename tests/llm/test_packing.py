import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm.packing import END_ID, pack_documents, run_lengths, sequence_digests
from marketlens.llm.pieces import tokenizer_path

from .texts import ODD_ROWS, documents

TOKENIZER = "word_bpe_49k.json"


def test_run_lengths_add_up():
    for n in [*range(1, 40), 4095, 4096, 4097, 100_000]:
        lengths = run_lengths(n, 16)
        assert sum(lengths) == n and all(length in (1, 2, 4, 8, 16) for length in lengths)
        assert len({length for length in lengths if length < 16}) == sum(length < 16 for length in lengths)


def test_sequences_join_to_the_library_s_ids(spark):
    plain = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    packed = pack_documents(documents(spark, ODD_ROWS), tokenizer_path(TOKENIZER)).collect()
    assert len({r.sequence_id for r in packed}) == len(packed) and all(r.offset == 0 for r in packed)
    pieces = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id, r.doc_tokens, r.start].append(bytes(r.ids))
    for doc_id, text in ODD_ROWS:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4").tobytes()
        at = 0
        while at < len(ids):  # each row takes a piece of its own
            found = pieces[doc_id, len(ids) // 4, at // 4]
            piece = next(p for p in found if p == ids[at:at + len(p)])
            found.remove(piece)
            at += len(piece)
    assert not any(pieces.values())


def test_digests_and_empty_table(spark):
    packed = pack_documents(documents(spark, [(1, "river stone")]), tokenizer_path(TOKENIZER))
    assert [(zlib.crc32(r.ids), r.doc_id) for r in packed.collect()] == [(r.ids_crc32, r.doc_id) for r in sequence_digests(packed).collect()]
    assert pack_documents(documents(spark, ODD_ROWS).where("false"), tokenizer_path(TOKENIZER)).count() == 0
