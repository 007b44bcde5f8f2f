import hashlib
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from courierflow.llm.bpe import encode_and_decode, round_trip_digests
from courierflow.llm.packing import packed_documents, packing_plan
from courierflow.llm.storage import scratch_dir
from courierflow.llm.token_files import TokenFile, read_token_files, write_token_files

# Made-up texts with odd spacing, special tokens as text, other scripts and very long words.
TEXTS = [
    None, "", " ", "a", "the cat's 12345 hats", "a  b \n c\t", "\n x", "ΑΣ Σ. İx", "<|endoftext|> a<|endoftext|>b", "日本 語́ é é",
    "x\x1cy \x85 z\xa0 w", "\x00 a", "ab" * 3000, "word " * 3000, "Zq!" * 50, "the the the",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 - 20, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, length int").repartition(3)


def expected(path, text, end=()):
    return [*Tokenizer.from_file(str(path)).encode(text or "", add_special_tokens=False).ids, *end]


def test_backtracking_equals_library(docs, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    got = {r.doc_id: r for r in encode_and_decode(docs, str(path)).collect()}
    digests = {r.doc_id: r for r in round_trip_digests(docs, str(path)).collect()}
    for i, text in enumerate(TEXTS):
        ids = expected(path, text)
        doc = i * 7 - 20
        assert got[doc].ids == ids and got[doc].decoded == (text or "")
        assert digests[doc].n_tokens == len(ids)
        assert digests[doc].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[doc].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packed_pieces_tile_documents_and_sequences(docs, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    rows = packed_documents(docs, str(path), 64, 2).collect()
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 64
    for i, text in enumerate(TEXTS):
        ids = np.array(expected(path, text, [2]), np.uint32)
        own = sorted(pieces[i * 7 - 20], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(ids) and len(own) == -(-len(ids) // 64)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length])


def test_plan_is_close_to_the_least_number_of_sequences():
    rng = random.Random(1)
    counts = {n: rng.randrange(200) for n in range(1, 1025)}
    runs = packing_plan(counts, 1024)
    fewest = max(sum(n * c for n, c in counts.items()) / 1024, sum(c for n, c in counts.items() if n > 512))
    assert max(r[2] for r in runs) <= 1.05 * fewest
    assert packing_plan({}, 10) == []


def test_files_give_back_every_id(spark, docs, tokenizer_dir):
    path = tokenizer_dir / "word_bpe_49k.json"
    files = write_token_files(docs, str(path), scratch_dir(spark, "tokens"), length=128)
    got = sorted(read_token_files(files).collect())
    start = 0
    for row, text in zip(got, TEXTS, strict=True):
        ids = np.array(expected(path, text, [2]), np.uint32)
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    ids, mask = TokenFile(files.orderBy("first_doc").first().path + ".arrow").sequence(0)
    assert len(ids) == len(mask) == 128 and not ids.flags.owndata


def test_empty_table(spark, docs, tokenizer_dir):
    none, path = docs.limit(0), str(tokenizer_dir / "byte_bpe_50k.json")
    assert round_trip_digests(none, path).collect() == packed_documents(none, path).collect() == []
    assert read_token_files(write_token_files(none, path, scratch_dir(spark, "tokens"))).collect() == []
