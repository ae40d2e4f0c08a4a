import os
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from isoforge.llm import byte_bpe, packing, token_files, vocab_chunks
from isoforge.session import run_dir
from tests.llm.texts import SCHEMA, corpus, frame

# Ways to write words, marks and white space that split patterns treat apart.
TRICKY = ["it's 'tis don't!! <|endoftext|>", "  x  y  z\n\n q", "KK ≮ ≯ Å", "a,b.c-d_e 12 3", "CAN'T 'S ab'cd \t", "中文 字 ١٢", "J\u030c xH\u0331 T\u0308a W\u030a Y\u030aZ"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rows():
    return [*corpus(), *enumerate(TRICKY, 1000)]


def library_ids(name: str, end: int) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(file(name))
    tokenizer.encode_special_tokens = True
    return {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end], "<u4") for i, t in rows()}


def test_packing_places_every_token_once(spark):
    want = library_ids("word_bpe_49k.json", 1)
    got = packing.pack_documents(frame(spark, rows()), file("word_bpe_49k.json"), capacity=300).collect()
    free = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == free[r["sequence_id"]]
        free[r["sequence_id"]] += r["length"]
        part = want[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert (len(part), zlib.crc32(part.tobytes())) == (r["length"], r["ids_crc32"])
    total = sum(map(len, want.values()))
    assert sum(free.values()) == total and max(free.values()) <= 300
    assert len(free) <= -(-total // 300) + 1


def test_plan_is_best_fit():
    plan = packing.best_fit_plan({6: 2, 5: 1, 4: 3, 1: 1}, 10)
    assert sum(n for _, _, n, *_ in plan) == 7
    assert 1 + max(first + (n - 1) // per for _, _, n, per, first, _ in plan) == 3


def test_token_files_read_back_in_order(spark):
    want = library_ids("byte_bpe_50k.json", 0)
    path = run_dir(spark, "token-files")
    token_files.write_token_files(frame(spark, rows()[::-1]), path, file("byte_bpe_50k.json"))
    start = 0
    for r in sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r["doc_id"]):
        ids = want.pop(r["doc_id"])
        assert (r["start"], r["n_tokens"], bytes(r["ids"])) == (start, len(ids), ids.tobytes())
        start += len(ids)
    assert not want


def test_numbers_of_all_lengths_survive_packing():
    values = np.array([0, 1, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack_numbers(*token_files.pack_numbers(values[:n]), n).tolist() == values[:n].tolist()


def test_blocks_are_ranked_by_frequency_without_sorting_their_ids(monkeypatch):
    ids = np.array([7, 49_999, 7, 0, 3, 3, 7, 0], np.uint32)
    monkeypatch.setattr(np, "unique", None)
    block = token_files.pack_block(ids)
    assert np.frombuffer(block[0], "<u4").tolist() == [7, 0, 3, 49_999]
    assert token_files.unpack_block(*block, len(ids)).tolist() == ids.tolist()


def test_chunked_byte_bpe_equals_the_library(spark):
    ranks = file("byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_ranks(ranks), special_tokens={})
    texts = dict(rows())
    for chunk, overlap in ((50_000, 2_000), (90, 40)):
        got = byte_bpe.decode_corpus(byte_bpe.encode_corpus(frame(spark, rows()), ranks, chunk=chunk, overlap=overlap), ranks).collect()
        assert len(got) == len(texts)
        for r in got:
            text = texts[r["doc_id"]] or ""
            assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
            assert bytes(r["decoded"]).decode() == text


def test_pieces_of_ordinary_texts_encode_like_the_whole():
    library = byte_bpe.load_encoding(file("byte_bpe_multi_50k.tiktoken"))
    cut = 0
    for _, text in [*rows(), (0, " ".join(t for t in TRICKY * 90)), (1, "\n \n\t" * 500), (2, "ab'cd'll " * 400)]:
        for chunk, overlap in ((60, 25), (500, 40), (4000, 200)):
            pieces = byte_bpe.stitched_pieces(text or "", chunk, overlap)
            assert "".join(pieces) == (text or "")
            assert [i for p in pieces for i in library.encode_ordinary(p)] == library.encode_ordinary(text or "")
            cut += len(pieces) > 1
    assert cut > 50


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    docs = frame(spark, [(None, "a b"), (None, None), (3, "c " * 60), (3, "c " * 60)])
    ranks, words, path = file("byte_bpe_multi_50k.tiktoken"), file("word_bpe_49k.json"), run_dir(spark, "token-files")
    assert byte_bpe.encode_corpus(docs, ranks, chunk=40, overlap=10).count() == 4
    assert packing.pack_documents(docs, words, capacity=1000).count() == 4
    token_files.write_token_files(docs, path, file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 4
    empty, path = spark.createDataFrame([], SCHEMA), run_dir(spark, "token-files")
    assert byte_bpe.encode_corpus(empty, ranks).count() == 0
    assert packing.pack_documents(empty, words).count() == 0
    token_files.write_token_files(empty, path, file("byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


def test_encoding_many_rows_takes_little_more_memory_than_their_ids(monkeypatch):
    monkeypatch.setattr(vocab_chunks, "BLOCK_BYTES", 100_000)
    encoder = vocab_chunks.ChunkEncoder(lambda chunks: [[len(c)] for c in chunks], vocab_chunks.cuts_at_space)
    texts = pa.array(["a bc def " * 100, None, ""] * 3000)
    tracemalloc.start()
    try:
        ids, ends = encoder.encode(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.diff(ends).tolist() == [600, 0, 0] * 3000
    assert ids.tolist() == [1, 1, 2, 1, 3, 1] * 300_000
    assert peak < 4 * ids.nbytes
