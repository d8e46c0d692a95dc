import glob
import random
import zlib

import numpy as np
import zstandard
from tokenizers import Tokenizer

from kurate.llm import token_files, token_lengths, tokenization

TEXTS = ["one two three", None, "", "<|endoftext|> again", "é" * 30_000, "one two three", "x"]


def test_files_hold_every_document_in_order(spark, documents, empty_documents, byte_vocabulary, tmp_path):
    library = Tokenizer.from_file(byte_vocabulary)
    docs = documents(TEXTS).union(documents(["same id"], first_id=3))
    files = token_files.write_token_files(docs, str(tmp_path / "tokens"), "byte_bpe_50k.json", n_files=3)
    rows = token_files.read_token_files(files).orderBy("start").collect()
    expected = {(r.doc_id, tuple(library.encode(r.text or "", add_special_tokens=False).ids + [0])) for r in docs.collect()}
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in docs.collect())
    assert [r.start for r in rows] == (np.cumsum([r.n_tokens for r in rows]) - [r.n_tokens for r in rows]).tolist()
    checks = {(i, len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for i, t in expected}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32 & 0xFFFFFFFF) for r in rows} == checks
    for file in files.collect():
        reader = token_files.Reader(file.path)
        whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(file.path, "rb"), read_across_frames=True).readall() for _ in [0])
        assert whole == b"".join(reader.content(i) for i in range(file.n_docs))
        assert all((i, tuple(np.frombuffer(c, "<u4").tolist())) in expected for i in set(reader.ids.tolist()) for c in reader.find(i))
    assert len(glob.glob(str(tmp_path / "tokens" / "*.zst"))) == files.count()
    assert token_files.read_token_files(token_files.write_token_files(empty_documents, str(tmp_path / "none"), "byte_bpe_50k.json")).count() == 0


def test_length_table_answers_every_limit(spark, documents, empty_documents):
    lengths = [0, 3, 3, 5, 2000, 5000, 5000]
    rows = token_lengths.length_table(spark.createDataFrame([(n,) for n in lengths], "length long")).collect()
    assert sorted(r.length for r in rows) == sorted(set(lengths))
    for r in rows:
        assert r.n_docs == lengths.count(r.length)
        assert r.docs_from == sum(n >= r.length for n in lengths)
        assert r.tokens_from == sum(n for n in lengths if n >= r.length)
        assert abs(r.share_within - sum(n <= r.length for n in lengths) / len(lengths)) < 1e-12
        assert r.tokens_if_cut == sum(min(n, r.length) for n in lengths)
    assert token_lengths.length_table(empty_documents.selectExpr("doc_id AS length")).count() == 0
    counted = token_lengths.with_length(documents(["x", None]), "byte_bpe_50k.json").orderBy("doc_id").collect()
    assert [r.length for r in counted] == [1, 0]


def test_remembered_parts_give_the_ids_of_whole_texts(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "SLICE", 7)
    monkeypatch.setattr(tokenization, "REMEMBERED", 20)
    library = Tokenizer.from_file(byte_vocabulary)
    texts = ["a  b", " a b ", "a \n b\n c\n\n d", "x<|endoftext|> y <|endoftext|>z", "it's 'll 12 ab3 !? é", "\t a", "a 　b", "é" * 300]
    pieces = [" ", "  ", "\n", "\t", "a", "it's", "'ll", "'S", "ß", "12", "½", ",", "...", "’", "é", "日本", "\u00a0", "\x1c", "<|endoftext|>"]
    chance = random.Random(3)
    for kinds in (pieces[:15], pieces):  # made-up texts, with and without unusual characters
        texts += ["".join(chance.choices(kinds, k=chance.randint(0, 25))) for _ in range(1000)]
    encoder = tokenization.LibraryEncoder(byte_vocabulary)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == expected
