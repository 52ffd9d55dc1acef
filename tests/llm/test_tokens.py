import collections
import os
import random
import unicodedata
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm.packing import pack_documents
from kestrel.llm.token_files import TokenFile, pack_ids, read_token_files, unpack_ids, write_token_files
from kestrel.llm.tokenizing import RankEncoder, TextEncoder, WordEndEncoder, text_encoder

FOLDER = os.environ["TOKENIZER_DIR"]


def texts():
    rng = random.Random(4)
    signs = "aaeioust  ÉßñΣς'’.,\n\t 019\x1c\x85é̈️​<|>中字😀"
    fixed = ["", " ", "  two  spaces ", "a\n b", "it's ΟΔΟΣ. <|endoftext|> <|startoftext|>x", "x" * 5000, "long text \n" * 900]
    return fixed + ["".join(rng.choices(signs, k=rng.randint(1, 150))) for _ in range(500)]


def library(name):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_like_whole_texts(name):
    with open(os.path.join(FOLDER, name)) as file:
        encoder = TextEncoder(file.read())
    whole = library(name)
    for text in texts():
        assert encoder.encode(text).tolist() == whole(text), repr(text)


def test_ranks_encode_like_the_tokenizer():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as file:
        encoder = text_encoder(file.read())
    assert isinstance(encoder, RankEncoder)
    whole = library("byte_bpe_50k.json")
    characters = [chr(code) for code in range(0x30000) if not 0xD800 <= code < 0xF900]
    every = [f"a{c}b 1{c}1 .{c}. {c} {c}{c}x" for c in characters]
    long_runs = [" " * 1_000_000 + "a", "x" * 100_000, " \n" * 100_000, "." * 100_000 + " b"]
    for text in texts() + ["".join(every[i:i + 500]) for i in range(0, len(every), 500)] + long_runs:
        assert encoder.encode(text).tolist() == whole(text), repr(text[:100])


def test_word_ends_encode_like_the_tokenizer(monkeypatch):
    with open(os.path.join(FOLDER, "word_bpe_49k.json")) as file:
        encoder = text_encoder(file.read())
    assert isinstance(encoder, WordEndEncoder)
    whole = library("word_bpe_49k.json")
    signs = ["'", "'", "'", *"stmdrevlLSTaéß1２½.,-’ \n\t", "  ", "ſ", "K", "漢", "ा", "😀", "\ufe0f"]
    rng = random.Random(8)
    mixed = ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(3000)]
    characters = [chr(code) for code in range(0x30000) if not 0xD800 <= code < 0xF900]
    characters.sort(key=lambda c: unicodedata.category(c)[0] in "MC" or len(c.lower()) > 1 or not unicodedata.is_normalized("NFC", c))
    every = [f"a{c}b 1{c}1 .{c}. {c} {c}{c}x '{c} {c}'s" for c in characters]
    long_runs = [" " * 1_000_000 + "a", "x" * 100_000, " \n" * 100_000, "." * 100_000 + " b"]
    for text in texts() + mixed + ["".join(every[i:i + 500]) for i in range(0, len(every), 500)] + long_runs:
        assert encoder.encode(text).tolist() == whole(text), repr(text[:100])
    monkeypatch.setattr(encoder.pieces, "encode", None)  # texts that are normalised already don't need it
    for text in ["It's 2 o'clock, they'll say: \"ÄÖÜ\"…", "Привет, мир! 漢字 😀\ufe0f", "", " \n "]:
        assert encoder.encode(text).tolist() == whole(text)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64)
    data = pack_ids(ids, bits)
    assert len(data) == 16 * 8 * bits and (unpack_ids(data, bits)[:1000] == ids).all()


def test_token_files(spark, tmp_path):
    rows = [(i * 3 % 1009, text) for i, text in enumerate(texts())] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    files = write_token_files(docs, str(tmp_path / "out"), path, end_id=2)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    encode, start = library("word_bpe_49k.json"), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0])), strict=True):
        ids = np.array([*encode(text), 2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    file = TokenFile(files.orderBy("part").first().file)
    everything = file.ids(0, file.n_ids)
    assert (file.ids(4000, 4200) == everything[4000:4200]).all() and file.bits == 16
    assert read_token_files(write_token_files(docs.limit(0), str(tmp_path / "none"), path, 2)).collect() == []


def test_token_files_are_read_block_by_block_once(spark, tmp_path, monkeypatch):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat(concat('word ', id, ' '), 1 + id % 97) text").coalesce(1)
    files = write_token_files(docs, str(tmp_path / "out"), os.path.join(FOLDER, "word_bpe_49k.json"), end_id=2)
    file = TokenFile(files.orderBy(files.n_ids.desc()).first().file)
    everything, read, ids = file.ids(0, file.n_ids), [], TokenFile.ids
    monkeypatch.setattr(TokenFile, "ids", lambda self, start, stop: read.append(stop - start) or ids(self, start, stop))
    parts = list(file.documents())
    assert [start for _, start, _ in parts] == [0, *file.ends[:-1].tolist()]
    assert (np.concatenate([part for _, _, part in parts]) == everything).all()
    assert len(read) <= 1 + file.n_ids // (32 * file.block) and sum(read) < 1.2 * file.n_ids


def test_packing(spark):
    rows = [(i, text) for i, text in enumerate(texts())] + [(None, None), (7, "same id")]
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    encode, sequences, documents = library("byte_bpe_50k.json"), collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        sequences[p.sequence_id].append((p.offset, p.length))
        if p.doc_id not in (None, 7):
            documents[p.doc_id].append((p.start, p.ids, p.doc_tokens))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end and length > 0
            end += length
        assert end == 2048 or end & (end - 1) == 0
    for doc_id, text in rows[:-2]:
        if doc_id != 7:
            ids = np.frombuffer(b"".join(p[1] for p in sorted(documents[doc_id])), "<u4").tolist()
            assert ids == [*encode(text), 1] and {p[2] for p in documents[doc_id]} == {len(ids)}
