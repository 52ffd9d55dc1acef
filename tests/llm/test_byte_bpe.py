import hashlib
import os
import random

import tiktoken

from kestrel.llm.byte_bpe import ByteBpe, encode_documents, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
#: The vocabulary's published split pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def samples():
    rng = random.Random(3)
    signs = "aaeiou bcdst  éßñ'’.,\n\t 01９٣ÀΣ中文字😀́   \x1c\x1f\x85\0​<|>_-"
    yield from ("", " ", "   x", "it's they'LL", "<|endoftext|>", "a" * 3000, "1" * 200, "Ünïcödé " * 50, "\r\n\r\n  \n x")
    for _ in range(400):
        yield "".join(rng.choices(signs, k=rng.randint(1, 120)))


def test_equals_the_published_encoder():
    with open(PATH) as file:
        ranks = read_ranks(file.read())
    coder = ByteBpe(ranks)
    expected = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in samples():
        ids = coder.encode(text)
        assert ids == expected.encode_ordinary(text), repr(text)
        assert coder.decode(ids) == text.encode()


def test_table(spark):
    docs = spark.createDataFrame([(1, "two words", "x"), (None, None, "y"), (1, "", None)], "doc_id long, text string, ids string")
    rows = encode_documents(docs, PATH).collect()
    assert [r.n_tokens for r in rows] == [len(r.ids) for r in rows] and rows[0].text == "two words"
    assert rows[0].decoded_sha256 == hashlib.sha256(b"two words").hexdigest()
    assert rows[1].ids == [] and rows[1].text is None
    assert encode_documents(docs.limit(0), PATH).collect() == []
