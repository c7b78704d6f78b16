import random

import pytest

from paylens.llm.tokens import PieceEncoder, decode_ids, encode_texts, read_model
from tests.llm.rows import documents, odd_texts

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def pieces():
    return PieceEncoder(read_model())


def test_ids_equal_those_of_the_library(pieces):
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    draw = random.Random(2)
    signs = "ab eé\n\t  ①日本語🙂xthing----====....\r;)("
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 300))) for _ in range(500)]
    texts += ["thequickbrownfox" * 3000, "-" * 1000, " " * 999, *(t for t in odd_texts() if t and "▁" not in t)]
    for text in texts:
        assert pieces.encode(text).tolist() == library.encode(text)
        assert pieces.decode(pieces.encode(text)) == text


def test_the_space_sign_comes_back(pieces):
    assert pieces.decode(pieces.encode("a▁b ▁")) == "a▁b ▁"


def test_tables_come_back(spark):
    docs = documents(spark, odd_texts())
    encoded = encode_texts(docs, ids_col="node")  # replaces a column of that name
    assert encoded.columns[:-1] == [c for c in docs.columns if c != "node"]
    back = {r.doc_id: r.text for r in decode_ids(encoded, "node").collect()}
    assert back == {i: t or "" for i, t in enumerate(odd_texts())}
    assert encode_texts(docs.where("false")).count() == 0
