import os
import random

from tokenizers import Tokenizer

from paylens.llm.byte_pairs import VOCABULARY_FILE, count_tokens, counter, read_vocabulary
from tests.llm.rows import documents, odd_texts


def library_counts(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_library(spark):
    draw = random.Random(1)
    pool = "aaab  \n\t'sst 'llre.,!?12 9éñ日本🙂\x1c\x85   the ing"
    texts = odd_texts() + ["".join(draw.choices(pool, k=draw.randint(0, 60))) for _ in range(500)]
    texts += ["a<|endoftext|> b<|endoftext|><|endoftext|>", "a" * 5001, "".join(draw.choices("acgt", k=4000)), "ab" * 3000]
    found = {r.doc_id: r for r in count_tokens(documents(spark, texts)).collect()}
    assert [found[i].n_tokens for i in range(len(texts))] == library_counts(texts)
    assert [found[i].n_bytes for i in range(len(texts))] == [len((t or "").encode()) for t in texts]
    assert count_tokens(documents(spark, texts).where("false")).count() == 0


def test_every_character():
    """Each with neighbours that show where the pattern splits."""
    letters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    texts = [f"a{c} b{c}{c}7 {c}x" for c in letters]
    tokens = counter(read_vocabulary())
    for at in range(0, len(texts), 10_000):
        assert tokens.count(texts[at : at + 10_000]) == library_counts(texts[at : at + 10_000])
