"""Small documents made up for the tests, among them odd ones."""

import random

SYLLABLES = {"aa": "tha ing ero nd wha ston", "bb": "ción ado ñez que lla ría"}


def sentence(draw: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(words))


def documents(spark, texts, extra=None):
    """A table of texts with ids from 0 on, a language and a source; the columns
    named like those that operators add must not disturb them."""
    rows = [(i, t, None, f"s{i % 3}" if i % 7 else None, len(t or ""), -1.0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score double, node string")


def odd_texts():
    draw = random.Random(4)
    base = sentence(draw, "aa", 90)
    long = sentence(draw, "bb", 20000)
    return [
        base, base, None, "", " \n\t ", "one", "One", base.replace("tha", "THA"), base + " more words here", long,
        sentence(draw, "aa", 30) + "\n" + base, "a b c", "a b c d", "word " * 300, "word " * 200 + "end", "▁ é 日本 🙂  two\r\nlines\n",
        *(sentence(draw, lang, 60) for lang in ("aa", "bb") for _ in range(6)),
    ]
