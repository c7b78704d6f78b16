import random

import numpy as np
import pytest

from paylens.llm import periods
from paylens.llm.periods import CommonPrefixes, collapse_repeats
from tests.llm.rows import documents, odd_texts, sentence


def plain_runs(words):
    """Every stretch of every period, found word by word."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts(draw):
    """Made-up texts over few or many words, with periodic stretches put in."""
    for _ in range(150):
        n, kinds = draw.choice([0, 5, 30, 100, 500]), draw.choice([1, 2, 3, 40])
        words = [f"w{draw.randrange(kinds)}" for _ in range(n)]
        for _ in range(draw.randint(0, 3) if n else 0):
            first, end = sorted(draw.sample(range(n + 1), 2))
            period = draw.randint(1, max(1, (end - first) // 3))
            for i in range(first, end):
                words[i] = words[first + (i - first) % period]
        yield words


@pytest.mark.parametrize("long_run", [periods.LONG_RUN, 24])
def test_runs_equal_a_plain_search(long_run, monkeypatch):
    monkeypatch.setattr(periods, "LONG_RUN", long_run)
    monkeypatch.setattr(periods, "AT_ONCE", 50)
    for words in periodic_texts(random.Random(long_run)):
        codes = np.array([int(w[1:]) + 1 for w in words], np.uint64)
        start, end, period = periods.repeated_stretches(codes, len(codes))
        assert list(zip(start, end - start, period)) == plain_runs(words)


def test_common_prefixes_of_any_two_places():
    draw = np.random.default_rng(3)
    words = np.tile(draw.integers(0, 3, 70, np.uint64), 9)
    words[[100, 333]] = 7
    a, b = draw.integers(0, len(words), (2, 3000))
    a, b = a[a != b], b[a != b]
    for x, y, n in zip(a, b, CommonPrefixes(words).length(a, b)):
        size = len(words) - max(x, y)
        differs = np.flatnonzero(words[x : x + size] != words[y : y + size])
        assert n == (differs[0] if len(differs) else size)


def test_repeats_are_collapsed(spark):
    draw = random.Random(5)
    texts = odd_texts() + [sentence(draw, "aa", 9) + "\n" + "one, two\n" * 12 + "end", "la " * 24, "la " * 23]
    found = {r.doc_id: r for r in collapse_repeats(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [tuple(r) for r in found[i].runs]
        assert runs == plain_runs(words[:3000]) or i == 9
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert (found[i].text or "").split() == [w for k, w in enumerate(words) if k not in dropped]
        assert runs or found[i].text == text
    assert found[len(texts) - 3].text.endswith("one, two\nend") and found[len(texts) - 2].text == "la "
    assert collapse_repeats(documents(spark, texts).where("false")).count() == 0
