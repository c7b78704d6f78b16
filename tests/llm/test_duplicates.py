import itertools
import re

import pytest

from paylens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from paylens.llm.passages import remove_repeated_passages
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts, size):
    """Smallest reachable document by comparing all pairs."""
    sets = [shingles(t, size) for t in texts]
    label = list(range(len(texts)))
    links = [(a, b) for a, b in itertools.combinations(label, 2) if 100 * len(sets[a] & sets[b]) >= 80 * max(1, len(sets[a] | sets[b]))]
    for _ in texts:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label, [len(s) for s in sets]


@pytest.fixture(scope="module")
def chained():
    """A chain of texts each a little different from the one before."""
    import random

    draw = random.Random(8)
    words = sentence(draw, "aa", 120).split()
    out = []
    for _ in range(40):
        words[draw.randrange(len(words))] = sentence(draw, "bb", 1)
        out.append(" ".join(words))
    return out


def test_groups_equal_those_of_all_pairs(spark, chained):
    texts = odd_texts() + chained
    label, sizes = components(texts, 5)
    found = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i in range(len(texts)):
        assert (found[i].component_id, found[i].n_shingles, found[i].kept) == (label[i], sizes[i], label[i] == i)


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_texts())
    kept = drop_near_duplicates(docs)
    label, _ = components(odd_texts(), 5)
    assert kept.columns and set(kept.columns) == set(docs.columns)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(label))


def without_passages(texts, size):
    seen, out = {}, []
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        runs = [tuple(words[j : j + size]) for j in range(len(words) - size + 1)]
        gone = {j + k for j, run in enumerate(runs) if seen.get(run, i) < i for k in range(size)}
        for run in runs:
            seen.setdefault(run, i)
        out.append([w for j, w in enumerate(words) if j not in gone])
    return out


def test_passages_equal_those_of_a_scan(spark, chained):
    texts = odd_texts() + chained + ["word " * 120 + chained[0] + " word" * 99 + " " + chained[0]]
    found = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    expected = without_passages(texts, 50)
    assert any(r.n_removed for r in found.values())
    for i, (text, words) in enumerate(zip(texts, expected)):
        assert WORD.findall(found[i].text or "") == words
        assert found[i].n_words - found[i].n_removed == len(words)
        assert found[i].n_removed or found[i].text == text


def test_empty_table(spark):
    docs = documents(spark, ["x"]).where("false")
    assert near_duplicate_groups(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0
