import random
import re
from collections import Counter

from pyspark.sql import functions as F

from paylens.llm.fertility import judge_texts
from paylens.llm.urls import ALLOW, DEFAULT_BLOCKS, Rule, filter_urls, read_rules
from tests.llm.rows import documents, odd_texts, sentence


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_word_counts_and_verdicts(spark):
    texts = odd_texts() + ["same line\nsame line\n same line\n\n#a b#", "<&> " * 60]
    found = {r.doc_id: r for r in judge_texts(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert found[0].kept


def prose(draw, lang, words):
    """Made-up text in which, as in real prose, few words are frequent and most are rare."""
    known = list(dict.fromkeys(sentence(draw, lang, 20000).split()))
    known += [a + b for a, b in zip(known, draw.sample(known, len(known)))]
    known += [a + b for a in known[:100] for b in known[-100:]]
    draw.shuffle(known)
    return " ".join(draw.choices(known, [1 / (i + 20) for i in range(len(known))], k=words))


def test_length_alone_rejects_no_text(spark):
    draw = random.Random(6)
    texts = [prose(draw, "aa", n) for n in [150, 200, 250, 300] * 15 + [50_000, 100_000]]
    found = judge_texts(documents(spark, texts)).where("n_words >= 50000").collect()
    assert len(found) == 2 and all(r.kept for r in found)


def test_texts_without_a_language_may_fit_any(spark):
    draw = random.Random(8)
    langs = ["aa"] * 40 + ["bb"] * 20 + ["aa"] * 40 + ["bb"] * 5
    docs = documents(spark, [prose(draw, lang, 200) for lang in langs])
    named = F.when(F.col("doc_id") < 40, "aa").when(F.col("doc_id") < 60, "bb")
    assert judge_texts(docs.withColumn("lang", named)).where("lang is null and kept").count() == 45


def test_scripts_outside_the_vocabulary(spark):
    draw = random.Random(9)
    texts = [prose(draw, "aa", 200) for _ in range(40)]
    rare = [text.translate({c: 0x1200 + 8 * (c - 97) for c in range(97, 123)}) for text in texts[:20]]
    mixed = " ".join(a if i % 2 else b for i, (a, b) in enumerate(zip(texts[0].split(), rare[1].split())))
    docs = documents(spark, texts + rare + [mixed])
    lang = F.when(F.col("doc_id").between(40, 59), "rare").otherwise("aa")
    found = {r.doc_id: r for r in judge_texts(docs.withColumn("lang", lang)).collect()}
    assert all(found[i].kept for i in range(60)) and found[40].byte_share > 0.5
    assert not found[60].kept


def test_addresses(spark):
    rules = [Rule("org/", ALLOW), Rule("example.org/es/"), Rule("example.org/en/1")]
    cases = {
        "https://WWW.Example.org/es/9?x": ("www.example.org", "/es/9", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/21#top": ("example.org", "/en/21", "org/", "allow"),
        "http://notexample.org": ("notexample.org", "", None, "allow"),
        "http://best-casino.net/a": ("best-casino.net", "/a", None, "block"),
        "http://casinova.net/ads/x.gif": ("casinova.net", "/ads/x.gif", None, "block"),
        "http://casinova.net/leads/": ("casinova.net", "/leads/", None, "allow"),
        "https://web.archive.net/web/https://example.org/es/1": ("web.archive.net", "/web/https://example.org/es/1", None, "allow"),
        "https://news.net/http://best-casino.net/a": ("news.net", "/http://best-casino.net/a", None, "allow"),
        "http://sex-education.ac.uk/": ("sex-education.ac.uk", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, rules).collect()}
    assert found == dict(enumerate(cases.values()))


def test_index_decides_like_all_rules(spark):
    """Addresses made up of rule words, judged by trying every rule."""
    draw = random.Random(2)
    words = ["ads", "casino", "news", "com", "org", "free-bets", "x", "Porn", "tracking"]
    url = lambda: f"http://{'.'.join(draw.choices(words, k=draw.randint(1, 4)))}/{'/'.join(draw.choices(words, k=draw.randint(0, 4)))}"
    urls = [url() for _ in range(400)]
    site = [Rule("com/ads/", ALLOW), Rule("org/"), Rule("news.com/", ALLOW), Rule("com/x")]
    ranked = [Rule(r.pattern, r.verdict, 1) for r in site] + [Rule(p) for p in DEFAULT_BLOCKS]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = set()
    for r in filter_urls(pages, site).collect():
        fitting = [x for x in ranked if re.match(x.regex, f"//{r.host}{r.path}")]
        best = max(fitting, key=lambda x: (x.rank, len(x.pattern), x.verdict == "block"), default=None)
        assert r.verdict == (best.verdict if best else ALLOW) and r.rule == (best.pattern if best and best.rank else None)
        verdicts.add((r.verdict, r.rule))
    assert len(verdicts) > 4
    assert filter_urls(pages.where("false"), site).count() == 0


def test_rules_from_a_file(spark, tmp_path):
    (tmp_path / "rules.txt").write_text("# sites\nexample.com/\n\n  example.com/\n/old/\n")
    assert read_rules(spark, str(tmp_path / "rules.txt")) == [Rule("/old/"), Rule("example.com/")]
