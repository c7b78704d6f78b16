"""Allow and block rules for web addresses, found by their rarest word.

A rule is a pattern over the host and path of an address, such as ``com/fr/``,
which holds for com and all its subdomains where the path begins with /fr/.  A pattern that
begins with ``/`` may start anywhere in the path, with ``//`` at the host.  ``*`` stands
for any characters but ``/``, and ``^`` for the beginning or end of a word.  An index has each rule under that whole word of its pattern which
the fewest addresses hold, so that an address fetches the few rules that could fit,
and only their regular expressions run.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
TOKEN = re.compile(r"[a-z0-9]+")
#: Words in the names of hosts that serve adverts, counters, spam, betting, sham
#: medicine or adult pages, and folders with the same.
HOST_WORDS = (
    "ad", "ads", "adserver", "adult", "banners", "bet", "bets", "betting", "casino", "clickbait", "doubleclick", "escort",
    "gambling", "jackpot", "lottery", "pills", "poker", "popunder", "porn", "slots", "spam", "tracker", "viagra",
    "warez", "xxx",
)
FOLDERS = ("/ads/", "/adserver/", "/banners/", "/casino/", "/cgi-bin/", "/popunder/", "/porn/", "/tracking/", "/xxx/")
DEFAULT_BLOCKS = (*(f"//*^{word}^" for word in HOST_WORDS), *FOLDERS)
#: Rules are sent to every task; more are refused.
MOST_RULES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A pattern and what happens to addresses that it fits.  The longest fitting
    rule of the strongest ``rank`` decides; of equally long ones, one that blocks."""

    pattern: str
    verdict: str = BLOCK
    rank: int = 0

    @property
    def regex(self) -> str:
        text = re.escape(self.pattern).replace(r"\*", "[^/]*").replace(r"\^", r"\b")
        if self.pattern.startswith("//"):
            return r"\A" + text
        return (r"(?s)\A//.*?" if self.pattern.startswith("/") else r"\A//(?:[^/]*\.)?") + text

    def tokens(self) -> list[str]:
        """Words that every fitting address holds as a whole."""
        text = self.pattern.lower() if self.pattern.startswith("/") else f"/{self.pattern.lower()}"
        inside = [m for m in TOKEN.finditer(text) if m.end() < len(text)]
        return [m[0] for m in inside if "*" not in (text[m.start() - 1], text[m.end()])]


@dataclass
class RuleIndex:
    """Rules by their rarest word, those without a whole word apart."""

    by_token: dict[str, list[tuple[re.Pattern, Rule]]] = field(default_factory=dict)
    others: list[tuple[re.Pattern, Rule]] = field(default_factory=list)

    @classmethod
    def build(cls, rules: list[Rule], frequency: dict[str, int]) -> RuleIndex:
        index = cls()
        for rule in rules:
            entry = re.compile(rule.regex), rule
            words = rule.tokens()
            if words:
                index.by_token.setdefault(min(words, key=lambda w: (frequency.get(w, 0), w)), []).append(entry)
            else:
                index.others.append(entry)
        return index

    def decide(self, host: str, path: str) -> Rule | None:
        address = f"//{host}{path}"
        fitting = [
            rule
            for entries in (self.others, *(self.by_token.get(t, ()) for t in set(TOKEN.findall(address.lower()))))
            for regex, rule in entries
            if regex.search(address)
        ]
        return max(fitting, key=lambda r: (r.rank, len(r.pattern), r.verdict == BLOCK, r.pattern), default=None)


def read_rules(spark: SparkSession, path: str, verdict: str = BLOCK) -> list[Rule]:
    """Rules from text files with a pattern a line; empty lines and those that begin with
    ``#`` are left out."""
    lines = spark.read.text(path).select(F.trim("value").alias("value")).where("value != '' and value not like '#%'")
    found = [r.value for r in lines.distinct().limit(MOST_RULES + 1).collect()]
    if len(found) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules in {path}")
    return [Rule(pattern, verdict) for pattern in sorted(found)]


def token_frequency(addresses: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """How many rows of ``addresses(host, path)`` hold each word of the rules."""
    wanted = {t for rule in rules for t in rule.tokens()}
    shared = addresses.sparkSession.sparkContext.broadcast(wanted)

    def found(batches):
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            tokens = [t for host, path in rows for t in shared.value & set(TOKEN.findall(f"{host}{path}".lower()))]
            yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.string())], ["token"])

    return {r["token"]: r["count"] for r in addresses.mapInArrow(found, "token string").groupBy("token").count().collect()}


def with_host_and_path(pages: DataFrame, url_col: str) -> DataFrame:
    """Add ``host``, in lower case, and ``path``, both empty without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return pages.withColumn("host", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).withColumn("path", path)


def filter_urls(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", blocks=DEFAULT_BLOCKS
) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rule`` is the pattern among ``rules`` that decides.  Where none fits, it is
    null and the general patterns ``blocks`` decide; what fits neither is allowed,
    and so are null addresses and those without a host.
    """
    rules = [Rule(r.pattern, r.verdict, 1) for r in rules] + [Rule(p) for p in blocks]
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    addresses = with_host_and_path(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url")
    addresses = addresses.select("id", "host", "path")
    frequency = token_frequency(addresses.select("host", "path"), rules)
    shared = addresses.sparkSession.sparkContext.broadcast((rules, frequency))

    def run(batches):
        index = RuleIndex.build(*shared.value)
        for batch in batches:
            found = [index.decide(h, p) for h, p in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            names = pa.array([r.pattern if r and r.rank else None for r in found], pa.string())
            verdicts = pa.array([r.verdict if r else ALLOW for r in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, verdicts], ["id", "host", "path", "rule", "verdict"])

    kind = addresses.schema["id"].dataType.simpleString()
    decided = addresses.mapInArrow(run, f"id {kind}, host string, path string, rule string, verdict string")
    return decided.withColumnRenamed("id", id_col)
