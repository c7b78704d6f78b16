"""Token counts of texts in a public byte-level BPE vocabulary.

Texts are split into words by the vocabulary's pattern.  The words that aren't known yet
are held together as one array of symbols, first one for each byte.  In every step each
word merges its pair of the lowest rank, wherever it holds it, until no word has a pair
left that the vocabulary merges.  What remains of a word are its tokens.

Where no token holds two neighbouring bytes, every word is cut beforehand, so that long
words take few steps as well.  The counts of frequent words are remembered.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies of this kind split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED_WORDS = 200_000
NO_RANK = np.iinfo(np.int64).max


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file ``path``, or that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it is
    printable, the others are numbered from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenCounter(dict):
    """Counts tokens.  As a dictionary, it holds the counts of known words."""

    def __init__(self, vocabulary: str):
        import regex

        content = json.loads(vocabulary)
        ids, merges = content["model"]["vocab"], content["model"]["merges"]
        letters = byte_letters()
        self.symbols = np.array([ids[c] for c in letters])
        self.n = len(ids)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([ids[a] * self.n + ids[b] for a, b in pairs])
        self.ranks = np.argsort(keys)
        self.pairs = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs])
        byte_of = {c: b for b, c in enumerate(letters)}
        self.joined = np.zeros((256, 256), bool)  # neighbours that some token holds
        for a, b in {pair for token in ids for pair in zip(token, token[1:])}:
            self.joined[byte_of.get(a, 0), byte_of.get(b, 0)] = True
        self.words = regex.compile(WORDS)
        special = [regex.escape(t["content"]) for t in content["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def pair_ranks(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Rank of the pair that begins at each symbol; ``ends`` marks last symbols."""
        pairs = symbols[:-1] * self.n + symbols[1:]
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        out = np.full(len(symbols), NO_RANK)
        out[:-1] = np.where((self.pairs[at] == pairs) & ~ends[:-1], self.ranks[at], NO_RANK)
        return out

    def count_words(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, which must not be empty."""
        encoded = [w.encode() for w in words]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        last = np.cumsum([len(w) for w in encoded]) - 1
        owner = np.repeat(np.arange(len(words)), np.diff(last, prepend=-1))
        ends = np.append(~self.joined[data[:-1], data[1:]], True)
        ends[last] = True
        symbols, counts = self.symbols[data], np.zeros(len(words), np.int64)
        while len(symbols):
            rank = self.pair_ranks(symbols, ends)
            starts = np.concatenate(([0], np.flatnonzero(ends)[:-1] + 1))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(rank, starts)
            done = np.repeat(lowest == NO_RANK, sizes)
            np.add.at(counts, owner[done], 1)
            merge = (rank == np.repeat(lowest, sizes)) & ~done
            at = np.flatnonzero(merge)
            first = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # of pairs that overlap, as in "aaa", every other one
            at = at[(np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            ends[at] = ends[at + 1]
            keep = ~done
            keep[at + 1] = False
            symbols, ends, owner = symbols[keep], ends[keep], owner[keep]
        return counts

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each text; a special token inside a text is one."""
        found, specials = [], []
        for text in texts:
            parts = self.special.split(text or "") if self.special else [text or ""]
            specials.append(len(parts) - 1)
            found.append([w for part in parts for w in self.words.findall(part)])
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = list(set().union(*found) - self.keys())
        self.update(zip(new, self.count_words(new).tolist()))
        counts = [sum(map(self.__getitem__, words)) + n for words, n in zip(found, specials)]
        for word in new:
            if len(word) > 64:
                del self[word]
        return counts


@lru_cache(1)
def counter(vocabulary: str) -> TokenCounter:
    """One counter for each Python process, which keeps what it remembers."""
    return TokenCounter(vocabulary)


def count_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary_path: str | None = None
) -> DataFrame:
    """``(id, n_bytes, n_tokens)`` for every row of ``docs``: the text's length in UTF-8
    and its tokens, without any that mark its beginning or end.

    Special tokens that stand inside a text count as one each.  Null and empty texts have
    no tokens.  Repeated rows stay, other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches):
        tokens = counter(shared.value)
        for batch in batches:
            for row, end, _, bounds in slices(batch.column(1)):
                counts = tokens.count(batch.column(1)[row:end].to_pylist())
                columns = [batch.column(0)[row:end], pa.array(np.diff(bounds)), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return found.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").toDF(id_col, "n_bytes", "n_tokens")
