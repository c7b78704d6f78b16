"""SentencePiece ids of texts, and texts of ids, with a public BPE vocabulary.

The encoder walks a text once from left to right, as Viterbi decoding does.
For each position it keeps a back pointer: the piece that ends there when the
text up to that point is encoded.  A piece can follow another only if merging
their characters by the vocabulary's ranks gives the same two pieces, and of all
pieces that end at a position exactly one fits, so that the ids are those of the
SentencePiece library.  Later positions look back no further than the longest
piece.  As soon as the paths of all positions in that window pass one boundary,
the ids before it are final and their pointers are let go, so that memory doesn't
follow the length of a text.

No piece goes on after a space that follows other characters, so each word is a
walk of its own, and the ids of frequent words are remembered.  Characters
outside the vocabulary become bytes.  So does U+2581, which stands for a space in
the vocabulary: every text comes back as it was.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Stands for a U+2581 of the text while it is encoded; never in a valid text.
LITERAL = "\ud800"
#: Words remembered since the last change of generation; the generation before it is
#: kept as well, so that frequent words are never split anew.
REMEMBERED_WORDS = 200_000
#: Tables are encoded in parts of about so many bytes, whatever the batches hold.
PART_BYTES = 4 << 20
REMEMBERED_PAIRS = 500_000
NEVER = float("-inf")
RUNS = re.compile(f"{SPACE}*[^{SPACE}]*")


def read_model(path: str | None = None) -> bytes:
    """The vocabulary file ``path``, or that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


class PieceEncoder(dict):
    """Encodes and decodes texts.  As a dictionary, it holds the ids of words,
    as the bytes of 32-bit numbers."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(vocab.get_piece_size())
        self.pieces = [vocab.id_to_piece(i) for i in ids]
        self.byte_ids = [vocab.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.is_byte = np.array([vocab.is_byte(i) for i in ids])
        special = lambda i: vocab.is_byte(i) or vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_unused(i)
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special(i)}
        self.scores = {p: vocab.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        #: Neighbours that some piece holds; between others, every path has a boundary.
        self.joined = {pair for p in self.ids for pair in zip(p, p[1:])}
        self.fitting: dict[int, bool] = {}
        self.older: dict[str, bytes] = {}
        self.tree: dict = {}  # character by character; "" has the id of a whole piece
        for piece, i in self.ids.items():
            node = self.tree
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = i
        self.bytes_of = [
            b"" if vocab.is_control(i) or vocab.is_unknown(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)
        ]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])

    def merged(self, chars: str) -> list[str]:
        """Pieces of a short string, by merging the best pair again and again."""
        scores, parts = self.scores, list(chars)
        ranks = [scores.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > NEVER:
            at = ranks.index(best)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = scores.get(parts[at - 1] + parts[at], NEVER)
            if at < len(ranks):
                ranks[at] = scores.get(parts[at] + parts[at + 1], NEVER)
        return parts

    def _fits(self, before: int, piece: int) -> bool:
        """Whether ``piece`` can follow ``before``; 0 is the start of the text or
        a character outside the vocabulary."""
        pair = [self.pieces[i] for i in (before, piece) if i]
        if len(self.fitting) >= REMEMBERED_PAIRS:
            self.fitting.clear()
        known = self.fitting[before * len(self.pieces) + piece] = self.merged("".join(pair)) == pair
        return known

    def walk(self, chars: str) -> Iterator[list[int]]:
        """Ids of a string of any length, given out as soon as they are final."""
        fitting, tree, n, longest = self.fitting, self.tree, len(self.pieces), self.longest
        window = min(8 * longest, len(chars)) + longest + 1
        ids, sizes, done = [0] * window, [0] * window, 0  # of the piece that ends at done + i; size 0: not known yet
        for start in range(len(chars)):
            at = start - done
            if at + longest + 1 == len(ids):
                paths = {at, *(i for i in range(at + 1, len(ids)) if sizes[i])}
                while len(paths) > 1:
                    far = max(paths)
                    paths.remove(far)
                    paths.add(far - sizes[far])
                final = paths.pop()
                room = [0] * (final or longest)
                yield self._back(chars, done, ids, sizes, final)
                done, at = done + final, at - final
                ids, sizes = ids[final:] + room, sizes[final:] + room
            before, node, end = ids[at] * n, tree, at
            for char in chars[start : start + longest]:
                node = node.get(char)
                if node is None:
                    break
                end += 1
                if "" in node and not sizes[end]:
                    piece = node[""]
                    fits = fitting.get(before + piece)
                    if self._fits(ids[at], piece) if fits is None else fits:
                        ids[end], sizes[end] = piece, end - at
            if not sizes[at + 1]:
                sizes[at + 1] = 1
        yield self._back(chars, done, ids, sizes, len(chars) - done)

    def _back(self, chars: str, done: int, ids: list[int], sizes: list[int], end: int) -> list[int]:
        """Ids on the path to ``end``; characters outside the vocabulary as bytes."""
        out = []
        while end > 0:
            if ids[end]:
                out.append(ids[end])
            else:
                char = chars[done + end - 1]
                out.extend(self.byte_ids[b] for b in reversed((SPACE if char == LITERAL else char).encode()))
            end -= sizes[end]
        out.reverse()
        return out

    def __missing__(self, word: str) -> bytes:
        packed = self.older.get(word) or self.new_word(word)
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.older = self.copy()
                self.clear()
            self[word] = packed
        return packed

    def new_word(self, word: str) -> bytes:
        if len(word) <= 64 and not self.joined.issuperset(zip(word, word[1:])):
            cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
            return b"".join([self[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])
        return b"".join([array("i", ids).tobytes() for ids in self.walk(word)])

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if SPACE in text:
            text = text.replace(SPACE, LITERAL)
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = RUNS.findall((SPACE + text).replace(" ", SPACE))
        else:
            words = (SPACE + text.replace(" ", f" {SPACE}")).split(" ")
        return np.frombuffer(b"".join([self[w] for w in words]), np.int32)

    def decode(self, ids) -> str:
        text = b"".join([self.bytes_of[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(1)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python process, which keeps what it remembers."""
    return PieceEncoder(model)


def _with_column(docs: DataFrame, run, source: str, new: str, kind: T.DataType) -> DataFrame:
    """``docs`` with the column ``new`` made of ``source`` by ``run``, which maps
    an Arrow column to another."""
    kept = [c for c in docs.columns if c != new]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(new, kind)])
    at = docs.columns.index(source)

    def rows(batches):
        for batch in batches:
            step = max(1, batch.num_rows * PART_BYTES // max(1, batch.nbytes))
            for part in (batch.slice(row, step) for row in range(0, batch.num_rows, step)):
                columns = [part.column(docs_at) for docs_at in places]
                yield pa.RecordBatch.from_arrays([*columns, run(part.column(at))], [*kept, new])

    places = [docs.columns.index(c) for c in kept]
    return docs.mapInArrow(rows, schema)


def encode_texts(docs: DataFrame, text_col: str = "text", ids_col: str = "ids", model_path: str | None = None) -> DataFrame:
    """``docs`` with the ids of every text in ``ids_col``, which replaces a column
    of that name.  Null and empty texts have no ids."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(column):
        ids = [encoder(model.value).encode(t) for t in column.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]))

    return _with_column(docs, run, text_col, ids_col, T.ArrayType(T.IntegerType()))


def decode_ids(docs: DataFrame, ids_col: str = "ids", text_col: str = "text", model_path: str | None = None) -> DataFrame:
    """``docs`` with the text of every list of ids in ``text_col``, which replaces
    a column of that name.  Null and empty lists give an empty text."""
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))

    def run(column):
        return pa.array([encoder(model.value).decode(ids or ()) for ids in column.to_pylist()], pa.string())

    return _with_column(docs, run, ids_col, text_col, T.StringType())
