"""SentencePiece encoding and decoding of texts of any length.

Texts of ordinary length go through the library, word by word. Giant documents
are cut into chunks that are encoded in parallel. What a chunk does depends on
the piece that crosses its start, so each chunk first yields a matrix: for
every piece that may cross its start and its end, whether an encoding joins
them (0) or not (minus infinity). Max-plus products of the matrices, which are
associative, reveal the piece that crosses each cut. Then every chunk is
encoded on its own, and the result is what the library gives for the whole.

Byte-pair models have exactly one encoding in which each two neighbours stay
apart when merged on their own, which is what the matrices test. No piece of a
model crosses from a letter into the mark of a space, so chunks with a space
need the test at their ends only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import lists_of, plain_names, read_table, struct_of, unused_name
from adquality.session import saved

SPACE = "▁"
State = tuple[int, int]


class Pieces:
    """A byte-pair SentencePiece model: the library's encoder and the rules that join chunks."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [
            i
            for i in range(self.library.get_piece_size())
            if not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i))
        ]
        self.ids = {self.library.id_to_piece(i): i for i in ids}
        self.scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.words: dict[str, list[int]] = {}
        self.apart = lru_cache(1 << 17)(self._apart)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text of ordinary length.

        Pieces don't cross spaces, so the encodings of words are kept and put together.
        """
        if not text or "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            return np.array(self.library.encode(text), np.int32)
        found: list[int] = []
        words = self.words
        for word in text.split(" "):
            ids = words.get(word)
            if ids is None:
                ids = self.library.encode(word)
                if len(word) < 40:
                    if len(words) > 150_000:
                        words.clear()
                    words[word] = ids
            found += ids
        return np.array(found, np.int32)

    def _apart(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when their joint text is merged: best score first, then leftmost."""
        symbols = list(left + right)
        while True:
            merges = [
                (-self.scores[pair], at) for at in range(len(symbols) - 1) if (pair := symbols[at] + symbols[at + 1]) in self.scores
            ]
            if not merges:
                return symbols == [left, right]
            at = min(merges)[1]
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self.ids

    def crossing(self, text: str, cut: int) -> list[State]:
        """Pieces that start before ``cut`` and end at it or later, as (start, end)."""
        return [
            (start, end)
            for start in range(max(0, cut - self.longest), cut)
            for end in range(cut, min(len(text), start + self.longest) + 1)
            if self.is_piece(text[start:end])
        ]

    def walk(self, text: str, start: int, before: str | None, stop: int) -> dict[int, int]:
        """For each place up to ``stop`` where an encoding from ``start`` can end: where its last piece starts."""
        starts: dict[int, int] = {}
        for end in range(start + 1, stop + 1):
            for at in range(max(start, end - self.longest), end):
                if at == start:
                    left = before
                elif at in starts:
                    left = text[starts[at] : at]
                else:
                    continue
                piece = text[at:end]
                if self.is_piece(piece) and (left is None or self.apart(left, piece)):
                    starts[end] = at
                    break
        return starts

    def piece_ids(self, text: str, cuts: list[int]) -> list[int]:
        found = []
        for start, end in zip(cuts, cuts[1:]):
            piece = text[start:end]
            byte_ids = [self.library.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]
            found += [self.ids[piece]] if piece in self.ids else byte_ids
        return found


class Chunk:
    """Normalised text around one chunk, from ``low`` to ``high`` of ``text``."""

    def __init__(self, pieces: Pieces, text: str, low: int, high: int, first: bool, last: bool):
        self.pieces, self.text, self.low, self.high = pieces, text, low, high
        self.entries: list[State | None] = [None] if first else pieces.crossing(text, low)
        self.exits: list[State | None] = [None] if last else pieces.crossing(text, high)
        spaces = [at for at in (self._space(low, 1), self._space(high - 1, -1)) if at is not None]
        self.spaces = (spaces[0], spaces[1]) if len(spaces) == 2 and spaces[0] <= spaces[1] else None

    def _space(self, at: int, step: int) -> int | None:
        """The nearest place in the chunk where a space begins after another character."""
        while self.low <= at < self.high:
            if 0 < at < len(self.text) and self.text[at] == SPACE and self.text[at - 1] != SPACE:
                return at
            at += step
        return None

    def _from(self, entry: State | None) -> tuple[int, str | None]:
        return (self.low, None) if entry is None else (entry[1], self.text[slice(*entry)])

    def _ends(self, starts: dict[int, int], origin: int, before: str | None, leave: State | None) -> bool:
        """Whether an encoding from ``origin`` can leave by the given piece."""
        if leave is None:
            return self.high in starts or self.high == origin
        at, end = leave
        if at == origin:
            return before is None or self.pieces.apart(before, self.text[at:end])
        return at in starts and self.pieces.apart(self.text[starts[at] : at], self.text[at:end])

    def matrix(self) -> np.ndarray:
        """0 where an encoding joins an entry and an exit, else minus infinity."""
        joined = np.full((len(self.entries), len(self.exits)), -np.inf)
        if self.spaces:
            first, final = self.spaces
            tail = self.pieces.walk(self.text, final, None, self.high)
            out = [self._ends(tail, final, None, leave) for leave in self.exits]
            for row, entry in enumerate(self.entries):
                start, before = self._from(entry)
                if start == first or first in self.pieces.walk(self.text, start, before, first):
                    joined[row, out] = 0
            return joined
        for row, entry in enumerate(self.entries):
            start, before = self._from(entry)
            starts = self.pieces.walk(self.text, start, before, self.high)
            joined[row, [self._ends(starts, start, before, leave) for leave in self.exits]] = 0
        return joined

    def _cuts(self, start: int, before: str | None, end: int) -> list[int]:
        starts, cuts = self.pieces.walk(self.text, start, before, end), [end]
        while cuts[-1] != start:
            cuts.append(starts[cuts[-1]])
        return cuts[::-1]

    def ids(self, entry: int, leave: int) -> list[int]:
        """Ids of the pieces after the entry's, up to and with the one that crosses the end."""
        start, before = self._from(self.entries[entry])
        out = self.exits[leave]
        end = self.high if out is None else out[0]
        last = [] if out is None else self.pieces.piece_ids(self.text, list(out))
        if self.spaces and start <= self.spaces[0] and self.spaces[1] <= end:
            first, final = self.spaces
            head = self.pieces.piece_ids(self.text, self._cuts(start, before, first))
            middle = self.text[first + 1 : final].replace(SPACE, " ") if final > first else None
            inner = self.pieces.library.encode(middle) if middle is not None else []
            return head + inner + self.pieces.piece_ids(self.text, self._cuts(final, None, end)) + last
        return self.pieces.piece_ids(self.text, self._cuts(start, before, end)) + last


def joined_matrices(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Max-plus product: the best way through both chunks."""
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def crossings(matrices: list[np.ndarray]) -> list[int]:
    """The state at each cut, first and last included, on the best way through all chunks."""
    suffixes = [matrices[-1]]
    for matrix in reversed(matrices[:-1]):
        suffixes.append(joined_matrices(matrix, suffixes[-1]))
    states = [0]
    for matrix, rest in zip(matrices, [*suffixes[-2::-1], np.zeros((1, 1))]):
        states.append(int((matrix[states[-1]] + rest[:, 0]).argmax()))
    return states


def cut_places(text: str, size: int) -> list[int]:
    """Cuts about ``size`` apart, moved out of runs of spaces."""
    places = [0]
    while places[-1] + size < len(text):
        at = places[-1] + size
        while at < len(text) and text[at] == SPACE == text[at - 1]:
            at += 1
        places.append(at)
    return places if places[-1] == len(text) else [*places, len(text)]


@cache
def pieces_of(model: bytes) -> Pieces:
    """One encoder per Python worker."""
    return Pieces(model)


def model_bytes(path: str | None) -> bytes:
    """A model file's content; by default that of ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


CHUNKS = "key binary, part int, text string, low int, high int, first boolean, last boolean"


def giant_ids(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """Ids of each row of ``texts`` (key, text), encoded in chunks."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = pieces_of(model)
        halo = pieces.longest
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                text = pieces.library.normalize(text)
                places = cut_places(text, chunk_chars)
                for part, (low, high) in enumerate(zip(places, places[1:])):
                    start = max(0, low - halo)
                    yield pd.DataFrame(
                        [(key, part, text[start : high + halo], low - start, high - start, low == 0, high == len(text))],
                        columns=[field.split()[0] for field in CHUNKS.split(", ")],
                    )

    def chunk(row) -> Chunk:
        return Chunk(pieces_of(model), row.text, row.low, row.high, row.first, row.last)

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrices = [chunk(row).matrix() for row in batch.itertuples()]
            yield pd.DataFrame(
                {
                    "key": batch["key"],
                    "part": batch["part"],
                    "entries": [len(matrix) for matrix in matrices],
                    "matrix": [matrix.ravel() for matrix in matrices],
                }
            )

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        states = crossings([np.array(m).reshape(n, -1) for m, n in zip(rows["matrix"], rows["entries"])])
        return pd.DataFrame({"_key": rows["key"], "_part": rows["part"], "entry": states[:-1], "leave": states[1:]})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.array(chunk(row).ids(row.entry, row.leave), np.int32) for row in batch.itertuples()]
            yield pd.DataFrame({"key": batch["key"], "part": batch["part"], "ids": ids})

    chunks = saved(texts.mapInPandas(cut, CHUNKS), "subword-chunks")
    matrices = chunks.mapInPandas(transfer, "key binary, part int, entries int, matrix array<double>")
    states = matrices.groupBy("key").applyInPandas(resolve, "_key binary, _part int, entry int, leave int")
    placed = chunks.join(states, (F.col("key") == F.col("_key")) & (F.col("part") == F.col("_part")))
    encoded = placed.drop("_key", "_part").mapInPandas(encode, "key binary, part int, ids array<int>")
    parts = F.array_sort(F.collect_list(F.struct("part", "ids")))
    return encoded.groupBy("key").agg(F.flatten(parts["ids"]).alias("ids"))


def with_ids(docs: DataFrame, model: bytes, chunk_chars: int = 32_768) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and that column's name.

    The column is a struct of the text's SentencePiece ``ids`` and
    ``round_trip``: whether they decode to the text. Texts of more than
    ``chunk_chars`` characters are encoded in chunks of that size; equal ones
    only once. A null text has null ids, an empty one none.
    """
    name = unused_name(docs, "tokens")

    def decodes(pieces: Pieces, ids: np.ndarray | None, text: str | None) -> bool:
        return ids is None or pieces.library.decode(ids.tolist()) == text

    # One function encodes and checks, so each task needs one Python worker.
    @F.arrow_udf("ids array<int>, round_trip boolean")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pieces_of(model)
        for batch in texts:
            ids, same = [], []
            for text in (value.as_py() for value in batch):
                ids.append(None if text is None else pieces.encode(text))
                same.append(decodes(pieces, ids[-1], text))
            yield struct_of(ids=lists_of(ids, pa.int32()), round_trip=pa.array(same, pa.bool_()))

    @F.arrow_udf("boolean")
    def same(ids: pa.Array, texts: pa.Array) -> pa.Array:
        pieces = pieces_of(model)
        found = [decodes(pieces, np.asarray(one.values), text.as_py()) for one, text in zip(ids, texts)]
        return pa.array(found, pa.bool_())

    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    ordinary = docs.where(~giant).withColumn(name, encode("text"))
    key = F.unhex(F.sha2(F.col("text").cast("binary"), 256))
    texts = docs.where(giant).select(key.alias("key"), "text").dropDuplicates(["key"])
    ids = saved(giant_ids(texts, model, chunk_chars), "subword-ids").toDF("_key", "_ids")
    giants = docs.where(giant).join(ids, key == F.col("_key")).withColumn(
        name, F.struct(F.col("_ids").alias("ids"), same("_ids", "text").alias("round_trip"))
    )
    return ordinary.unionByName(giants.drop("_key", "_ids")), name


def decoded(docs: DataFrame, ids: str, model: bytes) -> DataFrame:
    """``docs`` with a column ``decoded``: the text that the ids stand for, null for null ids."""

    @F.arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        library = pieces_of(model).library
        return pa.array([None if one is None else library.decode(one) for one in (value.as_py() for value in batch)], pa.string())

    return docs.withColumn("decoded", decode(ids))


def token_table(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Columns of ``docs`` without the text, its ids, their number, and whether they decode to the text.

    The new columns are ``n_tokens``, ``round_trip`` and ``ids``, lengthened where ``docs`` has one of that name.
    """
    names = plain_names(docs)
    encoded, name = with_ids(docs.toDF(*names), model_bytes(model))
    tokens = F.col(name)
    return encoded.select(
        *(F.col(f"`{plain}`").alias(own) for plain, own in names.items() if own.lower() != "text"),
        F.coalesce(F.size(tokens["ids"]), F.lit(0)).alias(unused_name(docs, "n_tokens")),
        tokens["round_trip"].alias(unused_name(docs, "round_trip")),
        tokens["ids"].alias(unused_name(docs, "ids")),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and whether they decode to its text."""
    return token_table(read_table(spark, folder, "documents").select("doc_id", "text"))
