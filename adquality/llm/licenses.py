"""Search for short licence notices that tolerates small edits.

A notice with at most k errors, cut into k + 1 pieces, keeps one piece intact.
Those pieces are searched exactly; only where one is found does the costly
bounded-error match run, on a window as long as the notice.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import read_table, struct_of, unused_name, utf8


@dataclass(frozen=True)
class Notice:
    """Words that mark a licence, and how many letters may differ.

    A first word of up to three letters must stand as it is, as one letter makes another word of it.
    """

    label: str
    words: str
    errors: int = 0

    @cached_property
    def exact(self) -> bytes:
        return f" {self.words} ".encode()

    @cached_property
    def seeds(self) -> list[tuple[int, bytes]]:
        """Pieces of the notice with their offsets, one more than the errors allowed."""
        text, parts = self.exact, self.errors + 1
        cuts = [len(text) * part // parts for part in range(parts + 1)]
        return [(start, text[start:end]) for start, end in zip(cuts, cuts[1:])]

    @cached_property
    def pattern(self) -> regex.Pattern:
        first, space, rest = self.words.partition(" ")
        fixed = first + space if len(first) <= 3 else ""
        loose = regex.escape(self.words.removeprefix(fixed).encode())
        return regex.compile(rb"(?b) " + fixed.encode() + rb"(?:" + loose + rb"){e<=%d} " % self.errors)


#: Names of licences, as they stand in most notices.
LICENCE_NAMES = (
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 1),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license", 1),
)

#: Wording that names the exact terms.
LICENCE_TERMS = (
    Notice("gpl-3", "gnu general public license version 3", 3),
    Notice("apache-2", "apache license version 2 0", 2),
    Notice("cc-by-nc", "licensed under cc by nc", 1),
    Notice("cc-by-sa", "licensed under cc by sa", 1),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("all-rights-reserved", "all rights reserved", 1),
)

#: Bytes that separate words: ASCII other than digits and letters. A-Z become a-z.
TO_WORDS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class Finding:
    label: str
    first_word: int
    last_word: int
    errors: int
    likeness: float


def positions(text: bytes, piece: bytes) -> Iterator[int]:
    at = text.find(piece)
    while at >= 0:
        yield at
        at = text.find(piece, at + 1)


def search(text: bytes, notice: Notice, spaces: np.ndarray) -> Iterator[Finding]:
    """Places of a notice in normalised text: exact ones, then near ones that touch no earlier find.

    ``spaces`` are the places of blanks in ``text``; there is one before each word.
    """
    length, done = len(notice.exact), -1
    exact = set()
    starts = set()
    for offset, seed in notice.seeds:
        for at in positions(text, seed):
            start = at - offset
            if start >= 0 and text.startswith(notice.exact, start):
                exact.add(start)
            else:
                starts.add(max(0, start))
    known = sorted(exact)
    for start in known:
        first = int(np.searchsorted(spaces, start))
        yield Finding(notice.label, first, first + notice.words.count(" "), 0, 1.0)
    for start in sorted(starts) if notice.errors else ():
        # The window ends where an exact place begins, and begins where one ends.
        after = bisect_right(known, start)
        end = known[after - 1] + length - 1 if after else 0
        low = max(done, end, start - notice.errors)
        high = min(start + length + notice.errors, *(place + 1 for place in known[after : after + 1]), len(text))
        if start < end or high <= low:
            continue
        if found := notice.pattern.search(text, low, high):
            done = found.end() - 1
            errors = sum(found.fuzzy_counts)
            first = int(np.searchsorted(spaces, found.start()))
            last = int(np.searchsorted(spaces, found.end() - 1)) - 1
            yield Finding(notice.label, first, last, errors, 1 - errors / length)


def scan(text: bytes, notices: tuple[Notice, ...]) -> tuple[int, list[list[Finding]]]:
    """The number of words and each notice's findings.

    Words are runs of digits, letters and anything outside ASCII.
    """
    words = text.translate(TO_WORDS).split(b" ")
    words = [word for word in words if word]
    joined = b" " + b" ".join(words) + b" "
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return len(words), [list(search(joined, notice, spaces)) for notice in notices]


def with_licences(
    docs: DataFrame,
    names: tuple[Notice, ...] = LICENCE_NAMES,
    terms: tuple[Notice, ...] = LICENCE_TERMS,
) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and that column's name.

    The column is a struct of the text's word count, the places where a licence
    name stands exactly, and every finding with its span in words, its errors
    and its likeness (1 for an exact match). A null text has no words and no
    findings.
    """
    name = unused_name(docs, "licences")
    finding = "array<struct<label:string,first_word:long,last_word:long,errors:int,likeness:double>>"

    found_type = pa.list_(
        pa.struct(
            {"label": pa.string(), "first_word": pa.int64(), "last_word": pa.int64(), "errors": pa.int32(), "likeness": pa.float64()}
        )
    )

    @F.arrow_udf(f"n_words long, named {finding}, findings {finding}")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            counts, exact, near = [], [], []
            for text in utf8(batch):
                n_words, found = scan(text, names + terms)
                every = [vars(one) for findings in found for one in findings]
                named = [vars(one) for findings in found[: len(names)] for one in findings if not one.errors]
                counts.append(n_words)
                exact.append(named)
                near.append(every)
            yield struct_of(
                n_words=pa.array(counts, pa.int64()), named=pa.array(exact, found_type), findings=pa.array(near, found_type)
            )

    return docs.withColumn(name, find("text")), name


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices of every document, with the span of the exact names."""
    docs, name = with_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = docs.select("doc_id", f"{name}.*")

    def labels(column: str):
        return F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["first_word"]).alias("first_word"),
        F.array_max(F.col("named")["first_word"]).alias("last_word"),
        labels("named").alias("base_labels"),
        labels("findings").alias("labels"),
        F.coalesce(F.array_max(F.col("findings")["likeness"]), F.lit(0.0)).alias("score"),
        "findings",
    )
