"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: What operators read of a document.
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``frame`` has that name."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def plain_names(docs: DataFrame) -> dict[str, str]:
    """For each column of ``docs``, by a name that no operator uses for columns of its own, its real name."""
    return {name if name in DOCUMENT_COLUMNS else f"other column {at}": name for at, name in enumerate(docs.columns)}


def hides_other_columns(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Keeps columns that ``step`` doesn't use from clashing with those it adds on its way."""

    @wraps(step)
    def run(docs: DataFrame, *args, **settings) -> DataFrame:
        names = plain_names(docs)
        result = step(docs.toDF(*names), *args, **settings)
        return result.toDF(*(names.get(name, name) for name in result.columns))

    return run


def utf8_size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: the split of labelled rows into folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def sample_limit(wanted: int, count: int) -> int:
    """The long below which hashes, uniform over all longs, of about ``wanted`` in ``count`` rows fall."""
    return (wanted << 64) // count - (1 << 63)


def class_sample(
    frame: DataFrame, label: str, order: Column, per_class: int, max_classes: int = 200
) -> DataFrame:
    """About ``per_class`` rows of each value of ``label``, chosen by a hash of the rows.

    ``order`` is a hash that is uniform over longs, and differs between copies of
    a row, so that many copies can't exceed the bound together. A class with more
    rows than asked for keeps those whose hash is small enough, so no class is
    gathered in one task. At most ``max_classes`` classes, the largest ones,
    are sampled, which bounds the result.
    """
    counts = (
        frame.groupBy(label).count().orderBy(F.desc("count"), label).limit(max_classes).collect()
    )
    if not counts:
        return frame.limit(0)
    keep = F.lit(False)
    for value, count in counts:
        small = F.lit(True) if count <= per_class else order < F.lit(sample_limit(per_class, count))
        keep = keep | ((F.col(label) == F.lit(value)) & small)
    return frame.where(keep)


def utf8(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, one at a time, so that a batch is held once; a null text is empty."""
    for text in texts.cast(pa.binary()):
        yield text.as_py() or b""


def struct_of(**columns: pa.Array | np.ndarray | list) -> pa.StructArray:
    """A batch of structs from a batch of each field."""
    return pa.StructArray.from_arrays([pa.array(values) for values in columns.values()], list(columns))


def lists_of(rows: list[np.ndarray | None], kind: pa.DataType) -> pa.ListArray:
    """A batch of lists, from an array or nothing for each row."""
    sizes = [0 if row is None else len(row) for row in rows]
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32)
    values = np.concatenate([row for row in rows if row is not None] or [np.zeros(0, kind.to_pandas_dtype())])
    missing = pa.array([row is None for row in rows])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind), mask=missing)
