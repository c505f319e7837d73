"""Quality rules whose limits adapt to each language and source.

Fixed cut-offs suit one kind of text. Here every measure of a document is
compared with the spread of that measure among documents of the same language
and source. The spread comes from a quantile sketch: counts of logarithmic
buckets, which merge by addition, so groups can be summed in any order and
small groups fall back to the sketch of their language, then of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adquality.llm.common import hides_other_columns, read_table, struct_of, unused_name, utf8
from adquality.session import saved

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long"

#: Ratios the adaptive rules judge, each with the least distance above the
#: upper quartile that can be called an outlier, and whether low values are too.
RATIOS = {
    "symbols_per_word": (0.15, False),
    "duplicate_line_share": (0.3, False),
    "word_length": (5.0, True),
}


@dataclass(frozen=True)
class QualityRules:
    """Settings of the filter.

    ``fence`` quartile distances beyond the quartiles a ratio is an outlier.
    Groups of under ``min_group`` documents use the sketch of their language, or
    of all documents. ``precision`` is the relative error of the quantiles.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    fence: float = 6.0
    min_group: int = 200
    precision: float = 0.01


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a window of five words that occurs more than once."""
    size = len(words) - WINDOW_WORDS + 1
    if size < 2:
        return 0
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    bits = max(1, (len(numbers) - 1).bit_length())
    key, width = ids, bits
    for _ in range(WINDOW_WORDS - 1):
        if width + bits > 62:
            _, key = np.unique(key, return_inverse=True)
            width = max(1, int(key.max()).bit_length())
        key = (key[:-1] << bits) | ids[len(ids) - len(key) + 1 :]
        width += bits
    order = np.argsort(key, kind="stable")
    ranked = key[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    repeated = np.zeros(size, bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def measure(text: bytes) -> tuple[int, ...]:
    """Counts of one text, in the order of ``MEASURES``.

    Words are runs of anything but ASCII white space. A line counts as a
    duplicate if it has a word and equals an earlier line.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    letters = b"".join(words)
    characters = len(letters) - len(letters.translate(None, bytes(range(0x80)) + bytes(range(0xC0, 0x100))))
    symbols = len(letters) - len(letters.translate(None, SYMBOLS))
    return len(words), characters, symbols, len(lines) - len(set(lines)), repeated_words(words), len(lines)


def measure_batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = [field.split()[0] for field in MEASURES.split(",")]
    for batch in texts:
        rows = np.array([measure(text) for text in utf8(batch)], np.int64).reshape(-1, len(names))
        yield struct_of(**dict(zip(names, rows.T.copy())))


def text_measures(text: str) -> Column:
    return F.arrow_udf(measure_batches, MEASURES)(text)


def base_failed(measures: Column, rules: QualityRules) -> Column:
    words, repeated = measures["n_words"], measures["n_repeat_words"]
    return (words < rules.min_words) | (100 * repeated > rules.max_repeated_percent * words)


def ratios(measures: Column) -> dict[str, Column]:
    words = F.greatest(measures["n_words"], F.lit(1))
    lines = F.greatest(measures["n_lines"], F.lit(1))
    return {
        "symbols_per_word": measures["n_symbols"] / words,
        "duplicate_line_share": measures["n_dup_lines"] / lines,
        "word_length": measures["word_chars"] / words,
    }


def quantile_sketches(measured: DataFrame, measures: str, rules: QualityRules) -> DataFrame:
    """Bucket counts per language, source and ratio, for the group and the groups above it.

    A bucket holds values within ``precision`` of each other. The level is 2 for
    a language and source, 1 for a language, 0 for all documents.
    """
    growth = (1 + rules.precision) / (1 - rules.precision)
    pairs = F.array(
        *(F.struct(F.lit(name).alias("ratio"), value.alias("value")) for name, value in ratios(F.col(measures)).items())
    )
    bucket = F.when(F.col("r.value") > 1e-6, F.ceil(F.log(growth, F.col("r.value"))).cast("int"))
    counted = (
        measured.select("lang", "source", F.explode(F.when(~base_failed(F.col(measures), rules), pairs)).alias("r"))
        .groupBy("lang", "source", F.col("r.ratio").alias("ratio"), bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )
    levels = F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("level")
    return (
        counted.select("*", levels)
        .groupBy(
            "level",
            F.when(F.col("level") >= 1, F.col("lang")).alias("lang"),
            F.when(F.col("level") == 2, F.col("source")).alias("source"),
            "ratio",
            "bucket",
        )
        .agg(F.sum("n").alias("n"))
    )


def limits(sketches: DataFrame, rules: QualityRules) -> DataFrame:
    """Lowest and highest accepted value of each ratio, per level, language and source."""
    growth = (1 + rules.precision) / (1 - rules.precision)
    group = ["level", "lang", "source", "ratio"]
    up_to = Window.partitionBy(*group).orderBy(F.col("bucket").asc_nulls_first())
    whole = Window.partitionBy(*group)
    value = F.coalesce(F.lit(2.0) * F.pow(F.lit(growth), F.col("bucket")) / (growth + 1), F.lit(0.0))
    ranked = sketches.select(
        *group, value.alias("value"), F.sum("n").over(up_to).alias("below"), F.sum("n").over(whole).alias("size")
    )
    quartiles = ranked.groupBy(*group).agg(
        F.max("size").alias("size"),
        F.min(F.when(F.col("below") >= 0.25 * F.col("size"), F.col("value"))).alias("low"),
        F.min(F.when(F.col("below") >= 0.75 * F.col("size"), F.col("value"))).alias("high"),
    )
    margin = F.lit(None).cast("double")
    two_sided = F.lit(False)
    for name, (least, both) in RATIOS.items():
        margin = F.when(F.col("ratio") == name, F.lit(least)).otherwise(margin)
        two_sided = two_sided | ((F.col("ratio") == name) & F.lit(both))
    reach = F.greatest(rules.fence * (F.col("high") - F.col("low")), margin)
    return quartiles.groupBy("level", "lang", "source").agg(
        F.max("size").alias("size"),
        F.map_from_entries(
            F.collect_list(
                F.struct(
                    "ratio",
                    F.struct(
                        F.when(two_sided, F.col("low") - reach).alias("least"),
                        (F.col("high") + reach).alias("most"),
                    ),
                )
            )
        ).alias("accepted"),
    )


def with_measures(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a struct column of its texts' ``MEASURES``, and that column's name."""
    name = unused_name(docs, "quality")
    return docs.withColumn(name, text_measures("text")), name


def with_verdicts(measured: DataFrame, name: str, rules: QualityRules = QualityRules()) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept`` added to the struct column ``name``.

    Needs ``lang``, ``source`` and the measures. A null text is measured as an
    empty one and fails; null languages and sources are groups of their own;
    repeated rows get equal verdicts; an empty table stays empty.
    """
    table = saved(limits(quantile_sketches(measured, name, rules), rules), "quality-limits")
    overall = table.where("level = 0").head()
    own = table.where((F.col("level") == 2) & (F.col("size") >= rules.min_group))
    by_language = table.where((F.col("level") == 1) & (F.col("size") >= rules.min_group))
    own = own.select(F.col("lang").alias("_own_lang"), F.col("source").alias("_own_source"), F.col("accepted").alias("_own"))
    by_language = by_language.select(F.col("lang").alias("_of_lang"), F.col("accepted").alias("_of"))

    joined = measured.join(
        own, measured["lang"].eqNullSafe(own["_own_lang"]) & measured["source"].eqNullSafe(own["_own_source"]), "left"
    ).join(by_language, measured["lang"].eqNullSafe(by_language["_of_lang"]), "left")
    measures = F.col(name)
    kept = ~base_failed(measures, rules)
    for ratio, value in ratios(measures).items():
        general = overall["accepted"][ratio] if overall else None
        bounds = F.coalesce(F.col("_own")[ratio], F.col("_of")[ratio])
        least = F.coalesce(bounds["least"], F.lit(general["least"] if general else None).cast("double"))
        most = F.coalesce(bounds["most"], F.lit(general["most"] if general else None).cast("double"))
        kept = kept & F.coalesce(value >= least, F.lit(True)) & F.coalesce(value <= most, F.lit(True))
    verdict = F.struct(f"{name}.*", base_failed(measures, rules).alias("base_failed"), kept.alias("kept"))
    return joined.withColumn(name, verdict).select(*(f"`{column}`" for column in measured.columns))


@hides_other_columns
def good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns as they were."""
    measured, name = with_measures(docs)
    return with_verdicts(measured, name, rules).where(F.col(name)["kept"]).drop(name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether it is kept."""
    measured, name = with_measures(read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source"))
    measured = saved(measured.drop("text"), "quality-measures")
    return with_verdicts(measured, name).select("doc_id", f"{name}.*").drop("n_lines")
