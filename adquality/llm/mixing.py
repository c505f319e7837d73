"""Mixing of sources to target weights by entropy balancing.

Each source gets a target in words, and each language keeps its share of all
words as far as the sources allow. Among all rates for documents that meet
these constraints, the ones closest in entropy to an even draw have odds of
exp(multiplier of the source + multiplier of the language), so none passes the
most copies that a document may have. The multipliers solve a convex dual by
Newton steps, whose sums over all documents Spark takes. Rates are then rounded
into whole copies so that each source's total stays near its target.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adquality.llm.common import hides_other_columns, read_table, unused_name
from adquality.session import saved


@dataclass(frozen=True)
class Mix:
    """What to mix: ``weights`` repeat over the sources in order of their names, null last.

    All sources together get ``share`` times the corpus's words, and no
    document is taken more than ``most_copies`` times. ``block_rows`` documents
    are rounded together.
    """

    weights: tuple[int, ...] = (3, 1, 2)
    share: float = 1.5
    most_copies: int = 2
    languages: int = 31
    slack: float = 0.01
    newton_steps: int = 50
    block_rows: int = 4000


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """Words to take from each source, from one row per source with its ``source_size``.

    Sources share the total by weight. One that would exceed ``most_copies``
    times its own words stops there, and the others share the rest, until none
    is above. Taken in order of size per weight, the sources that stop come
    first, so running sums find the level that the others reach.
    """
    weight = F.element_at(
        F.array(*map(F.lit, mix.weights)),
        F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(mix.weights))) + 1,
    )
    cap = mix.most_copies * F.col("source_size")
    weighted = sizes.withColumn("weight", weight)
    filled = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    later = filled.rowsBetween(0, Window.unboundedFollowing)
    total = mix.share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum(cap).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    levelled = weighted.withColumn("level", level).withColumn("full", cap <= F.col("level") * F.col("weight"))
    reached = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), "level"))).over(Window.partitionBy())
    return levelled.select(
        "source",
        "source_size",
        F.when(F.col("full"), cap).otherwise(reached["level"] * F.col("weight")).cast("double").alias("target"),
    )


def source_multipliers(words: np.ndarray, targets: np.ndarray, tilt: np.ndarray, most: int) -> np.ndarray:
    """For each source, the multiplier that meets its target in words under the languages' multipliers ``tilt``.

    ``words`` has a row per source and a column per language. Words grow with
    the multiplier, so halving an interval finds it. A target out of reach gets
    an end of the interval, where all rates are 0 or ``most``.
    """
    low, high = np.full(len(words), -40 - tilt.max()), np.full(len(words), 40 - tilt.min())
    for _ in range(60):
        middle = (low + high) / 2
        short = (words * rates(middle, tilt, most)).sum(axis=1) < targets
        low, high = np.where(short, middle, low), np.where(short, high, middle)
    return (low + high) / 2


def rates(multipliers: np.ndarray, tilt: np.ndarray, most: int) -> np.ndarray:
    """Copies per document, by source and language."""
    return most / (1 + np.exp(-(multipliers[:, None] + tilt)))


def dual_sums(words: np.ndarray, targets: np.ndarray, tilt: np.ndarray, most: int) -> np.ndarray:
    """What some sources add to the dual, its gradient and its second derivatives, in one row.

    The sources' own multipliers are at their best for ``tilt``, so the dual is a
    function of the languages' multipliers alone.
    """
    best = source_multipliers(words, targets, tilt, most)
    rate = rates(best, tilt, most)
    value = (most * words * np.logaddexp(0, best[:, None] + tilt)).sum() - targets @ best
    bend = words * rate * (1 - rate / most)
    across = bend / np.sqrt(np.maximum(bend.sum(axis=1, keepdims=True), 1e-300))
    curvature = np.diag(bend.sum(axis=0)) - across.T @ across
    return np.concatenate([[value], (words * rate).sum(axis=0), curvature.ravel()])


def language_multipliers(sources: DataFrame, mix: Mix) -> np.ndarray:
    """The languages' multipliers at the minimum of the dual.

    ``sources`` has the ``words`` by language and the ``target`` of each source.
    Each step sums over all sources on the executors. Only the sums reach the driver:
    one number for each pair of languages, of which there are at most ``mix.languages`` + 1.
    """
    count, most = mix.languages + 1, mix.most_copies
    places = F.posexplode(F.array_append("words", F.col("target")))
    totals = {row[0]: row[1] for row in sources.select(places).groupBy("pos").agg(F.sum("col")).collect()}
    tilt = np.zeros(count)
    if not totals or not sum(totals[at] for at in range(count)):
        return tilt
    size = np.array([totals[at] for at in range(count)])
    wanted, slack = size / size.sum() * totals[count], mix.slack * np.maximum(size, 1)

    def measured(tilt: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(1 + count + count * count)
            for rows in batches:
                if len(rows):
                    total += dual_sums(np.stack(rows["words"]), rows["target"].to_numpy(), tilt, most)
            yield pd.DataFrame({"place": np.arange(len(total)), "part": total})

        parts = sources.select("words", "target").mapInPandas(add, "place int, part double")
        found = np.array([row[1] for row in parts.groupBy("place").agg(F.sum("part")).orderBy("place").collect()])
        value = found[0] - wanted @ tilt + slack @ tilt**2 / 2
        return value, found[1 : count + 1] - wanted + slack * tilt, found[count + 1 :].reshape(count, count) + np.diag(slack)

    value, gradient, curvature = measured(tilt)
    for _ in range(mix.newton_steps):
        step = np.linalg.solve(curvature, -gradient)
        if -gradient @ step <= 1e-9 * size.sum():
            break
        step /= max(1.0, np.abs(step).max() / 4)
        following = measured(tilt + step)
        while following[0] > value and np.abs(step).max() > 1e-6:
            step /= 4
            following = measured(tilt + step)
        tilt, (value, gradient, curvature) = tilt + step, following
    return tilt


def rounded(rows: pd.DataFrame, most: int) -> np.ndarray:
    """Whole copies of one block's documents whose words add up to near the sum of rate * size.

    The largest documents are decided first, by a draw between the neighbours of
    the rate. The rates of the rest are then scaled to the words still wanted, so
    smaller documents make up for larger ones.
    """
    copies = np.ones(len(rows), np.int64)
    sizes, draws, rate = (rows[name].to_numpy() for name in ("size", "draw", "rate"))
    wanted = left = float(rate @ sizes)
    for at in np.lexsort((draws, -sizes)):
        if size := int(sizes[at]):
            scaled = min(max(rate[at] * wanted / left, 0.0), most) if left > 0 else 0.0
            copies[at] = min(most, int(scaled + (int(draws[at]) % 4096 + 0.5) / 4096))
            wanted -= copies[at] * size
            left -= rate[at] * size
    return copies


def language_place(units: DataFrame, mix: Mix) -> Column:
    """The place of a row's language among those with the most words, from 0; all others share the last place."""
    largest = units.groupBy("lang").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "lang").limit(mix.languages)
    known = [F.when(F.col("lang").eqNullSafe(F.lit(row.lang)), at) for at, row in enumerate(largest.collect())]
    return F.coalesce(*known, F.lit(mix.languages))


def with_copies(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target and copies.

    Needs ``doc_id``, ``text``, ``lang`` and ``source``. A null text has no words;
    empty documents are kept once. Null sources are a source, and null languages a
    language. Rows with equal id, text and source get equal copies. Reruns agree, as
    ties are broken by hashes. A column already named ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    unit = F.xxhash64(F.lit(1), "doc_id", "text", "source")
    units = docs.select(unit.alias("unit"), "source", "lang", word_count(F.col("text")).alias("size"))
    units = units.groupBy("unit").agg(F.min("source").alias("source"), F.min("lang").alias("lang"), F.sum("size").alias("size"))
    units = saved(units, "mix-sizes")
    place = language_place(units, mix)
    words = [F.sum(F.when(place == at, F.col("size")).otherwise(0)).cast("double") for at in range(mix.languages + 1)]
    sources = saved(
        units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"), F.array(*words).alias("words")),
        "mix-sources",
    )
    targets = source_targets(sources.select("source", "source_size"), mix)
    own = sources.select(F.col("source").alias("_source"), "units", "words")
    targets = saved(targets.join(own, F.col("source").eqNullSafe(F.col("_source"))), "mix-targets")
    tilt = language_multipliers(targets, mix)

    def rate(words: pd.Series, target: pd.Series) -> pd.Series:
        table = np.stack(words)
        return pd.Series(list(rates(source_multipliers(table, target.to_numpy(), tilt, mix.most_copies), tilt, mix.most_copies)))

    targets = targets.select(
        "_source",
        "source_size",
        "target",
        F.pandas_udf(rate, "array<double>")("words", "target").alias("rates"),
        F.ceil(F.col("units") / mix.block_rows).cast("long").alias("blocks"),
    )
    drawn = F.xxhash64(F.lit(2), "unit")
    rated = units.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        "unit", "source", "size", "source_size", "target", F.get("rates", place).alias("rate"), drawn.alias("draw"),
        F.pmod(F.xxhash64(F.lit(3), "unit"), "blocks").alias("block"),
    )

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows["copies"] = rounded(rows, mix.most_copies)
        return rows[["unit", "source_size", "target", "copies"]]

    decided = rated.groupBy("source", "block").applyInPandas(
        decide, "unit long, source_size long, target double, copies long"
    )
    name = unused_name(docs, "unit")
    sized = docs.withColumn(name, unit).withColumn("mix", word_count(F.col("text")))
    decided = decided.select(F.col("unit").alias("_unit"), *(F.col(c).alias(f"_{c}") for c in ("source_size", "target", "copies")))
    mixed = F.struct(
        F.col("mix").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), F.col("_copies").alias("copies")
    )
    return sized.join(decided, F.col(name) == F.col("_unit")).withColumn("mix", mixed).select(*(f"`{c}`" for c in docs.columns), "mix")


@hides_other_columns
def mixed_documents(docs: DataFrame, mix: Mix = Mix()) -> DataFrame:
    """Each row of ``docs`` as often as the mix takes it, with the same columns."""
    taken = with_copies(docs, mix)
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int"))).alias("_copy")
    return taken.select("*", repeats).select(*(f"`{c}`" for c in docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document when sources are mixed to weights 3, 1, 2."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    mix = with_copies(docs)
    return mix.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"
    )
