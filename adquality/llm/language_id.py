"""Language identification with a convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window, each
keeps its strongest response, and a softmax layer turns the responses into
languages. The network is trained here, in numpy, on labelled text. A document
is judged by all its windows together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adquality.llm.common import class_sample, id_remainder, read_table, struct_of, unused_name, utf8

UNDETERMINED = "und"


@dataclass(frozen=True)
class Training:
    """``per_language`` documents are sampled for each language, and windows of them drawn at random."""

    per_language: int = 600
    sample_chars: int = 1500
    window: int = 256
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    steps: int = 700
    batch: int = 64
    rate: float = 0.01
    seed: int = 5


@dataclass
class ByteConvNet:
    """Weights: for each filter width, one table of bytes by filters per offset, and its biases."""

    languages: list[str]
    window: int
    tables: list[np.ndarray]
    biases: list[np.ndarray]
    out: np.ndarray
    out_bias: np.ndarray
    pairs: list = field(default_factory=list, repr=False)

    def responses(self, windows: np.ndarray, table: np.ndarray) -> np.ndarray:
        """A filter bank's responses at each place: windows x places x filters."""
        width = len(table)
        places = windows.shape[1] - width + 1
        return sum(table[offset][windows[:, offset : offset + places]] for offset in range(width))

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled, 0) @ self.out + self.out_bias

    def __getstate__(self) -> dict:
        return {**self.__dict__, "pairs": []}

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of each language for each window.

        Two neighbouring bytes are looked up at once, in tables of summed pairs.
        """
        if not self.pairs:
            for table in self.tables:
                doubles = [
                    (table[at][:, None] + table[at + 1][None, :]).reshape(65536, -1) for at in range(0, len(table) - 1, 2)
                ]
                self.pairs.append((doubles, table[-1] if len(table) % 2 else None))
        codes = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        pooled = []
        for table, bias, (doubles, single) in zip(self.tables, self.biases, self.pairs):
            places = windows.shape[1] - len(table) + 1
            total = doubles[0].take(codes[:, :places], axis=0)
            for at, double in enumerate(doubles[1:], 1):
                total += double.take(codes[:, 2 * at : 2 * at + places], axis=0)
            if single is not None:
                total += single.take(windows[:, len(table) - 1 :], axis=0)
            pooled.append(total.max(axis=1) + bias)
        return log_softmax(self.logits(np.concatenate(pooled, axis=1)))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def train(texts: list[str], labels: list[str], settings: Training = Training()) -> ByteConvNet:
    """A network fitted to ``texts`` by Adam on random windows, equally many of each language."""
    rng = np.random.default_rng(settings.seed)
    languages = sorted(set(labels))
    samples = [[text.encode().lower() for text, label in zip(texts, labels) if label == one and text] for one in languages]
    samples = [of or [b" "] for of in samples]
    shape = (256, settings.filters)
    net = ByteConvNet(
        languages,
        settings.window,
        [rng.normal(0, 0.1, (width, *shape)).astype(np.float32) for width in settings.widths],
        [np.zeros(settings.filters, np.float32) for _ in settings.widths],
        rng.normal(0, 0.1, (settings.filters * len(settings.widths), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*net.tables, *net.biases, net.out, net.out_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    rows = np.arange(settings.batch)
    for step in range(1, settings.steps + 1):
        truth = rng.integers(0, len(languages), settings.batch)
        windows = np.zeros((settings.batch, settings.window), np.uint8)
        for row, language in enumerate(truth):
            text = samples[language][rng.integers(len(samples[language]))]
            length = settings.window if rng.random() < 0.6 else int(rng.integers(8, settings.window))
            start = int(rng.integers(0, max(1, len(text) - length + 1)))
            piece = np.frombuffer(text[start : start + length], np.uint8)
            windows[row, : len(piece)] = piece

        places, pooled = [], []
        for table, bias in zip(net.tables, net.biases):
            responses = net.responses(windows, table)
            places.append(responses.argmax(axis=1))
            pooled.append(responses.max(axis=1) + bias)
        pooled = np.concatenate(pooled, axis=1)
        error = np.exp(log_softmax(net.logits(pooled)))
        error[rows, truth] -= 1
        error /= settings.batch
        back = (error @ net.out.T) * (pooled > 0)
        gradients = []
        for table, place, part in zip(net.tables, places, np.split(back, len(settings.widths), axis=1)):
            gradient = np.zeros_like(table)
            for offset in range(len(table)):
                np.add.at(gradient[offset], (windows[rows[:, None], place + offset], np.arange(settings.filters)), part)
            gradients.append(gradient)
        gradients += [part.sum(axis=0) for part in np.split(back, len(settings.widths), axis=1)]
        gradients += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
        for weight, gradient, (mean, spread) in zip(weights, gradients, moments):
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient**2 - spread)
            weight -= settings.rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-7)
    return net


def judge(net: ByteConvNet, texts: list[bytes], windows_at_once: int = 96) -> np.ndarray:
    """Probability of each language for each whole text.

    A text is tiled with windows, the last one filled up with zeros. The mean
    of their log-probabilities, by the bytes in each, decides.
    """
    counts = np.array([max(1, -(-len(text) // net.window)) for text in texts])
    tiles = np.frombuffer(
        b"".join(text.lower().ljust(count * net.window, b"\0") for text, count in zip(texts, counts)), np.uint8
    ).reshape(-1, net.window)
    logs = np.concatenate([net.predict(tiles[at : at + windows_at_once]) for at in range(0, len(tiles), windows_at_once)])
    starts = np.cumsum(counts) - counts
    filled = np.full(len(tiles), net.window, np.float64)
    filled[starts + counts - 1] = [max(1, len(text) - (count - 1) * net.window) for text, count in zip(texts, counts)]
    mean = np.add.reduceat(logs * filled[:, None], starts) / np.add.reduceat(filled, starts)[:, None]
    return np.exp(log_softmax(mean))


def fit(docs: DataFrame, settings: Training = Training()) -> ByteConvNet | None:
    """A network for the values of ``lang`` in ``docs``, from a bounded sample; none without labelled text.

    It learns the 200 languages with the most documents. Columns besides ``lang``
    and ``text``, such as an id, only tell copies apart when the sample is drawn.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    drawn = F.xxhash64(F.lit(settings.seed), "text")
    last = F.greatest(F.length("text") - settings.sample_chars + 1, F.lit(1))
    piece = F.substring("text", (F.pmod(drawn, last) + 1).cast("int"), F.lit(settings.sample_chars))
    sample = class_sample(labelled, "lang", F.xxhash64(F.lit(settings.seed), *docs.columns), settings.per_language).select("lang", piece.alias("text")).toPandas()
    if sample.empty:
        return None
    sample = sample.sort_values(["lang", "text"])
    return train(sample["text"].tolist(), sample["lang"].tolist(), settings)


def with_language(docs: DataFrame, net: ByteConvNet | None) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and that column's name.

    The column is a struct of the predicted language and its probability. Texts
    that are null or have no letter, and all texts if there is no network, are
    ``und`` with probability 0.
    """
    name = unused_name(docs, "language")

    @F.arrow_udf("language string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            language = np.full(len(batch), UNDETERMINED, object)
            score = np.zeros(len(batch))
            if net is not None:
                known = np.flatnonzero(batch.is_valid().to_numpy(zero_copy_only=False))
                for at in range(0, len(known), 256):
                    rows = known[at : at + 256]
                    chances = judge(net, list(utf8(batch.take(pa.array(rows)))))
                    top = chances.argmax(axis=1)
                    language[rows] = np.array(net.languages, object)[top]
                    score[rows] = np.clip(chances[np.arange(len(rows)), top], 0, 1)
            yield struct_of(language=pa.array(language, pa.string()), score=score)

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.withColumn(name, predict(lettered)), name


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    net = fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    judged, name = with_language(docs.select("doc_id", "text"), net)
    return judged.select(
        "doc_id", held_out.alias("held_out"), F.col(name)["language"].alias("lang_pred"), F.col(name)["score"].alias("score")
    )
