"""Language identification by multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed n-grams of one to three letters.  The
document frequencies cover every document that may be learned from.  The
sparse weights are trained with follow-the-regularised-leader (FTRL-proximal)
under elastic-net penalties, on a sample of ``per_language`` documents for
each language.  A temperature fitted on a part of the sample that training
did not see makes the scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.sampling import bounded_sample, fit_in_task, held_out
from feedwright.llm.words import slices

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Sampled training documents for each language, and the longest text among them.
PER_LANGUAGE = 1500
LONGEST_SAMPLE = 20_000
#: Texts are read in pieces of at most so many characters, and so many characters at once.
PIECE, AT_ONCE = 1 << 16, 1 << 18
#: Average TF-IDF weights are small; this brings them near 1 for the penalties below.
SCALE = 20.0
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.001


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case code of every letter, 0 for every other character."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x32400):
        char = chr(code)
        if char.isalpha():
            codes[code] = ord(char.lower()[0])
    return codes


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, where each text starts, and whether it has a letter.

    The first axis of the n-grams is their length.  Runs of other characters
    count as one blank, which has code 0.
    """
    padded = [f" {t or ''} " for t in texts]
    codes = _letters()[np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in padded])])
    letter = codes != 0
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[starts[:-1]] = True
    before = np.concatenate([[0], np.cumsum(keep)])
    found = np.concatenate([[0], np.cumsum(letter)])
    has_letter = found[starts[1:]] > found[starts[:-1]]
    chars = np.concatenate([codes[keep], np.zeros(2, np.uint32)])
    starts = before[starts]
    # An n-gram that would reach into the next text is one blank.
    chars_next = chars[1:-1].copy()
    chars_next[starts[1:] - 1] = 0
    after_next = chars[2:].copy()
    after_next[starts[1:] - 1] = 0
    after_next[np.maximum(starts[1:] - 2, starts[:-1])] = 0
    one = chars[:-2] * np.uint32(0x9E3779B1)
    two = one + (chars_next + np.uint32(1)) * np.uint32(0x85EBCA77)
    three = two + (after_next + np.uint32(1)) * np.uint32(0xC2B2AE3D)
    return np.stack([(h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
                     for h in (one, two, three)]), starts, has_letter


def ngrams_of_pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """:func:`ngrams` of bounded runs of pieces, each with the indexes of the texts they belong to."""
    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for low in range(0, len(text or "") or 1, PIECE):
            owners.append(i)
            pieces.append((text or "")[low:low + PIECE])
            size += len(pieces[-1])
            if size >= AT_ONCE:
                yield np.array(owners), *ngrams(pieces)
                owners, pieces, size = [], [], 0
    if pieces:
        yield np.array(owners), *ngrams(pieces)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each n-gram for each language, and the fitted temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def logits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        total, size = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        has_letter = np.zeros(len(texts), bool)
        for owner, grams, starts, letters in ngrams_of_pieces(texts):
            for column, weights in enumerate(self.weights):
                for row in grams:
                    np.add.at(total[:, column], owner, np.add.reduceat(weights[row], starts[:-1], dtype=np.float64))
            np.add.at(size, owner, 3 * np.diff(starts))
            np.logical_or.at(has_letter, owner, letters)
        return total / np.maximum(size, 1)[:, None] + self.bias, has_letter

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language and its probability; ``und`` and 0 for a text without letters."""
        if not texts or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        logits, has_letter = self.logits(texts)
        share = _softmax(logits / self.temperature)
        best = share.argmax(axis=1)
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)],
                np.where(has_letter, share.max(axis=1), 0.0))


def _softmax(logits: np.ndarray) -> np.ndarray:
    power = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return power / power.sum(axis=-1, keepdims=True)


def _document_frequencies(rows: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all rows each n-gram bucket occurs, and the number of rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen, n = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, bool), 0
        for batch in batches:
            for _, part in slices(batch.column(0)):
                last = 0
                for owner, grams, starts, _ in ngrams_of_pieces(part.to_pylist()):
                    for text, low, high in zip(owner, starts[:-1], starts[1:]):
                        if text != last:
                            total += seen
                            seen[:] = False
                            last = text
                        seen[grams[:, low:high]] = True
                total += seen
                seen[:] = False
                n += len(part)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total.tolist()])], ["n", "counts"])
    parts = rows.select("text").mapInArrow(count, "n long, counts array<long>")
    sums = parts.select("n", F.posexplode("counts").alias("bucket", "df")).groupBy("bucket") \
        .agg(F.sum("df").alias("df"), F.sum("n").alias("n")).where("n > 0").toPandas()
    df = np.zeros(BUCKETS)
    df[sums["bucket"].to_numpy(int)] = sums["df"].to_numpy(float)
    return df, int(sums["n"].max()) if len(sums) else 0


def _train(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
           epochs: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over the sampled documents in a fixed shuffled order."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(rows) -> np.ndarray:
        slack = np.maximum(np.abs(z[rows]) - L1, 0) * np.sign(z[rows])
        return -slack / ((BETA + np.sqrt(n[rows])) / ALPHA + L2)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(features)):
            rows, values = features[i]
            w = weights(rows)
            error = _softmax(values @ w)
            error[labels[i]] -= 1
            gradient = values[:, None] * error
            squared = n[rows] + gradient ** 2
            z[rows] += gradient - (np.sqrt(squared) - np.sqrt(n[rows])) / ALPHA * w
            n[rows] = squared
    final = weights(slice(None))
    return final[:-1], final[-1]


def _fit(sample: pa.Table, idf: np.ndarray) -> LanguageModel:
    """The model learned from ``sample``, with the n-grams' inverse document frequencies."""
    sample = sample.sort_by([("key", "ascending"), ("text", "ascending")])
    known, texts = sample["lang"].to_pylist(), sample["text"]
    languages = sorted(set(known))
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros(0), 1.0)
    features = []
    for _, part in slices(texts):
        own = [_weighted_ngrams(text, idf) for text in part.to_pylist()]
        ends = np.cumsum([len(rows) for rows, _ in own])[:-1]
        # Kept as parts of a few long arrays, whose memory can be given back.
        features += zip(*(np.split(np.concatenate(arrays), ends) for arrays in zip(*own)))
    labels = np.array([languages.index(x) for x in known])
    apart = np.arange(len(labels)) % 5 == 4
    chosen = np.flatnonzero(~apart)
    weights, bias = _train([features[i] for i in chosen], labels[chosen], len(languages))
    model = LanguageModel(languages, np.ascontiguousarray((weights * idf[:, None] * SCALE).T, np.float32), bias, 1.0)
    return LanguageModel(languages, model.weights, bias, _temperature(model, texts.filter(pa.array(apart)).to_pylist(), labels[apart]))


def fit_language_model(rows: DataFrame, per_language: int = PER_LANGUAGE, longest: int = LONGEST_SAMPLE) -> LanguageModel:
    """Learn from ``rows`` with columns ``key``, ``text`` and ``lang``.

    The weights are trained on about ``per_language`` texts of each language with at
    most ``longest`` characters.

    Rows without text or language are skipped.  Without any row the model
    knows no language and calls every text ``und``.
    """
    rows = rows.where("text is not null and lang is not null")
    df, n = _document_frequencies(rows)
    idf = np.log((1 + n) / (1 + df)) + 1
    sample = bounded_sample(rows.where(F.length("text") <= longest), "lang", F.col("key"), per_language)
    return fit_in_task(sample.select("key", "text", "lang"), lambda chosen: _fit(chosen, idf))


def _weighted_ngrams(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text and their TF-IDF weights; a constant comes last."""
    grams, _, _ = ngrams([text])
    rows, counts = np.unique(grams, return_counts=True)
    values = SCALE * counts * idf[rows] / grams.size
    return np.append(rows, BUCKETS).astype(np.int32), np.append(values, 1.0).astype(np.float32)


def _temperature(model: LanguageModel, texts: list[str], labels: np.ndarray) -> float:
    """The temperature with the smallest log loss on texts that training did not see."""
    if not texts:
        return 1.0
    logits, _ = model.logits(texts)
    grid = np.geomspace(0.5, 5, 40)
    loss = [-np.log(np.maximum(_softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit_on_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang") -> LanguageModel:
    """Learn from the documents that are not held out for evaluation."""
    return fit_language_model(docs.where(~held_out(F.col(id_col))).select(
        F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row; only the text is looked at.

    A null text, or one without letters, is ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, part in slices(batch.column("text")):
                languages, scores = model.predict(part.to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, len(part)), pa.array(languages, pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, minimum: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language is undetermined or scores under ``minimum``.

    A model that has learned no language cannot judge, so every text with a letter stays.
    """
    def judge(texts: list[str | None]) -> list[bool]:
        if model.languages:
            return [x != UNDETERMINED and s >= minimum for x, s in zip(*model.predict(texts))]
        return model.logits(texts)[1].tolist()

    @F.arrow_udf("boolean")
    def kept(column: pa.Array) -> pa.Array:
        return pa.array([x for _, part in slices(column) for x in judge(part.to_pylist())], pa.bool_())
    return docs.where(kept(text_col))
