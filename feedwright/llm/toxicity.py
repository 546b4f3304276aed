"""Toxic-text scores from a small convolutional classifier trained in numpy.

Words become vectors from one hashed embedding table, as the sum of the rows
for the whole word and for its first letters, so inflected forms of a known
insult are recognised.  Filters one, two and three words wide slide over the
text, and each keeps its largest response.  A logistic layer turns those into
one number.

The right cut differs by language, so it is calibrated for each language on
all labelled documents that training did not see, and the score is shifted until that cut
lies at :data:`CUT`.  The language is guessed from the text's own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.sampling import bounded_sample, fit_in_task, held_out
from feedwright.llm.words import NON_ALPHANUMERIC, hash_words, slices, text_buffer

#: A text counts as toxic from this score on.
CUT = 0.3
#: Sampled training documents for each label, and the longest text among them.
PER_LABEL = 2500
LONGEST_SAMPLE = 20_000
#: Width of the bands in which the network's outputs are counted to find the cuts, and the largest output told apart.
BAND, FARTHEST = 0.05, 30
BUCKETS, DEPTH, FILTERS, WIDTHS, HEADS = 1 << 18, 4, 4, (1, 2, 3), (4, 5)
RATE = 0.05


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (whole word first), and each text's first word."""
    hashes, first = hash_words(*text_buffer(texts), NON_ALPHANUMERIC, heads=HEADS)
    salt = np.arange(hashes.shape[1], dtype=np.uint64) * np.uint64(0x9E3779B9)
    return ((hashes + salt) % np.uint64(BUCKETS)).astype(np.int32), first


@dataclass
class ToxicityModel:
    """Parameters of the network and the calibrated cut for each language."""

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    offsets: dict[int, np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    languages: np.ndarray | None = None
    cuts: np.ndarray = field(default_factory=lambda: np.zeros(1))
    trained: bool = True

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        total = self.embedding[buckets[:, 0]]
        for column in range(1, buckets.shape[1]):
            total += self.embedding[buckets[:, column]]
        return total

    def responses(self, vectors: np.ndarray, width: int) -> np.ndarray:
        """Response of each filter at every word; the last words lack followers and see zeros."""
        total = vectors @ self.filters[width][0] + self.offsets[width]
        for k in range(1, width):
            total[:-k] += vectors[k:] @ self.filters[width][k]
        return total

    def raw(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The network's output for each text; texts without words get the bias alone."""
        full = np.flatnonzero(np.diff(first))
        out = np.full(len(first) - 1, self.bias, np.float64)
        if not len(full):
            return out
        # Two blank words after each text keep filters from reaching into the next one.
        vectors = np.zeros((len(buckets) + 2 * len(first), DEPTH), np.float32)
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        vectors[np.arange(len(buckets)) + 2 * text] = self.embed(buckets)
        starts = first[full] + 2 * full
        pooled = [np.maximum.reduceat(self.responses(vectors, width), starts, axis=0) for width in WIDTHS]
        out[full] += np.maximum(np.concatenate(pooled, axis=1), 0) @ self.output
        return out

    def language(self, buckets: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Index of each text's likeliest language by its words; 0 where nothing is known."""
        if self.languages is None:
            return np.zeros(len(first) - 1, int)
        votes = np.zeros((len(first) - 1, self.languages.shape[1]))
        for column in range(votes.shape[1]):
            total = np.concatenate([[0], np.cumsum(self.languages[buckets[:, 0], column], dtype=np.float64)])
            votes[:, column] = total[first[1:]] - total[first[:-1]]
        return np.where(np.ptp(votes, axis=1) > 0, votes.argmax(axis=1) + 1, 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; without labelled training rows every score is 0."""
        if not self.trained:
            return np.zeros(len(texts))
        buckets, first = _buckets(texts)
        shifted = self.raw(buckets, first) - self.cuts[self.language(buckets, first)] + np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _association(buckets: np.ndarray, first: np.ndarray, groups: np.ndarray, count: int) -> np.ndarray:
    """In how many texts of each group every bucket occurs."""
    seen = np.zeros((BUCKETS, count), np.float32)
    for i, (low, high) in enumerate(zip(first[:-1], first[1:])):
        seen[np.unique(buckets[low:high]), groups[i]] += 1
    return seen


def _initial(buckets: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """A network whose first embedding coordinate is the shrunken log odds of a bucket."""
    random = np.random.default_rng(11)
    seen, totals = _association(buckets, first, toxic, 2), np.bincount(toxic, minlength=2)
    odds = np.log((seen[:, 1] + 0.5) / (totals[1] + 1)) - np.log((seen[:, 0] + 0.5) / (totals[0] + 1))
    embedding = random.normal(0, 0.02, (BUCKETS, DEPTH)).astype(np.float32)
    embedding[:, 0] = odds * seen.sum(axis=1) / (seen.sum(axis=1) + 5) / (1 + len(HEADS))
    filters = {w: random.normal(0, 0.1, (w, DEPTH, FILTERS)).astype(np.float32) for w in WIDTHS}
    for kernel in filters.values():
        kernel[0, 0, :] += 1
    return ToxicityModel(embedding, filters, {w: np.zeros(FILTERS, np.float32) for w in WIDTHS},
                         np.full(FILTERS * len(WIDTHS), 0.2), -1.0)


def _train(model: ToxicityModel, buckets: np.ndarray, first: np.ndarray, toxic: np.ndarray,
           chosen: np.ndarray, epochs: int = 3) -> None:
    """Adagrad, one document at a time; only the words that won a maximum get a gradient."""
    squares: dict[str, np.ndarray | float] = {}

    def step(name: str, values: np.ndarray, gradient: np.ndarray) -> None:
        squares[name] = squares.get(name, 1e-2) + gradient ** 2
        values -= RATE * gradient / np.sqrt(squares[name])
    order = np.random.default_rng(13)
    for _ in range(epochs):
        for i in order.permutation(chosen):
            rows = buckets[first[i]:first[i + 1]]
            if not len(rows):
                continue
            vectors = np.concatenate([model.embed(rows), np.zeros((2, DEPTH), np.float32)])
            won = {}
            for width in WIDTHS:
                response = model.responses(vectors, width)
                at = response.argmax(axis=0)
                won[width] = at, response[at, np.arange(FILTERS)]
            pooled = np.maximum(np.concatenate([won[w][1] for w in WIDTHS]), 0)
            error = 1 / (1 + np.exp(-(pooled @ model.output + model.bias))) - toxic[i]
            back = error * model.output * (pooled > 0)
            for place, width in enumerate(WIDTHS):
                part = back[place * FILTERS:(place + 1) * FILTERS]
                kernel, change = model.filters[width], np.zeros_like(model.filters[width])
                for k in range(width):
                    at = np.minimum(won[width][0] + k, len(vectors) - 1)
                    change[k] = vectors[at].T * part
                    real = at < len(rows)
                    np.subtract.at(model.embedding, rows[at[real]], (RATE * kernel[k] * part).T[real][:, None, :])
                step(f"filters{width}", kernel, change)
                step(f"offsets{width}", model.offsets[width], part)
            step("output", model.output, error * pooled)
            model.bias -= RATE * error


def _best_cut(low: np.ndarray, high: np.ndarray, toxic: np.ndarray, total: np.ndarray) -> float:
    """The cut with the highest F1, in the middle of the gap that gives it.

    Each band of outputs has its lowest and highest one, and the weight of its toxic and of all its texts.
    """
    order = np.argsort(-low)
    low, high, toxic, total = low[order], high[order], toxic[order], total[order]
    best = int((2 * np.cumsum(toxic) / (np.cumsum(total) + toxic.sum())).argmax())
    return float(low[best] + (high[best + 1] if best + 1 < len(low) else low[best])) / 2


def _fit(sample: pa.Table) -> tuple[ToxicityModel, list[int]]:
    """The network learned from ``sample``, without cuts, and the ids of the documents it was trained on."""
    sample = sample.sort_by([("id", "ascending"), ("text", "ascending")])
    toxic, lang = sample["toxic"].to_numpy().astype(int), sample["lang"].to_pandas()
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros((1, DEPTH)), {}, {}, np.zeros(0), trained=False), []
    parts = [_buckets(part) for _, part in slices(sample["text"])]
    buckets = np.concatenate([rows for rows, _ in parts])
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(at) for _, at in parts]))])
    apart = np.arange(len(toxic)) % 4 == 3
    # Document statistics come from the training part only, so the rest stays unseen.
    inside = np.repeat(~apart, np.diff(first))
    seen_first = np.concatenate([[0], np.cumsum(np.diff(first)[~apart])])
    model = _initial(buckets[inside], seen_first, toxic[~apart])
    _train(model, buckets, first, toxic, np.flatnonzero(~apart))
    names = sorted(lang.dropna().unique())
    if names:
        spoken = lang.isin(names).to_numpy()
        groups = np.array([names.index(x) if x in names else 0 for x in lang])
        used = np.repeat(spoken, np.diff(first))
        seen = _association(buckets[used][:, :1], np.concatenate([[0], np.cumsum(np.diff(first)[spoken])]),
                            groups[spoken], len(names))
        rate = (seen + 0.5) / (np.bincount(groups[spoken], minlength=len(names)) + 1)
        evidence = seen.sum(axis=1, keepdims=True)
        centred = np.log(rate) - np.log(rate).mean(axis=1, keepdims=True)
        model.languages = (centred * evidence / (evidence + 5)).astype(np.float32)
    model.cuts = np.zeros(len(names) + 1)
    return model, sample["id"].filter(pa.array(~apart)).to_pylist()


def _calibrate(model: ToxicityModel, unseen: DataFrame, known: DataFrame, shares: dict[int, int]) -> None:
    """Set the cuts of ``model`` from every labelled document in ``unseen`` (``id``, ``text``).

    Only ids and outputs meet the labels, and only counts by language and band reach the driver.
    ``shares`` counts all labelled documents by label.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, part in slices(batch.column("text")):
                texts = _buckets(part)
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(low, len(part)), pa.array(model.language(*texts)),
                                                  pa.array(model.raw(*texts))], ["id", "language", "raw"])
    band = F.floor(F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.col("raw"))) / BAND)
    bands = unseen.mapInArrow(run, "id long, language long, raw double").join(known, F.col("id") == F.col("doc_id")) \
        .groupBy("language", band.alias("band")).agg(F.min("raw").alias("low"), F.max("raw").alias("high"),
                                                     F.sum("toxic").alias("toxic"), F.count("*").alias("total")) \
        .orderBy("language", "band").toArrow()
    guessed, low, high, toxic, total = (bands[c].to_numpy() for c in ("language", "low", "high", "toxic", "total"))
    clean = total - toxic
    if not min(toxic.sum(), clean.sum()):
        return
    right = toxic * shares[1] / toxic.sum()
    total = right + clean * shares[0] / clean.sum()
    model.cuts[:] = _best_cut(low, high, right, total)
    for language in range(1, len(model.cuts)):
        own = guessed == language
        if min(toxic[own].sum(), clean[own].sum()) >= 10:
            model.cuts[language] = _best_cut(low[own], high[own], right[own], total[own])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> ToxicityModel:
    """Learn from labelled documents that are not held out for evaluation.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); a document labelled twice
    counts as toxic if either label says so.  The network learns from at most ``2 * per_label``
    documents of each label, no longer than :data:`LONGEST_SAMPLE`.  The cuts come from all others.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = bounded_sample(known, "toxic", F.col("doc_id"), per_label).withColumnRenamed("doc_id", "labelled")
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .where(F.length("text") <= LONGEST_SAMPLE)
              .join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("id", "text", "lang", "toxic"))
    model, seen = fit_in_task(sample, _fit)
    if model.trained:
        # As many ids as the sample has documents.
        trained_on = docs.sparkSession.createDataFrame([(i,) for i in seen], "seen long")
        unseen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
            .where(F.col("id").isNotNull() & ~held_out(F.col("id"))).join(F.broadcast(trained_on), F.col("id") == F.col("seen"), "left_anti")
        _calibrate(model, unseen, known, shares)
    return model


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of every row; only the text is looked at.  Null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, part in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, len(part)), pa.array(model.score(part))], ["doc_id", "score"])
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score :data:`CUT` or more; all columns stay."""
    @F.arrow_udf("boolean")
    def kept(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, bool), *(model.score(part) < CUT for _, part in slices(column))]))
    return docs.where(kept(text_col))
