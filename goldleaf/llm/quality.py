"""Document quality by attention over passages.

A document is a bag of passages and only the bag is labelled. Every passage is
described by what its words and characters look like and encoded by a small
network; gated attention then weighs the passages, and the weighted mean is
scored. One bad passage in a long document can so decide its label, and the
weights learn which do. The network is trained on the driver on a bounded
sample of labelled documents and applied to all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import TEXT, map_texts, read_table, with_columns
from goldleaf.llm.words import EXACT, slices, words_of

PASSAGE_WORDS = 64

# About so many labelled documents are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 4000
STEPS = 250
RATE = 0.02
HIDDEN = 16
GATES = 8
SHRINK = 1e-4

# A document is good if its score is at least this.
ACCEPTED = 0.7

# Words that occurred at most so many words before.
NEAR_WORDS = (1, 2, 4, 8, 16)

# Kinds of characters; each is a feature: its share of the passage.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", ".", ",;:", "!?", "|", "#$%&*@^~+=<>\\_`", "\"'()[]{}-/")
KIND_OF = np.full(256, len(KINDS), dtype=np.int64)  # the last kind: beyond ASCII and control characters
for _number, _kind in enumerate(KINDS):
    KIND_OF[[ord(c) for c in _kind]] = _number
FEATURES = len(KINDS) + 1 + len(NEAR_WORDS) + 4


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features, passages of each text). A text without words has one passage of zeros."""
    words = words_of(texts, EXACT)
    counts = words.counts
    per_text = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first_passage = np.cumsum(per_text) - per_text
    total = int(per_text.sum())
    out = np.zeros((total, FEATURES))
    if len(words.start) == 0:
        return out, per_text
    in_text = np.arange(len(words.row)) - (np.cumsum(counts) - counts)[words.row]
    passage = first_passage[words.row] + in_text // PASSAGE_WORDS
    size = np.bincount(passage, minlength=total)
    begins = np.flatnonzero(np.diff(passage, prepend=-1))

    # A passage's characters go on to the next one's first word; what follows a text's last word is not its own.
    starts = words.start[begins]
    ends = np.minimum(np.append(starts[1:], len(words.data)), words.offsets[words.row[begins] + 1])
    length = ends - starts
    at = np.repeat(starts - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
    kinds = len(KINDS) + 1
    there = np.bincount(np.repeat(passage[begins], length) * kinds + KIND_OF[words.data[at]], minlength=total * kinds)
    out[:, :kinds] = there.reshape(total, kinds) / np.maximum(1, there.reshape(total, kinds).sum(axis=1, keepdims=True))

    again = np.zeros(len(words.hash), dtype=bool)
    share = lambda flags: np.bincount(passage, weights=flags, minlength=total) / np.maximum(1, size)
    back = 0
    for column, near in enumerate(NEAR_WORDS, kinds):
        while back < near:
            back += 1
            again[back:] |= (words.hash[back:] == words.hash[:-back]) & (words.row[back:] == words.row[:-back])
        out[:, column] = share(again)
    width = words.end - words.start
    out[:, -4] = share(np.minimum(width, 30)) / 10
    out[:, -3] = share(width > 12)
    out[:, -2] = share(width <= 3)
    out[:, -1] = np.minimum(size, PASSAGE_WORDS) / PASSAGE_WORDS
    return out, per_text


class Network(NamedTuple):
    mean: np.ndarray
    spread: np.ndarray
    encode: np.ndarray
    encode_bias: np.ndarray
    tanh_gate: np.ndarray
    sigmoid_gate: np.ndarray
    attend: np.ndarray
    score: np.ndarray
    score_bias: np.ndarray


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def forward(net: Network, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """All values of the network, by name; ``p`` is each document's score."""
    begins = np.cumsum(counts) - counts
    of = np.repeat(np.arange(len(counts)), counts)
    x = (features - net.mean) / net.spread
    h = np.tanh(x @ net.encode + net.encode_bias)
    t, s = np.tanh(h @ net.tanh_gate), sigmoid(h @ net.sigmoid_gate)
    raw = (t * s) @ net.attend
    weight = np.exp(raw - np.maximum.reduceat(raw, begins)[of])
    weight /= np.add.reduceat(weight, begins)[of]
    z = np.add.reduceat(weight[:, None] * h, begins)
    return {"x": x, "h": h, "t": t, "s": s, "weight": weight, "z": z, "of": of, "begins": begins, "p": sigmoid(z @ net.score + net.score_bias)}


def train(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Network:
    """The network with the least log loss, by Adam steps over the whole sample."""
    random = np.random.default_rng(0)
    normal = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0]), shape)
    net = Network(
        features.mean(axis=0), features.std(axis=0) + 1e-3, normal(FEATURES, HIDDEN), np.zeros(HIDDEN),
        normal(HIDDEN, GATES), normal(HIDDEN, GATES), normal(GATES), normal(HIDDEN), np.zeros(1),
    )
    fixed, learned = net[:2], list(net[2:])
    first, second = [np.zeros_like(v) for v in learned], [np.zeros_like(v) for v in learned]
    for step in range(1, STEPS + 1):
        net = Network(*fixed, *learned)
        v = forward(net, features, counts)
        wrong = (v["p"] - labels) / len(labels)
        to_z = wrong[:, None] * net.score
        to_weight = (to_z[v["of"]] * v["h"]).sum(axis=1)
        mean = np.add.reduceat(v["weight"] * to_weight, v["begins"])
        to_raw = v["weight"] * (to_weight - mean[v["of"]])
        to_gate = to_raw[:, None] * net.attend
        to_t, to_s = to_gate * v["s"] * (1 - v["t"] ** 2), to_gate * v["t"] * v["s"] * (1 - v["s"])
        to_h = v["weight"][:, None] * to_z[v["of"]] + to_t @ net.tanh_gate.T + to_s @ net.sigmoid_gate.T
        to_x = to_h * (1 - v["h"] ** 2)
        slopes = [v["x"].T @ to_x, to_x.sum(axis=0), v["h"].T @ to_t, v["h"].T @ to_s, (v["t"] * v["s"]).T @ to_raw, v["z"].T @ wrong, wrong.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            slope = slope + SHRINK * learned[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            learned[i] = learned[i] - RATE * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return Network(*fixed, *learned)


UNTRAINED = Network(
    np.zeros(FEATURES), np.ones(FEATURES), np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN),
    np.zeros((HIDDEN, GATES)), np.zeros((HIDDEN, GATES)), np.zeros(GATES), np.zeros(HIDDEN), np.zeros(1),
)

# Documents are sampled by a hash of their id, out of so many.
HASHES = 1 << 53


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample: int = TRAINING_DOCUMENTS) -> Network:
    """A network learned from documents with a ``quality`` of 0 or 1 in ``labels``; other labels are left out.

    Without a labelled document there is nothing to learn, and the network
    scores every text 0.5.
    """
    labels = labels.where("quality in (0, 1)").select(id_column, "quality")
    share = min(HASHES, HASHES * sample // max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(id_column), F.lit(HASHES)) < share)  # about ``sample`` rows

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features, counts = passages(part.column("text"))
                own = [x.ravel() for x in np.split(features, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("quality"), pa.array(own, pa.list_(pa.float64()))], names=["id", "quality", "features"])

    rows = documents.select(id_column, "text").join(F.broadcast(chosen), id_column).select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("quality"), "text")
    found = rows.mapInArrow(described, f"id {dict(documents.dtypes)[id_column]}, quality int, features array<double>").toPandas()
    if len(found) == 0:
        return UNTRAINED
    found = found.sort_values(["id", "quality"], kind="stable")
    counts = found["features"].map(len).to_numpy() // FEATURES
    return train(np.concatenate(found["features"].to_list()).reshape(-1, FEATURES), counts, found["quality"].to_numpy(float))


def score_quality(documents: DataFrame, network: Network, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with score and predicted, from its whole text.

    score is the probability of label 1, predicted 1 if it is at least 0.7. A
    null text and one without words are scored as one empty passage. Repeated
    rows stay repeated. Kept columns called score or predicted are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, TEXT):
                score = forward(shared.value, *passages(part.column(TEXT)))["p"]
                yield with_columns(part, {"score": pa.array(score), "predicted": pa.array((score >= ACCEPTED).astype(np.int32))})

    return map_texts(documents, keep, scored, "score double, predicted int")


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    network = fit_quality(documents, read_table(spark, folder, "labels").where(~held_out()))
    return score_quality(documents, network).select("doc_id", held_out().alias("held_out"), "score", "predicted")
