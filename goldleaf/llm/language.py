"""Language identification with unigram piece probabilities.

Each language has a probability for every piece of a fixed public vocabulary,
learned from labelled documents. A word's probability in a language is the sum
over all its segmentations into pieces, computed by a forward pass; a text has
the product of its words'. Distinct words are scored once for each slice of
texts, and words with a common beginning share its part of the forward pass.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.lattice import LONGEST, Trie, Vocabulary, distinct_words, sentencepiece_vocabulary, tries
from goldleaf.llm.tables import TEXT, map_texts, read_table, with_columns
from goldleaf.llm.words import LETTERS, slices, words_of

UNKNOWN = "und"

# About so many documents of each language are learned from, chosen by a hash of their id.
TRAINING_DOCUMENTS = 400
# Words are scored in so many languages at a time, to bound memory.
LANGUAGES_AT_ONCE = 100
FITTING_ROUNDS = 4
SMOOTHING = 0.1

# Keeps products of many small probabilities within range; it cancels out between languages.
PER_BYTE = 30.0


class LanguageModel(NamedTuple):
    """probability: a row for each piece of the vocabulary, a column for each language."""

    languages: list[str]
    vocabulary: Vocabulary
    probability: np.ndarray


def best_segmentation(trie: Trie, vocabulary: Vocabulary, cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, where it begins) that ends the cheapest segmentation of each shared prefix."""
    least = np.full(trie.shared.shape, np.inf)
    least[:, 0] = 0
    last, begins = np.zeros(trie.shared.shape, np.int64), np.zeros(trie.shared.shape, np.int64)
    for depth, nodes, found in trie.spans(vocabulary):
        for begin, at, piece in found:
            row = nodes[at]
            total = least[trie.shared[row, begin], begin] + cost[piece]
            better = total < least[row, depth]
            row = row[better]
            least[row, depth], last[row, depth], begins[row, depth] = total[better], piece[better], begin
    return last, begins


def fit_pieces(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Probabilities of the pieces: counts over the likeliest segmentations, repeated with what they give."""
    words = words_of(texts, LETTERS, LONGEST - 1)
    rows, which = distinct_words(words)
    weight = np.bincount(which, minlength=len(rows)).astype(float)
    all_tries = list(tries(rows))
    cost = np.ones(len(vocabulary.pieces))
    for _ in range(FITTING_ROUNDS):
        count = np.full(len(cost), SMOOTHING)
        for numbers, trie in all_tries:
            last, begins = best_segmentation(trie, vocabulary, cost)
            row, end = np.arange(len(numbers)), trie.length.copy()
            while len(row):
                node = trie.shared[row, end]
                count += np.bincount(last[node, end], weights=weight[numbers[row]], minlength=len(count))
                end = begins[node, end]
                row, end = row[end > 0], end[end > 0]
        cost = -np.log(count / count.sum())
    return np.exp(-cost)


def fit_languages(labelled: DataFrame, pieces: str, id_column: str = "doc_id", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """A model of all languages in ``lang``, one task for each; rows without text or language are left out.

    ``pieces`` is the path of a sentencepiece model that gives the vocabulary.
    """
    vocabulary, _ = sentencepiece_vocabulary(pieces)
    labelled = labelled.select(id_column, "lang", "text").where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count()
    share = F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) * F.col("count") < F.lit(1_000_000 * documents)
    sample = labelled.join(F.broadcast(sizes), "lang").where(share).select("lang", "text")

    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        probability = fit_pieces(pa.array(rows["text"], pa.string()), vocabulary)
        return pd.DataFrame({"lang": key[0], "probability": [probability]})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, probability array<double>").toPandas().sort_values("lang")
    table = np.array(fitted["probability"].tolist()).reshape(len(fitted), len(vocabulary.pieces)).T
    return LanguageModel(fitted["lang"].tolist(), vocabulary, table)


def language_blocks(model: LanguageModel) -> Iterator[LanguageModel]:
    """The model in parts of up to LANGUAGES_AT_ONCE languages, in order."""
    for at in range(0, len(model.languages), LANGUAGES_AT_ONCE):
        some = slice(at, at + LANGUAGES_AT_ONCE)
        yield LanguageModel(model.languages[some], model.vocabulary, model.probability[:, some])


def word_scores(rows: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log probability of each distinct word in each language."""
    size = np.array([len(p) for p in model.vocabulary.pieces])
    probability = model.probability * (PER_BYTE**size)[:, None]
    out = np.zeros((len(rows), len(model.languages)))
    for numbers, trie in tries(rows):
        forward = np.zeros((*trie.shared.shape, len(model.languages)))
        forward[:, 0] = 1
        for depth, nodes, found in trie.spans(model.vocabulary):
            for begin, at, piece in found:
                row = nodes[at]
                forward[row, depth] += forward[trie.shared[row, begin], begin] * probability[piece]
        words = np.arange(len(numbers))
        out[numbers] = np.log(forward[trie.shared[words, trie.length], trie.length])
    return out


def identify_languages(documents: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with lang_pred and score, from its whole text.

    score is the probability of the language among those of the model. A null
    text and one without a letter get ``und`` and 0, as does every text if the
    model has no language. Repeated rows stay repeated. Kept columns called
    lang_pred or score are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in slices(batch, TEXT):
                words = words_of(part.column(TEXT), LETTERS, LONGEST - 1)
                rows, which = distinct_words(words)
                sums = [np.bincount(words.row, weights=s[which], minlength=part.num_rows) for some in language_blocks(model) for s in word_scores(rows, some).T]
                total = np.stack(sums or [np.zeros(part.num_rows)], axis=1)
                best = np.argmax(total, axis=1)
                score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                known = part.column("_letters").fill_null(False).to_numpy(zero_copy_only=False) & (len(model.languages) > 0)
                lang = names[np.where(known, best, len(names) - 1)]
                yield with_columns(part, {"lang_pred": pa.array(lang, pa.string()), "score": pa.array(np.where(known, score, 0.0))})

    return map_texts(documents, keep, identified, "lang_pred string, score double", letters=F.col("text").rlike(r"\p{L}"))


def held_out(id_column: str = "doc_id"):
    """Whether a document is kept from learning: a third of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = fit_languages(documents.where(~held_out()), default_pieces())
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
