"""Language identification with error-correcting output codes.

Each language has a binary codeword, and each bit has a linear classifier over hashed byte n-grams
that separates the languages with that bit set from the rest. A text is assigned the language whose
codeword is nearest to the classifier outputs, which tolerates a few bit errors. Distance uses the
loss-weighted decoding of Escalera et al., "On the Decoding Process in Ternary Error-Correcting
Output Codes" (2010): each bit is weighted by its classifier's accuracy on that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.batches import (
    Words,
    to_binary_array,
    to_byte_buffer,
    row_lists,
    slice_by_size,
)
from fondsmith.llm.frames import sanitize_text
from fondsmith.llm.training import labelled_sample
from fondsmith.llm.workers import prepare_workers, make_text_udf
from fondsmith.operators.frames import summarise

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang string, score double, ambiguous boolean, rejected boolean"
_BUCKET_BITS = 16
_MAX_NGRAM_LENGTH = 5
# N-grams use about 200 times the memory of their words, so extract them in bounded chunks.
_WORD_CHUNK_BYTES = 32 << 10
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SMOOTHING = 2.0
_LOSS_STEEPNESS = 4.0
_LETTER_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language identification model trained by `fit_languages`.

    Attributes:
        codewords: Code matrix of 1 and -1, with shape (languages, bits).
        weights: Classifier weights, with shape (bits, n-gram buckets).
        reliability: Each bit's weight in the decoding distance, with shape (languages, bits).
    """

    languages: tuple[str, ...]
    codewords: np.ndarray = field(repr=False)
    weights: np.ndarray = field(repr=False)
    reliability: np.ndarray = field(repr=False)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the mean n-gram weight per text and bit. Confident margins are near 1 or -1."""
        words = _distinct_words(texts)
        per_word = np.zeros((1 + len(self.weights), len(words.distinct)))
        for chunk, buckets, word_ids in _iter_ngram_chunks(words.distinct):
            sum_by_word = partial(np.bincount, word_ids)
            per_word[:, chunk] = [
                sum_by_word(),
                *(sum_by_word(w[buckets]) for w in self.weights),
            ]
        counts, *sums = (
            np.bincount(words.text, row[words.word], len(texts)) for row in per_word
        )
        return (
            np.reshape(sums, (len(self.weights), len(texts))) / np.maximum(counts, 1)
        ).T

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text against each language's codeword."""
        loss = np.exp(_LOSS_STEEPNESS * np.clip(margins, -1, 1))
        positive_weights = self.reliability * (self.codewords > 0)
        return (1 / loss) @ positive_weights.T + loss @ (
            self.reliability - positive_weights
        ).T

    def predictions(self, min_lead: float, texts: pa.Array) -> pa.Array:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*self.languages, UNDETERMINED, UNDETERMINED], object)
        # Pad with two columns so a runner-up exists even with fewer than two languages.
        scores = np.pad(
            1 / (self.distances(self.margins(texts)) + 1e-12), ((0, 0), (0, 2))
        )
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        ambiguous = has_letters & (best < min_lead * second_best)
        columns = {
            "lang": np.where(has_letters, labels[scores.argmax(axis=1)], UNDETERMINED),
            "score": has_letters * best / np.maximum(scores.sum(axis=1), 1e-12),
            "ambiguous": ambiguous,
            "rejected": ambiguous | ~has_letters,
        }
        return pa.StructArray.from_arrays(
            [*map(pa.array, columns.values())], list(columns)
        )


def fit_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    max_training_rows: int = 10_000,
) -> LanguageModel:
    """Train a model to identify the languages in `label_col` (at most 256).

    Rows with a null id, a null label or no letters are ignored, and duplicate rows count once.
    N-grams are counted on the executors; only per-language totals are collected to the driver.

    Args:
        max_training_rows: Maximum training sample size, split equally across languages.
    """
    prepare_workers(docs.sparkSession)
    label = F.col(label_col).cast("string")
    sample = labelled_sample(docs, None, id_col, text_col, label, max_training_rows)
    sample = sample.filter(F.col("text").rlike(r"\p{L}")).select("label", "text")
    partial_counts = sample.mapInArrow(
        _count_ngrams, "label string, bucket long, grams double"
    )
    totals = summarise(partial_counts, "label", "bucket", grams="sum(grams)").toArrow()
    languages = pc.unique(totals["label"]).sort()
    counts = np.zeros((len(languages), 1 << _BUCKET_BITS))
    label_indices = pc.index_in(totals["label"], languages)
    counts[label_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "grams"
    ].to_numpy()
    code = codewords(len(languages))
    model = LanguageModel(
        tuple(languages.to_pylist()),
        code,
        _fit_bit_classifiers(counts, code),
        np.ones(code.shape),
    )
    return replace(model, reliability=_estimate_bit_reliability(model, sample))


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
    min_lead: float = 1.1,
) -> DataFrame:
    """Add a struct column with the language predicted from each full text, without a shuffle.

    The struct has `lang`, a `score` from 0 to 1, and two flags: `ambiguous` if the runner-up's
    distance is less than `min_lead` times the best distance, and `rejected` if the text is
    ambiguous or has no letters. Ties are broken alphabetically. Null, empty and letterless texts
    get `und` with score 0, as do all texts if the model has no languages. All rows and other
    columns are preserved; an existing `output_col` is overwritten.
    """
    predict = make_text_udf(
        docs.sparkSession, partial(model.predictions, min_lead), _RESULT_SCHEMA
    )
    return docs.withColumn(output_col, predict(sanitize_text(text_col)))


def codewords(count: int) -> np.ndarray:
    """Return `count` Hadamard matrix rows, any two of which differ in at least half their bits.

    For up to five languages the code is exhaustive: its bits cover every binary split.
    """
    rows = (1 << np.arange(count)) >> 1 if count <= 5 else np.arange(count)
    bits = np.arange(1, 1 << int(rows.max(initial=0)).bit_length())
    return 1.0 - 2.0 * (np.bitwise_count(rows[:, None] & bits) & 1)


def _fit_bit_classifiers(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit minimum-variance weights per bit, whose mean over each language equals its code bit."""
    totals = counts.sum(axis=1, keepdims=True)
    frequencies = counts / totals
    scaled = frequencies / ((counts + _SMOOTHING) / totals).sum(axis=0)
    overlap = scaled @ frequencies.T
    ridge = 1e-6 * np.eye(len(counts))
    return (np.linalg.solve(overlap + ridge, code).T @ scaled).astype(np.float32)


def _estimate_bit_reliability(model: LanguageModel, sample: DataFrame) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalized to sum to 1 for each language."""

    def predict_bits(texts: pa.Array) -> pa.Array:
        return row_lists(np.sign(model.margins(texts)))

    bits = make_text_udf(sample.sparkSession, predict_bits, "array<double>")("text")
    predictions = sample.select("label", F.posexplode(bits).alias("bit", "sign"))
    accuracy = np.ones(model.codewords.shape)
    for row in summarise(
        predictions, "label", "bit", lean="sum(sign) / (count(*) + 2)"
    ).collect():
        index = model.languages.index(row.label), row.bit
        accuracy[index] = (1 + row.lean * model.codewords[index]) / 2
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label = {}
    for batch in batches:
        for label in pc.unique(batch["label"]).to_pylist():
            words = _distinct_words(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            doc_freqs = np.bincount(words.word, minlength=len(words.distinct))
            for chunk, buckets, word_ids in _iter_ngram_chunks(words.distinct):
                chunk_counts = np.bincount(
                    buckets, doc_freqs[chunk][word_ids], 1 << _BUCKET_BITS
                )
                counts_by_label[label] = counts_by_label.get(label, 0) + chunk_counts
    for label, counts in counts_by_label.items():
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": [label] * len(nonzero),
                "bucket": nonzero,
                "grams": counts[nonzero],
            }
        )


def _distinct_words(texts: pa.Array) -> Words:
    """Lowercase and deduplicate each text's words, so repeated words cannot dominate."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    return Words.of(
        to_binary_array(_LETTER_BYTES[data], offsets).view(pa.large_string())
    ).once_per_text()


def _iter_ngram_chunks(
    words: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Split the words into chunks and yield each slice with its `_hash_ngrams` result."""
    for chunk in slice_by_size(to_byte_buffer(words)[1], _WORD_CHUNK_BYTES):
        yield chunk, *_hash_ngrams(words[chunk])


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of each n-gram of the space-padded words."""
    space, separator = (pa.scalar(text, words.type) for text in (" ", ""))
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(space, words, space, separator)
    )
    byte_word_ids = np.repeat(np.arange(len(words)), np.diff(offsets))
    buckets, word_ids = [], []
    ngrams = np.zeros(len(data) + 1, np.uint64)
    for offset in range(_MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | data[offset:]
        within_word = byte_word_ids[: len(ngrams)] == byte_word_ids[offset:]
        buckets.append(ngrams[within_word] * _HASH_FACTOR >> (64 - _BUCKET_BITS))
        word_ids.append(byte_word_ids[offset:][within_word])
    return np.concatenate(buckets).view(np.int64), np.concatenate(word_ids)
