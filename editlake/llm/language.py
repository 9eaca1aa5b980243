"""Language identification using averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

Text is lowercased, and digits and punctuation are replaced with spaces. Subwords are UTF-8 byte n-grams of length two
to four, hashed into ``2**18`` buckets. The model size is therefore fixed, and inference is one scan with no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.llm.batches import apply_text_udf, chunk_slices, to_struct_array
from editlake.llm.columns import text_or_empty, with_struct_fields
from editlake.llm.learning import SparseRows, fit_temperature, minibatches, softmax
from editlake.llm.words import normalize_texts, concat_utf8_bytes
from editlake.sources.scratch import materialize_with_metrics

UNDETERMINED = "und"

_BUCKET_BITS = 18
_SUBWORD_BYTES = (2, 3, 4)
_LETTER = r"\p{L}"
_SPACE_BYTE = ord(" ")
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).islower() else _SPACE_BYTE for byte in range(256)
)
# Knuth's multiplier for 32-bit multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Each document is split into snippets of one of these lengths, so training and calibration also cover short texts.
_SNIPPET_CHARS = (24, 64, 200)
_BATCH_ROWS = 32
_EPOCHS = 4
_MIN_STEPS = 500
_RATE = 1.0
_HOLDOUT_MODULUS = 6
# Relax the thresholds so that one foreign word cannot cause a rejection when all held-out snippets score perfectly.
_SLACK = 0.9


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model, created by :func:`train_language_model`."""

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    # Rejection thresholds: the minimum predicted probability and the minimum fraction of subwords seen in training.
    min_score: float = 0.0
    min_familiarity: float = 0.0

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

        A prediction is rejected if the text is too mixed, too short or out of distribution. Text that is null or has
        no letters is labelled ``und`` with score 0 and rejected. Ties go to the first entry in ``languages``.
        """
        prediction = apply_text_udf(
            self._predict,
            "struct<lang_pred:string,score:double,rejected:boolean>",
            "text",
        )
        return with_struct_fields(docs, prediction)

    def _predict(self, texts: pa.Array) -> pa.Array:
        logits, coverage = self._read(texts)
        probabilities = softmax(logits / self.temperature)
        predictions = np.array(self.languages, object)[probabilities.argmax(axis=1)]
        is_determined = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & (predictions != UNDETERMINED)
        score = probabilities.max(axis=1) * is_determined
        rejected = (
            ~is_determined
            | (score < self.min_score)
            | (coverage < self.min_familiarity)
        )
        return to_struct_array(
            lang_pred=np.where(is_determined, predictions, UNDETERMINED),
            score=score,
            rejected=rejected,
        )

    def _read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and subword coverage (the fraction of its subwords seen in training)."""
        subwords = _subword_features(texts)
        n_subwords = np.maximum(subwords.sizes(), 1)
        mean_embeddings = (
            np.column_stack(
                [subwords.sums(dimension) for dimension in self.embeddings.T]
            )
            / n_subwords[:, None]
        )
        return (
            mean_embeddings @ self.output,
            subwords.sums((self.embeddings[:, 0] != 0).astype(np.float32)) / n_subwords,
        )


def train_language_model(
    docs: DataFrame,
    *,
    max_snippets: int = 30_000,
    dimensions: int = 16,
    reject_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of ``docs``, ignoring rows with a null or ``und`` language.

    Texts are split into snippets, and at most ``max_snippets`` are randomly sampled from a roughly equal number of
    documents per language. One document in six is held out to calibrate the softmax temperature and the rejection
    thresholds, which reject at most ``reject_rate`` of the correctly classified snippets. With no training data, the
    model always predicts ``und``.
    """
    sample = _sample_snippets(docs, max_snippets, seed)
    languages = sorted(set(sample["lang"].to_pylist())) or [UNDETERMINED]
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    texts = sample["text"].combine_chunks()
    is_held_out = sample["document"].to_numpy() % _HOLDOUT_MODULUS == 0
    is_held_out &= np.isin(labels, labels[~is_held_out])

    embeddings, output_weights = _fit_sgd(
        texts.filter(~is_held_out),
        labels[~is_held_out],
        len(languages),
        dimensions,
        seed,
    )
    if len(languages) < dimensions:
        # Averaging commutes with the output projection, so precompute it to sum fewer values per subword at inference.
        embeddings = embeddings @ output_weights
        output_weights = np.eye(len(languages))
    model = LanguageModel(languages, np.asfortranarray(embeddings), output_weights)
    return (
        _calibrate(model, texts.filter(is_held_out), labels[is_held_out], reject_rate)
        if is_held_out.any()
        else model
    )


def _sample_snippets(docs: DataFrame, max_snippets: int, seed: int) -> pa.Table:
    labelled = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    labelled = labelled.filter(F.col("lang") != UNDETERMINED)
    doc_counts, metrics = materialize_with_metrics(
        labelled.groupBy("lang").count(), "languages", languages=F.count("*")
    )
    if metrics["languages"] > max_snippets:
        raise ValueError(
            f"{metrics['languages']} languages cannot be learned from {max_snippets} snippets"
        )
    docs_per_language = -(-max_snippets // (4 * max(metrics["languages"], 1)))

    doc_hash = F.xxhash64(F.lit(seed), "text")
    sampled_docs = labelled.join(F.broadcast(doc_counts), "lang").filter(
        F.pmod(F.xxhash64(doc_hash), "count") < docs_per_language
    )
    patterns = F.lit([rf"(?s).{{1,{n_chars}}}" for n_chars in _SNIPPET_CHARS])
    pattern = F.get(patterns, F.pmod(F.hash(doc_hash), F.lit(len(_SNIPPET_CHARS))))
    split_docs = sampled_docs.select(
        "lang",
        doc_hash.alias("document"),
        F.regexp_extract_all("text", pattern, 0).alias("snippets"),
    )
    snippets = split_docs.select(
        "lang", "document", F.explode("snippets").alias("text")
    ).filter(F.col("text").rlike(_LETTER))
    return (
        snippets.distinct()
        .orderBy(F.xxhash64("document", "text", "lang"))
        .limit(max_snippets)
        .toArrow()
    )


def _fit_sgd(
    texts: pa.Array, labels: np.ndarray, n_languages: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the cross-entropy loss by stochastic gradient descent, decaying the learning rate linearly to zero.

    Embeddings are zero-initialized so that unseen subwords contribute nothing to the logits.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**_BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(
        0, dimensions**-0.5, (dimensions, n_languages)
    ).astype(np.float32)
    n_steps = max(_MIN_STEPS, _EPOCHS * len(texts) // _BATCH_ROWS)
    for step, batch in enumerate(minibatches(len(texts), _BATCH_ROWS, n_steps, rng)):
        bucket_ids, counts = _subword_features(texts.take(batch)).dense()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        mean_embeddings = frequencies @ embeddings[bucket_ids]
        errors = softmax(mean_embeddings @ output_weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors *= _RATE * (1 - step / n_steps)
        embeddings[bucket_ids] -= frequencies.T @ (errors @ output_weights.T)
        output_weights -= mean_embeddings.T @ errors / len(batch)
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, reject_rate: float
) -> LanguageModel:
    logits, coverage = map(
        np.concatenate,
        zip(*(model._read(texts[chunk]) for chunk in chunk_slices(texts))),
    )
    temperature = fit_temperature(logits, labels)
    is_correct = logits.argmax(axis=1) == labels
    if not is_correct.any():
        return replace(model, temperature=temperature, min_score=1.0)
    # Derive the thresholds from correctly classified snippets only. The rest are often quotations in another language
    # that the model identifies with justified confidence, so no score threshold would reduce that error rate.
    scores = softmax(logits / temperature).max(axis=1)
    min_score, min_coverage = (
        _SLACK * np.quantile(values[is_correct], reject_rate)
        for values in (scores, coverage)
    )
    return replace(
        model,
        temperature=temperature,
        min_score=min_score,
        min_familiarity=min_coverage,
    )


def _subword_features(texts: pa.Array) -> SparseRows:
    """Return the hash bucket of every subword that starts with a letter, or with a space followed by a letter."""
    max_length = max(_SUBWORD_BYTES)
    padded = pc.binary_join_element_wise(
        " ", normalize_texts(texts).cast(pa.string()), " " * max_length, ""
    )
    data, offsets = concat_utf8_bytes(padded)
    data = data.translate(_LETTERS_ONLY) + b" " * max_length
    byte_windows = np.ndarray(offsets[-1], "<u4", data, strides=(1,))
    starts = np.flatnonzero(byte_windows.astype(np.uint16) != _SPACE_BYTE * 0x101)
    byte_windows = byte_windows[starts]

    buckets = np.empty((len(starts), len(_SUBWORD_BYTES)), np.int64)
    for column, length in enumerate(_SUBWORD_BYTES):
        buckets[:, column] = (
            (byte_windows & np.uint32(256**length - 1)) * _HASH_MULTIPLIER
        ) >> (32 - _BUCKET_BITS)
    n_subwords = np.diff(np.searchsorted(starts, offsets)) * len(_SUBWORD_BYTES)
    return SparseRows(
        np.repeat(np.arange(len(texts), dtype=np.int32), n_subwords),
        buckets.ravel(),
        len(texts),
    )
