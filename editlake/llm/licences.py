"""Licence detection: a classifier predicts each paragraph's licence family, and template matching confirms it.

The classifier is a multinomial logistic regression on binary word n-gram features (n = 1 to 3), with L1 regularization
for sparsity. Besides the families, it has one class for ordinary text and one for notices of ``unknown`` licences.
Probabilities are calibrated on held-out examples, and predictions below the calibrated threshold are also reported as
unknown. A prediction is confirmed if the paragraph contains most of one of the predicted family's templates.

A paragraph ends at a line break, unless the line is hard-wrapped (short and ending mid-sentence). Scanning takes a
single pass with no shuffle, and the model size depends only on the templates.
"""

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editlake.llm import licence_texts
from editlake.llm.batches import apply_text_udf, to_struct_array
from editlake.llm.columns import text_or_empty, with_struct_fields
from editlake.llm.hashing import HashIndex, RollingHash, distinct_pairs
from editlake.llm.learning import (
    Adagrad,
    SparseRows,
    sample_by_hash,
    fit_temperature,
    minibatches,
    softmax,
)
from editlake.llm.licence_texts import LicenceFamily
from editlake.llm.words import tokenize_normalized

UNKNOWN, NONE = "unknown", "none"

_NGRAM_LENGTHS = (1, 2, 3)
_PARAGRAPH_PATTERN = re.compile(
    r"(?=\S)(?:[^\n]{0,99}[\w,;][ \r]*\n(?=[ \t]*\S))*[^\n]+"
)
_EXAMPLES_PER_CLASS = 400
_BATCH_ROWS = 64
_STEPS = 1500
_RATE = 1.0
_L1 = 0.002
_PROSE_CHARS = 400
# Maximum error rate among the held-out paragraphs that are assigned a family.
_ERROR_RATE = 0.01
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = (
    "struct<n_paragraphs:long,findings:"
    "array<struct<start:int,end:int,family:string,probability:double,similarity:double,confirmed:boolean>>>"
)


@dataclass(frozen=True)
class LicenceScanner:
    """A model trained by :func:`train_licence_scanner`. ``classes`` lists the families, then ``unknown``, then ``none``."""

    classes: list[str]
    grams: HashIndex
    weights: np.ndarray
    bias: np.ndarray
    min_probability: float
    # The set of word bigrams in each template, keyed by family.
    templates: dict[str, list[set[tuple[str, ...]]]]

    def scan(self, docs: DataFrame, *, min_similarity: float = 0.7) -> DataFrame:
        """Add ``n_paragraphs``, the ``findings``, the confirmed ``families`` and the document's ``licence``.

        A finding is a paragraph classified as a notice. It holds the code point offsets ``[start, end)``, the predicted
        ``family`` and its ``probability``, the ``similarity`` (the fraction of the closest template found in the
        paragraph), and a ``confirmed`` flag that is set if the similarity reaches ``min_similarity``.

        ``licence`` is the family of the most probable confirmed finding, with ties going to the earliest. It is
        ``unknown`` if no finding is confirmed, and ``none`` if there are no findings, as for null and empty texts.
        """
        scanned = with_struct_fields(
            docs,
            apply_text_udf(
                lambda texts: self._scan(texts, min_similarity),
                _SCAN_RESULT_TYPE,
                "text",
            ),
        )
        confirmed = F.filter("findings", lambda finding: finding["confirmed"])
        sort_keys = F.transform(
            confirmed,
            lambda finding: F.struct(
                -finding["probability"], finding["start"], finding["family"]
            ),
        )
        fallback = F.when(F.size("findings") > 0, UNKNOWN).otherwise(NONE)
        return scanned.withColumns(
            {
                "families": F.sort_array(F.array_distinct(confirmed["family"])),
                "licence": F.coalesce(F.array_min(sort_keys)["family"], fallback),
            }
        )

    def _scan(self, texts: pa.Array, min_similarity: float) -> pa.Array:
        matches_by_doc = [
            list(_PARAGRAPH_PATTERN.finditer(text)) for text in texts.to_pylist()
        ]
        paragraphs = [
            (doc_index, match)
            for doc_index, matches in enumerate(matches_by_doc)
            for match in matches
        ]
        features = _extract_features([match[0] for _, match in paragraphs], self.grams)
        probabilities = softmax(features.sums(self.weights) + self.bias)

        findings = [[] for _ in matches_by_doc]
        for index in np.flatnonzero(probabilities[:, -1] < 0.5):
            doc_index, match = paragraphs[index]
            family, probability, similarity = self._judge(
                match[0], probabilities[index]
            )
            findings[doc_index].append(
                (
                    *match.span(),
                    family,
                    probability,
                    similarity,
                    similarity >= min_similarity,
                )
            )
        counts = np.array([len(matches) for matches in matches_by_doc])
        return to_struct_array(
            n_paragraphs=counts, findings=pa.array(findings, pa.list_(_FINDING_TYPE))
        )

    def _judge(
        self, paragraph: str, probabilities: np.ndarray
    ) -> tuple[str, float, float]:
        top_class = probabilities[:-1].argmax()
        family = self.classes[top_class]
        if family == UNKNOWN or probabilities[top_class] < self.min_probability:
            return UNKNOWN, float(1 - probabilities[-1]), 0.0
        words = _tokenize(paragraph)
        ngrams = {*pairwise(words), *zip(words)}
        similarity = max(
            len(template & ngrams) / len(template)
            for template in self.templates[family]
        )
        return family, float(probabilities[top_class]), similarity


def train_licence_scanner(
    docs: DataFrame,
    *,
    families: Mapping[str, LicenceFamily] = licence_texts.FAMILIES,
    max_prose: int = 3000,
    seed: int = 0,
) -> LicenceScanner:
    """Train a scanner on synthetic notices for ``families`` and ordinary text from the ``text`` column of ``docs``.

    No labelled documents are needed. Up to ``max_prose`` randomly sampled snippets without licence keywords serve as
    negative examples and as context around notices. The unknown class is trained on notices with random licence names.
    """
    rng = Random(seed)
    prose = [*_sample_prose(docs, max_prose, seed), *licence_texts.HARD_NEGATIVES]
    classes = [*families, UNKNOWN, NONE]
    examples = [
        *_generate_positive_examples(families, prose, rng),
        *_generate_negative_examples(prose, rng),
    ]
    rng.shuffle(examples)

    variants = [
        text for family in families.values() for text in _notice_variants(family)
    ]
    vocabulary = HashIndex(_hash_ngrams([*variants, *licence_texts.HARD_NEGATIVES])[1])
    features = _extract_features([text for text, _ in examples], vocabulary)
    labels = np.array([classes.index(name) for _, name in examples])
    val_indices, train_indices = np.split(
        np.arange(len(examples)), [len(examples) // 5]
    )
    weights, bias = _fit(
        features.take(train_indices),
        labels[train_indices],
        len(vocabulary),
        len(classes),
        seed,
    )

    logits = features.take(val_indices).sums(weights) + bias
    temperature = fit_temperature(logits, labels[val_indices])
    min_probability = _select_threshold(
        softmax(logits / temperature), labels[val_indices], len(families)
    )
    templates = {
        name: [
            set(pairwise(words)) or {tuple(words)}
            for words in map(_tokenize, family.names + family.passages)
        ]
        for name, family in families.items()
    }
    return LicenceScanner(
        classes,
        vocabulary,
        weights / temperature,
        bias / temperature,
        min_probability,
        templates,
    )


def _sample_prose(docs: DataFrame, max_prose: int, seed: int) -> list[str]:
    text = text_or_empty()
    text_hash = F.xxhash64(F.lit(seed), "text")
    start = (
        F.pmod(text_hash, F.greatest(F.length(text) - _PROSE_CHARS, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    snippets = docs.select(
        text_hash.alias("lot"),
        F.substring(text, start, F.lit(_PROSE_CHARS)).alias("text"),
    )
    sampled = sample_by_hash(snippets, max_prose).toArrow()["text"].to_pylist()
    return [
        snippet
        for snippet in dict.fromkeys(sampled)
        if not re.search(licence_texts.KEYWORD_PATTERN, snippet)
    ]


def _notice_variants(family: LicenceFamily) -> list[str]:
    versioned_names = [
        name + version for name in family.names for version in licence_texts.VERSIONS
    ]
    return [
        *family.passages,
        *(
            template.format(name)
            for template in licence_texts.NOTICE_TEMPLATES
            for name in versioned_names
        ),
    ]


def _generate_positive_examples(
    families: Mapping[str, LicenceFamily], prose: list[str], rng: Random
) -> Iterator[tuple[str, str]]:
    """Yield labelled notices, applying word dropout to passages and embedding about half of all notices in prose."""

    def format_notice(name: str) -> str:
        return rng.choice(licence_texts.NOTICE_TEMPLATES).format(
            name + rng.choice(licence_texts.VERSIONS)
        )

    def drop_random_words(passage: str) -> str:
        words = passage.split()
        return " ".join(
            word
            for word in words
            if len(words) < 12 or word[0].isupper() or rng.random() > 0.15
        )

    def maybe_add_context(notice: str) -> str:
        return (
            " ".join([rng.choice(prose), notice, rng.choice(prose)])
            if rng.random() < 0.5
            else notice
        )

    for _ in range(_EXAMPLES_PER_CLASS):
        for label, family in families.items():
            use_name = family.names and (not family.passages or rng.random() < 0.7)
            notice = (
                format_notice(rng.choice(family.names))
                if use_name
                else drop_random_words(rng.choice(family.passages))
            )
            yield maybe_add_context(notice), label
        random_name = "".join(rng.choices(string.ascii_lowercase, k=8))
        yield maybe_add_context(
            format_notice(
                random_name
                + rng.choice([" License", " Public License", " Software License"])
            )
        ), UNKNOWN


def _generate_negative_examples(
    prose: list[str], rng: Random
) -> Iterator[tuple[str, str]]:
    """Yield examples that are not notices, including isolated notice words such as "license"."""
    notice_words = _tokenize(" ".join(licence_texts.NOTICE_TEMPLATES))
    for _ in range(_EXAMPLES_PER_CLASS):
        yield rng.choice(licence_texts.HARD_NEGATIVES), NONE
        yield rng.choice(notice_words), NONE
        yield f"{rng.choice(prose)} {rng.choice(notice_words)}", NONE
        yield " ".join(
            rng.choice(licence_texts.HARD_NEGATIVES).split()[rng.randrange(8) :][:2]
        ), NONE
        for num_words in (1, 10):
            yield " ".join(rng.choice(prose).split()[:num_words]), NONE
        for num_snippets in (1, 2, 4):
            yield " ".join(rng.choices(prose, k=num_snippets)), NONE


def _fit(
    features: SparseRows,
    labels: np.ndarray,
    num_features: int,
    num_classes: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((num_features, num_classes), np.float32)
    bias = np.zeros(num_classes, np.float32)
    weight_optimizer = Adagrad(weights, _RATE)
    bias_optimizer = Adagrad(bias, _RATE)
    for batch in minibatches(
        features.count, _BATCH_ROWS, _STEPS, np.random.default_rng(seed)
    ):
        active_features, inputs = features.take(batch).dense()
        errors = softmax(inputs @ weights[active_features] + bias)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        weight_optimizer.step(active_features, inputs.T @ errors, _L1)
        bias_optimizer.step(slice(None), errors.sum(axis=0))
    return weights, bias


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, num_families: int
) -> float:
    """Return the lowest threshold, at least 0.5, at which held-out family predictions stay within ``_ERROR_RATE``."""
    predictions = probabilities.argmax(axis=1)
    confidence = probabilities.max(axis=1)
    for threshold in np.arange(0.5, 1.0, 0.01):
        accepted = (predictions < num_families) & (confidence >= threshold)
        if (predictions != labels)[accepted].sum() <= _ERROR_RATE * accepted.sum():
            return float(threshold)
    return 1.0


def _hash_ngrams(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the paragraph index and hash of every word unigram, bigram and trigram."""
    words = tokenize_normalized(pa.array(paragraphs, pa.string()))
    rolling_hash = RollingHash(words.hashes())
    starts_by_length = [words.windows(length) for length in _NGRAM_LENGTHS]
    hashes = [
        rolling_hash.grams(length)[starts]
        for length, starts in zip(_NGRAM_LENGTHS, starts_by_length)
    ]
    return words.owners[np.concatenate(starts_by_length)], np.concatenate(hashes)


def _extract_features(paragraphs: list[str], vocabulary: HashIndex) -> SparseRows:
    paragraph_indices, hashes = _hash_ngrams(paragraphs)
    positions, feature_indices = vocabulary.find(hashes)
    return SparseRows(
        *distinct_pairs(paragraph_indices[positions], feature_indices), len(paragraphs)
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())
