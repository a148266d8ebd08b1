"""The toxicity classifier: word and character inputs, overlapping windows, and learning from document labels.

A word enters the network as an embedding of the word, the mean embedding of its character n-grams, and a few
numbers that tell how strongly the word, its stems and its most telling n-gram went with toxic documents in
training (after Wang and Manning, 2012). Those numbers let the network learn from a few hundred labels. Stems, which
are a word's first bytes, let it know inflections that it has never seen, and the n-grams do so for misspellings.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyloom.llm import gru
from tallyloom.llm.batches import (
    PUNCTUATION_TRANSLATION,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    text_slices,
)

_NGRAM_LENGTHS = (4, 5)
_STEM_LENGTHS = (4, 5, 6, 7, 8)
# Words and n-grams are hashed into one table. Embeddings need less room, so several features share each.
_FEATURE_BITS = 21
_N_EMBEDDINGS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A feature's share of toxic documents starts from this many imagined documents with the overall share.
_PRIOR_DOCUMENTS = 16
_CHUNK_BYTES = 2 << 20
_WINDOW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """The shape of the network and the length of its training. Windows overlap by ``window - stride`` words."""

    window: int = 64
    stride: int = 48
    n_embedding: int = 4
    n_hidden: int = 8
    n_steps: int = 160
    documents_per_class: int = 16
    rate: float = 0.03
    embedding_rate: float = 0.3
    seed: int = 0


class _Windows(NamedTuple):
    """Texts cut into windows of term numbers; the number after the last term fills a window up.

    A row of ``word_features`` holds the feature of a whole term, and then those of its stems.
    """

    word_features: np.ndarray
    gram_features: np.ndarray
    n_grams: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. It takes about 10 MB, however much it was trained on."""

    training: TrainingConfig
    weights: gru.Weights
    embeddings: np.ndarray
    evidence: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Per text, the chance of being toxic that its worst window gives it; 0 for a text without words."""
        scores = np.zeros(len(texts))
        for rows in text_slices(texts, _CHUNK_BYTES):
            windows = _split_into_windows(texts[rows], self.training)
            logits = self._logits(self._term_inputs(windows, self.evidence), windows)
            worst = np.maximum.reduceat(
                np.where(windows.lengths > 0, logits, -np.inf), windows.bounds[:-1]
            )
            scores[rows] = gru.sigmoid(worst.astype(np.float64))
        return scores

    def _term_inputs(self, windows: _Windows, evidence: np.ndarray) -> np.ndarray:
        """One input vector per distinct term, and a blank one."""
        words = windows.word_features
        grams = windows.gram_features
        firsts = lengths_to_offsets(windows.n_grams)[:-1]
        spelling = np.add.reduceat(
            self.embeddings.take(grams % _N_EMBEDDINGS, axis=0), firsts
        )
        parts = [
            self.embeddings[words[:, 0] % _N_EMBEDDINGS],
            spelling / windows.n_grams[:, None],
            evidence[words],
            np.maximum.reduceat(evidence[grams], firsts)[:, None],
        ]
        return np.pad(np.hstack(parts, dtype=np.float32), [(0, 1), (0, 0)])

    def _logits(self, term_inputs: np.ndarray, windows: _Windows) -> np.ndarray:
        cuts = range(_WINDOW_BATCH_SIZE, len(windows.terms), _WINDOW_BATCH_SIZE)
        batches = zip(
            np.split(windows.terms, cuts),
            np.split(np.maximum(windows.lengths, 1), cuts),
        )
        return np.concatenate(
            [
                gru.run(self.weights, _gather_term_inputs(term_inputs, t), n).logits
                for t, n in batches
            ]
        )


def fit(
    toxic: pa.Array,
    clean: pa.Array,
    toxic_share: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Learn from toxic and clean texts, for a corpus of which ``toxic_share`` is toxic.

    A label says nothing about where a text offends, so each text is judged and corrected by its worst window.
    Without examples of both kinds nothing can be learnt, and every text with words scores ``toxic_share``.
    """
    if not 0 < training.stride <= training.window:
        raise ValueError("The stride must be positive and no longer than a window")
    random = np.random.default_rng(training.seed)
    weights = gru.initial_weights(
        2 * training.n_embedding + len(_STEM_LENGTHS) + 2, training.n_hidden, random
    )
    in_toxic = _document_frequencies(toxic)
    in_clean = _document_frequencies(clean)
    share = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)
    embeddings = np.zeros((_N_EMBEDDINGS, training.n_embedding), np.float32)
    model = ToxicityModel(
        training, weights, embeddings, _toxic_log_odds(in_toxic, in_clean, share)
    )

    if len(toxic) and len(clean):
        # A text must not see its own label in the counts, or its rare words would look like proof.
        classes = [
            (clean, _toxic_log_odds(in_toxic, in_clean - 1, share)),
            (toxic, _toxic_log_odds(in_toxic - 1, in_clean, share)),
        ]
        optimiser = gru.Adam(weights)
        for step in range(training.n_steps):
            drawn = [
                (
                    texts.take(
                        random.integers(len(texts), size=training.documents_per_class)
                    ),
                    evidence,
                )
                for texts, evidence in classes
            ]
            _train_step(
                model, optimiser, drawn, pace=min(1, 2 * (1 - step / training.n_steps))
            )
    else:
        weights["output"][:] = 0
    weights["bias"] += np.log(toxic_share / (1 - toxic_share))
    return model


def _train_step(
    model: ToxicityModel, optimiser: gru.Adam, classes: list[tuple], pace: float
) -> None:
    """One step on as many clean as toxic texts, in this order."""
    training = model.training
    inputs = []
    lengths = []
    chosen = []
    for texts, evidence in classes:
        windows = _split_into_windows(texts, training)
        term_inputs = model._term_inputs(windows, evidence)
        logits = np.split(model._logits(term_inputs, windows), windows.bounds[1:-1])
        worst = windows.bounds[:-1] + [of_text.argmax() for of_text in logits]
        inputs.append(_gather_term_inputs(term_inputs, windows.terms[worst]))
        lengths.append(np.maximum(windows.lengths[worst], 1))
        chosen.append((windows, windows.terms[worst]))

    done = gru.run(
        model.weights,
        np.concatenate(inputs, axis=2),
        np.concatenate(lengths),
        remember=True,
    )
    labels = np.repeat(np.float32([0, 1]), training.documents_per_class)
    d_weights, d_inputs = gru.compute_gradients(
        model.weights, done, (gru.sigmoid(done.logits) - labels) / len(labels)
    )
    optimiser.step(d_weights, pace * training.rate)

    # Plain gradient steps move an embedding by how often it is met, so rare words are not learnt by heart.
    for (windows, terms), d_class in zip(chosen, np.split(d_inputs, 2, axis=2)):
        moves = np.zeros((len(windows.n_grams) + 1, d_class.shape[1]), np.float32)
        np.add.at(
            moves, terms, -pace * training.embedding_rate * d_class.transpose(2, 0, 1)
        )
        met = np.flatnonzero(moves[:-1].any(axis=1))
        of_words, of_spellings = np.split(
            moves[met, : 2 * training.n_embedding], 2, axis=1
        )
        n_grams = windows.n_grams[met]
        grams = windows.gram_features[
            concat_ranges(lengths_to_offsets(windows.n_grams)[met], n_grams)
        ]
        of_grams = np.repeat(
            of_spellings / np.float32(n_grams)[:, None], n_grams, axis=0
        )
        np.add.at(
            model.embeddings, windows.word_features[met, 0] % _N_EMBEDDINGS, of_words
        )
        np.add.at(model.embeddings, grams % _N_EMBEDDINGS, of_grams)


def _gather_term_inputs(term_inputs: np.ndarray, terms: np.ndarray) -> np.ndarray:
    return term_inputs.take(terms.T, axis=0).transpose(0, 2, 1)


def _split_into_windows(texts: pa.Array, training: TrainingConfig) -> _Windows:
    """Cover every word of every text with windows. A text without words has one empty window."""
    terms, codes, bounds = split_words(texts, PUNCTUATION_TRANSLATION)
    n_windows = (
        1
        + np.maximum(np.diff(bounds) - training.window + training.stride - 1, 0)
        // training.stride
    )
    starts = np.repeat(bounds[:-1], n_windows) + training.stride * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    lengths = np.minimum(np.repeat(bounds[1:], n_windows) - starts, training.window)
    steps = np.arange(training.window)
    places = np.where(steps < lengths[:, None], starts[:, None] + steps, len(codes))
    return _Windows(
        *_extract_features(terms),
        np.append(codes, len(terms))[places],
        lengths,
        lengths_to_offsets(n_windows)
    )


def _extract_features(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of each term and its stems, those of all their byte n-grams, and how many of these each has."""
    words = terms.to_pylist()
    unused_bits = np.uint64(64 - _FEATURE_BITS)
    whole = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    # Inverting a stem's bits keeps it apart from the same bytes in the middle of a word.
    stems = ~_byte_prefixes(np.array(words, "S8").view("<u8"), _STEM_LENGTHS)
    word_features = np.column_stack([whole, stems * _HASH_MULTIPLIER]) >> unused_bits
    # Blanks mark both ends of a word, and keep its n-grams from reaching the next one.
    gap = max(_NGRAM_LENGTHS)
    spelled = b" " + (b" " * gap).join(words) + b" " * 8
    sizes = np.fromiter(map(len, words), np.int64)
    n_starts = np.maximum(sizes + 3 - min(_NGRAM_LENGTHS), 1)
    eight_bytes = np.ndarray(len(spelled) - 7, "<u8", spelled, strides=(1,))
    ahead = eight_bytes[concat_ranges(lengths_to_offsets(sizes + gap)[:-1], n_starts)]
    gram_features = (
        _byte_prefixes(ahead, _NGRAM_LENGTHS).ravel() * _HASH_MULTIPLIER >> unused_bits
    )
    return (
        word_features.astype(np.int32),
        gram_features.astype(np.int32),
        n_starts * len(_NGRAM_LENGTHS),
    )


def _byte_prefixes(eight_bytes: np.ndarray, lengths: tuple[int, ...]) -> np.ndarray:
    return eight_bytes[:, None] & np.array(
        [256**length - 1 for length in lengths], np.uint64
    )


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    """Per feature, the number of texts that have it."""
    counts = np.zeros(1 << _FEATURE_BITS, np.float32)
    for rows in text_slices(texts, _CHUNK_BYTES):
        terms, codes, bounds = split_words(texts[rows], PUNCTUATION_TRANSLATION)
        words, grams, n_grams = _extract_features(terms)
        firsts = lengths_to_offsets(n_grams)
        for own in np.split(codes, bounds[1:-1]):
            # An indexed increment counts a repeated index once.
            counts[
                np.append(words[own], grams[concat_ranges(firsts[own], n_grams[own])])
            ] += 1
    return counts


def _toxic_log_odds(
    in_toxic: np.ndarray, in_clean: np.ndarray, share: float
) -> np.ndarray:
    """Per feature, by how much it raises the log odds of a toxic text; 0 if it does not."""
    toxic = np.maximum(in_toxic, 0) / share + _PRIOR_DOCUMENTS
    clean = np.maximum(in_clean, 0) / (1 - share) + _PRIOR_DOCUMENTS
    return np.maximum(np.log(toxic / clean), 0)
