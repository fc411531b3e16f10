"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from typing import NamedTuple

import numpy as np

from ticketloom.llm.arrays import mix64, ranges, lengths_to_offsets
from ticketloom.llm.words import TokenizedTexts

SLOT_BITS = 18
AFFIX_LENGTHS = (1, 2, 3, 4)
LEXICON_WORDS = 300
# Texts are split into consecutive chains of at most this many words, and inference is vectorised across chains.
MAX_CHAIN_WORDS = 256
EPOCHS = 3
BATCH_PASSAGES = 128
STEP = 0.1
DECAY = 1e-3
# Maximum penalty, in nats, that a single word can give a label. Clipping also prevents underflow in the products.
EVIDENCE_LIMIT = 30


class ChainModel(NamedTuple):
    """CRF parameters: emission weights per hashed feature and label, transition weights, and the lexicon.

    A word's features are the word itself, its prefixes and suffixes, its character 1- to 3-grams, and the set of
    labels for which it is among the most frequent words. ``lexicon`` holds the sorted hashes of those frequent
    words, and ``lexicon_sets`` holds a hash of each word's label set.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_sets: np.ndarray

    @classmethod
    def fit(
        cls, passages: list[str], labels: np.ndarray, n_labels: int
    ) -> "ChainModel":
        """Maximise the conditional likelihood with AdaGrad, giving every word its passage's label.

        Consecutive passages are concatenated into one chain, so the input order should mix the labels. Passage
        boundaries act as the code switches from which the transition weights are learned.
        """
        shape = (2**SLOT_BITS, n_labels)
        model = cls(
            np.zeros(shape, np.float32),
            np.zeros((n_labels, n_labels)),
            *_build_lexicon(passages, labels, n_labels),
        )
        batches = []
        for start in range(
            0, len(passages), batch_size := min(BATCH_PASSAGES, len(passages) // 16 + 2)
        ):
            words = TokenizedTexts(passages[start : start + batch_size])
            if len(words):
                batches.append(
                    (
                        words,
                        np.repeat(labels[start : start + batch_size], words.per_text),
                    )
                )
        weight_grad_sq = np.ones(shape, np.float32)
        transition_grad_sq = np.ones_like(model.transitions)
        for words, targets in batches * EPOCHS:
            slots, gradient, transition_gradient = model.gradients(words, targets)
            gradient += DECAY * model.weights[slots]
            weight_grad_sq[slots] += gradient**2
            model.weights[slots] -= STEP * gradient / np.sqrt(weight_grad_sq[slots])
            transition_grad_sq += transition_gradient**2
            model.transitions[:] -= (
                10 * STEP * transition_gradient / np.sqrt(transition_grad_sq)
            )
        return model

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        """Return the posterior probability of each label, with one row per token."""
        potentials = self._potentials(words, *self._slots(words))
        return forward_backward(
            potentials, _chain_lengths(words.per_text), np.exp(self.transitions)
        )[0]

    def gradients(
        self, words: TokenizedTexts, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the negative log-likelihood of the concatenated texts.

        Returns the active feature slots, the gradient of their weight rows, and the transition gradient.
        """
        word_slots, ngram_slots = self._slots(words)
        potentials = self._potentials(words, word_slots, ngram_slots)
        chain_lengths = _chain_lengths(np.array([len(targets)]))
        errors, transition_gradient = forward_backward(
            potentials, chain_lengths, np.exp(self.transitions)
        )
        errors[np.arange(len(targets)), targets] -= 1
        non_start_positions = np.setdiff1d(
            np.arange(len(targets)), lengths_to_offsets(chain_lengths)
        )
        np.subtract.at(
            transition_gradient,
            (targets[non_start_positions - 1], targets[non_start_positions]),
            1,
        )

        word_ids = np.arange(len(words))
        feature_word_ids = np.concatenate(
            [word_ids] * len(word_slots)
            + [np.repeat(word_ids, words.lengths)] * len(ngram_slots)
        )
        slots, inverse = np.unique(
            np.concatenate(word_slots + ngram_slots), return_inverse=True
        )
        word_errors = (np.bincount(words.tokens, column) for column in errors.T)
        return (
            slots,
            np.column_stack(
                [
                    np.bincount(inverse, column[feature_word_ids])
                    for column in word_errors
                ]
            ),
            transition_gradient,
        )

    def _slots(
        self, words: TokenizedTexts
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return the weight row indices of each distinct word's word-level and character n-gram features."""
        word_hashes = words.whole()
        lexicon_idx = np.searchsorted(self.lexicon, word_hashes) % len(self.lexicon)
        word_features = [
            word_hashes,
            np.where(
                self.lexicon[lexicon_idx] == word_hashes,
                self.lexicon_sets[lexicon_idx],
                0,
            ),
        ]
        word_features += [
            affixes(length)
            for affixes in (words.prefixes, words.suffixes)
            for length in AFFIX_LENGTHS
        ]
        return list(map(_slot, word_features)), list(map(_slot, words.letter_grams()))

    def _potentials(
        self,
        words: TokenizedTexts,
        word_slots: list[np.ndarray],
        ngram_slots: list[np.ndarray],
    ) -> np.ndarray:
        scores = sum(self.weights.take(slots, axis=0) for slots in word_slots)
        ngram_scores = sum(self.weights.take(slots, axis=0) for slots in ngram_slots)
        scores += np.add.reduceat(ngram_scores, lengths_to_offsets(words.lengths)[:-1])
        scores -= scores.max(axis=1, keepdims=True)
        return np.exp(np.maximum(scores, -EVIDENCE_LIMIT)).take(words.tokens, axis=0)


def forward_backward(
    potentials: np.ndarray, chain_lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginals at each position and the expected count of each transition.

    ``potentials`` holds the concatenated rows of all chains, and ``chain_lengths`` their lengths. ``transitions``
    holds the transition potentials. Step t processes position t of all chains that are long enough.
    """
    starts = lengths_to_offsets(chain_lengths)[:-1][
        np.argsort(-chain_lengths, kind="stable")
    ]
    transitions = transitions.astype(potentials.dtype)
    steps = [
        starts[: np.count_nonzero(chain_lengths > step)] + step
        for step in range(chain_lengths.max(initial=0))
    ]
    ones = np.ones((len(transitions), 1), potentials.dtype)
    forward = []
    for positions in steps:
        emissions = potentials.take(positions, axis=0)
        alpha = (
            emissions * (forward[-1][0][: len(positions)] @ transitions)
            if forward
            else emissions
        )
        scale = alpha @ ones
        forward.append((alpha / scale, emissions / scale))

    marginals = np.empty_like(potentials)
    pair_sums = np.zeros(transitions.shape)
    message = potentials[:0]
    for positions, (alpha, scaled_emissions) in zip(reversed(steps), reversed(forward)):
        beta = np.ones_like(alpha)
        beta[: len(message)] = message @ transitions.T
        pair_sums += alpha[: len(message)].T @ message
        marginals[positions], message = alpha * beta, scaled_emissions * beta
    return marginals, pair_sums * transitions


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)


def _chain_lengths(word_counts: np.ndarray) -> np.ndarray:
    n_chains = -(-word_counts // MAX_CHAIN_WORDS)
    return np.minimum(
        np.repeat(word_counts, n_chains)
        - MAX_CHAIN_WORDS * ranges(np.zeros_like(n_chains), n_chains),
        MAX_CHAIN_WORDS,
    )


def _build_lexicon(
    passages: list[str], labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, np.ndarray]:
    label_set_hashes = {0: 0}
    for label, label_hash in enumerate(
        mix64(np.arange(1, n_labels + 1, dtype=np.uint64)).tolist()
    ):
        words = TokenizedTexts([passages[i] for i in np.flatnonzero(labels == label)])
        counts = np.bincount(words.tokens)
        top_word_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        for word_hash in words.whole()[top_word_ids[counts[top_word_ids] > 1]].tolist():
            label_set_hashes[word_hash] = (
                label_set_hashes.get(word_hash, 0) ^ label_hash
            )
    return tuple(
        np.array(column, np.uint64) for column in zip(*sorted(label_set_hashes.items()))
    )
