"""Exchange clustering of words into classes (Kneser and Ney, 1993; Martin, Liermann and Ney, 1998)."""

import numpy as np

_MAX_SWEEPS = 12

# Minimum log-likelihood gain, in nats, for a word to change class. Prevents overfitting words seen only once.
_INERTIA = 8.0


def exchange_clustering(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign a class to each row of a square bigram count matrix. Class 0 is reserved for row 0 (end of text).

    Each word in turn is removed from its class and assigned to the one that maximizes the likelihood of the
    class bigram model, until a sweep makes almost no changes. Words with no counts are assigned to class 1.
    """
    out_counts = bigrams.sum(axis=1)
    in_counts = bigrams.sum(axis=0)
    words_by_count = [
        word
        for word in np.argsort(-in_counts, kind="stable").tolist()
        if word and in_counts[word]
    ]
    classes = np.ones(len(bigrams), np.int64)
    classes[0], classes[words_by_count] = 0, 1 + np.arange(len(words_by_count)) % (
        n_classes - 1
    )
    class_counts = class_bigrams(bigrams, classes, n_classes)

    for _ in range(_MAX_SWEEPS):
        moved_tokens = 0
        for word in words_by_count:
            old_class = classes[word]
            self_loops = bigrams[word, word]
            n_next, n_prev = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            n_next[old_class] -= self_loops
            n_prev[old_class] -= self_loops
            _update_class_counts(class_counts, old_class, -n_next, -n_prev, -self_loops)

            terms = _x_log_x(class_counts)
            diagonal = class_counts.diagonal()
            gains = (_x_log_x(class_counts + n_next) - terms).sum(axis=1) + (
                _x_log_x(class_counts.T + n_prev) - terms.T
            ).sum(axis=1)
            # Correct the diagonal cell: it receives successor and predecessor counts together, not separately as above.
            gains += _gain(diagonal + n_next, n_prev + self_loops) - _gain(
                diagonal, n_prev
            )
            gains -= _gain(class_counts.sum(axis=1) + n_prev, out_counts[word]) + _gain(
                class_counts.sum(axis=0) + n_next, in_counts[word]
            )

            classes[word] = best_class = 1 + gains[1:].argmax()
            _update_class_counts(class_counts, best_class, n_next, n_prev, self_loops)
            moved_tokens += in_counts[word] * (best_class != old_class)
        if moved_tokens <= in_counts.sum() / 1000:
            break
    return classes


def batch_reassign_classes(
    n_next: np.ndarray,
    n_prev: np.ndarray,
    classes: np.ndarray,
    class_counts: np.ndarray,
) -> np.ndarray:
    """Reassign words that are rare relative to their class, given their successor and predecessor counts per class.

    Moving such a word barely changes the class bigram matrix ``class_counts``. The gain is then approximately the
    log-likelihood of the word's own bigrams in the new class, so all words can be evaluated in parallel.
    """
    log_counts = np.log(class_counts + 0.5)
    out_log_probs, in_log_probs = (
        log_counts - np.log((class_counts + 0.5).sum(axis=axis, keepdims=True))
        for axis in (1, 0)
    )
    gains = n_next @ out_log_probs.T + n_prev @ in_log_probs
    gains[np.arange(len(classes)), classes] += _INERTIA
    return 1 + gains[:, 1:].argmax(axis=1)


def class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def _update_class_counts(
    class_counts: np.ndarray,
    class_id: int,
    n_next: np.ndarray,
    n_prev: np.ndarray,
    self_loops: float,
) -> None:
    class_counts[class_id] += n_next
    class_counts[:, class_id] += n_prev
    class_counts[class_id, class_id] += self_loops


def _gain(counts: np.ndarray, delta: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + delta) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
