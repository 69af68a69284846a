"""NumPy kernels for context mixing over byte windows.

A *window* is an integer that packs a target byte into its lowest eight bits and the five preceding
bytes into the higher bits. The target byte is predicted bit by bit, most significant first:

1. Each context (the previous one to five bytes) has its own count buckets. Its prediction is the
   log-odds of a 1 among the bits that followed that context in training.
2. The mixer computes a weighted sum of the predictions. A gate selects the weight set from the
   bit position and the observation count of the highest-order context.
3. An adaptive probability map refines the mixed log-odds, given the preceding bits of the byte.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from cartlake.llm.batches import splitmix64

ORDERS = (1, 2, 3, 4, 5)
WINDOW_BYTES = max(ORDERS) + 1

# A bucket covers one nibble. It is a binary tree in heap order whose leaves count the 16 values.
LEAVES = 16

# A bucket key is its context followed by this many bits, which distinguish the nibble buckets.
NIBBLE_KEY_BITS = 5

# The 0 and 1 counts used to predict one window, indexed by context order and bit position.
BIT_COUNTS = np.dtype((np.float32, (len(ORDERS), 8, 2)))

# The tag, a collision-free hash of the context key, is stored in the two unused heap nodes.
_BUCKET_DTYPE = np.dtype([("tag", np.uint64), ("nodes", np.float32, 2 * LEAVES - 2)])

_PRIOR_COUNT = np.float32(0.3)
_EVIDENCE_LEVELS = 8
_KNOTS = 25
_KNOT_RANGE = 12
_MIXER_LEARNING_RATE = 0.05
_REFINER_LEARNING_RATE = 0.02
_WINDOWS_PER_STEP = 256
_CACHED_WINDOWS = 4096
_BIT_POSITIONS = np.arange(8)[:, None]


@dataclass(frozen=True)
class Mixer:
    """Learned parameters of the mixer and the adaptive probability map.

    Attributes:
        weights: One row per context order and one column per gate.
        refinements: Log-odds corrections at evenly spaced knots, for each partial byte.
    """

    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        weights = np.full(
            (len(ORDERS), 8 * _EVIDENCE_LEVELS), 1 / len(ORDERS), np.float32
        )
        return cls(weights, np.zeros(256 * _KNOTS, np.float32))

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Mixer":
        weights, refinements = np.split(vector.astype(np.float32), [-256 * _KNOTS])
        return cls(weights.reshape(len(ORDERS), -1), refinements)

    def to_vector(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.refinements])


def extract_contexts(windows: np.ndarray) -> np.ndarray:
    """Return each window's contexts, shortest first. A leading sentinel bit encodes the length."""
    sentinels = np.uint64(1) << (np.uint64(8) * np.array(ORDERS, np.uint64)[:, None])
    return (windows >> np.uint64(8)) & (sentinels - np.uint64(1)) | sentinels


def compute_context_keys(windows: np.ndarray) -> np.ndarray:
    """Return a key per context and nibble. The low nibble's key includes the high nibble."""
    high_nibble = (windows >> np.uint64(4)) & np.uint64(15) | np.uint64(LEAVES)
    nibble_keys = np.stack([np.zeros_like(high_nibble), high_nibble])
    return (
        extract_contexts(windows)[:, None] << np.uint64(NIBBLE_KEY_BITS) | nibble_keys
    )


def compute_leaf_cells(windows: np.ndarray) -> np.ndarray:
    """Return the ids of the leaf counters to increment, indexed by context, nibble and window."""
    byte = (windows & np.uint64(255)).astype(np.int64)
    return compute_context_keys(windows).view(np.int64) * LEAVES + np.stack(
        [byte >> 4, byte & 15]
    )


def build_count_trees(cells: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one bucket per context key, sorted by tag and followed by an empty sentinel bucket.

    Leaf counts are summed bottom-up, so a node's children hold its 0 and 1 counts. Counts of
    duplicate cells are added together.
    """
    cells, inverse = np.unique(cells, return_inverse=True)
    counts = np.bincount(inverse, counts).astype(np.float32)
    tags, inverse = np.unique(
        splitmix64((cells // LEAVES).astype(np.uint64)), return_inverse=True
    )
    nodes = np.zeros((len(tags) + 1, 2 * LEAVES), np.float32)
    nodes[inverse, LEAVES + cells % LEAVES] = counts
    for chunk in _parts(nodes):
        for width in (8, 4, 2):
            children = chunk[:, 2 * width : 4 * width]
            chunk[:, width : 2 * width] = children[:, 0::2] + children[:, 1::2]
    trees = nodes.view(_BUCKET_DTYPE).ravel()
    trees["tag"] = np.append(tags, ~np.uint64(0))
    return trees


class BucketIndex:
    """Hash index for looking up context buckets in the output of :func:`build_count_trees`."""

    def __init__(self, trees: np.ndarray):
        self._children = trees.view(np.float32).reshape(-1, 2)
        self._tags = trees["tag"].copy()
        prefix_bits = len(trees).bit_length() + 1
        self._shift = np.uint64(64 - prefix_bits)
        prefix_counts = np.bincount((self._tags >> self._shift).view(np.int64)).astype(
            np.int32
        )
        self._starts = np.cumsum(prefix_counts, dtype=np.int32) - prefix_counts

    def lacks(self, contexts: np.ndarray) -> np.ndarray:
        """Return a mask of the contexts that are missing from the index."""
        return (
            self._buckets(contexts << np.uint64(NIBBLE_KEY_BITS)) == len(self._tags) - 1
        )

    def covers(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of the windows whose longest (and therefore rarest) context is indexed."""
        return ~np.concatenate(
            [self.lacks(extract_contexts(chunk)[-1]) for chunk in _parts(windows)]
        )

    def children(self, windows: np.ndarray) -> np.ndarray:
        """Return the 0 and 1 counts by context, bit and window. Missing buckets count as zero."""
        byte = (windows & np.uint64(255)).astype(np.int64)
        leaves = np.stack([byte >> 4, byte & 15])[:, None] + LEAVES
        nodes = leaves >> (4 - _BIT_POSITIONS[:4])
        indices = (
            self._buckets(compute_context_keys(windows))[:, :, None] * LEAVES + nodes
        )
        return self._children.take(indices.reshape(len(ORDERS), 8, -1), axis=0)

    def bit_counts(self, windows: np.ndarray) -> np.ndarray:
        """Return the counts from :meth:`children` as one :data:`BIT_COUNTS` row per window."""
        counts = np.empty(len(windows), BIT_COUNTS)
        for count_chunk, window_chunk in zip(
            _parts(counts), _parts(windows), strict=True
        ):
            count_chunk[:] = np.moveaxis(self.children(window_chunk), 2, 0)
        return counts

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        tags = splitmix64(keys.ravel())
        rows = self._starts.take((tags >> self._shift).view(np.int64)).astype(np.int64)
        pending = np.flatnonzero(self._tags.take(rows) < tags)
        while len(pending):
            rows[pending] += 1
            pending = pending[self._tags.take(rows[pending]) < tags[pending]]
        rows[self._tags.take(rows) != tags] = len(self._tags) - 1
        return rows.reshape(keys.shape)


def train_online(
    trees: np.ndarray,
    windows: np.ndarray,
    counts: np.ndarray,
    extra_bit_counts: np.ndarray,
) -> Mixer:
    """Train a mixer with one pass of online gradient descent (AdaGrad), minimising code length.

    Each mini-batch is predicted with the current parameters, which are then updated from the
    errors. Windows are weighted by their occurrence counts and predicted with leave-one-out
    counts; otherwise the target would leak and the mixer would overfit to contexts seen only once.

    Args:
        extra_bit_counts: Each window's :data:`BIT_COUNTS` for the contexts missing from ``trees``.
    """
    index = BucketIndex(trees)
    mixer = Mixer.untrained()
    weight_accum = np.full(mixer.weights.shape, 1.0)
    refinement_accum = np.full(mixer.refinements.shape, 1.0)
    for start in range(0, len(windows), _WINDOWS_PER_STEP):
        batch = slice(start, start + _WINDOWS_PER_STEP)
        bit_counts = index.children(windows[batch]) + np.moveaxis(
            extra_bit_counts[batch], 0, 2
        )
        pred = _Prediction(bit_counts, mixer, windows[batch], leave_out=True)

        error = (pred.bits - _sigmoid(pred.mixed)) * counts[batch]
        n_gates = mixer.weights.shape[1]
        gradient = np.stack(
            [_sum_by(pred.gates, error * x, n_gates) for x in pred.inputs]
        )
        _apply_adagrad_step(mixer.weights, gradient, weight_accum, _MIXER_LEARNING_RATE)

        error = (pred.bits - _sigmoid(pred.refined)) * counts[batch]
        gradient = _sum_by(
            pred.knots, error * (1 - pred.past_knot), len(mixer.refinements)
        )
        gradient += _sum_by(
            pred.knots + 1, error * pred.past_knot, len(mixer.refinements)
        )
        _apply_adagrad_step(
            mixer.refinements, gradient, refinement_accum, _REFINER_LEARNING_RATE
        )
    return mixer


def compute_code_lengths(
    trees: np.ndarray, mixer: Mixer, windows: np.ndarray, *extra_trees: np.ndarray
) -> np.ndarray:
    """Return the ideal code length, in bits, of the last byte of each window.

    ``extra_trees`` hold contexts missing from ``trees``. Any other context is treated as unseen.
    """
    return compute_indexed_code_lengths(
        [BucketIndex(t) for t in (trees, *extra_trees)], mixer, windows
    )


def compute_indexed_code_lengths(
    indexes: list[BucketIndex], mixer: Mixer, windows: np.ndarray
) -> np.ndarray:
    """Like :func:`compute_code_lengths`, but with prebuilt indexes reusable across calls."""
    lengths = []
    for chunk in _parts(windows):
        bit_counts = reduce(np.add, (index.children(chunk) for index in indexes))
        pred = _Prediction(bit_counts, mixer, chunk, leave_out=False)
        error_log_odds = np.clip(pred.refined, -30, 30) * (1 - 2 * pred.bits)
        lengths.append(np.log1p(np.exp(error_log_odds)).sum(axis=0, dtype=np.float64))
    return np.concatenate(lengths) / np.log(2)


class _Prediction:
    """Forward pass over all bits of a batch of windows. The last two axes are bit and window."""

    def __init__(
        self, bit_counts: np.ndarray, mixer: Mixer, windows: np.ndarray, leave_out: bool
    ):
        byte = (windows & np.uint64(255)).astype(np.int64)
        self.bits = (byte >> (7 - _BIT_POSITIONS) & 1).astype(np.float32)

        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        if leave_out:
            zeros = zeros - (1 - self.bits)
            ones = ones - self.bits
        self.inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))

        evidence_level = np.minimum(
            np.frexp(zeros[-1] + ones[-1])[1], _EVIDENCE_LEVELS - 1
        )
        self.gates = evidence_level * 8 + _BIT_POSITIONS
        self.mixed = (mixer.weights.take(self.gates, axis=1) * self.inputs).sum(axis=0)

        knot_position = np.clip(self.mixed / _KNOT_RANGE + 1, 0, 1.9999) * (
            (_KNOTS - 1) / 2
        )
        lower_knot = np.floor(knot_position)
        partial_byte = (byte + 256) >> (8 - _BIT_POSITIONS)
        self.knots = partial_byte * _KNOTS + lower_knot.astype(np.int64)
        self.past_knot = knot_position - lower_knot
        lower = mixer.refinements.take(self.knots)
        upper = mixer.refinements.take(self.knots + 1)
        self.refined = self.mixed + lower + (upper - lower) * self.past_knot


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _CACHED_WINDOWS + 1)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(index.ravel(), values.ravel(), size)


def _apply_adagrad_step(
    parameters: np.ndarray, gradient: np.ndarray, accum: np.ndarray, lr: float
) -> None:
    accum += gradient**2
    parameters += lr * gradient / np.sqrt(accum)
