"""Multiple-instance learning: only bags are labelled, and a bag is positive if any instance is.

An instance's probability is a logistic function of the sum of its feature (cue) weights, shifted to
be exactly 0 when it has no features. Benign instances therefore never add up to a positive bag,
however many there are. Working with hazards, -log(1 - probability), turns the noisy-OR into a sum.
"""

from dataclasses import dataclass

import numpy as np

from gridfall.llm.descent import Adam, sigmoid

TRAINING_STEPS = 250
PENALTY = 0.5

_BIAS = -4.0
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Bags:
    """Sparse bags: feature `cues[i]` is in instance `instances[i]`; instance j is in bag `owners[j]`."""

    cues: np.ndarray
    instances: np.ndarray
    owners: np.ndarray
    count: int


@dataclass(frozen=True)
class NoisyOr:
    """A noisy-OR model. `leak` is the baseline hazard for unexplained positives, such as label noise."""

    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls, bags: Bags, labels: np.ndarray, start: np.ndarray, penalty: float = PENALTY
    ) -> "NoisyOr":
        """Maximise the log-likelihood of the labels with an L1 `penalty` on the weights.

        Weights are initialised to `start` and kept non-negative. The penalty concentrates weight on
        the features that explain the most bags and shrinks those that merely co-occur with them to 0.
        """
        weights = start.astype(float)
        log_leak = np.array([-4.0])
        weight_optimizer = Adam(weights)
        leak_optimizer = Adam(log_leak)
        for step in range(TRAINING_STEPS):
            model = cls(weights, float(np.exp(log_leak[0])))
            logits = model._logits(bags)
            hazards = model._bag_hazards(bags, _hazards(logits))
            bag_grads = np.where(labels == 1, -1 / np.expm1(np.minimum(hazards, 50)), 1)
            instance_grads = bag_grads[bags.owners] * sigmoid(logits)
            learning_rate = _LEARNING_RATE * (1 - step / TRAINING_STEPS)
            weight_grads = np.bincount(
                bags.cues, instance_grads[bags.instances], len(weights)
            )
            weight_optimizer.step(weight_grads + penalty, learning_rate)
            np.maximum(weights, 0, out=weights)
            # The leak's prior uses pseudo-counts of 0.5 positive and 10 negative featureless bags.
            leak_optimizer.step(
                model.leak * (bag_grads.sum() + 10 - 0.5 / np.expm1(model.leak)),
                learning_rate,
            )
        return cls(weights, float(np.exp(log_leak[0])))

    def probabilities(self, bags: Bags) -> tuple[np.ndarray, np.ndarray]:
        """Return the positive-class probabilities of the bags and of the instances."""
        hazards = _hazards(self._logits(bags))
        return -np.expm1(-self._bag_hazards(bags, hazards)), -np.expm1(-hazards)

    def _logits(self, bags: Bags) -> np.ndarray:
        return _BIAS + np.bincount(
            bags.instances, self.weights[bags.cues], len(bags.owners)
        )

    def _bag_hazards(self, bags: Bags, hazards: np.ndarray) -> np.ndarray:
        return self.leak + np.bincount(bags.owners, hazards, bags.count)


def _hazards(logits: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, logits) - np.logaddexp(0, _BIAS)
