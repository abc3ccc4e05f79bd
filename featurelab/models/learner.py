"""Optimisers, learning-rate schedules and early stopping for network training."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from featurelab.models.network import Network

SOLVERS = ("sgd", "adam")
SCHEDULES = ("invscaling", "constant", "adaptive")
ADAM_DECAYS = (0.9, 0.999)
ADAM_EPSILON = 1e-8
# On a plateau, the adaptive schedule divides the learning rate by this factor until it is at or below the floor.
ADAPTIVE_FACTOR, ADAPTIVE_FLOOR = 5, 1e-6

TRAINING = "training"
FINISHED = "finished"
DIVERGED = "diverged"
# Default `part` value of the held-out rows, which are used for evaluation but never for training.
HELD_OUT = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters of a training run.

    Without a `batch_size`, each epoch is one full-batch update. `momentum` (Nesterov) and `schedule` apply to 'sgd'
    only. `l2` penalises the weights, not the biases. With `patience`, training stops early once the loss has failed
    to improve by `tolerance` for more than that many epochs. With `fused`, replicas of a narrow network make the same
    updates with fewer array operations, which changes floating-point rounding; see `models.narrow`.
    """

    solver: str
    rate: float
    epochs: int
    batch_size: int | None = None
    momentum: float = 0.0
    schedule: str = "constant"
    l2: float = 0.0
    dropout: float = 0.0
    patience: int | None = None
    tolerance: float = 1e-4
    seed: int = 0
    fused: bool = False

    def __post_init__(self):
        if self.solver not in SOLVERS:
            raise ValueError(
                f"Unsupported solver {self.solver!r}; choose from {', '.join(SOLVERS)}"
            )
        if self.schedule not in SCHEDULES:
            raise ValueError(
                f"Unknown schedule {self.schedule!r}; choose from {', '.join(SCHEDULES)}"
            )
        if not 0 <= self.dropout < 1:
            raise ValueError("The dropout probability must be at least 0 and below 1")
        if self.epochs < 1 or (self.batch_size is not None and self.batch_size < 1):
            raise ValueError("The epochs and the batch size must be at least 1")


@dataclass
class Learner:
    """A network with the config, optimiser state and progress needed to resume training."""

    network: Network
    recipe: TrainingConfig
    held_out: int = HELD_OUT
    moments: np.ndarray | None = None
    steps: float = 0.0
    epoch: int = 0
    rate_factor: float = 1.0
    best_loss: float = math.inf
    stale_epochs: int = 0
    status: str = TRAINING

    def __post_init__(self):
        if self.moments is None:
            parameters = self.network.parameters
            n_moments = (
                2 if self.recipe.solver == "adam" else int(self.recipe.momentum > 0)
            )
            self.moments = np.zeros((n_moments, len(parameters)), parameters.dtype)

    def step(self, gradient: np.ndarray, n_rows: int) -> None:
        """Apply one optimiser step from a gradient summed over `n_rows`. Overwrites `gradient` in place."""
        config, network = self.recipe, self.network
        if config.l2:
            for (weight_grad, _), (weights, _) in zip(
                network.layers(gradient), network.layers()
            ):
                weight_grad += config.l2 * weights
        self.steps += 1
        compute_update = (
            self._adam_change if config.solver == "adam" else self._sgd_change
        )
        network.parameters -= compute_update(gradient, n_rows)

    def _sgd_change(self, gradient: np.ndarray, n_rows: int) -> np.ndarray:
        gradient *= self.recipe.rate * self.rate_factor / n_rows
        if self.recipe.momentum:
            velocity = self.moments[0]
            velocity *= self.recipe.momentum
            velocity += gradient
            gradient += self.recipe.momentum * velocity
        return gradient

    def _adam_change(self, gradient: np.ndarray, n_rows: int) -> np.ndarray:
        (first_moment, second_moment), (beta1, beta2) = self.moments, ADAM_DECAYS
        gradient *= (1 - beta1) / n_rows
        first_moment *= beta1
        first_moment += gradient
        gradient *= math.sqrt(1 - beta2) / (1 - beta1)
        second_moment *= beta2
        second_moment += np.square(gradient, out=gradient)
        bias_correction = math.sqrt(1 - beta2**self.steps)
        np.sqrt(second_moment, out=gradient)
        gradient += ADAM_EPSILON * bias_correction
        np.divide(first_moment, gradient, out=gradient)
        gradient *= self.recipe.rate * bias_correction / (1 - beta1**self.steps)
        return gradient

    def weighted_state(self, n_rows: int) -> dict[str, np.ndarray]:
        """Return this replica's state weighted by its training row count, to sum over replicas and pass to `adopt`."""
        return {
            "weight": np.array([n_rows], np.float64),
            "steps": np.array([self.steps * n_rows]),
            "parameters": self.network.parameters * n_rows,
            "moments": self.moments * n_rows,
        }

    def adopt(self, sums: dict[str, np.ndarray]) -> None:
        """Set the parameters and optimiser state to the row-weighted average of the replicas."""
        total_weight = sums["weight"].item()
        if total_weight:
            self.network.parameters = sums["parameters"] / total_weight
            self.moments = sums["moments"] / total_weight
            self.steps = sums["steps"].item() / total_weight

    def catch_up(self, source: Learner) -> None:
        """Sync the parameters and optimiser state from a copy that was trained further in a task."""
        self.network.parameters, self.moments, self.steps = (
            source.network.parameters,
            source.moments,
            source.steps,
        )

    def close_epoch(self, n_rows: float, total_loss: float) -> None:
        """Advance the epoch counter, apply the learning-rate schedule and check the stopping criteria."""
        config = self.recipe
        schedule = config.schedule if config.solver == "sgd" else "constant"
        loss = float(total_loss / n_rows) if n_rows else 0.0
        self.epoch += 1
        self.stale_epochs = (
            0 if loss < self.best_loss - config.tolerance else self.stale_epochs + 1
        )
        self.best_loss = min(self.best_loss, loss)
        plateaued = config.patience is not None and self.stale_epochs > config.patience
        if schedule == "invscaling":
            self.rate_factor = 1 / math.sqrt(self.epoch * n_rows + 1)
        elif (
            schedule == "adaptive"
            and plateaued
            and config.rate * self.rate_factor > ADAPTIVE_FLOOR
        ):
            self.rate_factor /= ADAPTIVE_FACTOR
            self.stale_epochs, plateaued = 0, False
        if not math.isfinite(loss):
            self.status = DIVERGED
        elif plateaued or self.epoch >= config.epochs:
            self.status = FINISHED
