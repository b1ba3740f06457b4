"""Training loop controls: the optimizer, learning rate scheduling and early stopping."""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass

import numpy as np

from pixelvet.learning.linear import Parameters
from pixelvet.operators import runs
from pixelvet.operators.history import NO_SCORE
from pixelvet.operators.metrics import METRICS
from pixelvet.operators.schedules import MIN_LR_REDUCTION, PLATEAU_THRESHOLD_FACTOR
from pixelvet.sources.configs import RunSettings

MAX_GRADIENT_NORM = 5.0
# The only model and optimizer supported for training. Deep networks are trained elsewhere.
MODEL, OPTIMIZER = "linear", "sgd"


def validate_settings(settings: RunSettings) -> None:
    """Raise ``ValueError`` for missing, invalid or unsupported training settings."""
    scheduler = (settings.scheduler or "none").lower()
    required = [*runs.REQUIRED_NUMERIC_SETTINGS, "model_name", "momentum"]
    if scheduler in runs.PLATEAU_SCHEDULERS:
        required += ["scheduler_factor", "scheduler_patience"]
    elif scheduler in runs.COSINE_SCHEDULERS:
        required += ["min_learning_rate"]
    elif scheduler not in runs.CONSTANT_SCHEDULERS:
        raise ValueError(f"Unknown scheduler: {settings.scheduler}.")
    if missing := [name for name in required if getattr(settings, name) is None]:
        raise ValueError(
            f"These settings are null or of the wrong type: {', '.join(missing)}."
        )
    if settings.model_name.strip().lower() != MODEL:
        raise ValueError(
            f"The model {settings.model_name} cannot be trained here; choose {MODEL}."
        )
    if (settings.optimizer or "").lower() != OPTIMIZER:
        raise ValueError(
            f"The optimizer {settings.optimizer} is not available here; choose {OPTIMIZER}."
        )
    if settings.monitor_metric not in METRICS:
        raise ValueError(
            f"Unknown metric to monitor: {settings.monitor_metric}. Choose from {', '.join(METRICS)}."
        )
    if min(settings.img_size, settings.batch_size) < 1 or not 0 <= settings.dropout < 1:
        raise ValueError(
            "img_size and batch_size must be positive, and dropout at least 0 and below 1."
        )


class MomentumOptimizer:
    """SGD with gradient clipping, weight decay and momentum; ``parameters`` holds the current model weights."""

    def __init__(self, parameters: Parameters, settings: RunSettings):
        self.parameters = parameters
        self._settings = settings
        self._velocity = dict.fromkeys(parameters, 0.0)

    def step(self, gradients: Parameters, lr: float) -> None:
        grad_norm = math.sqrt(
            sum(np.vdot(gradient, gradient) for gradient in gradients.values())
        )
        clip_coef = MAX_GRADIENT_NORM / max(grad_norm, MAX_GRADIENT_NORM)
        settings = self._settings
        self._velocity = {
            name: settings.momentum * self._velocity[name]
            + (clip_coef * gradients[name] + settings.weight_decay * values)
            for name, values in self.parameters.items()
        }
        self.parameters = {
            name: values - lr * self._velocity[name]
            for name, values in self.parameters.items()
        }


class LearningRateScheduler:
    """Sets the next epoch's learning ``rate`` using a cosine annealing, reduce-on-plateau or constant schedule."""

    def __init__(self, settings: RunSettings):
        self.rate = settings.learning_rate
        self._settings = settings
        self._best = -math.inf
        self._bad_epochs = 0

    def finish_epoch(self, epoch: int, score: float | None) -> None:
        settings = self._settings
        scheduler = (settings.scheduler or "none").lower()
        if scheduler in runs.COSINE_SCHEDULERS:
            lr_range = settings.learning_rate - settings.min_learning_rate
            self.rate = (
                settings.min_learning_rate
                + lr_range * (1 + math.cos(math.pi * epoch / settings.epochs)) / 2
            )
        elif scheduler in runs.PLATEAU_SCHEDULERS:
            self._bad_epochs += 1
            if score is not None and score > self._best * PLATEAU_THRESHOLD_FACTOR:
                self._best, self._bad_epochs = score, 0
            if self._bad_epochs > settings.scheduler_patience:
                self._bad_epochs, reduced_lr = 0, self.rate * settings.scheduler_factor
                self.rate = (
                    reduced_lr
                    if self.rate - reduced_lr > MIN_LR_REDUCTION
                    else self.rate
                )

    def sure_rate(self, epoch: int) -> float | None:
        """Return the learning rate that will follow ``epoch``, or ``None`` if it depends on that epoch's score."""
        worst_case = copy.copy(self)
        best_case = copy.copy(self)
        worst_case.finish_epoch(epoch, None)
        best_case.finish_epoch(epoch, math.inf)
        return worst_case.rate if worst_case.rate == best_case.rate else None


@dataclass
class EarlyStopping:
    """Tracks the best score for early stopping. Ties and undefined scores do not count as improvements."""

    patience: int
    best_score: float = NO_SCORE
    best_epoch: int = 0

    def improves(self, epoch: int, score: float | None) -> bool:
        """Record an epoch's score and return whether it is the new best."""
        if score is not None and score > self.best_score:
            self.best_score, self.best_epoch = score, epoch
        return self.best_epoch == epoch

    def should_stop(self, epoch: int) -> bool:
        return epoch - self.best_epoch >= self.patience
