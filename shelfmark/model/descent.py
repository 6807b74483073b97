"""Update network weights from gradient statistics that can be aggregated in any grouping.

Each update is an implicit gradient step: on a quadratic approximation of the loss, it moves as far
as one step per row at the learning rate would. More rows give a larger step, up to the minimum of
the approximation, so a few updates per epoch replace thousands of mini-batch steps. The curvature
is Kronecker-factored into feature and per-class terms (Martens and Grosse, 2015).
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfmark.model.network import Network

# Damping added to each class's mean curvature, which is too low for the few uncertain rows.
_CURVATURE_FLOOR = 0.05
# Mean pooling gives each token a small weight, so embeddings need a much higher rate than heads.
_TOKEN_RATE_GAIN = 1000.0
# Token updates within a text rarely all align, so each can exceed its conservative step size.
_TOKEN_OVERRELAXATION = 2.5


class Stage(NamedTuple):
    """Hyperparameters for a training stage. Each epoch splits its batches over ``updates`` steps.

    ``noise`` is the standard deviation of the Gaussian feature noise and ``dropout`` is the
    fraction of features zeroed. Token embeddings stay frozen unless ``tune_encoder`` is set.
    """

    epochs: int
    learning_rate: float
    tune_encoder: bool = False
    noise: float = 0.0
    dropout: float = 0.0
    updates: int = 2


class GradientStats(NamedTuple):
    """Sufficient statistics for one update. Their size is bounded regardless of row count.

    With ``z`` the features plus a bias term and ``p`` the probabilities, the first three fields sum
    ``z z'``, ``z (p - target)'`` and ``p (1 - p)``. ``of_tokens`` has one row per observed id in
    ``tokens``: the loss gradient for that token's embedding, followed by its curvature.
    """

    moments: np.ndarray
    slopes: np.ndarray
    spread: np.ndarray
    tokens: np.ndarray
    of_tokens: np.ndarray


def merge_gradient_stats(
    partial_stats: Iterable[GradientStats],
) -> GradientStats | None:
    """Sum partial gradient statistics, or return None if there are none."""
    total = None
    for stats in partial_stats:
        if total is not None:
            token_ids = np.union1d(total.tokens, stats.tokens)
            token_stats = np.zeros((len(token_ids), len(stats.moments)), np.float32)
            token_stats[np.searchsorted(token_ids, total.tokens)] = total.of_tokens
            token_stats[np.searchsorted(token_ids, stats.tokens)] += stats.of_tokens
            stats = GradientStats(
                *map(np.add, total[:3], stats[:3]), token_ids, token_stats
            )
        total = stats
    return total


def apply_noise_and_dropout(
    features: np.ndarray, row_keys: np.ndarray, stage: Stage, seed: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray | float]:
    """Apply Gaussian noise and dropout, returning the features and the scaled dropout mask.

    Random values are hashed from the row key and seed, so they do not depend on batching.
    """
    if not (stage.noise or stage.dropout):
        return features, 1.0
    seed_seq = np.random.SeedSequence([part % 2**64 for part in seed])
    bits = row_keys.view(np.uint64)[:, None] + seed_seq.generate_state(
        features.shape[1], np.uint64
    )
    for multiplier in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        bits = (bits ^ (bits >> 33)) * np.uint64(multiplier)
    u_radius, u_angle, u_dropout = [
        ((bits >> shift & 0xFFFFF) + 0.5) / 2**20 for shift in (44, 24, 4)
    ]
    normal = np.sqrt(-2 * np.log(u_radius)) * np.cos(2 * np.pi * u_angle)
    dropout_mask = (u_dropout >= stage.dropout) / (1 - stage.dropout)
    return (features + stage.noise * normal) * dropout_mask, dropout_mask


def compute_gradient_stats(
    network: Network,
    inputs: pa.ListArray,
    targets: np.ndarray,
    row_keys: np.ndarray,
    stage: Stage,
    seed: tuple[int, ...],
) -> GradientStats:
    """Compute gradient statistics for one Arrow batch."""
    features, dropout_mask = apply_noise_and_dropout(
        network.features(inputs), row_keys, stage, seed
    )
    design = np.column_stack([features, np.ones(len(features))])
    affine = network.affine()
    errors = np.exp(network.log_probabilities(design @ affine))
    class_curvature = np.einsum("ij,ij->j", errors, 1 - errors)
    errors[network.target_cells(targets)] -= 1
    token_ids = np.empty(0, np.int64)
    token_stats = np.empty((0, len(affine)), np.float32)
    if stage.tune_encoder:
        token_ids, token_stats = _token_gradients(
            inputs, errors @ affine[:-1].T * dropout_mask
        )
    return GradientStats(
        design.T @ design, design.T @ errors, class_curvature, token_ids, token_stats
    )


def update(network: Network, stats: GradientStats, stage: Stage) -> Network:
    """Return the network after one step. The head step is halved when embeddings also train."""
    if not all(np.isfinite(field).all() for field in stats):
        raise ArithmeticError(
            "the weights are no longer finite; check the features and the rate"
        )
    affine = network.affine()
    n_rows = stats.moments[-1, -1]
    curvature = stats.spread / n_rows + _CURVATURE_FLOOR

    # Center and scale the features so the learning rate does not depend on their units.
    means = stats.moments[-1] / n_rows
    variances = np.diag(stats.moments)[:-1] / n_rows - means[:-1] ** 2
    scaler = np.eye(len(means)) / np.sqrt(max(variances.sum(), 1e-9) / len(means))
    scaler[-1] = np.r_[-means[:-1] * scaler[0, 0], 1.0]
    eigenvalues, eigenvectors = np.linalg.eigh(scaler.T @ stats.moments @ scaler)
    eigenvectors = scaler @ eigenvectors
    damped_curvature = (
        np.outer(np.maximum(eigenvalues, 0), curvature) + 1 / stage.learning_rate
    )
    step = eigenvectors @ (eigenvectors.T @ stats.slopes / damped_curvature)
    if not stage.tune_encoder:
        return network.with_affine(affine - step)

    feature_hessian = (affine[:-1] * curvature) @ affine[:-1].T
    feature_hessian += np.eye(network.width) * (
        0.1 * np.diag(feature_hessian).mean() + 1e-9
    )
    damped_curvature = stats.of_tokens[:, -1:] + 1 / (
        _TOKEN_RATE_GAIN * stage.learning_rate
    )
    embeddings = network.vectors.copy()
    inv_hessian = np.linalg.inv(feature_hessian).astype(np.float32)
    embeddings[stats.tokens] -= stats.of_tokens[:, :-1] @ inv_hessian / damped_curvature
    return network.with_affine(affine - step / 2)._replace(vectors=embeddings)


def _token_gradients(
    inputs: pa.ListArray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate feature gradients through mean pooling to the token embeddings."""
    counts = inputs.value_lengths().to_numpy()
    token_ids = inputs.flatten().to_numpy()
    is_present = np.bincount(token_ids) > 0
    dense_idx = (np.cumsum(is_present) - 1)[token_ids]
    row_stats = (
        np.vstack([gradients.T, 1 / _TOKEN_OVERRELAXATION + 1 / counts]) / counts
    )
    columns = [
        np.bincount(dense_idx, np.repeat(values, counts)) for values in row_stats
    ]
    return np.flatnonzero(is_present), np.ascontiguousarray(
        np.array(columns, np.float32).T
    )
