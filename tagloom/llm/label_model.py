"""A generative label model that learns the accuracies of noisy voters and their dependencies.

Given the true class, each voter's vote depends on at most one other voter. Expectation maximisation
(EM) alternates between estimating the class posteriors and refitting the model to them: the vote
probabilities, and the dependency tree with maximum mutual information (Chow-Liu).
"""

from dataclasses import dataclass

import numpy as np

_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """A tree-structured model of binary votes.

    ``joint[c, i, j, a, b]`` is the probability that voters i and j vote a and b, given class ``c``.
    """

    priors: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @staticmethod
    def fit(
        votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, iterations: int = 300
    ) -> "LabelModel":
        """Fit to rows of 0/1 ``votes`` weighted by ``counts``. ``labels`` is NaN for unlabeled rows.

        Voters may agree because of the class or because they depend on each other, and EM tends to
        stay with the explanation it starts from. It is therefore run with and without a warm-up
        that assumes independent voters, and the better model is returned.
        """

        def run_em(n_warmup: int) -> LabelModel:
            posteriors = np.where(
                np.isnan(labels), 1 - 0.5 ** votes.sum(axis=1), labels
            )
            for iteration in range(iterations):
                weights = np.stack([1 - posteriors, posteriors]) * counts
                penalty = np.inf if iteration < n_warmup else edge_penalty
                model = LabelModel._from_weighted(votes, weights, penalty)
                posteriors = np.where(np.isnan(labels), model.posteriors(votes), labels)
            return model

        def penalized_log_likelihood(model: LabelModel) -> float:
            log_joint = np.where(
                [labels == 1, labels == 0], -np.inf, model._log_joint(votes)
            )
            n_dependencies = np.count_nonzero(
                model.parents != np.arange(len(model.parents))
            )
            return counts @ np.logaddexp(*log_joint) - edge_penalty * n_dependencies

        # BIC penalty for the two parameters that each dependency adds.
        edge_penalty = np.log(2 + counts.sum())
        return max(run_em(iterations // 2), run_em(0), key=penalized_log_likelihood)

    @staticmethod
    def _from_weighted(
        votes: np.ndarray, weights: np.ndarray, edge_penalty: float
    ) -> "LabelModel":
        n_voters = votes.shape[1]
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(len(votes), 2 * n_voters)
        pair_counts = np.stack(
            [
                one_hot.T @ (one_hot * class_weights[:, None])
                for class_weights in weights
            ]
        )
        pair_counts = (
            pair_counts.reshape(2, n_voters, 2, n_voters, 2).swapaxes(2, 3)
            + _PSEUDO_COUNT
        )
        class_counts = weights.sum(axis=1) + 4 * _PSEUDO_COUNT
        priors = class_counts / class_counts.sum()
        joint = pair_counts / class_counts.reshape(2, 1, 1, 1, 1)
        marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
            axis=3, keepdims=True
        )
        log_likelihood_gains = (pair_counts * np.log(joint / marginal_product)).sum(
            axis=(0, 3, 4)
        )
        return LabelModel(
            priors, joint, _maximum_spanning_forest(log_likelihood_gains - edge_penalty)
        )

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_joint = self._log_joint(votes)
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        voters = np.arange(len(self.parents))
        parent_joint = self.joint[:, self.parents, voters]
        conditionals = parent_joint / parent_joint.sum(axis=3, keepdims=True)
        is_root = (self.parents == voters)[:, None, None]
        log_probs = np.log(
            np.where(is_root, parent_joint.sum(axis=2, keepdims=True), conditionals)
        )
        log_likelihoods = log_probs[:, voters, votes[:, self.parents], votes].sum(
            axis=2
        )
        return log_likelihoods + np.log(self.priors)[:, None]

    def vote_rates(self) -> np.ndarray:
        """Return the probability that each voter (column) votes 1 given each class (row)."""
        return self.joint[:, :, 0, 1].sum(axis=2)

    def accuracies(self) -> np.ndarray:
        """Return the probability that each voter's vote matches the true class."""
        false_positive_rates, true_positive_rates = self.vote_rates()
        return (
            self.priors[0] * (1 - false_positive_rates)
            + self.priors[1] * true_positive_rates
        )

    def correlations(self) -> np.ndarray:
        """Return pairwise voter correlations, from -1 to 1, after controlling for the class."""
        rates = self.vote_rates()
        covariances = self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        stddevs = np.sqrt(self.priors @ (rates * (1 - rates)))
        return np.tensordot(self.priors, covariances, 1) / np.outer(stddevs, stddevs)


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the forest with maximum total gain. A root is its own parent."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        is_better = unvisited & (gains[node] > best_gains)
        parents[is_better], best_gains[is_better] = node, gains[node, is_better]
    return parents
