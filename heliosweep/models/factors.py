"""Incremental Cholesky factorisation: the factor is extended, not recomputed, when rows and columns are appended."""

import numpy as np

_BAND_ROWS = 32


class IncrementalCholesky:
    """Factor L with LLᵀ = C + nugget·I, stored in row bands. ``whitened`` is L⁻¹y; ``pivots`` is L's squared diagonal."""

    def __init__(self, augmented: np.ndarray, nugget: float):
        """Factorise ``augmented``, which holds the upper triangle of a correlation matrix C and y as an extra column.

        The last row of the augmented factor is L⁻¹y, so no linear solve is needed. The diagonal is modified in place.
        """
        n = len(augmented) - 1
        np.fill_diagonal(augmented, 1 + nugget)
        augmented[n, n] = 2 * (augmented[:n, n] @ augmented[:n, n]) / nugget + 1
        lower = np.linalg.cholesky(augmented.T)
        self.nugget = nugget
        self.whitened = lower[n, :n]
        self.pivots = lower.diagonal()[:n] ** 2
        self._bands = [
            lower[:n, :n][start : start + _BAND_ROWS, : start + _BAND_ROWS]
            for start in range(0, n, _BAND_ROWS)
        ]
        self._inverses = []

    def extend(self, new_columns: np.ndarray, new_y: np.ndarray) -> None:
        """Append columns of C (including the new rows) and their y values. Cost is quadratic in the existing rows."""
        self._inverses += [
            np.linalg.inv(band[:, -len(band) :])
            for band in self._bands[len(self._inverses) :]
        ]
        cross_block = np.empty((len(self.pivots), len(new_y)))
        for band, inverse in zip(self._bands, self._inverses):
            start = band.shape[1] - len(band)
            stop = band.shape[1]
            np.matmul(
                inverse,
                new_columns[start:stop] - band[:, :start] @ cross_block[:start],
                out=cross_block[start:stop],
            )
        diagonal_block = np.linalg.cholesky(
            new_columns[len(cross_block) :]
            + self.nugget * np.eye(len(new_y))
            - cross_block.T @ cross_block
        )
        self._bands.append(np.hstack([cross_block.T, diagonal_block]))
        self._inverses.append(np.linalg.inv(diagonal_block))
        self.whitened = np.append(
            self.whitened, self._inverses[-1] @ (new_y - self.whitened @ cross_block)
        )
        self.pivots = np.append(self.pivots, diagonal_block.diagonal() ** 2)

    def solved(self) -> np.ndarray:
        """Compute (C + nugget·I)⁻¹y by back substitution."""
        result = self.whitened.copy()
        for band in reversed(self._bands):
            start = band.shape[1] - len(band)
            stop = band.shape[1]
            result[start:stop] = np.linalg.solve(band[:, start:].T, result[start:stop])
            result[:start] -= result[start:stop] @ band[:, :start]
        return result
