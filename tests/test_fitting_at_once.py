"""The models of an ensemble are fitted at the same time."""

from __future__ import annotations

import threading

from genrecast.operators.models import ModelParams
from genrecast.plans import training


def test_models_are_fitted_at_the_same_time():
    together = threading.Barrier(3, timeout=20)  # breaks unless three fits are under way at once

    class Fits(training.Trained):
        train_vectors = None
        features = None
        labels = ["pop", "rock"]

        def _model(self, name, fitter):
            return self._get(name, lambda: (together.wait(), name)[1])

    fits = Fits(None, None, ModelParams(), "unused")
    ensemble = fits.ensemble()
    assert (ensemble.gbt, ensemble.lr, ensemble.nb) == ("gbt", "lr", "nb")
