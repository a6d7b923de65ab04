"""Completion markers that let a restarted job resume where it stopped."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from cartcast.sources.locations import Metrics, Location

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A job step that is considered complete when its ``marker`` file records matching ``inputs``.

    Inputs and metrics must be JSON-serialisable.
    """

    marker: Location
    inputs: Metrics = field(default_factory=dict)

    def figures(self) -> Metrics | None:
        """Return the saved metrics, or None if the stage has not completed with these inputs."""
        state = self.marker.read_json()
        if not state or json.dumps(state["inputs"]) != json.dumps(self.inputs):
            return None
        logger.info("%s: already done", self.marker.path)
        return state["figures"]

    def run(self, func: Callable[[], Metrics | None]) -> Metrics:
        """Run ``func``, mark the stage as complete and return its metrics."""
        if self.marker.exists():
            # Invalidate the marker first, so an interrupted overwrite is not mistaken for complete output.
            self.marker.write_json({})
        metrics = func() or {}
        self.marker.write_json({"inputs": self.inputs, "figures": metrics})
        return metrics

    def run_once(self, func: Callable[[], Metrics | None]) -> Metrics:
        """Run ``func`` unless the stage is already complete, and return the new or saved metrics."""
        metrics = self.figures()
        return self.run(func) if metrics is None else metrics
