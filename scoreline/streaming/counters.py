"""Counters of running live jobs, such as messages read and messages that could not be parsed."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.streaming import StreamingQueryListener


class JobCounters(StreamingQueryListener):
    """Adds up what running jobs observe, by job id.

    Register it with ``spark.streams.addListener``; ``totals[query.id]`` then
    holds, for instance, ``lines`` and ``parse_errors``.
    """

    def __init__(self) -> None:
        self.totals: dict[str, Counter] = {}

    def onQueryStarted(self, event) -> None:
        self.totals.setdefault(str(event.id), Counter())

    def onQueryProgress(self, event) -> None:
        counts = self.totals.setdefault(str(event.progress.id), Counter())
        for observed in event.progress.observedMetrics.values():
            counts.update(observed.asDict())

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
