"""Running one stream per entity at once, and failing as one.

All streams start before any is waited on, so entities ingest concurrently.
If one stream fails, the others are stopped and a ``LayerError`` names the
entity that failed; no query is left running.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery


def error_summary(error: BaseException | str, limit: int | None = None) -> str:
    """The root cause of a stream error in one line.

    Errors raised inside a micro-batch arrive wrapped in Python and JVM
    tracebacks; the first line naming a Spark error class, or else the last
    exception line, says what went wrong.
    """
    text = str(error)
    lines = [line.strip() for line in text.splitlines() if line.strip()]
    for line in lines:
        match = re.search(r"\[[A-Z][A-Z0-9_.]+\].*", line)
        if match:
            return match.group(0)[:limit]
    for line in reversed(lines):
        if re.match(r"^[\w.]*(Error|Exception)\b", line):
            return line[:limit]
    return (lines[0] if lines else text)[:limit]


class LayerError(RuntimeError):
    """A stream of a layer failed; the other streams were stopped."""

    def __init__(self, entity: str, cause: BaseException | str, outcome: Mapping[str, str]):
        super().__init__(f"stream for entity '{entity}' failed: {error_summary(cause)}")
        self.entity = entity
        self.cause = cause
        self.outcome = dict(outcome)


@dataclass
class StreamOutcome:
    entity: str
    state: str  # finished, failed, stopped or not started
    error: str | None = None


def run_concurrently(
    starters: Mapping[str, Callable[[], StreamingQuery]],
    poll_seconds: float = 0.2,
) -> dict[str, StreamOutcome]:
    """Start every stream, wait for all, stop all on the first failure.

    Returns one outcome per entity; raises ``LayerError`` after stopping the
    rest when a stream fails (or cannot start).
    """
    running: dict[str, StreamingQuery] = {}
    outcomes = {name: StreamOutcome(name, "not started") for name in starters}
    failed: tuple[str, BaseException | str] | None = None
    for name, start in starters.items():
        try:
            running[name] = start()
            outcomes[name].state = "running"
        except Exception as exc:  # a stream that cannot start fails the layer
            failed = (name, exc)
            outcomes[name].state = "failed"
            outcomes[name].error = error_summary(exc)
            break
    while failed is None and any(q.isActive for q in running.values()):
        for name, query in running.items():
            error = query.exception()
            if error is not None:
                failed = (name, error)
                break
        if failed is None:
            time.sleep(poll_seconds)
    if failed is None:
        for name, query in running.items():
            error = query.exception()
            if error is not None:
                failed = (name, error)
                break
    for name, query in running.items():
        if name == (failed[0] if failed else None):
            outcomes[name].state = "failed"
            outcomes[name].error = error_summary(failed[1])
        elif query.isActive:
            query.stop()
            outcomes[name].state = "stopped"
        else:
            outcomes[name].state = "finished" if query.exception() is None else "failed"
    if failed is not None:
        raise LayerError(failed[0], failed[1], {n: o.state for n, o in outcomes.items()})
    return outcomes
