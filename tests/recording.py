"""Client wrappers that record calls to disk, because the clients run outside the test process."""

from __future__ import annotations

import dataclasses
import json
import time
import uuid
from collections.abc import Callable
from pathlib import Path


def record_calls(client: Callable, log_dir: Path, pause_s: float = 0.0) -> Callable:
    """Wrap ``client`` to write one JSON file per call to ``log_dir``."""
    log_dir.mkdir(parents=True, exist_ok=True)

    def wrapper(argument):
        start = time.time()
        time.sleep(pause_s)
        payload = (
            dataclasses.asdict(argument)
            if dataclasses.is_dataclass(argument)
            else argument
        )
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps({"argument": payload, "start": start, "end": time.time()})
        )
        return client(argument)

    return wrapper


def recorded(log_dir: Path) -> list[dict]:
    """Return the ``argument``, ``start`` and ``end`` of each recorded call."""
    return [json.loads(path.read_text()) for path in log_dir.iterdir()]


def read_call_arguments(log_dir: Path) -> list:
    """Return the argument of each recorded call."""
    return [call["argument"] for call in recorded(log_dir)]
