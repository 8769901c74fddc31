"""Every job by name, each a function of ``(spark, tables_root)``."""

from __future__ import annotations

from keelson.plans import accounts, drift, history, inventory, model, replay, responses, runs, sync, tasks
from keelson.streaming import outcomes, status
from keelson.streaming import sync as stream_sync

_MODULES = (sync, accounts, replay, tasks, history, model, responses, drift, runs, inventory, status, outcomes,
            stream_sync)

JOBS = {name[:-len("_job")]: getattr(module, name)
        for module in _MODULES for name in dir(module)
        if name.endswith("_job") and callable(getattr(module, name))}
