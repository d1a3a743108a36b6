"""Find a job function of the library by its name."""

from __future__ import annotations

from eventlens.plans import enrich, fraud, generate, records, users
from eventlens.streaming import alerts, live

MODULES = (fraud, enrich, users, records, generate, alerts, live)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
