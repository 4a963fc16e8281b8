"""Look up a batch or stream job by name in the job modules."""

from tickertide.plans import market, mentions, messages, streams, training

MODULES = (market, mentions, messages, streams, training)


def job(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
