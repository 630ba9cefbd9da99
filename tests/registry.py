"""Every job with reference SQL, by name, for the comparison tests."""

from strata.jobs import extracts, layers, merges, quality, reports, streams
from strata.plans import gold as G
from strata.plans import deliveries as D
from strata.plans import merges as M
from strata.plans import pipelines as P
from strata.plans import quality as Q
from strata.plans import reports as R
from strata.plans import silver as S
from strata.plans import suite
from strata.sources import extracts as X
from strata.streaming import flows as W

_MODULES = [(layers, (S, G)), (quality, (Q, suite)), (reports, (R,)), (extracts, (X,)),
            (merges, (M,)), (streams, (W,))]


def with_sql():
    out = {}
    for jobs, sql_modules in _MODULES:
        for name in dir(jobs):
            fn = getattr(jobs, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != jobs.__name__:
                continue
            for mod in sql_modules:
                sql = getattr(mod, name.upper() + "_SQL", None)
                if sql is not None:
                    out[name] = (fn, sql)
    return out
