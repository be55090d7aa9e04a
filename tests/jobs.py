"""Name of every job over a data folder, for table-driven tests."""

from kpiloom.plans import analytics, ingest, kpis, mart, quality, usage
from kpiloom.streaming import bookings as stream_bookings
from kpiloom.streaming import visits as stream_visits

JOBS = {}
for module in (quality, ingest, kpis, mart, analytics, usage):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn
for module in (stream_bookings, stream_visits):
    for name in dir(module):
        if name.startswith("streaming_"):
            JOBS[name] = getattr(module, name)
