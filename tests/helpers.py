"""Shared helpers: building label lists and comparing result sets."""

import datetime as dt
import math

UTC = dt.timezone.utc
LABELS_TYPE = "array<struct<key:string,value:string>>"


def labels(**kv):
    return [{"key": k, "value": v} for k, v in kv.items()]


def ts(text: str) -> dt.datetime:
    """A naive datetime for a UTC instant, as Spark returns it in a UTC session."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)


def norm(v, digits=6):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(UTC).replace(tzinfo=None)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def same(a, b):
    """Equal, but for the last of six digits, which sums in another order may round
    the other way."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) < 1.5e-6
    return a == b
