"""Tables as plain Python rows, for comparisons."""

import pyarrow.parquet as pq


def pylist(path):
    """A Parquet table as a list of dicts (the model's input)."""
    return pq.read_table(path).to_pylist()


def _key(v):
    return (v is None, str(type(v)), v if v is not None else 0)


def multiset(rows, columns=None):
    """Rows (Spark Rows or dicts) as a sorted list of tuples, for equality tests."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        cols = columns or sorted(d)
        out.append(tuple(d[c] for c in cols))
    return sorted(out, key=lambda t: tuple(_key(v) for v in t))
