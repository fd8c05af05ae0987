"""Comparison helpers for the tests."""


def rows_of(df):
    """Rows as plain tuples, in a stable order, floats rounded to 9 places."""

    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
