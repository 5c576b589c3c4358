from pyspark.sql import functions as F
from pyspark.sql import types as T


def collect(df, cols=None):
    """Rows as tuples; instants become epoch microseconds."""
    if cols:
        df = df.select(*cols)
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            sel.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            sel.append(F.col(f.name))
    return [tuple(r) for r in df.select(*sel).collect()]


def same_bag(got, want):
    from collections import Counter

    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert g == w, f"missing {len(list((w - g).elements()))} e.g. {missing}; extra {len(list((g - w).elements()))} e.g. {extra}"
