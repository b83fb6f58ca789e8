"""Lists of found spans and their short forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ``kind`` of what was found, and its place in code points, end exclusive.
SPANS = "array<struct<kind:string,start:int,end:int>>"


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summarise(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts of the ``kinds``, a digest of their spans, and all spans as text, per document."""
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
