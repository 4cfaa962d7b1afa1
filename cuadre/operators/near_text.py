"""Link texts at edit distance 1 without pairwise comparison.

Two texts differ by one insertion, deletion or substitution exactly when both match a wildcard pattern
``prefix ? suffix``, where ``?`` matches zero or one character. A text of length n matches 2n + 1 such
patterns, so grouping by pattern finds every link. Each group has at most one text per character of
the alphabet, plus one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import as_column
from cuadre.runtime import repartition_for_parallelism

_BLOCK = 128


def one_edit_edges(texts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return ``(node, parent)`` edges connecting all texts at edit distance 1 that share the same ``group_keys``.

    ``texts`` must have the ``group_keys`` columns, a ``text`` that is unique per group, and a unique ``node``.
    Building every pattern in full would be quadratic in the text length, so the text is split into blocks
    and the content outside the block containing the wildcard is hashed once per block.
    """
    text = F.col("text")
    width = F.col("width")
    start = F.col("start")
    blocks = (
        repartition_for_parallelism(texts, "node")
        .withColumn("width", F.explode(F.array(F.lit(0), F.lit(1))))
        .filter(F.length(text) >= width)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(0), F.length(text) - width, F.lit(_BLOCK))),
        )
        .select(
            "node",
            "width",
            _digest(
                *group_keys, F.left(text, start), F.substr(text, start + width + _BLOCK)
            ).alias("outside"),
            F.substr(text, start + 1, width + (_BLOCK - 1)).alias("text"),
        )
    )
    offset = F.col("at")
    patterns = blocks.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length(text) - width))
    ).select(
        "node",
        F.unhex(
            _digest("outside", F.left(text, offset), F.substr(text, offset + width + 1))
        ).alias("pattern"),
    )
    edges = patterns.withColumn(
        "parent", F.min("node").over(Window.partitionBy("pattern"))
    )
    return edges.filter(F.col("node") != F.col("parent")).select("node", "parent")


def _digest(*parts: Column | str) -> Column:
    """Return a 128-bit hash of several values. Each is length-prefixed to keep the concatenation unambiguous."""
    values = [as_column(part).cast("string") for part in parts]
    return F.md5(
        F.concat_ws(
            ":", *(item for value in values for item in (F.octet_length(value), value))
        )
    )
