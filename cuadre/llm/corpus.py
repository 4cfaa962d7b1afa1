"""Shared helpers for the corpus operators: text handling, document keys and checkpointing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.runtime import new_scratch_path, session_defaults

# ASCII whitespace, for use inside a regex character class.
ASCII_WHITE_SPACE_CLASS = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(column_name: str = "text") -> Column:
    return F.coalesce(F.make_valid_utf8(F.col(column_name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that sorts documents by id and distinguishes different texts with the same id."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def unpack_documents(df: DataFrame, new_text: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing ``text`` with ``new_text`` where that is not null.

    If the documents have an ``n_chars`` column, it is recomputed for each replaced text.
    """
    field_types = {field.name: field.dataType for field in df.schema["row"].dataType}
    updated = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in field_types:
        updated = updated.withField(
            "n_chars",
            F.coalesce(
                F.length("new_text").cast(field_types["n_chars"]), "row.n_chars"
            ),
        )
    return (
        df.select("row", new_text.alias("new_text"))
        .select(updated.alias("row"))
        .select("row.*")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def positions(
    items: Column | str, predicate: Callable[[Column, Column], Column]
) -> Column:
    """Return the zero-based positions of the array elements that satisfy ``predicate(item, position)``."""
    return F.array_compact(
        F.transform(
            items, lambda item, position: F.when(predicate(item, position), position)
        )
    )


def checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so that executor loss recomputes only one step.

    A checkpointed step's shuffle files are never needed again, so immediate cleanup is enabled unless the
    session configures it explicitly. This limits a job's local disk usage to one step at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with session_defaults(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
