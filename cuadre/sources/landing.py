"""The landing folder, which stores uploaded files for batch or streaming ingestion.

A workbook can be placed directly in its book's folder. Its modification time is used as the upload time, and
overwriting it counts as a new upload::

    <book>/<name>

Spark's streaming file source skips previously seen paths, names that start with ``_`` or ``.``, and empty files.
Users upload all of these, so :func:`land_uploads` encodes the upload metadata in the file name to ensure that
streaming loads also assign every upload a status::

    <upload month>/<book>_<file id>_<upload time>_<size>_<URL-encoded name>

In this layout, an empty upload is stored as one placeholder byte, and long names are split across subfolders.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.runtime import repartition_for_parallelism
from cuadre.schemas import FILE_METADATA
from cuadre.sources.files import list_objects, qualify_path, read_objects, write_objects

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_STAMPED_PATH_PATTERN = (
    r"/(-?[0-9]+)_(-?[0-9]+)_([0-9-]+T[0-9h.]+)_([0-9]+)_([^/]*(?:/~[^/]*)*)\z"
)
_PLAIN_PATH_PATTERN = r"\A(-?[0-9]+)/([^/]+)\z"
_CONTINUATION_MARKER = "/~"


def _landing_path() -> Column:
    encoded_name = F.replace(F.url_encode("object_name"), F.lit("*"), F.lit("%2A"))
    name = F.regexp_replace(encoded_name, "(.{150})(?=.)", f"$1{_CONTINUATION_MARKER}")
    timestamp = F.translate(F.col("uploaded_at").cast("string"), " :", "Th")
    stamped_name = F.concat_ws(
        "_", "libro_id", "file_id", timestamp, F.length("file_bytes"), name
    )
    return F.concat_ws("/", F.substring(timestamp, 1, 7), stamped_name)


def land_uploads(uploads: DataFrame, landing_path: str) -> int:
    """Write the uploads to the landing folder and return the file count. Idempotent."""
    content = F.when(F.length("file_bytes") > 0, F.col("file_bytes")).otherwise(
        F.lit(b"\0")
    )
    return write_objects(
        uploads.select(_landing_path().alias("path"), content.alias("content")),
        landing_path,
    )


def list_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """List the metadata and ``path`` of every upload in the landing folder without opening any files."""
    return _parse_upload_metadata(list_objects(spark, landing_path))


def read_listed_uploads(listing: DataFrame, landing_path: str) -> DataFrame:
    """Read the uploaded files for the given rows of :func:`list_landing`."""
    is_placeholder = (F.regexp_extract("path", _STAMPED_PATH_PATTERN, 4) == "0") & (
        F.length("content") == 1
    )
    content = F.when(is_placeholder, F.lit(b"")).otherwise(F.col("content"))
    return read_objects(
        repartition_for_parallelism(listing, "path"), landing_path
    ).select(*FILE_METADATA.names, content.alias("file_bytes"))


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all uploads in the landing folder."""
    return read_listed_uploads(list_landing(spark, landing_path), landing_path)


def stream_landing(
    spark: SparkSession, landing_path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`list_landing`, but return a stream of new paths. Files are picked up regardless of age."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, landing_path)) + 2))
    listing = reader.load(landing_path).withColumns(
        {"path": relative_path, "modified": F.unix_millis("modificationTime")}
    )
    return _parse_upload_metadata(listing.select("path", "length", "modified"))


def _parse_upload_metadata(listing: DataFrame) -> DataFrame:
    """Parse upload metadata from paths. Unrecognized files get their path as name and a null book, so cannot load."""
    book_id, file_id, uploaded_at, _, name = (
        F.regexp_extract("path", _STAMPED_PATH_PATTERN, group) for group in range(1, 6)
    )
    plain_book_id, plain_name = (
        F.regexp_extract("path", _PLAIN_PATH_PATTERN, group) for group in (1, 2)
    )
    is_stamped = F.col("path").rlike(_STAMPED_PATH_PATTERN) & ~F.col("path").rlike(
        _PLAIN_PATH_PATTERN
    )
    modified_at = F.timestamp_add(
        "MILLISECOND",
        F.col("modified") % 86_400_000,
        F.col("modified_day").cast("timestamp_ntz"),
    )
    candidates_by_column = {
        "file_id": (
            file_id.try_cast("bigint"),
            F.xxhash64("path", "modified", "length"),
        ),
        "libro_id": (book_id.try_cast("bigint"), plain_book_id.try_cast("bigint")),
        "object_name": (
            F.try_url_decode(F.replace(name, F.lit(_CONTINUATION_MARKER))),
            F.nullif(plain_name, F.lit("")),
            "path",
        ),
        "uploaded_at": (
            F.translate(uploaded_at, "h", ":").try_cast("timestamp_ntz"),
            modified_at,
        ),
    }
    dated_listing = listing.withColumn(
        "modified_day",
        F.date_from_unix_date((F.col("modified") / 86_400_000).cast("int")),
    )
    metadata_columns = [
        F.coalesce(F.when(is_stamped, stamped_value), *fallbacks).alias(key)
        for key, (stamped_value, *fallbacks) in candidates_by_column.items()
    ]
    return dated_listing.select(*metadata_columns, *listing.columns)
