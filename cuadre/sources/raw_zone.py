"""The raw zone: unmodified uploaded files, plus a CSV copy of each workbook's first sheet.

    <raw zone>/<book>/xlsx/<name>         the latest upload with that name, byte for byte
    <raw zone>/<book>/csv/<stem>.csv      converted from the latest readable workbook with that name
    <raw zone>/uploads/                   a log table of all uploads, with the error if conversion failed

Invalid file names, such as ``../x`` or a 300-byte name, are URL-encoded and stored under ``~/``, split across
subfolders if too long. The manifest records the path of every object.
"""

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.operators.joins import union_all
from cuadre.operators.validation import WORKBOOK_SUFFIX
from cuadre.runtime import (
    repartition_for_parallelism,
    materialize,
    register_pickle_by_value,
)
from cuadre.schemas import LONG, STRING, concat_schemas, schema
from cuadre.sources.csv_exports import read_csv_exports
from cuadre.sources.files import (
    ObjectStore,
    make_folder,
    move_objects,
    qualify_path,
    read_objects,
    staging_folder,
)
from cuadre.sources.landing import list_landing, read_listed_uploads
from cuadre.sources.xlsx import Workbook, cell_text

register_pickle_by_value(__name__)

_OBJECT_KEYS = ["libro_id", "object_name"]
_CONVERSION_SCHEMA = schema(csv_rows=LONG, error=STRING)
_UPLOAD_LOG_SCHEMA = concat_schemas(
    schemas.FILE_METADATA, schema(n_bytes=LONG, sha256=STRING), _CONVERSION_SCHEMA
)


def workbooks_to_csv(uploads: DataFrame, folder: str) -> DataFrame:
    """Write each upload as ``<file_id>.xlsx`` and its first sheet as ``<file_id>.csv``, directly from the executors.

    Returns one log row per upload, with either ``csv_rows`` or the conversion ``error``. Data is not cleaned or
    validated. Files without an .xlsx extension are not converted and report no error.
    """
    folder = qualify_path(uploads.sparkSession, folder)

    def write_upload(
        store: ObjectStore, file_id: int, name: str, content: bytes
    ) -> tuple[int | None, str | None]:
        with store.create(f"{file_id}.xlsx") as stream:
            stream.write(content)
        if not name.endswith(WORKBOOK_SUFFIX):
            return None, None
        try:
            csv_bytes, n_rows = _first_sheet_as_csv(content)
        except Exception as error:
            return None, ascii(error)
        with store.create(f"{file_id}.csv") as stream:
            stream.write(csv_bytes)
        return n_rows, None

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = ObjectStore(folder)
        for batch in filter(len, batches):
            files = zip(batch["file_id"], batch["object_name"], batch["file_bytes"])
            row_counts, errors = zip(
                *(
                    write_upload(store, *(value.as_py() for value in file))
                    for file in files
                )
            )
            log_batch = batch.drop_columns("file_bytes").append_column(
                "csv_rows", pa.array(row_counts, pa.int64())
            )
            yield log_batch.append_column("error", pa.array(errors, pa.string()))

    size_and_checksum = [
        F.length("file_bytes").cast("bigint").alias("n_bytes"),
        F.sha2("file_bytes", 256).alias("sha256"),
    ]
    return uploads.select(*schemas.UPLOADED_FILES.names, *size_and_checksum).mapInArrow(
        write_batches, _UPLOAD_LOG_SCHEMA
    )


def _first_sheet_as_csv(content: bytes) -> tuple[bytes, int]:
    """Return the first sheet as CSV and its row count, excluding the header. Buffers rows to pad them to equal width."""
    workbook, records = Workbook(content), []
    for row_no, cells in workbook.rows(next(iter(workbook.sheets))):
        if row_no > 1 and not records:
            records.append((b'""', 1))
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            cell_text(cells.get(column, "")) for column in range(max(cells) + 1)
        )
        records.append(
            (buffer.getvalue().removesuffix("\r\n").encode(), max(cells) + 1)
        )
    max_width = max((width for _, width in records), default=0)
    return b"".join(
        text + b"," * (max_width - width) + b"\r\n" for text, width in records
    ), len(records[1:])


def read_upload_log(spark: SparkSession, raw_zone_path: str) -> DataFrame:
    """Read the log of all archived uploads, including the ``error`` of failed conversions."""
    make_folder(spark, f"{raw_zone_path}/uploads")
    return spark.read.schema(_UPLOAD_LOG_SCHEMA).parquet(f"{raw_zone_path}/uploads")


def archive_uploads(uploads: DataFrame, raw_zone_path: str) -> DataFrame:
    """Archive uploads and their CSV copies, and return the full raw zone manifest (see :func:`build_manifest`).

    An upload never overwrites a newer one with the same name, even across runs. The log is written last,
    so the next run recovers from a failed one and reruns are idempotent. Tasks write files to a staging
    folder and the latest versions are then moved into place, which keeps file contents out of the joins.
    """
    spark = uploads.sparkSession
    existing_log = read_upload_log(spark, raw_zone_path)
    with staging_folder(spark, raw_zone_path) as staging:
        staged_uploads = materialize(
            workbooks_to_csv(uploads, f"{raw_zone_path}/{staging}"), "archived"
        )
        new_uploads = staged_uploads.join(existing_log, "file_id", "left_anti")
        manifest = build_manifest(existing_log.unionByName(new_uploads))
        moves = union_all(
            manifest.select(
                F.col(id_column).alias("file_id"),
                F.col(path_column).alias("path"),
                F.lit(suffix).alias("suffix"),
            )
            for id_column, path_column, suffix in [
                ("file_id", "path", "xlsx"),
                ("csv_file_id", "csv_path", "csv"),
            ]
        )
        staged_path = F.format_string(f"{staging}/%s.%s", "file_id", "suffix")
        if not new_uploads.isEmpty():
            move_objects(
                moves.join(new_uploads, "file_id", "left_semi").withColumn(
                    "staged", staged_path
                ),
                raw_zone_path,
            )
            new_uploads.write.mode("append").parquet(f"{raw_zone_path}/uploads")
    return build_manifest(read_upload_log(spark, raw_zone_path))


def archive_landing(
    spark: SparkSession, landing_path: str, raw_zone_path: str
) -> DataFrame:
    """Run :func:`archive_uploads` on a landing folder. Files that are already archived are not opened."""
    new_uploads = list_landing(spark, landing_path).join(
        read_upload_log(spark, raw_zone_path), "file_id", "left_anti"
    )
    return archive_uploads(
        read_listed_uploads(new_uploads, landing_path), raw_zone_path
    )


def build_manifest(upload_log: DataFrame) -> DataFrame:
    """Return the upload count, latest original, latest CSV copy (if any) and their paths per book and file name."""
    original = F.struct("uploaded_at", "file_id", "n_bytes", "sha256")
    csv_copy = F.when(
        F.col("csv_rows").isNotNull(), F.struct("uploaded_at", "file_id", "csv_rows")
    )
    latest = upload_log.groupBy(*_OBJECT_KEYS).agg(
        F.count("*").alias("n_uploads"),
        F.max(original).alias("original"),
        F.max(csv_copy).alias("copy"),
    )
    return latest.select(
        *_OBJECT_KEYS,
        "n_uploads",
        "original.file_id",
        "original.n_bytes",
        "original.sha256",
        F.when(
            F.col("copy").isNotNull(), F.concat(F.lit("csv/"), _csv_copy_name())
        ).alias("csv_name"),
        F.col("copy.file_id").alias("csv_file_id"),
        "copy.csv_rows",
        _object_path("xlsx", F.col("object_name")).alias("path"),
        F.when(F.col("copy").isNotNull(), _object_path("csv", _csv_copy_name())).alias(
            "csv_path"
        ),
    )


def _csv_copy_name() -> Column:
    stem = F.left("object_name", F.length("object_name") - len(WORKBOOK_SUFFIX))
    return F.concat(stem, F.lit(".csv"))


def _object_path(folder: str, name: Column) -> Column:
    is_valid_name = (F.octet_length(name) <= 255) & ~name.rlike(
        r"[/\\\x00]|\A(?:\.{0,2}|~)\z"
    )
    encoded_name = F.concat(
        F.lit("~/"),
        F.regexp_replace(F.url_encode(name), "(.{200})(?=.)", "$1~/"),
        F.lit("="),
    )
    return F.concat_ws(
        "/",
        "libro_id",
        F.lit(folder),
        F.when(is_valid_name, name).otherwise(encoded_name),
    )


def read_csv_copies(spark: SparkSession, raw_zone_path: str) -> DataFrame:
    """Read the raw zone's CSV copies as typed export rows, identified by book and ``csv_name``.

    Paths come from the upload log, because Spark's file listing skips names that start with ``_``.
    """
    manifest = build_manifest(read_upload_log(spark, raw_zone_path)).filter(
        F.col("csv_name").isNotNull()
    )
    paths = manifest.select("libro_id", "csv_name", F.col("csv_path").alias("path"))
    csv_files = read_objects(repartition_for_parallelism(paths, "path"), raw_zone_path)
    return read_csv_exports(
        csv_files.select(
            "libro_id", "csv_name", F.col("content").cast("string").alias("csv_text")
        )
    )
