"""Test archiving of original uploads and their CSV copies in the raw zone."""

from collections import defaultdict
from hashlib import sha256
from urllib.parse import unquote_plus

from cuadre.sources import queries
from cuadre.sources.csv_exports import read_csv_exports
from cuadre.sources.raw_zone import archive_uploads, read_upload_log
from tests.support import naive_workbooks as naive
from tests.support.builders import make_uploads_df, uploaded_file
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import read_rows
from tests.support.xlsx_writer import HEADERS, workbook


def group_uploads_by_name(snapshot):
    """Yield each book and object name with its ordered uploads, the latest convertible one and that file's first sheet."""
    groups = defaultdict(list)
    for file in sorted(
        read_rows(snapshot, "workbooks"),
        key=lambda file: (file["uploaded_at"], file["file_id"]),
    ):
        groups[file["libro_id"], file["object_name"]].append(file)
    for (book, name), files in groups.items():
        convertible_files = [
            file
            for file in files
            if name.endswith(".xlsx") and naive.sheets_of(file["file_bytes"])
        ]
        source = convertible_files[-1] if convertible_files else None
        yield book, name, files, source, source and next(
            iter(naive.sheets_of(source["file_bytes"]).values())
        )


def read_folder_state(folder):
    return {
        path: (path.read_bytes(), path.stat().st_mtime_ns)
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_manifest_matches_reference_implementation(spark, snapshot):
    expected = []
    for book, name, files, source, sheet in group_uploads_by_name(snapshot):
        content = files[-1]["file_bytes"]
        csv_metadata = (None, None, None)
        if source:
            non_empty_rows = [
                row_no
                for row_no, cells in sheet.items()
                if row_no > 1 and set(cells.values()) - {None, ""}
            ]
            csv_metadata = (
                f"csv/{name[:-5]}.csv",
                source["file_id"],
                len(non_empty_rows),
            )
        original_metadata = (
            files[-1]["file_id"],
            len(content),
            sha256(content).hexdigest(),
        )
        expected.append((book, name, len(files), *original_metadata, *csv_metadata))
    assert_same_rows(queries.archive_raw_zone(spark, snapshot), expected)


def test_csv_copies_match_source_sheets(spark, snapshot):
    expected = [
        (book, f"csv/{name[:-5]}.csv", record_no, *row.values())
        for book, name, _, source, sheet in group_uploads_by_name(snapshot)
        if source
        for record_no, row in enumerate(
            naive.parse_export_sheet(sheet)[1].values(), start=1
        )
    ]
    assert_same_rows(queries.read_csv_copies(spark, snapshot), expected)


def test_csv_reader_accepts_numeric_suffix_on_duplicate_header(spark):
    csv_text = ",".join(["Cuentas.1", *HEADERS[:-1]]) + "\n\n9,ayer,Banco,NA,,,1e1,,,,"
    files = spark.createDataFrame(
        [(csv_text,), (csv_text.replace("1e1", "diez"),), ("",)], "csv_text string"
    )
    assert collect_rows(read_csv_exports(files)) == [
        (1, "ayer", "Banco", None, None, None, 10, None, None, None, None, 9)
    ]


def test_archive_preserves_file_names_and_bytes_and_is_idempotent(spark, tmp_path):
    # The second upload is synthetic and deliberately truncated.
    valid_xlsx = workbook(
        {"Apuntes": [["a", "b"], [' "x",\r\ny ', 3.0]], "Sheet1": [["c"]]}
    )
    uploads = make_uploads_df(
        spark,
        uploaded_file(1, valid_xlsx, "_mayo ñ.xlsx"),
        uploaded_file(2, valid_xlsx[:99], "_mayo ñ.xlsx"),
    )
    archive_uploads(uploads, str(tmp_path))

    assert (tmp_path / "1/xlsx/_mayo ñ.xlsx").read_bytes() == valid_xlsx[:99]
    assert (
        tmp_path / "1/csv/_mayo ñ.csv"
    ).read_bytes() == b'a,b\r\n" ""x"",\r\ny ",3\r\n'
    assert collect_rows(
        read_upload_log(spark, str(tmp_path)).filter("error IS NOT NULL"), "file_id"
    ) == [(2,)]

    state_before = read_folder_state(tmp_path)
    archive_uploads(uploads, str(tmp_path))
    assert read_folder_state(tmp_path) == state_before


def test_late_arriving_upload_does_not_overwrite_newer_file(spark, tmp_path):
    old_xlsx = workbook({"Sheet1": [["old"]]})
    new_xlsx = workbook({"Sheet1": [["new"]]})
    archive_uploads(make_uploads_df(spark, uploaded_file(2, new_xlsx)), str(tmp_path))
    manifest = archive_uploads(
        make_uploads_df(spark, uploaded_file(1, old_xlsx)), str(tmp_path)
    )
    assert collect_rows(manifest, "n_uploads", "file_id", "csv_file_id") == [(2, 2, 2)]
    assert (tmp_path / "1/xlsx/a.xlsx").read_bytes() == new_xlsx


def test_name_encoding_prevents_path_traversal_and_is_reversible(spark, tmp_path):
    names = ["../../../escaped.xlsx", "..", "", "x" * 300, "ñ" * 150, "~"]
    uploads = make_uploads_df(
        spark,
        *(
            uploaded_file(file_id, b"x", name)
            for file_id, name in enumerate(names, start=1)
        ),
    )
    manifest = archive_uploads(uploads, str(tmp_path / "zone"))
    assert [path.name for path in tmp_path.iterdir()] == ["zone"]
    assert len(read_folder_state(tmp_path / "zone/1/xlsx")) == len(names)
    for name, path in collect_rows(manifest, "object_name", "path"):
        assert (tmp_path / "zone" / path).read_bytes() == b"x"
        assert unquote_plus(path.replace("~/", "")) == f"1/xlsx/{name}="
