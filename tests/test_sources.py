import csv
import random
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from greffe.plans import accounts, imports, register, statutes
from greffe.sources.archives import DocumentArchive, FilingArchive
from greffe.sources.csv_records import UnclosedQuoteError
from greffe.sources.extracts import EXTRACTS, number_records, read_extract
from greffe.sources.filing_files import land_files, read_files, read_ledger_files
from greffe.sources.inputs import Inputs, InputSchemaError
from tests.support import (
    make_arrow_table,
    make_timestamp,
    make_input_df,
    collect_sorted_rows,
    sample_dir,
    write_inputs,
)

# Extracts with the published headers and synthetic records.
RAW_EXTRACTS = {
    "enterprise": "EnterpriseNumber,Status,TypeOfEnterprise,JuridicalForm,StartDate\n0200.000.001,AC,2,014,1-2-2020",
    "denomination": "EntityNumber,Language,TypeOfDenomination,Denomination\n0200.000.001,1,001,Hôtel",
    "address": "EntityNumber,TypeOfAddress,Zipcode,MunicipalityFR,StreetFR,HouseNumber,Box\n"
    "0200.000.001,REGO,1000,,NA,1,b2",
    "activity": "EntityNumber,NaceVersion,NaceCode,Classification\n0200.000.001,2008,55100,MAIN",
    "contact": "EntityNumber,ContactType,Value",
    "establishment": "EstablishmentNumber,StartDate,EnterpriseNumber",
    "branch": "Id,StartDate,EnterpriseNumber",
    "registry_code": "Category,Code,Language,Description\nStatus,AC,FR,Actif",
    "meta": "Variable,Value\nVersion,1",
}


def write_csv(path, records, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as stream:
        csv.writer(stream, lineterminator=line_end).writerows(records)


@pytest.fixture(params=["128m", "100"])
def read(request, spark, configured):
    """Yield an extract reader that uses either one input split per file or splits that end mid-record."""
    with configured({"spark.sql.files.maxPartitionBytes": request.param}):
        yield lambda path: read_extract(spark, str(path))


def test_extract_preserves_values_and_row_order_across_files(read, tmp_path):
    values = [
        "001",
        " padded ",
        'a "b", c',
        "back\\",
        '\\"',
        'a\n\n"b"\nc',
        "cr\r\nlf",
        "cr\r",
        "#x",
        "na",
        "🏨",
    ] * 30
    # The last file is the largest, so Spark reads it first.
    write_csv(tmp_path / "part 1.csv", [["Key", "CellText"], *enumerate(values[:5])])
    write_csv(tmp_path / "part 2.csv", [["Key", "CellText"]])
    write_csv(
        tmp_path / "part 3.csv",
        [["Key", "CellText"], *enumerate([*values[5:], "NA", "", "None"])],
    )
    records_df = number_records(read(tmp_path))
    assert collect_sorted_rows(records_df, "position", "cell_text") == list(
        enumerate([*values, None, None, None], start=1)
    )


def test_extract_handles_crlf_and_byte_order_mark(read, tmp_path):
    records = [("1", "x\ny"), ("2", "a\r\nb"), ("3", "z")]
    write_csv(tmp_path / "a.csv", [["\ufeffa", "b"], *records], line_end="\r\n")
    assert collect_sorted_rows(read(tmp_path), "a", "b") == records


def test_quote_inside_unquoted_field_is_literal(read, tmp_path):
    records = [
        (f"{number:03d}", 'Pizza 12" SA' if number == 3 else "Plain")
        for number in range(100)
    ]
    (tmp_path / "a.csv").write_text("\n".join(map(",".join, [("a", "b"), *records])))
    assert collect_sorted_rows(read(tmp_path), "a", "b") == records


def test_csv_records_round_trip_regardless_of_split_boundaries(read, tmp_path):
    rng = random.Random(1)
    values = [
        "".join(rng.choices('a",\n', k=rng.choice([1, 3, 8]))) for _ in range(200)
    ] + ["x\n" * 200, "y"]
    records = list(zip(values[::2], values[1::2]))
    write_csv(tmp_path / "a.csv", [["a", "b"], *records, ("last", "one")])
    assert [
        row[1:] for row in collect_sorted_rows(read(tmp_path), "src_pos", "a", "b")
    ] == [*records, ("last", "one")]


def test_same_named_files_in_different_directories_are_each_read_once(spark, tmp_path):
    for folder in "ab":
        write_csv(tmp_path / folder / "part.csv", [["cell"], [folder]])
    assert collect_sorted_rows(read_extract(spark, f"{tmp_path}/*/part.csv")) == [
        ("a", 1),
        ("b", 3),
    ]


def test_single_file_is_split_across_tasks(spark, configured, tmp_path):
    write_csv(tmp_path / "a.csv", [["cell"], *zip(range(200))])
    with configured({"spark.sql.files.maxPartitionBytes": "100"}):
        extract_df = read_extract(spark, str(tmp_path))
    assert len(extract_df.inputFiles()) > 5 and extract_df.count() == 200


def test_rejects_file_with_unclosed_quote(read, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"never closed\n' + "2,x\n" * 60)
    with pytest.raises(UnclosedQuoteError, match="a.csv"):
        read(tmp_path)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    for name in "ab":
        write_csv(tmp_path / f"{name}.csv", [[name], ["1"]])
    with pytest.raises(InputSchemaError, match="header"):
        read_extract(spark, str(tmp_path))


def test_rejects_extract_missing_required_column(spark, tmp_path):
    write_csv(tmp_path / "a.csv", [["EntityNumber"], ["1"]])
    with pytest.raises(InputSchemaError, match="nace_code"):
        read_extract(spark, str(tmp_path), ["entity_number", "nace_code"])


def test_rejects_input_missing_required_column(spark, tmp_path):
    pq.write_table(
        make_arrow_table("ledger", []).drop_columns("code"), tmp_path / "ledger.parquet"
    )
    with pytest.raises(InputSchemaError, match="code"):
        Inputs(spark, tmp_path).check("ledger")


def test_register_import_is_idempotent_and_feeds_silver(spark, tmp_path):
    for name, text in RAW_EXTRACTS.items():
        (tmp_path / EXTRACTS[name]).write_text(text, encoding="utf-8")
    reports = [
        collect_sorted_rows(
            imports.import_register(spark, tmp_path, tmp_path / "bronze")
        )
        for _ in range(2)
    ]
    assert reports[0] == reports[1]
    assert {("address", 1, 2), ("branch", 0, 0), ("total", 6, 2)} <= set(reports[0])
    (record,) = register.silver_build(spark, tmp_path / "bronze").collect()
    assert (record.status_label, record.juridical_form, record.addresses[0].box) == (
        "Actif",
        "014",
        "b2",
    )


def test_filing_keys_are_parsed_from_path_relative_to_root(spark, tmp_path):
    root = tmp_path / "csv" / "0999999999" / "2001_é x"
    files = {
        "csv/0200000001/2023_a.csv": '\ufeff"70","1,5"\r\n  \n70,2,ignored',
        "csv/bad/None_a.csv": "60",
        "csv/0200000001/2024_empty.csv": "",
        "csv/0200000001/deeper/2023_b.csv": "70,100",
    }
    assert (
        land_files(
            spark.createDataFrame(files.items(), "path string, content string"), root
        )
        == 4
    )
    assert collect_sorted_rows(read_ledger_files(spark, root).drop("path")) == [
        (None, None, "a", 1, "60", None),
        ("0200000001", 2023, "a", 1, "70", "1,5"),
        ("0200000001", 2023, "a", 3, "70", "2"),
    ]
    imports.import_ledger(spark, root, tmp_path / "tables")
    assert collect_sorted_rows(
        accounts.gold_financials(spark, tmp_path / "tables"), "chiffre_affaires"
    ) == [(3.5,)]


def test_land_files_preserves_binary_content(spark, tmp_path):
    documents_df = spark.createDataFrame(
        [("pdfs/1/a.pdf", bytes(range(256)))], "path string, content binary"
    )
    land_files(documents_df, tmp_path)
    assert collect_sorted_rows(
        read_files(documents_df.select("path"), tmp_path)
    ) == collect_sorted_rows(documents_df)


def test_land_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="plain relative path"):
        land_files(
            spark.createDataFrame([("../a.csv", "")], "path string, content string"),
            tmp_path / "root",
        )
    assert not (tmp_path / "a.csv").exists()


def test_filing_archive_ignores_stale_and_duplicate_downloads(spark, tmp_path):
    archive = FilingArchive(spark, tmp_path)
    for download_id, minute, text in [
        (1, 5, "new é"),
        (2, 0, "old"),
        (1, 5, "new é"),
        (3, 9, None),
    ]:
        archive.merge(
            make_input_df(
                spark,
                "download",
                [
                    (
                        download_id,
                        "filing_csv",
                        "csv/a/b.csv",
                        make_timestamp(minute),
                        200,
                        None,
                        text,
                    )
                ],
            )
        )
    assert collect_sorted_rows(
        archive.read(), "csv_text", "n_versions", "n_bytes", "sha256"
    ) == [("new é", 2, 6, sha256("new é".encode()).hexdigest())]


def test_filing_pdfs_are_overwritten_and_statute_pdfs_are_not(spark, tmp_path):
    archive = DocumentArchive(spark, tmp_path)
    for minute, content in enumerate([b"first", b"second"]):
        kinds = enumerate(["filing_pdf", "statute_pdf"], start=2 * minute)
        archive.merge(
            make_input_df(
                spark,
                "download",
                [
                    (
                        n,
                        kind,
                        "a.pdf",
                        make_timestamp(minute),
                        200,
                        "pdf",
                        None,
                        content,
                    )
                    for n, kind in kinds
                ],
            )
        )
    assert collect_sorted_rows(archive.read(), "kind", "content") == [
        ("filing_pdf", b"second"),
        ("statute_pdf", b"first"),
    ]


def test_second_manifest_run_archives_nothing_new(spark, tmp_path):
    first_run, second_run = (
        collect_sorted_rows(
            statutes.statute_manifest(spark, sample_dir("sf0.001"), tmp_path)
        )
        for _ in range(2)
    )
    assert first_run and first_run == second_run
    assert (
        pq.read_table(
            tmp_path / "document_archive" / "contents" / "00000002-changes"
        ).num_rows
        == 0
    )


def test_repeated_merges_do_not_rewrite_stored_documents(spark, tmp_path):
    archive = DocumentArchive(spark, tmp_path)
    for download_id in range(20):
        archive.merge(
            make_input_df(
                spark,
                "download",
                [
                    (
                        download_id,
                        "filing_pdf",
                        f"{download_id}.pdf",
                        make_timestamp(0),
                        200,
                        None,
                        None,
                        b"x",
                    )
                ],
            )
        )
    files = (tmp_path / "document_archive" / "contents").rglob("*.parquet")
    assert (
        sum(pq.read_metadata(file).num_rows for file in files)
        == archive.read().count()
        == 20
    )


def test_export_reports_empty_documents_and_unsafe_paths(spark, tmp_path):
    contents = {"pdfs/1/a.pdf": b"abc", "pdfs/1/empty.pdf": None, "../out.pdf": b"x"}
    downloads = [
        (n, "filing_pdf", path, make_timestamp(0), 200, None, None, contents[path])
        for n, path in enumerate(contents)
    ]
    export_df = statutes.document_files_export(
        spark, write_inputs(tmp_path, download=downloads), tmp_path
    )
    assert collect_sorted_rows(export_df, "path", "n_bytes", "refusal") == [
        ("../out.pdf", None, "not a plain relative path"),
        ("pdfs/1/a.pdf", 3, None),
        ("pdfs/1/empty.pdf", 0, None),
    ]
