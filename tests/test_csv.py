"""Test CSV reading and writing. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest

from tests.awkward_registry import BOM, NOTES
from tests.compare import assert_same_rows, collect_rows
from wellbook.errors import RecordTooLargeError
from wellbook.functions.csv_cells import detect_delimiter
from wellbook.plans.registry import Registry
from wellbook.settings import KNOWN_COLUMN_ALIASES, Settings, build_column_aliases
from wellbook.small_tables import create_local_df
from wellbook.sources import landing, records
from wellbook.sources.landing import restore_delivery, read_landing_folder
from wellbook.storage.csv_table import read_csv_table, write_csv_file, write_csv_folder


def write_and_read_csv_files(spark, folder, files: dict[str, str], **options):
    for name, content in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return read_landing_folder(spark, str(folder), **options)


def collect_ordered_values(delivery) -> list[list]:
    return [
        row.valores for row in delivery.scan().orderBy("file_id", "record_id").collect()
    ]


@pytest.mark.parametrize(
    ("header", "delimiter"),
    [
        ("a,b,c,d", ","),
        ("a;b;c;d", ";"),
        ("a;b;c", ","),
        ("a;b;c;d, e, f", ";"),
        ("a;b;c;d, e, f, g", ","),
        ('"a,b,c,d";e;f;g', ";"),
    ],
)
def test_delimiter_detection(header, delimiter):
    assert detect_delimiter(header) == delimiter


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [(41, "\n"), (257, "\r\n"), (10**6, "\n")]
)
def test_parsed_records_are_independent_of_input_splits(
    spark, spark_conf, tmp_path, split_bytes, line_end
):
    rng = random.Random(split_bytes)

    def generate_cell() -> str:
        if rng.random() < 0.4:
            return rng.choice(["plain", '5" pipe', 'a""b', "back\\", ""])
        fragments = rng.choices(
            ["x", ",", '""', "\n", "\n", "\r\n", "é" * 30], k=rng.randrange(7)
        )
        return '"' + "".join(fragments) + '"'

    lines = [
        "a,b,c,d",
        *(",".join(generate_cell() for _ in range(4)) for _ in range(40)),
    ]
    content = line_end.join(lines)
    expected = list(csv.reader(io.StringIO(content, newline="")))[1:]

    spark_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    spark_conf("spark.sql.files.maxPartitionNum", 16)
    spark_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    delivery = write_and_read_csv_files(spark, tmp_path, {"file.csv": content})
    assert collect_ordered_values(delivery) == [
        [value or None for value in row] for row in expected
    ]
    assert sorted(row.record_id for row in delivery.records.collect()) == list(
        range(1, 41)
    )


def test_invalid_files_are_skipped_and_reported(spark, tmp_path, caplog):
    header = "idpozo,periodo,gas,agua\n"
    (tmp_path / "latin.csv").write_bytes(f"{header}ñ-5,202401,1,1\n".encode("latin-1"))
    delivery = write_and_read_csv_files(
        spark,
        tmp_path,
        {
            "good [1] 100%.csv": f"{BOM}{header}1,202401,NA\n\n  \n",
            "cut.csv.part": f'{header}2,"2024',
            "nothing.csv": "",
            "header only.csv": f"{header}\n",
            "surplus.csv": f"{header}3,202401,1,1\n3,202402,1,1,\n",
            "unclosed.csv": f'{header}4,202401,1,1\n4,"202402,1,1\n4,202403,1,1\n',
            "_hidden.csv": f"{header}5,202401,1,1\n",
            "endless header.csv": '"a' + "\n" + "b" * 100_000 + '\nc",d,e,f\n1,2,3,4\n',
            "notes.txt": "not a delivery",
        },
    )
    names_by_id = {file.file_id: file.name for file in delivery.files}
    assert {
        names_by_id[file_id]: reason for file_id, reason in delivery.skipped.items()
    } == {
        "cut.csv.part": "incompleto",
        "nothing.csv": "vacio",
        "header only.csv": "vacio",
        "surplus.csv": "malformado",
        "unclosed.csv": "malformado",
        "latin.csv": "malformado",
        "_hidden.csv": "ignorado",
        "endless header.csv": "malformado",
    }
    assert "Skipping file surplus.csv: malformado" in caplog.messages
    assert collect_ordered_values(delivery) == [["1", "202401", None, None]]


def test_reads_multipart_file_with_multiline_header(spark, tmp_path, monkeypatch):
    part_files = {
        "big.csv/p9": 'a;b;c;"d\ne"\n1;2;3;"four\n',
        "big.csv/p10": 'more"\n5\n',
    }
    assert write_and_read_csv_files(spark, tmp_path, part_files).skipped == {
        1: "incompleto"
    }
    monkeypatch.setattr(landing, "MAX_FILES", 1)
    delivery = write_and_read_csv_files(
        spark, tmp_path, {"big.csv/COMPLETE": "not a record"}
    )
    assert delivery.files[0].columns == ["a", "b", "c", "d\ne"]
    assert collect_ordered_values(delivery) == [
        ["1", "2", "3", "four\nmore"],
        ["5", None, None, None],
    ]


def test_reads_file_with_valid_17_mib_record(spark, spark_conf, tmp_path):
    spark_conf("spark.sql.files.maxPartitionBytes", "3m")
    note = "".join(f'{line:05}, "a", ' + "x" * 1000 + "\n" for line in range(17_700))
    filler_rows = "1,2,3,4\n" * 50
    escaped_note = note.replace('"', '""')
    delivery = write_and_read_csv_files(
        spark,
        tmp_path,
        {"a.csv": f'a,b,c,d\n{filler_rows}5,"{escaped_note}",6,7\n{filler_rows}'},
    )
    values = collect_ordered_values(delivery)
    assert len(note) > 17 << 20 and len(values) == 101
    assert [cell == note or cell for cell in values[50]] == ["5", True, "6", "7"]


def test_multiline_record_cell_count_is_validated_before_assembly(
    spark, tmp_path, monkeypatch, caplog
):
    """Stray quotes merge many lines into one record. With a low size limit, assembling it would raise."""
    unclosed_quote_csv = 'a,b,c,d\n1,2,"3,4\n' + "1,2,3,4\n" * 300
    monkeypatch.setattr(records, "MAX_RECORD_BYTES", 2_000)
    files = {
        "a.csv": 'a,b,c,d\n"1\n,""\n",2,"3,\n,,,\n""",4\n',
        "b.csv": unclosed_quote_csv + '1,2",3,4\n',
        "c.csv": unclosed_quote_csv + '1,2,3",4\n1,2,3,4,5\n',
    }
    delivery = write_and_read_csv_files(spark, tmp_path, files)
    assert (delivery.rows_read, delivery.skipped) == (
        {1: 1},
        {2: "malformado", 3: "malformado"},
    )
    assert "b.csv, quotes join 302 lines into one record" in caplog.text

    with pytest.raises(RecordTooLargeError, match="d.csv"):
        write_and_read_csv_files(
            spark, tmp_path, {"d.csv": unclosed_quote_csv + '1,2,3",4\n'}
        )


def test_read_failure_does_not_drop_rows_from_other_files(spark, tmp_path):
    content = "a,b,c,d\n" + "1,2,3,4\n" * 50_000
    for name, offset in (("early.csv", 20), ("late.csv", 390_000)):
        # Hadoop writes a checksum sidecar file, so changing a byte afterwards fails verification.
        path = spark._jvm.org.apache.hadoop.fs.Path(str(tmp_path / name))
        stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
        stream.write(content.encode())
        stream.close()
        (tmp_path / name).write_text(f"{content[:offset]}x{content[offset + 1 :]}")
    delivery = write_and_read_csv_files(spark, tmp_path, {"sound.csv": content})
    assert (delivery.skipped, delivery.rows_read) == (
        {1: "ilegible", 2: "ilegible"},
        {3: 50_000},
    )
    assert all("Checksum" in file.error for file in delivery.files[:2])


def test_file_precedence_is_configurable(spark, tmp_path):
    files = dict.fromkeys(["a.csv", "b.csv", "c.csv"], "")
    delivery = write_and_read_csv_files(
        spark, tmp_path, files, precedence=["c.csv", "absent.csv"]
    )
    assert [file.name for file in delivery.files] == ["c.csv", "a.csv", "b.csv"]


def test_column_aliases_are_configurable(spark, tmp_path):
    delivery = write_and_read_csv_files(
        spark, tmp_path, {"a.csv": "Well No,crudo,periodo,Extra\n7,1.5,202401, x\n"}
    )
    column_aliases = build_column_aliases(
        KNOWN_COLUMN_ALIASES | {"pozo_id": ["well no"], "petroleo_m3": ["crudo"]}
    )
    reports_df = delivery.reports(Settings(spellings=column_aliases))
    assert collect_rows(reports_df.select("pozo_id", "petroleo_m3", "extra")) == [
        ("7", 1.5, " x")
    ]


def test_restored_files_match_archived_delivery(
    spark, spark_conf, awkward_dir, tmp_path
):
    spark_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    archived = Registry(spark, awkward_dir).delivery()
    restore_delivery(archived, str(tmp_path))
    assert any(path.is_dir() for path in tmp_path.glob("*.csv"))
    assert collect_ordered_values(
        read_landing_folder(spark, str(tmp_path))
    ) == collect_ordered_values(archived)


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(0)
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "a", "é", "\x00", BOM]
    texts = NOTES + [
        "".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(3000)
    ]
    doubles = [0.1 + 0.2, 1e-320, 3.9769589777e10, float("inf"), None]
    timestamps = [
        datetime(2024, 1, 1, 0, 0, 0, 1, UTC),
        datetime(1800, 1, 1, tzinfo=UTC),
        None,
    ]
    rows = [
        (
            text,
            rng.choice(doubles),
            rng.choice(timestamps),
            date(1000, 1, 1),
            rng.choice(texts),
        )
        for text in texts
    ]
    df = create_local_df(
        spark, rows, "a string, b double, c timestamp, d date, e string"
    )
    for writer in (write_csv_file, write_csv_folder):
        path = str(tmp_path / writer.__name__)
        writer(df, path)
        assert_same_rows(read_csv_table(spark, [path], df.schema), df)


def test_every_output_file_is_standard_csv_with_bom_and_header(spark, tmp_path):
    df = create_local_df(spark, enumerate(NOTES), "n int, nota string")
    write_csv_folder(df, str(tmp_path / "table"))
    rows = []
    for path in (tmp_path / "table").glob("*.csv"):
        assert path.read_bytes().startswith(b"\xef\xbb\xbfn,nota\n")
        with open(path, encoding="utf-8-sig", newline="") as file:
            rows += [(int(row["n"]), row["nota"]) for row in csv.DictReader(file)]
    assert [note for _, note in sorted(rows)] == [note or "" for note in NOTES]

    write_csv_file(df.limit(0), str(tmp_path / "empty.csv"))
    assert (tmp_path / "empty.csv").read_bytes() == b"\xef\xbb\xbfn,nota\n"
