"""Tests for streaming jobs with late data, mid-batch failures and restarts, using synthetic rows."""

import random
import re
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests import builders
from tests.compare import assert_same_rows
from wellbook.errors import WellbookError
from wellbook.operators.wells import water_alerts
from wellbook.plans.registry import SOURCE_SCHEMAS
from wellbook.settings import Settings
from wellbook.storage.files import HadoopFileSystem
from wellbook.storage.keyed_table import KeyedTable
from wellbook.streaming import filing, sources, wells
from wellbook.streaming.landing import LandingStream
from wellbook.streaming.replay import replay_tables

NOON = datetime(2020, 3, 1, 12, tzinfo=UTC)
HIGH_WATER_CUT = {"prod_pet": 10.0, "prod_agua": 30.0}
TARGET_PLAY = {"cuenca": "Talmarina", "formacion": "Pizarra Honda"}


class StreamFeeder:
    """Sends batches of historical rows to a streaming job, restarting the job for each batch."""

    def __init__(self, spark, folder, kind, num_inputs: int = 1, **settings) -> None:
        self.spark = spark
        self.folder = folder
        self.kind = kind
        self.inputs = num_inputs
        self.settings = Settings(**settings)

    def job(self):
        return self.kind(self.spark, str(self.folder / "job"), self.settings)

    def send(self, *rows: dict):
        input_path = str(self.folder / "inbox")
        if rows:
            builders.history(self.spark, list(rows)).coalesce(1).write.mode(
                "append"
            ).parquet(input_path)
        reader = self.spark.readStream.schema(SOURCE_SCHEMAS["prod_history"])
        self.job().catch_up(*[reader.parquet(input_path) for _ in range(self.inputs)])
        return self.job().output.read()


def test_late_row_with_lower_row_ord_reassigns_month_to_another_group(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, wells.MonthlyProductionStream)
    columns = ("empresa_grupo", "petroleo_m3", "pozos_activos")
    initial_df = feeder.send({"row_ord": 5, "prod_pet": 1e30})
    assert_same_rows(initial_df.select(*columns), [("Alfa", 1e30, 1)])
    updated_df = feeder.send({"row_ord": 2, "prod_pet": 0.1, "empresa": "Beta"})
    assert_same_rows(updated_df.select(*columns), [("Beta", 0.1, 1)])
    assert_same_rows(feeder.send({"row_ord": 9}, {"row_ord": 1, "mes": 13}), updated_df)


def test_late_reports_update_new_well_month_and_operator(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, wells.NewWellsStream)
    assert_same_rows(feeder.send({"row_ord": 5, "mes": 6}), [("2020-06", "Alfa", 1)])
    updated_df = feeder.send(
        {"row_ord": 6, "mes": 2}, {"row_ord": 1, "mes": 9, "empresa": "Beta"}
    )
    assert_same_rows(updated_df, [("2020-02", "Beta", 1)])


def test_late_rows_merge_split_and_retract_alerts(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, wells.WaterAlertStream)

    def send_and_get_alerts(*rows):
        return sorted(
            (row.desde.month, row.meses) for row in feeder.send(*rows).collect()
        )

    high_cut_rows = {
        month: HIGH_WATER_CUT | {"row_ord": 10 + month, "mes": month}
        for month in range(1, 8)
    }
    assert send_and_get_alerts(
        *[high_cut_rows[month] for month in (1, 2, 3, 5, 6, 7)]
    ) == [(1, 3), (5, 3)]
    assert send_and_get_alerts(high_cut_rows[4]) == [(1, 7)]
    assert send_and_get_alerts({"row_ord": 1, "mes": 2}) == [(3, 5)]
    assert send_and_get_alerts({"row_ord": 2, "mes": 5}) == []


def test_streaming_alerts_match_batch_for_out_of_order_rows(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, wells.WaterAlertStream)
    rng = random.Random(0)
    rows = [
        {"row_ord": row_ord, "idpozo": row_ord % 60, "anio": 2020 + row_ord // 60 % 2}
        | {"mes": rng.randint(1, 12), "prod_pet": 1.0, "prod_agua": rng.random() * 9}
        for row_ord in rng.sample(range(3000), 3000)
    ]
    for start, end in ((0, 2600), (2600, 2900), (2900, 3000)):
        expected = water_alerts(builders.months(spark, rows[:end]))
        assert_same_rows(feeder.send(*rows[start:end]), expected)


def test_new_month_extends_long_alert_without_reading_full_history(
    spark, tmp_path, monkeypatch
):
    feeder = StreamFeeder(spark, tmp_path, wells.WaterAlertStream)
    in_months = wells._in_months
    months_read = set()
    feeder.send(
        *[HIGH_WATER_CUT | {"row_ord": month, "mes": month} for month in range(1, 10)]
    )
    monkeypatch.setattr(
        wells,
        "_in_months",
        lambda months: months_read.update(months) or in_months(months),
    )
    assert [
        row.meses
        for row in feeder.send(HIGH_WATER_CUT | {"row_ord": 10, "mes": 10}).collect()
    ] == [10]
    assert sorted(month % 12 + 1 for month in months_read) == [8, 9, 10, 11, 12]


def test_late_row_merges_only_adjacent_sessions(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, filing.FilingSessionStream)

    def send_and_get_session_sizes(*minutes):
        rows = [
            {"fechaingreso": NOON + timedelta(minutes=offset)} for offset in minutes
        ]
        return [row.registros for row in feeder.send(*rows).orderBy("inicio").collect()]

    assert send_and_get_session_sizes(0, 60, 91) == [1, 1, 1]
    assert send_and_get_session_sizes(30) == [3, 1]


@pytest.mark.parametrize("committed", [False, True])
@pytest.mark.parametrize(
    ("kind", "inputs", "column", "expected"),
    [
        (wells.MonthlyProductionStream, 1, "pozos_activos", [1, 1, 1]),
        (wells.NewWellsStream, 1, "pozos_nuevos", [1]),
        (wells.WellStateStream, 1, "informes", [3]),
        (wells.WaterAlertStream, 1, "meses", [3]),
        (filing.QualityWindowStream, 1, "registros", [3]),
        (filing.FilingSessionStream, 1, "registros", [3]),
        (sources.FactStream, 1, "row_ord", [1, 2, 3]),
        (sources.SourceMatchStream, 2, "row_ord_anual", [1, 2, 3]),
    ],
)
def test_failed_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, kind, inputs, column, expected, committed
):
    """Inject a failure immediately before or after the job's final commit."""
    feeder = StreamFeeder(spark, tmp_path, kind, inputs)
    rows = [
        HIGH_WATER_CUT | TARGET_PLAY | {"row_ord": n, "mes": n, "fechaingreso": NOON}
        for n in (3, 2, 1)
    ]
    write_text = HadoopFileSystem.write_text
    output_folder = feeder.job().output.folder

    def fail_on_output_commit(fs, path, text):
        if committed or not path.startswith(output_folder):
            write_text(fs, path, text)
        if path.startswith(output_folder):
            raise OSError("lost in mid-batch")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="mid-batch"
    ):
        patch.setattr(HadoopFileSystem, "write_text", fail_on_output_commit)
        feeder.send(*rows[:2])
    assert sorted(row[column] for row in feeder.send(rows[2]).collect()) == expected


def test_stream_preserves_state_across_compactions_and_restarts(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, wells.WellStateStream, compact_after=2)
    reports = [
        (2020, 1, 1.0),
        (2021, 1, 2.0),
        (2020, 1, 4.0),
        (2019, 5, 8.0),
        (2021, 1, 16.0),
    ]
    for row_ord, (year, month, oil) in enumerate(reports):
        state = feeder.send(
            {"row_ord": row_ord, "anio": year, "mes": month, "prod_pet": oil}
        )
    assert_same_rows(
        state, [(1, date(2019, 5, 1), date(2021, 1, 1), 3, 5, 28.0, 0.0, 16.0)]
    )
    assert len(list(tmp_path.glob("job/well_months/snapshots/*"))) == 2


@pytest.mark.parametrize(
    "kind",
    [
        wells.WellStateStream,
        wells.WaterAlertStream,
        wells.NewWellsStream,
        filing.FilingSessionStream,
    ],
)
def test_single_well_batch_reads_one_bucket_per_table(
    spark, tmp_path, monkeypatch, kind
):
    def make_report(well: int, month: int) -> dict:
        id_fields = {
            "idpozo": well,
            "empresa": f"E{well}",
            "row_ord": 10 * well + month,
        }
        return HIGH_WATER_CUT | id_fields | {"mes": month, "fechaingreso": NOON}

    feeder = StreamFeeder(spark, tmp_path, kind)
    original_read = KeyedTable.read
    buckets_by_table = {}
    feeder.send(
        *[make_report(well, month) for well in range(30) for month in (2, 3, 4)]
    )

    def spy_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        buckets_by_table.setdefault(table.folder, set()).update(
            re.findall(r"bucket=\d+", str(df.inputFiles()))
        )
        return df

    builders.history(spark, [make_report(7, 1)]).write.mode("append").parquet(
        str(tmp_path / "inbox")
    )
    monkeypatch.setattr(KeyedTable, "read", spy_read)
    stream_df = spark.readStream.schema(SOURCE_SCHEMAS["prod_history"]).parquet(
        str(tmp_path / "inbox")
    )
    feeder.job().catch_up(stream_df)
    assert {len(buckets) for buckets in buckets_by_table.values()} == {1}


def test_job_rejects_externally_written_tables(spark, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, sources.FactStream)
    feeder.job().output.replace(builders.facts(spark, [{}]))
    with pytest.raises(WellbookError, match="not the progress"):
        feeder.send(TARGET_PLAY)


def test_replay_requires_unused_folder(spark, tmp_path):
    job = filing.QualityWindowStream(spark, str(tmp_path))
    history = builders.history(spark, [])
    assert replay_tables(job, history).isEmpty()
    with pytest.raises(WellbookError, match="in use"):
        replay_tables(job, history)


def test_landing_file_is_loaded_once_and_only_when_complete(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_job():
        job = LandingStream(spark, str(landing_dir), str(tmp_path / "job"))
        job.catch_up()
        return (
            job.output.read().select("file_name", "fecha", "otras"),
            job.file_states.read(),
        )

    (landing_dir / "a.csv").write_text("idpozo,periodo,gas,nota\n1,202401,5,hi\n")
    (landing_dir / "b.csv.part").write_text("idpozo;anio;mes;gas\n2;2024;2;6\n")
    (landing_dir / "c.csv").write_text("")
    file_a_row = ("a.csv", date(2024, 1, 1), [("nota", "hi")])
    loaded_df, states_df = run_job()
    assert_same_rows(loaded_df, [file_a_row])
    expected = {"a.csv": "aceptado", "b.csv.part": "incompleto", "c.csv": "vacio"}
    assert dict(states_df.collect()) == expected

    (landing_dir / "b.csv.part").rename(landing_dir / "b.csv")
    for _ in range(2):
        assert_same_rows(run_job()[0], [file_a_row, ("b.csv", date(2024, 2, 1), [])])


def test_multipart_file_spanning_batches_is_fully_loaded(spark, tmp_path, monkeypatch):
    parts_dir = tmp_path / "landing" / "big.csv"
    parts_dir.mkdir(parents=True)

    def write_and_ingest(path, content: str):
        path.write_text(content)
        job = LandingStream(spark, str(parts_dir.parent), str(tmp_path / "job"))
        job.catch_up()
        return (
            job.output.read().count(),
            dict(job.file_states.read().collect())["big.csv"],
        )

    assert write_and_ingest(
        parts_dir / "1", "idpozo,periodo,gas,agua\n1,202401,1,1\n"
    ) == (0, "incompleto")
    assert write_and_ingest(parts_dir / "2", "2,202401,1,1\n3,202401,1,1\n") == (
        0,
        "incompleto",
    )
    assert write_and_ingest(parts_dir / "COMPLETE", "") == (3, "aceptado")

    entry = HadoopFileSystem.entry
    accessed_names = set()
    monkeypatch.setattr(
        HadoopFileSystem,
        "entry",
        lambda *args: accessed_names.add(args[-1]) or entry(*args),
    )
    assert write_and_ingest(parts_dir.parent / "small.csv", "idpozo,a,b,c\n4,,,\n") == (
        4,
        "aceptado",
    )
    assert accessed_names == {"small.csv"}


def test_single_catch_up_drains_backlog_containing_hidden_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("wellbook.streaming.landing.MAX_FILES", 2)
    (tmp_path / "landing").mkdir()
    for name in (".x.csv", "_y.csv", "a.csv", "b.csv", "c.csv"):
        (tmp_path / "landing" / name).write_text(
            "idpozo,periodo,gas,agua\n1,202401,1,1\n"
        )
    job = LandingStream(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    job.catch_up()
    assert_same_rows(
        job.output.read().select("file_name"), zip(["a.csv", "b.csv", "c.csv"])
    )
    assert job.file_states.read().filter("estado = 'ignorado'").count() == 2
