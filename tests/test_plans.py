"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from wellbook.columns import MEASURES
from wellbook.operators import cohorts, filing, overlap, quality, tables, wells
from wellbook.operators.facts import build_facts
from wellbook.plans.registry import Registry

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def registry(spark, tiny_dir):
    return Registry(spark, tiny_dir).with_company_rules()


@pytest.fixture
def explain(capsys, spark_conf):
    spark_conf("spark.sql.adaptive.enabled", False)
    spark_conf("spark.sql.maxMetadataStringLength", 1000)

    def get_query_plan(df, mode: str = "simple") -> str:
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_query_plan


def test_fact_table_partially_deduplicates_before_single_shuffle(registry, explain):
    post_shuffle, pre_shuffle = explain(registry.facts()).split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", pre_shuffle)
    assert not re.search("Python|Join", post_shuffle + pre_shuffle)


@pytest.mark.parametrize(
    "table",
    [
        lambda facts: facts,
        tables.monthly_production,
        tables.top_wells,
        tables.well_efficiency,
        tables.decline_curves,
        quality.quality_report,
    ],
)
def test_generated_code_stays_under_jit_size_limit(registry, explain, table):
    csv_facts = build_facts(registry.delivery().reports(), registry.settings)
    for facts in (registry.facts(), csv_facts):
        sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(table(facts), "codegen"))
        assert 0 < max(map(int, sizes)) < JIT_METHOD_SIZE_LIMIT


def test_scan_prunes_unused_columns(registry, explain):
    read_schema = " ".join(
        re.findall(r"ReadSchema: (\S+)", explain(tables.new_wells(registry.facts())))
    )
    assert "empresa" in read_schema
    assert not re.search("prod_pet|observaciones|provincia|yacimiento", read_schema)


def test_history_filters_are_pushed_down_to_scan(registry, explain):
    (scan,) = re.findall(
        "FileScan.*", explain(cohorts.vintage_production(registry.well_months()))
    )
    assert "GreaterThanOrEqual(anio,1900)" in scan and "IsNotNull(idpozo)" in scan
    assert "empresa" not in scan


@pytest.mark.parametrize(
    "analysis",
    [
        wells.well_age_series,
        wells.well_milestones,
        wells.intervention_candidates,
        wells.downtime_spells,
        wells.production_outliers,
        wells.water_alerts,
    ],
)
def test_shuffles_by_well_once_after_deduplication(registry, explain, analysis):
    plan = explain(analysis(registry.well_months()))
    shuffle_keys = [
        re.findall(r"(\w+)#", line)
        for line in re.findall(r"Exchange \w+\((.*?)\)", plan)
    ]
    assert shuffle_keys == [["idpozo"], ["idpozo", "month"]]
    assert "partial_min_by" in plan


def test_filings_are_aggregated_before_shuffling_by_operator(registry, explain):
    plan = explain(filing.merge_sessions(filing.filing_bursts(registry.history())))
    assert plan.rindex("partial_count") > plan.rindex("Exchange")


def test_ranking_uses_per_partition_top_n(registry, explain):
    assert "TakeOrderedAndProject(limit=200" in explain(
        tables.top_wells(registry.facts())
    )


@pytest.mark.parametrize(
    "audit", [overlap.duplicates_removed, overlap.overlap_conflicts]
)
def test_duplicate_audits_use_skew_join_for_hot_key(spark, spark_conf, capsys, audit):
    """A third of the synthetic reports share one key; Spark's size thresholds are scaled to match."""
    spark_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    spark_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    spark_conf("spark.sql.shuffle.partitions", 32)
    spark_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    spark_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    reports = spark.range(90_000, numPartitions=8).selectExpr(
        "1 AS source_rank",
        "id AS row_ord",
        "string(if(id % 3 = 0, 0, id)) AS pozo_id",
        "DATE '2024-01-01' AS fecha",
        *[f"double(id) AS {name}" for name in MEASURES],
    )
    result = audit(reports)
    result.collect()
    result.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out
