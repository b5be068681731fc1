"""Query plan tests for predicate pushdown, shuffle counts and no Python UDFs in core jobs."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panhouse.catalog import QUERIES
from panhouse.operators.frames import decode_frames
from panhouse.schemas import CURATED
from panhouse.session import session_setting
from panhouse.sources.dataset import read_table
from panhouse.sources.tables import Table
from tests.rows import day, table


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return re.sub(r"#\d+L?", "", output.getvalue())


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_curation_batch_pushes_down_id_range_without_shuffle(spark, season_dir):
    plan = get_query_plan(QUERIES["curate_next_batch"](spark, season_dir, size=1000))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(id,\d+\), LessThanOrEqual\(id,\d+\)", plan
    )
    assert not {"Exchange", "Sort", "TakeOrderedAndProject"} & set(
        extract_plan_operators(plan)
    )


def test_decode_frames_avoids_python_udfs_and_sorts(spark, season_dir):
    plan = get_query_plan(decode_frames(read_table(spark, season_dir, "pan_frames")))
    assert extract_plan_operators(plan).count("Exchange") == 1
    assert "Python" not in plan and "Sort" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "steam_consumption",
        "late_arrivals",
        "state_runs",
        "rolling_brix",
        "lab_asof_match",
    ],
)
def test_readings_are_partitioned_by_slice_with_broadcast_disabled(
    spark, season_dir, name
):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_query_plan(QUERIES[name](spark, season_dir))
    first_window = re.search(r"windowspecdefinition\((.*?) (?:ASC|DESC)", plan)[1]
    assert "_slice," in first_window
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_smoothing_reuses_exchange(spark, season_dir):
    result_df = QUERIES["smoothed_brix"](spark, season_dir).filter(col("smoothed") > 0)
    result_df.collect()
    assert "ReusedExchange" in extract_plan_operators(get_query_plan(result_df))


def test_deduplication_uses_one_scan_and_one_exchange(spark, season_dir):
    operators = extract_plan_operators(
        get_query_plan(QUERIES["deduplicate_readings"](spark, season_dir))
    )
    assert (
        operators.count("Scan") == operators.count("Exchange") == 1
        and "Sort" not in operators
    )


@pytest.mark.parametrize(
    ("name", "exchanges"), [("rolling_brix", 1), ("stuck_sensors", 2)]
)
def test_readings_are_exploded_after_shuffle(spark, season_dir, name, exchanges):
    operators = extract_plan_operators(get_query_plan(QUERIES[name](spark, season_dir)))
    assert operators.count("Exchange") == exchanges
    assert (
        "Generate" in operators[operators.index("Exchange") : operators.index("Window")]
    )
