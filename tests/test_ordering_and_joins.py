"""Test that skew-resistant joins and ordering operators match naive results and spread hot keys across partitions."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, expr, spark_partition_id

from curbline.operators.joins import (
    BROADCAST_BYTES_KEY,
    count_by_key,
    join_keyed_results,
    anti_join_keys,
)
from curbline.operators.ordering import (
    top_n_per_group,
    with_next_event,
    with_running_total,
)
from tests.helpers import assert_rows_equal, make_df, collect_rows, session_settings


@pytest.fixture(autouse=True)
def partitions_stay_apart(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_running_total_with_group_spanning_many_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 20 + list("abcxyz")), n, rng.randrange(-5, 9))
        for n in range(700, 0, -1)
    ]
    totals, expected = Counter(), []
    for group, n, amount in rows:
        totals[group] += amount
        expected.append((group, n, amount, totals[group]))
    df = make_df(spark, "name string, n int, amount long", rows)
    assert_rows_equal(
        with_running_total(df, "total", "amount", [desc("n")], by=["name"]), expected
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_below_and_above_window_group_limit_threshold(spark, limit):
    top_n_df = top_n_per_group(
        spark.range(3000).selectExpr("id % 2 AS parity", "id"),
        limit,
        "place",
        ["id"],
        by=["parity"],
    )
    assert_rows_equal(top_n_df, [(n % 2, n, n // 2 + 1) for n in range(2 * limit)])


def test_next_event_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_events(count, keys):
        start = datetime(2020, 3, 1)
        return [
            (rng.choice(keys), start + timedelta(hours=5 * rng.randrange(150)))
            for _ in range(count)
        ]

    rows = generate_events(300, "aaabc")
    events = generate_events(60, "aaabd")
    expected = [
        (key, ts, min((t for k, t in events if k == key and t >= ts), default=None))
        for key, ts in rows
    ]
    df = make_df(spark, "name string, asked timestamp_ntz", rows)
    result = with_next_event(
        df,
        make_df(spark, "name string, came timestamp_ntz", events),
        "name",
        "asked",
        "came",
    )
    assert_rows_equal(result, expected)


@pytest.mark.parametrize(
    ("answer", "strategy"),
    [
        ("'short'", "BroadcastHashJoin Inner"),
        ("repeat('long', 100)", "ShuffledHashJoin Inner"),
        ("sequence(1, 1000)", "SortMergeJoin Inner"),
    ],
)
def test_join_strategy_depends_on_measured_size(spark, capsys, answer, strategy):
    df = spark.range(100)
    with session_settings(spark, {BROADCAST_BYTES_KEY: "10000"}):
        joined = join_keyed_results(
            df,
            count_by_key(df, ["id"]).withColumn("answer", expr(answer)),
            ["id"],
            "id",
        )
    joined.explain("formatted")
    assert strategy in capsys.readouterr().out
    assert joined.count() == 100


def test_hot_key_is_salted_without_dropping_or_duplicating_rows(spark, as_if_large):
    df = spark.range(4000).selectExpr("id", "IF(id < 3000, 0, id) AS name")
    lookup_df = count_by_key(df, ["name"]).withColumn(
        "answer", expr("explode(array(name + 1, name + 2))")
    )
    joined = join_keyed_results(df, lookup_df, ["name"], "id")
    assert_rows_equal(
        joined.select("id", "answer"),
        [(n, (n >= 3000) * n + k) for n in range(4000) for k in (1, 2)],
    )
    rows_per_partition = Counter(collect_rows(joined, spark_partition_id()))
    assert max(rows_per_partition.values()) < 8000 / 3


def test_unmatched_hot_keys_are_filtered_before_shuffle(spark, as_if_large, capsys):
    df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id < 1500 THEN -1 WHEN id >= 3000 THEN id END AS name"
    )
    lookup_df = count_by_key(df, ["name"]).where("name > 0")
    with mock.patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        joined = join_keyed_results(df, lookup_df, ["name"], "id", partial=True)
    assert collect_rows(broadcast_spy.call_args.args[0], "_stray.name") == [
        (None,),
        (-1,),
    ]
    joined.explain()
    assert re.search(
        r"(?s)Exchange hashpartitioning.*BroadcastHashJoin [^\n]*LeftAnti",
        capsys.readouterr().out,
    )
    assert collect_rows(joined, "id") == [(n,) for n in range(3000, 4000)]


def test_anti_join_prefilters_before_shuffle_when_keys_exceed_broadcast_threshold(
    spark, capsys
):
    df = spark.range(3000).selectExpr("nullif(id, 1) AS id")
    keys_df = spark.range(0, 3000, 10)
    with session_settings(spark, {BROADCAST_BYTES_KEY: "1000"}):
        unmatched_df = anti_join_keys(df, keys_df, 300)
    unmatched_df.explain()
    assert re.search(
        r"(?s)Exchange hashpartitioning.*BroadcastHashJoin [^\n]*_word",
        capsys.readouterr().out,
    )
    assert collect_rows(unmatched_df) == [
        (None,),
        *((n,) for n in range(2, 3000) if n % 10),
    ]
