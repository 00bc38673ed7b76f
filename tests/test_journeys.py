"""Test queries with no single-statement SQL equivalent against brute force or chained SQL statements."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from clicksieve.operators.checkouts import select_checkout_steps, match_checkouts
from clicksieve.operators.identity import visitor_identity_groups
from clicksieve.plans.auditing.queries import planted_defect_detection
from clicksieve.plans.inputs import web_events
from clicksieve.plans.journeys.queries import repaired_channel_conversion
from tests.compare import assert_matches_reference_sql, run_reference_sql
from tests.rows import NOON, event, make_df, read_rows, write_tables

pytestmark = pytest.mark.usefixtures("many_slices")


def find_connected_components(events: list[dict]) -> list[tuple]:
    counts = Counter(row["user_pseudo_id"] for row in events)
    visitors_by_session = defaultdict(set)
    for row in events:
        visitors_by_session[row["session_id"]].add(row["user_pseudo_id"])
    visitors_by_session.pop(None, None)
    groups = {visitor: {visitor} for visitor in counts}
    for members in visitors_by_session.values():
        merged = set().union(*(groups[visitor] for visitor in members))
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (visitor, min(group), len(group), sum(counts[v] for v in group))
        for visitor, group in groups.items()
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_identity_groups_match_connected_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = visitor_identity_groups(web_events(spark, data_dir)).collect()
    assert sorted(actual) == find_connected_components(read_rows(data_dir))


def test_identity_groups_resolve_long_transitive_chain(spark):
    visitors = [f"v{number}" for number in Random(0).sample(range(300), 300)]
    chain = [
        event(n, session_id=n // 2, user_pseudo_id=visitors[(n + 1) // 2])
        for n in range(598)
    ]
    assert sorted(
        visitor_identity_groups(make_df(spark, chain)).collect()
    ) == find_connected_components(chain)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_injected_defects_are_evaluated_on_full_corrupted_dataset(
    spark, request, tables, tmp_path
):
    original_dir = request.getfixturevalue(tables)
    corrupted_rows = run_reference_sql("inject_defects", original_dir).to_pylist()
    corrupted_dir = write_tables(tmp_path, web_events=corrupted_rows)
    result_id_sets = [
        set(run_reference_sql(query, data_dir)["id"].to_pylist())
        for query in ("event_violations", "clean_events")
        for data_dir in (original_dir, corrupted_dir)
    ]
    ids_by_defect = defaultdict(set)
    for row in corrupted_rows:
        ids_by_defect[row["defect"]].add(row["id"])
    ids_by_defect.pop(None, None)
    expected = [
        (defect, len(ids), *(len(ids & result_ids) for result_ids in result_id_sets))
        for defect, ids in ids_by_defect.items()
    ]
    assert sorted(planted_defect_detection(spark, original_dir).collect()) == sorted(
        expected
    )


def test_checkout_matching_is_exact_for_hot_session_with_out_of_order_events(
    spark, tmp_path
):
    rng = Random(0)
    events = [
        event(
            row_id,
            event_name=rng.choice(("purchase", "begin_checkout")),
            event_ts=NOON + timedelta(minutes=10 * rng.randrange(200)),
            ingested_at=NOON
            + timedelta(hours=8 * rng.randrange(40), seconds=rng.randint(-1, 1)),
        )
        for row_id in range(600)
    ]
    data_dir = write_tables(tmp_path, web_events=events)
    matches_df = match_checkouts(select_checkout_steps(web_events(spark, data_dir)))
    assert_matches_reference_sql(matches_df, "stream_purchase_checkout_match", data_dir)
