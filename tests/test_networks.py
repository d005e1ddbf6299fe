"""Tests for connected components, PageRank and the operators built on them, against brute-force references."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.builders import (
    make_boundaries_df,
    make_box,
    make_event,
    make_df,
    make_geometry,
    make_event_log_df,
    make_daily_tone_log_df,
    make_feed_record,
    make_feed_records_df,
)
from tests.expected import (
    assert_same_rows,
    run_reference_sql,
    connected_components_reference,
    collect_rows,
    collect_sorted_tuples,
)
from tremorline.errors import NotConvergedError
from tremorline.operators import joins
from tremorline.operators.actors import compute_actor_centrality
from tremorline.operators.components import connected_components
from tremorline.operators.grids import assign_events_to_grid, find_hotspots
from tremorline.operators.incidents import cluster_incidents
from tremorline.operators.pagerank import pagerank
from tremorline.operators.regions import find_escalated_regions
from tremorline.operators.stories import cluster_stories
from tremorline.queries import definitions, news
from tremorline.schemas import BIGINT, schema


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force lookups to use the join strategy for tables too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "CROWDED_KEYS", 3)


def make_edges_df(spark, edges):
    return make_df(
        spark,
        schema(source=BIGINT, target=BIGINT),
        ({"source": a, "target": b} for a, b in edges),
    )


def pagerank_reference(edges, damping=0.85):
    """Solve for PageRank directly from the dense transition matrix."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        transitions[node_index[source], node_index[target]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, ranks))


def cluster_stories_reference(event_url_pairs):
    rows = []
    for members in connected_components_reference(event_url_pairs):
        event_ids = [member for member in members if isinstance(member, int)]
        story = {
            "story_id": min(event_ids),
            "story_events": len(event_ids),
            "story_urls": len(members) - len(event_ids),
        }
        rows += [{"event_id": event_id, **story} for event_id in event_ids]
    return rows


def test_lookup_preserves_rows_when_splitting_skewed_keys(
    spark, scratch, nothing_is_small
):
    skewed_df = spark.range(300).selectExpr(
        "if(id < 100, 7, nullif(id % 50, 0)) AS key", "id % 2 AS copy"
    )
    lookup_table = scratch.keep(skewed_df.filter("key < 40").groupBy("key").count())
    assert_same_rows(
        joins.look_up(skewed_df, lookup_table, ["key"], "count"),
        skewed_df.join(lookup_table.rows, "key"),
    )


@pytest.mark.parametrize(
    "edges_per_task", [10_000, 60], ids=["at once", "by contraction"]
)
def test_connected_components_on_chain_star_and_random_edges(
    spark, scratch, edges_per_task
):
    rng = random.Random(edges_per_task)
    chain = rng.sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 1200) if leaf != 1000),
    ]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2150, 2300)) for _ in range(150)
    ]
    components_df = connected_components(
        make_edges_df(spark, [*edges, *edges[:9], (5000, 5000)]),
        scratch,
        edges_per_task,
    )
    expected = sorted(
        (node, min(members))
        for members in connected_components_reference(edges)
        for node in members
    )
    assert collect_sorted_tuples(components_df, "node", "component") == expected


def test_pagerank_matches_stationary_distribution(spark, scratch):
    rng = random.Random(3)
    edges = [
        (rng.randrange(30), rng.choice([0, rng.randrange(60)])) for _ in range(300)
    ]
    edges += [(1, 100), (100, 101), (101, 100)]
    ranks_df = pagerank(make_edges_df(spark, edges), scratch)
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    assert collect_sorted_tuples(ranks_df, *ranks_df.columns) == [
        (node, out_degree[node], in_degree[node], pytest.approx(rank, rel=1e-8))
        for node, rank in pagerank_reference(edges).items()
    ]


def test_pagerank_raises_if_not_converged(spark, scratch, monkeypatch):
    monkeypatch.setattr("tremorline.operators.pagerank.MAX_PASSES", 1)
    assert pagerank(make_edges_df(spark, []), scratch).isEmpty()
    with pytest.raises(NotConvergedError):
        pagerank(make_edges_df(spark, [(1, 2), (2, 3)]), scratch)


def test_actor_edges_use_first_conflict_record_and_require_distinct_actors(
    spark, scratch
):
    records = [
        make_feed_record(
            1,
            actor1_name="UNION",
            actor2_name="POLICE",
            action_geo_lat=None,
            date_added=None,
        ),
        make_feed_record(1, line_no=9, actor1_name="COURT", actor2_name="POLICE"),
        make_feed_record(2, actor1_name="UNION"),
        make_feed_record(2, line_no=9, actor1_name="UNION", actor2_name="COURT"),
        make_feed_record(3, actor1_name="COURT", actor2_name="COURT"),
        make_feed_record(
            4, actor1_name="COURT", actor2_name="POLICE", event_root_code="03"
        ),
        make_feed_record(5, actor1_name="police", actor2_name="POLICE"),
    ]
    ranks = dict(
        collect_sorted_tuples(
            compute_actor_centrality(make_feed_records_df(spark, records), scratch),
            "actor_name",
            "centrality",
        )
    )
    assert ranks == pytest.approx(
        pagerank_reference([("UNION", "POLICE"), ("police", "POLICE")])
    )


def test_actor_centrality_matches_reference_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    conflicts_sql = "(SELECT * FROM typed WHERE root_code BETWEEN 10 AND 20 AND event_id IS NOT NULL)"
    edges = run_reference_sql(
        data_dir,
        f"""WITH {definitions.build_typed_cte()}, {definitions.build_dedup_cte(conflicts_sql)}
        SELECT actor1_name, actor2_name FROM firsts WHERE actor1_name <> actor2_name""",
    )
    actual = dict(
        collect_sorted_tuples(
            news.actor_centrality(spark, data_dir), "actor_name", "centrality"
        )
    )
    assert actual == pytest.approx(
        pagerank_reference([tuple(edge.values()) for edge in edges]), rel=1e-9
    )


def test_stories_cluster_transitively_and_ignore_urls_without_host(
    spark, scratch, nothing_is_small
):
    chain = [
        (n + step, f"https://news.example/{n}") for n in range(40) for step in (0, 1)
    ]
    pairs = [
        *chain,
        *chain[:5],
        *((n, "https://news.example/live") for n in range(100, 160)),
    ]
    pairs += [(200, "https://news.example/LIVE"), (201, "https://news.example/live ")]
    invalid_pairs = [
        (n, url) for n in (0, 100, 300) for url in (None, "Radio Digest", "https:///a")
    ]
    mentions_df = make_event_log_df(
        spark, (make_event(n, source_url=url) for n, url in pairs + invalid_pairs)
    )
    assert_same_rows(
        cluster_stories(mentions_df, scratch), cluster_stories_reference(pairs)
    )


def test_story_clusters_match_reference_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.01")
    pairs = run_reference_sql(
        data_dir,
        f"""SELECT event_id, source_url FROM (FROM event_log UNION ALL BY NAME FROM pending_events)
        WHERE {definitions.OUTLET} IS NOT NULL""",
    )
    assert_same_rows(
        news.story_clusters(spark, data_dir),
        cluster_stories_reference(tuple(pair.values()) for pair in pairs),
    )


def test_incident_clustering_recovers_known_clusters_and_separates_near_matches(
    spark, scratch
):
    rng = random.Random(8)
    records = []
    true_clusters = {}

    def add_report(incident, lon, lat, **overrides):
        location = {"action_geo_long": str(lon), "action_geo_lat": str(lat)}
        defaults = {
            "actor1_name": "DOCK UNION",
            "actor2_name": "POLICE",
            "sql_date": "20240128",
        }
        true_clusters.setdefault(incident, []).append(len(records))
        records.append(
            make_feed_record(len(records), **(defaults | location | overrides))
        )

    for cluster_id in range(30):
        lon, lat = rng.uniform(-170, 170), rng.uniform(-80, 80)
        for _ in range(rng.randint(1, 6)):
            spelling = rng.choice(["DOCK UNION", "Dock-Union ", "dock  union"])
            date_added = rng.choice(["20240128230000", "20240130010000"])
            jittered_point = lon + rng.uniform(0, 0.09), lat + rng.uniform(0, 0.09)
            add_report(
                cluster_id, *jittered_point, actor1_name=spelling, date_added=date_added
            )
        add_report((cluster_id, "elsewhere"), lon + 0.5, lat)
        add_report((cluster_id, "next day"), lon, lat, sql_date="20240129")
        add_report((cluster_id, "other action"), lon, lat, event_root_code="18")
        add_report(
            (cluster_id, "reversed"),
            lon,
            lat,
            actor1_name="POLICE",
            actor2_name="DOCK UNION",
        )
    for i in range(2):
        add_report(("nameless", i), 5, 5, actor1_name=None, actor2_name=None)
        add_report(("unplaced", i), 0, 0)
        add_report(("off the globe", i), 1e300, 5)

    clustered_rows = collect_rows(
        cluster_incidents(make_feed_records_df(spark, records + records[:10]), scratch)
    )
    expected = {
        event_id: (min(ids), len(ids))
        for ids in true_clusters.values()
        for event_id in ids
    }
    assert {
        row["event_id"]: (row["incident_id"], row["incident_events"])
        for row in clustered_rows
    } == expected
    assert sum(row["incident_weight"] for row in clustered_rows) == pytest.approx(
        len(true_clusters)
    )


def test_incident_clustering_precision_and_recall_on_noisy_reports(spark, scratch):
    # The reports are synthetic. No matching rule corrects their typos, wrong dates or outlier coordinates.
    rng = random.Random(5)
    records = []
    true_labels = []
    districts = ("NORTH", "PORT", "HILL", "OLD TOWN")
    organizations = ("UNION", "POLICE", "COURT")
    actor_names = [
        f"{district} {organization}"
        for district in districts
        for organization in organizations
    ]

    def perturb_name(name):
        spellings = [
            name,
            None,
            name.title(),
            f" the {name}.",
            name.replace("O", "", 1),
        ]
        return rng.choices(spellings, weights=[73, 15, 5, 5, 2])[0]

    def add_report(incident, actors, day, lon, lat):
        stddev = rng.choices([0.03, 0.3], weights=[97, 3])[0]
        actor1, actor2 = map(
            perturb_name, actors[:: rng.choices([1, -1], weights=[9, 1])[0]]
        )
        location = rng.gauss(lon, stddev), rng.gauss(lat, stddev), "4"
        lon, lat, geo_type = rng.choices(
            [location, (lon // 10 * 10 + 5, 1, "1")], weights=[95, 5]
        )[0]
        fields = {
            "actor1_name": actor1,
            "actor2_name": actor2,
            "sql_date": str(20240110 + day + (rng.random() < 0.02)),
            "event_root_code": rng.choices(["14", "17"], weights=[9, 1])[0],
            "action_geo_type": geo_type,
            "action_geo_country_code": str(lon // 10),
        }
        true_labels.append(incident)
        records.append(
            make_feed_record(
                len(records),
                action_geo_long=str(lon),
                action_geo_lat=str(lat),
                **fields,
            )
        )

    towns = [(rng.uniform(-170, 170), rng.uniform(-80, 80)) for _ in range(60)]
    for incident in range(300):
        attributes = rng.sample(actor_names, 2), rng.randrange(8), *rng.choice(towns)
        for _ in range(rng.randint(1, 20)):
            add_report(incident, *attributes)

    clustered_df = cluster_incidents(
        make_feed_records_df(spark, records), scratch, same_action=False
    )
    predicted_labels = [
        incident
        for _, incident in collect_sorted_tuples(
            clustered_df, "event_id", "incident_id"
        )
    ]
    cluster_sizes = map(
        Counter, (zip(predicted_labels, true_labels), predicted_labels, true_labels)
    )
    correct_pairs, predicted_pairs, true_pairs = (
        sum(size * (size - 1) for size in sizes.values()) for sizes in cluster_sizes
    )
    assert (
        correct_pairs / predicted_pairs > 0.95 and correct_pairs / true_pairs > 0.8
    ), f"precision {correct_pairs / predicted_pairs:.3f}, recall {correct_pairs / true_pairs:.3f}"


def test_single_actor_report_is_assigned_to_largest_matching_incident(spark, scratch):
    actor_pairs = [
        ("UNION", "POLICE"),
        ("UNION", "COURT"),
        ("UNION", "COURT"),
        ("UNION", None),
        (None, "UNION"),
    ]
    records = (
        make_feed_record(n, actor1_name=actor1, actor2_name=actor2)
        for n, (actor1, actor2) in enumerate(actor_pairs)
    )
    clustered_df = cluster_incidents(make_feed_records_df(spark, records), scratch)
    assert [
        incident
        for _, incident in collect_sorted_tuples(
            clustered_df, "event_id", "incident_id"
        )
    ] == [0, 1, 1, 1, 4]


@pytest.mark.parametrize(
    ("query", "table"),
    [(news.incident_linking, "feed_rows"), (news.reported_incidents, "report_rows")],
)
def test_each_sample_event_belongs_to_exactly_one_incident(
    spark, samples, query, table
):
    data_dir = str(samples / "sf0.001")
    events = run_reference_sql(
        data_dir,
        f"WITH {definitions.build_cleaned_cte(table)} SELECT DISTINCT event_id FROM cleaned",
    )
    clustered_rows = collect_rows(query(spark, data_dir))
    assert sorted(row["event_id"] for row in clustered_rows) == sorted(
        row["event_id"] for row in events
    )
    incident_sizes = {
        row["incident_id"]: row["incident_events"] for row in clustered_rows
    }
    assert incident_sizes == Counter(row["incident_id"] for row in clustered_rows)


def test_hotspots_connect_diagonally_but_not_across_antimeridian(spark, scratch):
    dense_points = [
        (-0.25, 0.25),
        (0.25, -0.25),
        (0.75, -0.25),
        (1.75, -0.25),
        (179.9, 0),
        (-179.9, 0),
    ]
    points = [*dense_points, *dense_points, (1.25, -0.25), (181, 0)]
    records = (
        make_feed_record(n, action_geo_long=str(x), action_geo_lat=str(y))
        for n, (x, y) in enumerate(points)
    )
    hotspots_df = find_hotspots(
        assign_events_to_grid(make_feed_records_df(spark, records)), scratch
    )
    assert collect_sorted_tuples(
        hotspots_df, "cell_x", "cluster_x", "cluster_y", "cluster_events"
    ) == [
        (-360, -360, 0, 2),
        (-1, -1, 0, 6),
        (0, -1, 0, 6),
        (1, -1, 0, 6),
        (3, 3, -1, 2),
        (359, 359, 0, 2),
    ]


def test_non_escalated_country_does_not_connect_escalated_neighbours(spark, scratch):
    country_codes = ["CC", "AA", "DD", "BB", "EE"]
    boundaries_df = make_boundaries_df(
        spark,
        *(
            (code, make_geometry([make_box(n, 0, n + 1, 1)]))
            for n, code in enumerate(country_codes)
        ),
    )
    escalated_tones = [-1.0, -3.0, -2.0, -9.0]
    log_df = make_daily_tone_log_df(
        spark,
        BB=[-1.0, -3.0, -2.0, -2.0],
        **dict.fromkeys(["AA", "CC", "DD", "EE", "ZZ"], escalated_tones),
    )
    assert collect_sorted_tuples(
        find_escalated_regions(log_df, boundaries_df, scratch),
        "country_code",
        "region_code",
        "region_size",
    ) == [
        ("AA", "AA", 3),
        ("CC", "AA", 3),
        ("DD", "AA", 3),
        ("EE", "EE", 1),
        ("ZZ", "ZZ", 1),
    ]
