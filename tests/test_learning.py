"""Tests for the machine learning models, evaluated on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from scholarflow.entities import AUTHORS, CONCEPTS, INSTITUTIONS, WORKS
from scholarflow.functions.identifiers import shorten
from scholarflow.learning import affiliations, authors, citations, subjects, venues
from scholarflow.operators import overlaps
from scholarflow.plans import models, sql
from scholarflow.sources.tables import RawTables
from tests.building import (
    records,
    collect_sorted_rows,
    get_stage_metrics,
    create_df,
    make_work,
)
from tests.comparing import connect_duckdb


@pytest.fixture
def fields(spark):
    return records(
        spark,
        CONCEPTS,
        [{"id": "C1", "level": 0}, {"id": "C2", "level": 0}, {"id": "C3", "level": 1}],
    )


def test_field_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = models.classify_work_field(spark, sample_dir).collect()
    majority_class = Counter(
        row.field_id for row in rows if row.split == "train"
    ).most_common(1)[0][0]
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = fmean(row.predicted_field == row.field_id for row in test_rows)
    assert accuracy >= fmean(row.field_id == majority_class for row in test_rows) + 0.25
    assert sorted(models.classify_work_field(spark, sample_dir).collect()) == sorted(
        rows
    )


def test_field_classifier_predicts_every_work_without_label_leakage(spark, fields):
    rows = [
        make_work("W1", tags=["C1"], display_name="a"),
        make_work("W5", tags=["C2"], display_name="b"),
        make_work("W2", tags=["C3"]),
    ]
    assert collect_sorted_rows(
        subjects.classify_fields(records(spark, WORKS, rows), fields)
    ) == [
        ("W1", "train", "C1", "C1"),
        ("W2", "unlabelled", None, "C1"),
        ("W5", "test", "C2", "C1"),
    ]
    untrained_df = subjects.classify_fields(records(spark, WORKS, rows[1:]), fields)
    assert collect_sorted_rows(untrained_df, "predicted_field") == [(None,), (None,)]


def test_topic_cluster_purity_beats_majority_class_baseline(spark, data_root):
    rows = models.cluster_work_topics(spark, f"{data_root}/sf0.1").collect()
    assert {row.topic for row in rows} <= set(range(12))
    labelled_rows = [row for row in rows if row.field_id]
    field_counts_by_topic = defaultdict(Counter)
    for row in labelled_rows:
        field_counts_by_topic[row.topic][row.field_id] += 1
    purity = sum(
        max(counts.values()) for counts in field_counts_by_topic.values()
    ) / len(labelled_rows)
    assert (
        purity
        >= max(Counter(row.field_id for row in labelled_rows).values())
        / len(labelled_rows)
        + 0.2
    )


def test_every_abstract_is_assigned_a_topic_even_without_tokens(spark):
    inverted_indexes = {
        "W1": {"±": [0]},
        "W2": {"a": [0]},
        "W3": {"a": [None]},
        "W4": None,
    }
    works_df = records(
        spark,
        WORKS,
        [
            make_work(work_id, abstract_inverted_index=index)
            for work_id, index in inverted_indexes.items()
        ],
    )
    assert collect_sorted_rows(subjects.cluster_topics(works_df).dropna(), "id") == [
        ("W1",),
        ("W2",),
    ]


def test_citation_model_beats_mean_baseline(spark, sample_dir):
    rows = models.predict_citations(spark, sample_dir).collect()
    assert all(0 <= row.predicted < math.inf for row in rows)
    train_mean = fmean(row.actual for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    rmse = math.sqrt(fmean((row.actual - row.predicted) ** 2 for row in test_rows))
    assert rmse <= 0.9 * math.sqrt(
        fmean((row.actual - train_mean) ** 2 for row in test_rows)
    )


def test_held_out_citation_counts_do_not_leak_into_predictions(spark):
    def get_predictions(held_out_count):
        counts = {"W1": 3, "W2": 9, "W3": -1, "W4": None, "W5": held_out_count}
        works_df = records(
            spark,
            WORKS,
            [
                make_work(work_id, ["A1"], cited_by_count=count)
                for work_id, count in counts.items()
            ],
        )
        return dict(
            collect_sorted_rows(
                citations.predict_citations(works_df), "id", "predicted"
            )
        )

    assert get_predictions(0) == pytest.approx(get_predictions(1_000_000))


def test_venue_recommender_beats_popularity_baseline(spark, sample_dir):
    publications = connect_duckdb(sample_dir).sql(f"""{sql.WORKS_CTE}
        SELECT id, author, {sql.valid_id("host_venue.id")} AS venue, work.publication_year < 2020
        FROM work LEFT JOIN wrote USING (id) WHERE venue IS NOT NULL AND work.publication_year IS NOT NULL
    """)
    train_venues = defaultdict(set)
    test_venues = defaultdict(set)
    works_by_venue = defaultdict(set)
    for work_id, author, venue, is_train in publications.fetchall():
        (train_venues if is_train else test_venues)[author].add(venue)
        works_by_venue[venue].update([work_id] * is_train)
    train_venues.pop(None, None)
    popular_venues = sorted(
        works_by_venue, key=lambda venue: (-len(works_by_venue[venue]), venue)
    )

    recommendations = defaultdict(set)
    for row in models.recommend_venues(spark, sample_dir).collect():
        recommendations[row.author_id].add(row.venue_id)
    assert all(
        len(recommendations[author] - seen) == 5
        for author, seen in train_venues.items()
    )
    hits = sum(
        bool(recommendations[author] & test_venues[author]) for author in train_venues
    )
    baseline = {
        author: [venue for venue in popular_venues if venue not in seen][:5]
        for author, seen in train_venues.items()
    }
    assert hits > sum(
        not test_venues[author].isdisjoint(baseline[author]) for author in train_venues
    )


def test_recommends_fewer_venues_only_when_candidates_are_exhausted(spark):
    publications = [
        ("A1", "V1", "C1"),
        ("A1", "V2", "C1"),
        ("A2", "V3", "C2"),
        (None, "V3", "C2"),
        (None, "V4", "C1"),
    ]
    work_rows = [
        make_work("W", [author], tags=[concept], host_venue={"id": venue})
        for author, venue, concept in publications
    ]
    assert collect_sorted_rows(
        venues.recommend_venues(records(spark, WORKS, work_rows))
    ) == [
        ("A1", 1, "V4"),
        ("A1", 2, "V3"),
        ("A2", 1, "V1"),
        ("A2", 2, "V2"),
        ("A2", 3, "V4"),
    ]


def test_merge_proposals_recover_held_out_merges(spark, data_root):
    tables = RawTables(spark, f"{data_root}/sf0.1")
    merges_df = tables["merged_ids"].filter("entity = 'authors'")
    is_held_out = xxhash64(shorten("id")) % 3 == 0
    train_merges_df = merges_df.filter(~is_held_out)
    proposals = authors.propose_merges(
        tables.all(AUTHORS), tables.unmerged(WORKS), train_merges_df
    ).collect()

    author_ids = {row.id for row in tables.all(AUTHORS).select("id").collect()}
    held_out_rows = (
        merges_df.filter(is_held_out)
        .select(shorten("id"), shorten("merge_into_id"))
        .collect()
    )
    held_out_pairs = {
        pair
        for pair in map(frozenset, held_out_rows)
        if pair <= author_ids and len(pair) == 2
    }
    proposed_pairs = {
        frozenset((row.author_id, row.merge_into_id)) for row in proposals
    }
    assert len(held_out_pairs & proposed_pairs) >= 0.6 * len(held_out_pairs)
    # Some proposals are real duplicates missing from the merge lists, so this underestimates precision.
    assert len(held_out_pairs & proposed_pairs) >= 0.3 * len(proposed_pairs)
    assert {
        row[0] for row in train_merges_df.select(shorten("id")).collect()
    }.isdisjoint(frozenset().union(*proposed_pairs))


def test_no_merges_are_proposed_without_training_examples(spark):
    names = {"A1": "Ana Li", "A2": "Li, Ana", "A3": None}
    authors_df = records(
        spark,
        AUTHORS,
        [{"id": author_id, "display_name": name} for author_id, name in names.items()],
    )
    merges_df = create_df(
        spark, "entity string, id string, merge_into_id string, merge_date date", []
    )
    assert authors.propose_merges(
        authors_df, records(spark, WORKS, []), merges_df
    ).isEmpty()


def test_unmerged_duplicates_are_paired_when_another_record_ranks_first_in_block(spark):
    rows = [
        {"id": f"A{n}", "display_name": "Ana Li", "orcid": "o/1", "works_count": 9 - n}
        for n in (1, 2, 3)
    ]
    merges_df = create_df(
        spark,
        "entity string, id string, merge_into_id string, merge_date date",
        [("authors", "A1", "A9")],
    )
    profiles_df = authors._build_profiles(records(spark, AUTHORS, rows), merges_df)
    pairs_df = authors._generate_candidate_pairs(
        profiles_df,
        authors._build_contacts(profiles_df, records(spark, WORKS, [])),
        neighbours=3,
    )
    assert collect_sorted_rows(pairs_df) == [("A2", "A1"), ("A3", "A1"), ("A3", "A2")]


def test_duplicates_are_found_regardless_of_sort_distance_within_name_block(spark):
    def make_author(author_id, name, orcid=None, works_count=1):
        attributes = {
            "orcid": orcid,
            "works_count": works_count,
            "last_known_institution": {"id": "I1"},
        }
        return {"id": author_id, "display_name": name, **attributes}

    def make_large_team_work(author_id, coauthor_id):
        return make_work(
            f"W{author_id}",
            [author_id, coauthor_id, *(f"{author_id}x{n}" for n in range(70))],
        )

    # Training data: known merges in which a shared coauthor in large teams indicates a duplicate.
    surnames = ["Arbo", "Belu", "Cado", "Demi", "Eski", "Faro"]
    author_rows = [
        make_author(f"{name}1", f"Mia {name}", f"o/{name}") for name in surnames
    ]
    author_rows += [make_author(f"{name}2", f"M. {name}") for name in surnames]
    work_rows = [
        make_large_team_work(f"{name}{n}", f"B{name}")
        for name in surnames
        for n in (1, 2)
    ]
    merge_rows = [("authors", f"{name}2", f"{name}1") for name in surnames]

    author_rows += [
        make_author(f"N{n}", f"J{letter}n Wang", f"o/5{n}", 9)
        for n, letter in enumerate("abcdefgh")
    ]
    author_rows += [
        make_author("A1", "Jing Wang", "o/8", 2),
        make_author("A2", "J. Wang"),
    ]
    author_rows += [
        make_author("A3", "Jun Wang", "o/9", 2),
        make_author("A4", "J. Wang"),
    ]
    work_rows += [
        make_large_team_work("A1", "B1"),
        make_large_team_work("A2", "B1"),
        make_large_team_work("A3", "B2"),
        make_work("W4", ["A4", "B2"]),
    ]

    merges_df = create_df(
        spark,
        "entity string, id string, merge_into_id string, merge_date date",
        merge_rows,
    )
    proposals_df = authors.propose_merges(
        records(spark, AUTHORS, author_rows),
        records(spark, WORKS, work_rows),
        merges_df,
    )
    assert collect_sorted_rows(proposals_df, "author_id", "merge_into_id") == [
        ("A2", "A1"),
        ("A4", "A3"),
    ]


def test_all_coauthors_are_included_regardless_of_team_size(spark):
    coauthor_ids = [f"B{n}" for n in range(200)]
    authors_by_work = {
        "W1": list("abcdefgh"),
        "W2": ["x", *coauthor_ids, "w"],
        "W3": ["y", "B100"],
        "W4": ["z", "a"],
    }
    works_df = records(
        spark,
        WORKS,
        [
            make_work(work_id, author_ids)
            for work_id, author_ids in authors_by_work.items()
        ],
    )
    contacts_df = authors._build_contacts(
        create_df(spark, "id string, last_institution string", []), works_df
    )
    assert collect_sorted_rows(
        contacts_df.filter("id = 'b' AND kind = 'coauthor'"), "contact"
    ) == [(author_id,) for author_id in "acdefgh"]
    pairs_df = create_df(
        spark, "one string, other string", [("y", "x"), ("x", "z"), ("w", "y")]
    )
    assert collect_sorted_rows(
        authors._shared_large_team_coauthors(pairs_df, works_df)
    ) == [("w", "y", "B100"), ("y", "x", "B100")]


def test_shared_coauthor_join_avoids_row_explosion_for_prolific_author(spark):
    hub_works = [make_work(f"W{n}", ["hub", f"B{n}"]) for n in range(400)]
    large_team_works = [
        make_work(f"T{n}", [f"N{n}", f"B{n * 20}", *(f"N{n}x{m}" for m in range(63))])
        for n in range(30)
    ]
    works_df = records(spark, WORKS, hub_works + large_team_works)
    pairs_df = create_df(
        spark, "one string, other string", [(f"N{n}", "hub") for n in range(30)]
    )
    actual = []
    stages = get_stage_metrics(
        spark,
        lambda: actual.extend(
            collect_sorted_rows(
                authors._shared_large_team_coauthors(pairs_df, works_df)
            )
        ),
    )
    assert sorted(actual) == sorted((f"N{n}", "hub", f"B{n * 20}") for n in range(20))
    assert max(stage.shuffleWriteRecords() for stage in stages) < 30 * 400 / 4


def test_keeps_only_contacts_shared_within_a_name_or_orcid_block(spark):
    profile_rows = [
        ("A1", "a li", None),
        ("A2", "a li", "o1"),
        ("A3", "b wu", "o2"),
        ("A4", None, "o2"),
    ]
    expected = [
        ("A1", "coauthor", "X"),
        ("A2", "coauthor", "X"),
        ("A3", "work", "Y"),
        ("A4", "work", "Y"),
    ]
    contacts_df = create_df(
        spark,
        "id string, kind string, contact string",
        [*expected, ("A1", "work", "Y"), ("A2", "work", "Z")],
    )
    profiles_df = create_df(
        spark, "id string, short_name string, orcid string", profile_rows
    )
    assert (
        collect_sorted_rows(
            authors._filter_informative_contacts(contacts_df, profiles_df)
        )
        == expected
    )


def test_large_team_threshold_does_not_change_results(spark, monkeypatch):
    author_rows, work_rows, merge_rows = [], [], []
    for surname_index, surname in enumerate(
        ["Arbo", "Belu", "Cado", "Demi", "Eski", "Faro", "Gilo", "Hano"]
    ):
        shared_coauthors = [
            f"B{surname}{n}" for n in range(1 + 2 * (surname_index % 2))
        ]
        for record_index in range(4):
            author_id = f"{surname}{record_index}"
            author_rows.append({"id": author_id, "display_name": f"Mia {surname}"})
            author_ids = [
                author_id,
                *(shared_coauthors if record_index < 2 else []),
                *(f"{author_id}x{n}" for n in range(10)),
            ]
            work_rows.append(make_work(f"W{author_id}", author_ids[: 5 + record_index]))
        merge_rows += [("authors", f"{surname}1", f"{surname}0")] * (surname_index < 6)
    merges_df = create_df(
        spark,
        "entity string, id string, merge_into_id string, merge_date date",
        merge_rows,
    )

    def get_proposals(threshold: int) -> list[tuple]:
        monkeypatch.setattr(overlaps, "LARGE_SET", threshold)
        proposals_df = authors.propose_merges(
            records(spark, AUTHORS, author_rows),
            records(spark, WORKS, work_rows),
            merges_df,
        )
        return collect_sorted_rows(
            proposals_df.withColumn("probability", F.round("probability", 9))
        )

    baseline = get_proposals(threshold=64)
    assert [(row[0], row[3]) for row in baseline] == [
        ("Gilo1", "same_given_name,shared_coauthor"),
        ("Hano1", "same_given_name,shared_coauthor,several_shared_coauthors"),
    ]
    assert get_proposals(threshold=5) == get_proposals(threshold=1) == baseline


def test_affiliation_linking_is_accurate_on_held_out_data(spark, data_root):
    test_rows = (
        models.link_affiliations(spark, f"{data_root}/sf0.1")
        .filter("split = 'test'")
        .collect()
    )
    assert fmean(row.predicted_id == row.stated_id for row in test_rows) >= 0.9


def test_affiliations_are_linked_by_training_example_or_name_without_label_leakage(
    spark,
):
    def make_authorships(*entries):
        return [
            entry
            and {
                "raw_affiliation_string": entry[0],
                "institutions": [{"id": inst_id} for inst_id in entry[1:]],
            }
            for entry in entries
        ]

    names = {"I1": "Arbo University", "I2": "Zelmá University", "I3": None}
    institutions_df = records(
        spark,
        INSTITUTIONS,
        [{"id": inst_id, "display_name": name} for inst_id, name in names.items()],
    )
    authorships_by_work = {
        "W1": make_authorships(
            None, ("AU, main campus", "I9", "c/I1", "I2"), ("", "I1")
        ),
        "W5": make_authorships(
            ("main campus au", "I3"),
            ("Unheard of", "I3"),
            ("Physics, ZELMA university",),
        ),
    }
    works_df = records(
        spark,
        WORKS,
        [
            {"id": work_id, "authorships": authorships}
            for work_id, authorships in authorships_by_work.items()
        ],
    )
    assert collect_sorted_rows(
        affiliations.link_affiliations(works_df, institutions_df)
    ) == [
        ("W1", 2, "train", "I1", "I1"),
        ("W5", 1, "test", "I3", "I1"),
        ("W5", 2, "test", "I3", None),
        ("W5", 3, "unlabelled", None, "I2"),
    ]


def test_institution_name_match_counts_once_even_if_rarest_token_is_missing(spark):
    def make_affiliated_work(work_id, affiliation, *inst_ids):
        authorship = {
            "raw_affiliation_string": affiliation,
            "institutions": [{"id": inst_id} for inst_id in inst_ids],
        }
        return {"id": work_id, "authorships": [authorship, authorship]}

    name = "Zelma Royal Institute of Applied Marine and Polar Research"
    institutions_df = records(
        spark, INSTITUTIONS, [{"id": "I1", "display_name": name}, {"id": "I2"}]
    )
    rows = [
        make_affiliated_work("W1", name, "I2"),
        make_affiliated_work("W2", name.replace("Zelma", "Selma")),
        make_affiliated_work("W3", name.removeprefix("Zelma Royal")),
        make_affiliated_work("W4", name.removeprefix("Zelma Royal Institute")),
    ]
    linked_df = affiliations.link_affiliations(
        records(spark, WORKS, rows), institutions_df
    ).filter("author_pos = 1")
    assert collect_sorted_rows(linked_df, "work_id", "predicted_id") == [
        ("W1", "I2"),
        ("W2", "I1"),
        ("W3", "I1"),
        ("W4", None),
    ]
