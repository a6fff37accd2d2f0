"""Tests for point lookups, ordered listings and the physical plans of read queries."""

import pytest

from contactloom.operators import ordering
from contactloom.plans import reads, views
from contactloom.queries.catalog import QUERIES
from tests.folders import make_contact


@pytest.fixture
def directory(stored):
    return stored(
        states=[(1, "OR", "Oregon"), (2, "MA", "MA")],
        cities=[(1, "salem", 1), (2, "Salem", 2), (3, "Zig", 1)],
        companies=[(1, "Acme")],
        contacts=[
            make_contact(n, company_id=1 if n == 3 else None) for n in range(75, 0, -3)
        ],
        addresses=[(3, 2, "1 Elm Rd", "01970")],
        phones=[(3, "principal", "1"), (3, "alterno", "2")],
    ).directory


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_ignore_case_only_in_email_domain(directory):
    rows = reads.get_contact(directory, " c3@EXAMPLE.com").collect()
    assert rows == [(3, "Ada", "Oak", "c3@example.com", "Acme", None)]
    assert reads.get_contact(directory, "C3@example.com").isEmpty()
    assert reads.get_contact(directory, "malformed").isEmpty()


def test_get_address_distinguishes_missing_address_from_unknown_contact(directory):
    def collect_address(contact_id):
        return reads.get_address(directory, f"c{contact_id}@example.com").collect()

    assert collect_address(3) == [("1 Elm Rd", "01970", "Salem", "MA")]
    assert collect_address(6) == [(None, None, None, None)]
    assert collect_address(7) == []


def test_phones_are_sorted_by_kind(directory):
    phones = reads.list_phones(directory, "c3@example.com").collect()
    assert phones == [("alterno", "2"), ("principal", "1")]


@pytest.mark.parametrize("stretch", [4, 10_000])
def test_contacts_are_paginated_in_id_order(directory, monkeypatch, stretch):
    monkeypatch.setattr(reads, "_TOP_K", stretch)
    monkeypatch.setattr(ordering, "_NUMBERS_PER_TASK", stretch)

    def get_page_ids(*args):
        return [
            row.contact_id for row in reads.list_contacts(directory, *args).collect()
        ]

    assert get_page_ids() == list(range(3, 61, 3))
    assert get_page_ids(9, 22) == [69, 72, 75]
    assert get_page_ids(0, 5) == get_page_ids(5, 25) == []
    with pytest.raises(ValueError):
        get_page_ids(-1)


def test_cities_are_ranked_in_code_point_order(directory):
    def get_city_names(state=None):
        return [
            row.name
            for row in reads.list_cities(directory, state).orderBy("place").collect()
        ]

    assert get_city_names() == ["Salem", "Zig", "salem"]
    assert get_city_names("or") == ["Zig", "salem"]
    assert get_city_names("QQ") == []
    with pytest.raises(ValueError, match="two letters"):
        get_city_names("Ore")


def test_flat_view_is_queryable_from_sql(spark, directory):
    views.register_flat_view(directory)
    result_df = spark.sql("SELECT contact_id FROM contacts_flat WHERE state = 'MA'")
    assert result_df.collect() == [(3,)]


def test_point_lookup_filter_is_pushed_down(directory, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    for lookup in (reads.get_contact, reads.get_address, reads.list_phones):
        assert "EqualTo(email,c3@example.com)" in get_physical_plan(
            lookup(directory, "c3@EXAMPLE.com")
        )


def test_skewed_emails_are_partially_aggregated_before_shuffle(spark, data_root):
    def get_query_plan(name):
        return get_physical_plan(QUERIES[name](spark, str(data_root / "sf0.001")))

    survivors_plan = get_query_plan("pick_survivors")
    assert "Window" not in survivors_plan
    assert survivors_plan.count("Exchange") == survivors_plan.count("partial_min") == 2
    assert "5, Partial" in get_query_plan("top_duplicates")
    assert "ReadSchema: struct<batch_no:bigint,email:string>" in get_query_plan(
        "top_duplicates"
    )
