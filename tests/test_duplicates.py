"""Tests for merging duplicate contacts and companies. All names and phone numbers are synthetic."""

from contactloom.matching import duplicates
from tests.folders import make_contact


def test_links_contacts_only_by_personal_phone_numbers(stored):
    def make_phone_rows(first_id, count, number):
        return [(n, "desk", number) for n in range(first_id, first_id + count)]

    personal_phones = [
        *make_phone_rows(100, 9, "555-0101"),
        (109, "fax", "(555) 0101"),
        (109, "home", "5550101"),
    ]
    phones = [
        *personal_phones,
        *make_phone_rows(200, 11, "555-0102"),
        *make_phone_rows(300, 2, "555-010"),
    ]
    contacts = [make_contact(n) for n in {row[0] for row in phones}]
    unnamed_contacts = [make_contact(n, first_name="") for n in (400, 401)]
    snapshot = stored(
        contacts=contacts + unnamed_contacts,
        phones=phones + make_phone_rows(400, 2, "555-0104"),
    )

    linked_df = duplicates.cluster_contacts(snapshot.directory).filter(
        "cluster_size > 1"
    )
    assert sorted(linked_df.collect()) == [(n, 100, 10) for n in range(100, 110)]
