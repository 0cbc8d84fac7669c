"""Tests for erasing data subjects from a persisted warehouse. Names and email addresses are synthetic test data."""

from hashlib import sha256

import pytest

from tests.support import (
    list_data_files,
    extracts,
    read_stored_strings,
    collect_sorted_tuples,
)
from vaultloom import Warehouse
from vaultloom.plans import erasure
from vaultloom.plans.ingest import ingest
from vaultloom.shop import CUSTOMER, CUSTOMERS, ORDERS, PRODUCTS, RETURNS

ERASED_EMAILS = ("old@madeup.example", "new@madeup.example")
ERASED_EMAIL_HASHES = {sha256(email.encode()).hexdigest() for email in ERASED_EMAILS}
ROWS = {
    CUSTOMERS: [
        (1, "leaver", "Testa Madeup", ERASED_EMAILS[0]),
        (2, "leaver", "Testa Madeup", ERASED_EMAILS[1]),
        (1, "stayer", "Testo Madeup", "stay@madeup.example"),
    ],
    PRODUCTS: [(1, "P1")],
    ORDERS: [
        (1, "handed over", "leaver", "P1"),
        (2, "handed over", "stayer", "P1"),
        (1, "own", "stayer", "P1"),
        (1, None, "leaver", "P1"),
        (1, None, "stayer", "P1"),
    ],
    RETURNS: [
        (2, "of erased order", "handed over", "P1", "stayer"),
        (2, "by leaver", "own", "P1", "leaver"),
        (2, "unrelated", "own", "P1", "stayer"),
    ],
}


@pytest.fixture
def deliveries(spark):
    return {source: extracts(spark, source, *rows) for source, rows in ROWS.items()}


@pytest.fixture
def subjects(spark):
    return spark.sql(
        "VALUES ('leaver'), ('leaver'), ('unknown'), (NULL) AS t(customer_id)"
    )


def test_nullify_rewrites_only_affected_folders_and_reports_stale_folders_from_earlier_runs(
    spark, new_warehouse, subjects
):
    first_run = new_warehouse(CUSTOMERS)
    rows = [(1, "leaver", "Testa Madeup"), (2, "stayer", "Testo Madeup")]
    ingest(first_run, {CUSTOMERS: extracts(spark, CUSTOMERS, *rows)})
    raw_table = first_run.table(CUSTOMERS)
    affected_folder, unaffected_folder = raw_table.contents.folders
    original_files = list_data_files(raw_table.path)

    later_run = Warehouse(spark, first_run.root, first_run.model)
    assert erasure.nullify_subjects(later_run, CUSTOMERS, subjects) == [
        f"{raw_table.path}/{affected_folder}"
    ]
    assert (
        unaffected_folder in raw_table.contents.folders
        and affected_folder not in raw_table.contents.folders
    )
    assert original_files < list_data_files(raw_table.path)

    version_after_erasure = raw_table.contents.number
    erasure.nullify_subjects(later_run, CUSTOMERS, subjects)
    assert raw_table.contents.number == version_after_erasure


def test_export_contains_full_rows_for_requested_subjects_only(
    deliveries, subjects, tmp_path
):
    records_by_source = {
        source: deliveries[source] for source in (CUSTOMERS, ORDERS, RETURNS)
    }
    exported_df = erasure.export_subjects(
        records_by_source, subjects, str(tmp_path / "export")
    )
    assert collect_sorted_tuples(exported_df, "customer_id") == [("leaver",)] * 5
    assert {"Testa Madeup", *ERASED_EMAILS} <= read_stored_strings(
        str(tmp_path / "export")
    )
