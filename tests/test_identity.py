"""Tests for identity resolution against an in-memory breadth-first search. Accounts and emails are synthetic."""

import random

import pyarrow as pa
import pytest

from tests.support import collect_sorted_tuples
from vaultloom.operators import identity
from vaultloom.sources.scratch import IterationCheckpointer


def generate_email_usages() -> list[tuple[str | None, str | None]]:
    """Generate (account, email) edges: a long shuffled chain, two cycles, a supernode with branches, singletons and invalid rows."""
    rng = random.Random(0)
    chain = [f"chain{n}" for n in rng.sample(range(300), 300)]
    edges = [
        (account, f"link{n + offset}")
        for n, account in enumerate(chain)
        for offset in (0, 1)
    ]
    for cycle in ("ring", "loop"):
        edges += [
            (f"{cycle}{n}", f"{cycle}{(n + offset) % 9}")
            for n in range(9)
            for offset in (0, 1)
        ]
    edges += [(f"crowd{n}", rng.choice(["box", " BOX "])) for n in range(300)]
    edges += [
        (f"crowd{rng.randrange(340)}", f"tail{rng.randrange(60)}") for _ in range(120)
    ]
    return [
        *edges,
        ("alone", "own"),
        ("blank", " "),
        ("empty", ""),
        ("none", None),
        (None, "box"),
        (None, "link0"),
    ]


EMAIL_USAGES = generate_email_usages()
SUBJECTS = [
    "chain7",
    "chain8",
    "ring0",
    "ring4",
    "crowd5",
    "crowd300",
    "none",
    "stranger",
]


def compute_hop_distances(start: str) -> dict[str, int]:
    valid_edges = [
        (account, email.strip().lower())
        for account, email in EMAIL_USAGES
        if account and email and email.strip()
    ]
    hops, frontier = {start: 0}, {start}
    while frontier:
        emails = {email for account, email in valid_edges if account in frontier}
        frontier = {
            account for account, email in valid_edges if email in emails
        } - hops.keys()
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


@pytest.fixture
def accounts(spark):
    return spark.createDataFrame(
        pa.table(dict(zip(("account", "email"), zip(*EMAIL_USAGES))))
    )


@pytest.fixture
def passes(monkeypatch):
    """Spy on IterationCheckpointer.add and return a list that records one entry per iteration."""
    calls = []
    original_add = IterationCheckpointer.add
    monkeypatch.setattr(
        IterationCheckpointer,
        "add",
        lambda *args: calls.append(1) or original_add(*args),
    )
    return calls


def test_same_as_groups_converge_to_connected_components_in_few_iterations(
    accounts, passes
):
    expected = {}
    for account in sorted({account for account, _ in EMAIL_USAGES if account}):
        if account not in expected:
            component = compute_hop_distances(account)
            expected |= {
                member: (member, account, len(component)) for member in component
            }
    assert collect_sorted_tuples(
        identity.build_same_as_groups(accounts, "account", "email")
    ) == sorted(expected.values())
    assert len(passes) < 15


def test_distances_find_nearest_subject_in_few_iterations_and_break_ties_by_lowest_id(
    spark, accounts, passes
):
    known_subjects = [
        subject
        for subject in SUBJECTS
        if subject in {account for account, _ in EMAIL_USAGES}
    ]
    candidates = sorted(
        (hops, subject, account)
        for subject in known_subjects
        for account, hops in compute_hop_distances(subject).items()
    )
    expected = {
        account: (account, subject, hops)
        for hops, subject, account in reversed(candidates)
    }
    subjects_df = spark.createDataFrame(pa.table({"account": SUBJECTS}))
    assert collect_sorted_tuples(
        identity.distances(accounts, "account", "email", subjects_df)
    ) == sorted(expected.values())
    assert len(passes) < 25


def test_distances_converge_in_few_iterations_on_long_chain_with_leaf_accounts(
    spark, passes
):
    edges = [
        (f"chain{n}", f"link{n + offset}") for n in range(200) for offset in (0, 1)
    ]
    edges += [(f"side{n}", f"link{n + 1}") for n in range(200)]
    accounts_df = spark.createDataFrame(
        pa.table(dict(zip(("account", "email"), zip(*edges))))
    )
    distances_df = identity.distances(
        accounts_df, "account", "email", spark.sql("SELECT 'chain0' AS account")
    )
    expected = {
        f"{prefix}{n}": n + (prefix == "side")
        for prefix in ("chain", "side")
        for n in range(200)
    }
    assert dict(collect_sorted_tuples(distances_df, "account", "hops")) == expected
    assert len(passes) <= 20
