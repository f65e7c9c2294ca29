"""Accounts that share addresses, on rows made up for the test."""

from __future__ import annotations

from deskpulse.operators.addresses import account_groups


def test_long_chains_and_blank_addresses(spark):
    """Accounts 100 to 139 form a chain; 1 and 2 share only blanks, 3 an address with an unknown account."""
    chain = [(100 + i + j, f"{'Team' if j else 'team'}{i}@x.example") for i in range(39) for j in (0, 1)]
    emails = chain + chain[:3] + [(1, " "), (2, " "), (1, ""), (2, ""), (2, None), (3, "a@x.example"), (999, "a@x.example"), (100, "a@x.example ")]
    users = spark.createDataFrame([(i,) for i in (1, 2, 3, *range(100, 140))], "user_id long")
    found = {r.user_id: (r.group_id, r.accounts) for r in account_groups(spark.createDataFrame(emails, "user_id long, email string"), users).collect()}
    assert found == {1: (1, 1), 2: (2, 1), 3: (3, 1)} | {i: (100, 40) for i in range(100, 140)}
