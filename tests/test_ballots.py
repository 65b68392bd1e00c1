import random
import re

import pytest

from gondola.learning import ballots, suspects
from gondola.operators.joins import BROADCAST_BYTES_SETTING
from gondola.session import materialize
from gondola.sources.lakehouse import CLASSIFIED
from tests.support import (
    make_dataframe,
    sort_rows,
    get_physical_plan,
    rows_of,
    settings,
)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_join_returns_each_vote_once_for_common_and_rare_terms(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(ballots, "_COMMON_TERMS", 5)
    monkeypatch.setattr(ballots, "_SAMPLED_MENTIONS", 100)
    rng = random.Random(1)
    docs = [(n, [0, 1, *rng.sample(range(2, 60), 4)]) for n in range(80)] + [
        (80, []),
        (81, None),
    ]
    votes = [
        (term, label, term + 1)
        for term in range(1, 50)
        for label in rng.sample(["a", "b", None], term % 4)
    ]
    inputs = make_dataframe(spark, docs, "id long, terms array<long>"), make_dataframe(
        spark, votes, "term long, label string, n long"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        actual = rows_of(ballots.join_term_votes(*inputs, "id"))
    assert actual == sort_rows(
        (n, *vote)
        for n, terms in docs
        for term, *vote in votes
        if term in (terms or [])
    )


def test_label_votes_are_aggregated_without_a_shuffle(spark, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(suspects, "materialize", materialize_spy)
    rows = [
        {"item": f"Suco de Uva {n}", "produto_base": "Suco" if n else "Sabão"}
        for n in range(30)
    ]
    flagged = suspects.suspect_labels(make_dataframe(spark, rows, CLASSIFIED))
    assert rows_of(flagged.select("item", "label", "suggested")) == [
        ("Suco de Uva 0", "sabao", "suco")
    ]
    assert not re.search(r"Exchange hashpartitioning\([^)]*suggested", "".join(plans))
