"""Groups of members that share values: chains, hubs, NULLs, and random links against a plain search."""

import random

from ledgerline.operators.linking import components, linked_groups


def _groups(members, holds):
    group = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for value in {v for _, v in holds if v is not None}:
            own = [m for m, v in holds if v == value and m in group]
            low = min((group[m] for m in own), default=None)
            for m in own:
                changed |= group[m] != low
                group[m] = low
    return sorted((m, g, sum(x == g for x in group.values())) for m, g in group.items())


def test_groups_match_a_plain_search(spark):
    rng = random.Random(5)
    members = list(range(1, 121))
    holds = [(rng.choice([*members, 999, None]), rng.choice([None, *map(str, range(150))])) for _ in range(160)]
    holds += [(m, "hub") for m in range(100, 121)] + holds[:9]
    found = linked_groups(spark.createDataFrame([(m,) for m in [*members, 1, None]], "c long"), spark.createDataFrame(holds, "c long, value string"), "c")
    assert sorted(map(tuple, found.collect())) == _groups(members, holds)


def test_a_chain_of_ascending_ids_takes_few_rounds(spark):
    rounds = []

    def keep(df, purpose):
        rounds.append(purpose)
        return df.sparkSession.createDataFrame(df.collect(), df.schema)

    found = components(spark.createDataFrame([(k, k + 1) for k in range(200)], "a long, b long"), keep).collect()
    assert len(found) == 201 and len({r.root for r in found}) == 1
    assert rounds.count("links") < 25


def test_members_without_links_stand_alone(spark):
    found = linked_groups(spark.createDataFrame([(1,), (2,)], "c long"), spark.createDataFrame([], "c long, value string"), "c")
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 2, 1)]
