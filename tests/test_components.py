"""Connected components over link tables built by the test."""

import random

from wlmlens.functions.components import connected_components


def components(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_is_one_component(spark):
    """The two smallest names sit at the ends of the chain."""
    order = [0, *range(2, 150), 1]
    assert components(spark, list(zip(order, order[1:]))) == dict.fromkeys(range(150), 0)


def test_random_links_match_a_search(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(7, 7), (None, 3)]
    near = {}
    for a, b in pairs:
        if a is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(near):
        todo = [] if start in want else [start]
        while todo:
            x = todo.pop()
            if x not in want:
                want[x] = start
                todo += near[x]
    assert components(spark, pairs) == want


def test_no_links(spark):
    assert components(spark, []) == {}
