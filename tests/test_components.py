import random

from convive.operators.components import connected_components


def reached(links):
    """Components by repeated passes over all links."""
    least = {x: x for link in links for x in link}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def check(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == reached([x for x in links if None not in x])


def test_random_graphs(spark):
    r = random.Random(1)
    for n in (40, 90, 140):
        check(spark, [(r.randrange(200), r.randrange(200)) for _ in range(n)])


def test_long_path_hub_and_odd_links(spark):
    path = [(i, i + 1) for i in range(60)]
    random.Random(2).shuffle(path)
    hub = [(500, i) for i in range(400, 600)]
    check(spark, path + hub + hub[:9] + [(700, 700), (None, 3), (800, None)])


def test_no_links(spark):
    check(spark, [])
