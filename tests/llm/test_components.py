"""Connected components against a plain union of sets."""

import random

from ledgerloom.llm.components import connected_components


def reached(links):
    lowest = {node: node for link in links for node in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_components_of_chains_stars_and_random_links(spark):
    random.seed(6)
    chain = [(n, n + 1) for n in range(100, 160)]
    star = [(n, 250) for n in range(200, 240)] + [(7, 250), (250, 7)]
    loose = [tuple(random.sample(range(300, 400), 2)) for _ in range(60)]
    links = chain + star + loose
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({row.id for row in found})
    assert {row.id: row.component for row in found} == reached(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
