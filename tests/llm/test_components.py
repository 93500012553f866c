"""Connected components of small link tables."""

from sessionlake.llm.components import connected_components


def test_chains_stars_and_cycles(spark):
    chain = [(i, i + 1) for i in range(100, 180)]
    star = [(7, i) for i in range(20, 40)]
    cycle = [(3, 2), (2, 1), (1, 3), (3, 3), (2, 1)]
    got = connected_components(spark.createDataFrame(chain + star + cycle + [(50, 50)], "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 181)} | {i: 7 for i in (7, *range(20, 40))} | {1: 1, 2: 1, 3: 1}
    assert dict(map(tuple, got)) == expected
    assert len(got) == len(expected)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
