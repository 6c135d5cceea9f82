"""Connected components of small graphs."""

import random

from tenantline.llm import graphs


def test_components_of_chains_and_stars(spark):
    order = list(range(120))
    random.Random(3).shuffle(order)
    chain = list(zip(order, order[1:]))
    star = [(500, n) for n in range(400, 440)]
    links = spark.createDataFrame(chain + star + [(7, 7), (900, 900), star[0]], "a long, b long")
    found = graphs.components(links)
    assert {tuple(r) for r in found.collect()} == {(n, 0) for n in order} | {(n, 400) for n in [500, *range(400, 440)]}
    # Estimated sizes must not multiply from round to round.
    estimate = found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert int(str(estimate)) < 1 << 20


def test_no_links_no_components(spark):
    assert graphs.components(spark.createDataFrame([], "a string, b string")).count() == 0
