import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from heliosweep.llm.components import SpanningForest, union_find
from heliosweep.llm.scratch import ScratchDir


def test_union_find_maps_paths_stars_and_cycles_to_smallest_node(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    star = [(999, leaf) for leaf in range(100, 400)]
    cycle = [(50, 51), (51, 52), (52, 50), (50, 51), (60, 60)]
    edges = spark.createDataFrame(
        [*zip(path, path[1:]), *star, *cycle], "a long, b long"
    )
    with ScratchDir(spark, "test") as scratch:
        roots = union_find(edges, scratch).frame
        actual, [scratch_file, *_] = dict(roots.collect()), roots.inputFiles()
    assert actual == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 400), 999], 100
    ) | {51: 50, 52: 50}
    assert not Path(urlparse(scratch_file).path).exists()


def test_spanning_forest_handles_edges_in_any_order():
    forest = SpanningForest(101)
    shuffled_nodes = np.random.default_rng(0).permutation(98)
    for batch in np.array_split(shuffled_nodes, 5):
        forest.add(batch + 2, batch)
    assert forest.roots().tolist() == [0, 1] * 50 + [100]
