import numpy as np
import pyarrow as pa

from marginlens.llm.components import ConnectedComponents
from marginlens.llm.tiles import map_tiles
from tests.helpers import collect_rows
from tests.llm.corpus import column
from tests.llm.graphs import reference_component_ids


def test_incremental_merge_handles_chain_star_and_self_loops(spark):
    # Disable partition coalescing so no single task can resolve the whole graph locally.
    spark = spark.newSession()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    nodes = np.random.default_rng(0).permutation(150).tolist()
    chain = [*zip(nodes[:60], nodes[1:61])]
    star = [(nodes[70], node) for node in nodes[70:140]]
    edges = chain + star + star
    components = ConnectedComponents()
    for batch in (edges[::2], edges[1::2], []):
        endpoints = [
            pa.array([edge[side] for edge in batch], pa.int64()) for side in (0, 1)
        ]
        components = components.merged(
            spark.createDataFrame(pa.table(endpoints, ["a", "b"]))
        )
    labelled_df = components.label(spark.range(150), "id", "component")
    assert column(labelled_df, "component", "id") == reference_component_ids(
        range(150), edges
    )


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    skewed_df = spark.range(900).selectExpr(
        "id", "IF(id < 600, 0, id % 30 + 1) AS team"
    )

    def get_tile_sizes(left, right):
        return [[len(left)], [len(right)]]

    flagged_df = skewed_df.selectExpr(
        "*", "id < 800 AS is_left", "id >= 100 AS is_right"
    )
    tiles = collect_rows(
        map_tiles(flagged_df, "team", "id", 100, get_tile_sizes, "l int, r int")
    )
    assert sum(tile["l"] * tile["r"] for tile in tiles) == 600 * 500 + 200 * 10
    assert max(max(tile.values()) for tile in tiles) < 150
