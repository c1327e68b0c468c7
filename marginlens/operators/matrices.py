"""The fundamental matrix of an absorbing Markov chain of any size, computed in blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, sequence, when

from marginlens.sources import scratch

BLOCK_SIZE = 1024
GOAL_STATE = 0

_BLOCK_SCHEMA = "i long, j long, cells binary"


def compute_expected_visits(
    transition_probs: DataFrame, num_states: int, max_block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return expected visits from each `state` to itself (`to_itself`) and `GOAL_STATE` (`to_goal`).

    `transition_probs` holds the `source, target, chance` entries of a transition matrix `Q`. States
    are indexed from 0, and absorption must be reachable from each. Block Gauss-Jordan elimination
    inverts `I - Q` in one step per `max_block_size` states, and a task holds at most four blocks at
    a time.
    """
    block_size = min(num_states, max_block_size)
    num_blocks = -(-num_states // block_size)

    # The helpers are nested so they are pickled by value; executors may not have this library.
    def serialize_block(i: int, j: int, block: np.ndarray) -> pa.Table:
        return pa.table({"i": [i], "j": [j], "cells": [block.tobytes()]})

    def deserialize_block(row: dict) -> np.ndarray:
        return np.frombuffer(row["cells"]).reshape(block_size, block_size)

    def build_block(key: tuple, entries: pa.Table) -> pa.Table:
        i, j = (scalar.as_py() for scalar in key)
        block, entries = np.eye(block_size) * (i == j), entries.drop_null()
        source, target, probability = (
            entries[n].to_numpy() for n in ("source", "target", "chance")
        )
        block[source % block_size, target % block_size] -= probability
        return serialize_block(i, j, block)

    def apply_elimination_step(key: tuple, rows: pa.Table) -> pa.Table:
        pivot, i, j = (scalar.as_py() for scalar in key)
        blocks = {
            (row["i"], row["j"]): deserialize_block(row) for row in rows.to_pylist()
        }
        pivot_row = np.eye(block_size) if j == pivot else blocks[pivot, j]
        scaled = np.linalg.solve(blocks[pivot, pivot], pivot_row)
        if i == pivot:
            return serialize_block(i, j, scaled)
        return serialize_block(
            i, j, blocks[i, j] * (j != pivot) - blocks[i, pivot] @ scaled
        )

    def extract_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            visits = {
                "state": row["i"] * block_size + np.arange(block_size),
                "to_itself": deserialize_block(row).diagonal() * (row["j"] == row["i"]),
                "to_goal": deserialize_block(row)[:, GOAL_STATE] * (row["j"] == 0),
            }
            yield pa.record_batch(visits)

    def explode_target_indices(axis: str, pivot: int) -> Column:
        all_indices = sequence(lit(0), lit(num_blocks - 1))
        return explode(when(col(axis) == pivot, all_indices).otherwise(array(axis)))

    grid = transition_probs.sparkSession.range(num_blocks**2).selectExpr(
        f"id DIV {num_blocks} i", f"id % {num_blocks} j"
    )
    entries = transition_probs.selectExpr(
        f"source DIV {block_size} i", f"target DIV {block_size} j", "*"
    )
    entries = entries.unionByName(grid, allowMissingColumns=True)
    matrix = entries.groupBy("i", "j").applyInArrow(build_block, _BLOCK_SCHEMA)
    for pivot in range(num_blocks):
        replicated = matrix.withColumn("to_i", explode_target_indices("i", pivot))
        replicated = replicated.withColumn(
            "to_j", explode_target_indices("j", pivot)
        ).withColumn("pivot", lit(pivot))
        per_block = replicated.groupBy("pivot", "to_i", "to_j")
        matrix = scratch.checkpoint(
            per_block.applyInArrow(apply_elimination_step, _BLOCK_SCHEMA)
        )
    return (
        matrix.filter("j IN (0, i)")
        .mapInArrow(extract_visits, "state long, to_itself double, to_goal double")
        .filter(col("state") < num_states)
        .groupBy("state")
        .agg(F.sum("to_itself").alias("to_itself"), F.sum("to_goal").alias("to_goal"))
    )
