"""Hitting probabilities: how likely a random walk is to reach a target state before it ends.

The probabilities solve a sparse linear system. Chain states, which have at most one successor, are
first collapsed into their predecessors by path compression, in a logarithmic number of iterations.
Bidirectional chains are shortened by eliminating low-degree states. The remaining system is solved
by restarted GMRES, with vectors stored as columns and the matrix-vector product computed as a join
and an aggregation. If convergence is slow, as on a long list of pages where users skip forward and
back, states of higher degree are eliminated too.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.operators.joins import lookup
from monthwise.operators.presentation import union_tables
from monthwise.runtime.folders import Workspace, materialize

# Number of basis vectors GMRES keeps before restarting. This bounds row width, not accuracy.
_KRYLOV_BASIS_SIZE = 40

# Up to this many low-degree states are left to GMRES, which needs about one iteration for each.
_MIN_ELIMINATION_STATES = 16

# Maximum degree of an eliminated state in the first pass and in the fallback pass.
_NARROW, _WIDE = 2, 16

# Each GMRES cycle must reduce the residual by this factor, or the fallback elimination pass runs.
_MIN_RESIDUAL_REDUCTION = 100

# A probability of remaining on a chain that is negligible at double precision.
_NEGLIGIBLE_PROBABILITY = 1e-18


def _compress_paths(chains: DataFrame, workspace: Workspace) -> DataFrame:
    """Compress each chain up to the next branching state by pointer jumping.

    ``reach`` is the probability of hitting the target along the chain, and ``share`` is that of
    arriving at the branching state. Each iteration doubles the path length a row covers. On a
    cycle, ``share`` decays to zero.
    """
    chains = workspace.store(chains.withColumn("moved", F.lit(True)))
    while not chains.filter(
        F.col("moved") & (F.col("share") > _NEGLIGIBLE_PROBABILITY)
    ).isEmpty():
        previous = chains
        chains = workspace.store(_extend_through_paths(chains.drop("moved"), chains))
        workspace.release(previous)
    return chains.drop("moved")


def _extend_through_paths(steps: DataFrame, chains: DataFrame) -> DataFrame:
    """Extend each step through the chain it leads into, if any, and flag it as ``moved``."""
    successor = F.struct("reach", "share", "next_state").alias("ahead")
    successors = chains.select(F.col("state").alias("next_state"), successor)
    is_extended = F.col("ahead").isNotNull()
    share = F.col("share")
    updated_cols = {
        "reach": F.col("reach") + share * F.coalesce("ahead.reach", F.lit(0.0)),
        "share": share * F.coalesce("ahead.share", F.lit(1.0)),
        "next_state": F.when(is_extended, F.col("ahead.next_state")).otherwise(
            F.col("next_state")
        ),
        "moved": is_extended,
    }
    return (
        lookup(steps, successors, ["next_state"], "left")
        .withColumns(updated_cols)
        .drop("ahead")
    )


def _with_matvec_product(
    states: DataFrame, flows: DataFrame, vector: Column
) -> DataFrame:
    """Add ``product``: the transition matrix multiplied by ``vector``."""
    values = states.select(F.col("state").alias("next_state"), vector.alias("value"))
    sums = (
        lookup(flows, values, ["next_state"])
        .groupBy("state")
        .agg(F.sum(F.col("flow") * F.col("value")).alias("product"))
    )
    product = F.coalesce(F.col("product") / F.col("weight"), F.lit(0.0))
    return states.join(sums, "state", "left").withColumn("product", product)


def _combine_basis_vectors(coeffs: Sequence[float]) -> Column:
    """Return a linear combination of the first ``len(coeffs)`` basis vectors."""
    terms = F.transform(
        F.lit([float(c) for c in coeffs]), lambda c, i: c * F.col("basis")[i]
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)


def _dot_products(states: DataFrame) -> np.ndarray:
    """Return a matrix of weighted dot products.

    Rows are the basis vectors and ``product``; columns are the last basis vector and ``product``.
    """
    weighted = F.col("weight") * F.col("value")
    sums = (
        states.select("*", F.posexplode(F.array_append("basis", F.col("product"))))
        .withColumnRenamed("col", "value")
        .groupBy("pos")
        .agg(
            F.sum(weighted * F.element_at("basis", -1)),
            F.sum(weighted * F.col("product")),
        )
    )
    return np.array(sorted(sums.collect()))[:, 1:]


def _run_gmres_cycle(
    states: DataFrame,
    flows: DataFrame,
    norm: float,
    target_norm: float,
    workspace: Workspace,
) -> DataFrame:
    """Run one GMRES cycle to refine ``chance``, given its ``residual`` and the residual norm."""
    states = states.withColumn("basis", F.array(F.col("residual") / norm)).drop(
        "residual"
    )
    gram = np.eye(_KRYLOV_BASIS_SIZE)
    hessenberg = np.zeros((_KRYLOV_BASIS_SIZE + 1, _KRYLOV_BASIS_SIZE))
    stored = None
    for size in range(1, _KRYLOV_BASIS_SIZE + 1):
        previous = stored
        stored = workspace.store(
            _with_matvec_product(states, flows, F.element_at("basis", -1))
        )
        workspace.release(previous)
        dots = _dot_products(stored)
        # Project with the computed Gram matrix to keep rounding errors from accumulating.
        gram[size - 1, :size] = gram[:size, size - 1] = dots[:size, 0]
        coeffs = np.linalg.lstsq(gram[:size, :size], dots[:size, 1])[0]
        ortho_norm = np.sqrt(max(dots[size, 1] - coeffs @ dots[:size, 1], 0))
        hessenberg[: size + 1, size - 1] = [*coeffs, ortho_norm]

        system = np.eye(size + 1, size) - hessenberg[: size + 1, :size]
        rhs = norm * np.eye(size + 1)[0]
        update = np.linalg.lstsq(system, rhs)[0]
        if (
            np.linalg.norm(system @ update - rhs) <= target_norm
            or ortho_norm**2 <= 1e-12 * dots[size, 1]
        ):
            break
        next_vector = (F.col("product") - _combine_basis_vectors(coeffs)) / float(
            ortho_norm
        )
        states = stored.withColumn("basis", F.array_append("basis", next_vector)).drop(
            "product"
        )
    return stored.withColumn(
        "chance", F.col("chance") + _combine_basis_vectors(update)
    ).drop("basis", "product")


def _solve_gmres(
    branch_states: DataFrame,
    flows: DataFrame,
    tolerance: float,
    min_reduction: float,
    workspace: Workspace,
) -> DataFrame | None:
    """Solve weight * chance = reach + sum(flow * next chance) for each state's ``chance``.

    A state's inflow never exceeds its visit count. With states weighted by visits, the system is
    therefore positive definite, and every cycle reduces the residual until rounding error
    dominates. States that cannot reach the target are zero in every vector and stay exactly zero.

    Return None if a cycle reduces the residual by less than a factor of ``min_reduction``.
    """
    weight = F.col("weight")
    states = branch_states.withColumn("chance", F.lit(0.0))
    best_norm = np.inf
    residual = F.col("reach") / weight + F.col("product") - F.col("chance")

    def with_residual(df: DataFrame) -> DataFrame:
        result = _with_matvec_product(df, flows, F.col("chance")).withColumn(
            "residual", residual
        )
        return workspace.store(result.drop("product"))

    states = with_residual(states)
    while True:
        totals = states.agg(
            F.sum(weight * F.col("residual") ** 2), F.sum(weight)
        ).first()
        norm, scale = (float(np.sqrt(total or 0)) for total in totals)
        if norm <= tolerance * scale or norm >= best_norm:
            return states.select("state", "chance")
        if norm * min_reduction > best_norm:
            return None
        with Workspace() as cycle_workspace:
            refined = _run_gmres_cycle(
                states, flows, norm, tolerance * scale / 2, cycle_workspace
            )
            previous, states, best_norm = states, with_residual(refined), norm
        workspace.release(previous)


def _eliminate_self_loops(
    branch_states: DataFrame, steps: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the updated states and the flows without self-loops.

    Each state's ``reach`` increases by that of its steps, and its ``weight`` decreases by its
    self-loop flow.
    """
    is_self_loop = F.col("next_state") == F.col("state")
    deltas = steps.select(
        "state", F.when(is_self_loop, -F.col("flow")).alias("weight"), "reach"
    )
    sums = [F.sum(name).alias(name) for name in ("weight", "reach")]
    flows = steps.filter(~is_self_loop).select("state", "next_state", "flow")
    return branch_states.unionByName(deltas).groupBy("state").agg(*sums), flows


def _select_low_degree_states(
    branch_states: DataFrame, flows: DataFrame, width: int, seed: int
) -> DataFrame:
    """Return the states of degree at most ``width``, flagging an independent set as ``chosen``."""
    edges = flows.select("state", "next_state").union(
        flows.select("next_state", "state")
    )
    state_hash, neighbour_hash = (
        F.xxhash64(F.lit(seed), name) for name in edges.columns
    )
    return (
        edges.distinct()
        .groupBy("state")
        .agg(
            F.count("*").alias("neighbours"),
            (state_hash < F.min(neighbour_hash)).alias("chosen"),
        )
        .filter(F.col("neighbours") <= width)
        .join(branch_states, "state")
    )


def _reroute_flows(flows: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Redirect the flows into each eliminated state along that state's ``out_edges``."""
    next_hops = out_edges.withColumnsRenamed(
        {"next_state": "beyond", "state": "next_state"}
    )
    destination = F.when(F.col("gain").isNull(), F.col("next_state")).otherwise(
        F.col("beyond")
    )
    return (
        lookup(
            flows.join(out_edges, "state", "left_anti"),
            next_hops,
            ["next_state"],
            "left",
        )
        .groupBy("state", destination.alias("next_state"))
        .agg(
            F.sum(F.col("flow") * F.col("gain")).alias("reach"),
            F.sum(F.col("flow") * F.coalesce("share", F.lit(1.0))).alias("flow"),
        )
    )


def _eliminate_low_degree_states(
    branch_states: DataFrame, flows: DataFrame, width: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame, list[DataFrame]]:
    """Eliminate low-degree states in rounds.

    Return the remaining states, their flows, and the equations eliminated in each round. An
    eliminated state's probability is a constant ``gain`` plus a weighted sum of its neighbours'
    probabilities. Substituting it is exact, and adds flows only between those few neighbours.
    """
    eliminated: list[DataFrame] = []
    while True:
        candidates = workspace.store(
            _select_low_degree_states(branch_states, flows, width, len(eliminated))
        )
        if candidates.count() <= _MIN_ELIMINATION_STATES:
            return branch_states, flows, eliminated
        pivots = candidates.filter("chosen").withColumn(
            "gain", F.col("reach") / F.col("weight")
        )
        share = (F.col("flow") / F.col("weight")).alias("share")
        zero_gain = F.lit(0.0).alias("gain")
        out_edges = flows.join(pivots, "state").select(
            "state", "next_state", share, zero_gain
        )
        eliminated.append(
            workspace.store(union_tables([out_edges, pivots.select("state", "gain")]))
        )
        steps = workspace.store(_reroute_flows(flows, eliminated[-1]))
        branch_states, flows = _eliminate_self_loops(
            branch_states.join(pivots, "state", "left_anti"), steps
        )
        branch_states = workspace.store(branch_states)


def _solve_with_elimination(
    branch_states: DataFrame, flows: DataFrame, tolerance: float, workspace: Workspace
) -> DataFrame:
    """Eliminate low-degree states, run :func:`_solve_gmres` on the rest, then back-substitute."""
    branch_states, flows, eliminated = _eliminate_low_degree_states(
        branch_states, flows, _NARROW, workspace
    )
    solved = _solve_gmres(
        branch_states, flows, tolerance, _MIN_RESIDUAL_REDUCTION, workspace
    )
    if solved is None:
        branch_states, flows, extra_rounds = _eliminate_low_degree_states(
            branch_states, flows, _WIDE, workspace
        )
        solved = _solve_gmres(branch_states, flows, tolerance, 1, workspace)
        eliminated = eliminated + extra_rounds

    probability = F.sum(
        F.col("gain") + F.coalesce(F.col("share") * F.col("chance"), F.lit(0.0))
    )
    for out_edges in reversed(eliminated):
        terms = lookup(
            out_edges, solved.toDF("next_state", "chance"), ["next_state"], "left"
        )
        previous = solved
        solved = workspace.store(solved.union(terms.groupBy("state").agg(probability)))
        workspace.release(previous)
    return solved


def reach_probabilities(
    transitions: DataFrame, target: str, tolerance: float = 1e-14
) -> DataFrame:
    """Return each ``state`` with its ``visits`` and ``reach``, the probability of hitting ``target``.

    ``transitions`` has one row per ``state`` and ``next_state``, with the observed count in
    ``moves``. ``next_state`` is null where a walk ended. ``tolerance`` is the allowed root mean
    square residual, weighted by visits.
    """
    state = F.col("state")
    count = F.col("moves").cast("double")
    hits_target = (state == target) | F.col("next_state").eqNullSafe(target)
    is_self_loop = ~hits_target & F.col("next_state").eqNullSafe(state)
    is_outgoing = ~hits_target & (F.col("next_state") != state)
    with Workspace() as workspace:
        transitions = workspace.store(transitions)
        # Self-loops only delay the walk, so they are excluded from a state's weight.
        states = workspace.store(
            transitions.groupBy("state").agg(
                F.sum("moves").alias("visits"),
                F.greatest(F.sum(F.when(~is_self_loop, count)), F.lit(1.0)).alias(
                    "weight"
                ),
                F.sum(F.when(hits_target, count).otherwise(0)).alias("reach"),
                F.sum(F.when(is_outgoing, count).otherwise(0)).alias("share"),
                F.count_if(is_outgoing).alias("ways"),
                F.min(F.when(is_outgoing, F.col("next_state"))).alias("next_state"),
            )
        )
        normalized_cols = [
            (F.col(name) / F.col("weight")).alias(name) for name in ("reach", "share")
        ]
        chains = states.filter(F.col("ways") <= 1).select(
            "state", "next_state", *normalized_cols
        )
        chains = _compress_paths(chains, workspace)

        branch_states = states.filter(F.col("ways") > 1).select(
            "state", "weight", "reach"
        )
        steps = transitions.filter(is_outgoing).join(
            branch_states, "state", "left_semi"
        )
        steps = steps.select(
            "state", "next_state", F.lit(0.0).alias("reach"), count.alias("share")
        )
        steps = workspace.store(_extend_through_paths(steps, chains)).withColumnRenamed(
            "share", "flow"
        )
        branch_states, flows = _eliminate_self_loops(branch_states, steps)
        solved = _solve_with_elimination(
            workspace.store(branch_states), flows, tolerance, workspace
        )

        downstream_reach = F.col("share") * F.coalesce("chance", F.lit(0.0))
        probabilities = (
            lookup(chains, solved.toDF("next_state", "chance"), ["next_state"], "left")
            .select("state", (F.col("reach") + downstream_reach).alias("chance"))
            .unionByName(solved)
        )
        reach = F.least(F.greatest("chance", F.lit(0.0)), F.lit(1.0)).alias("reach")
        return materialize(
            states.join(probabilities, "state").select("state", "visits", reach)
        )
