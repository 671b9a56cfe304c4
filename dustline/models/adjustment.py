"""Station means adjusted for each station's missing hours.

Each hourly value is modelled as a station level plus a region-hour fixed effect. Eliminating the
levels from the least-squares problem leaves one sparse system of hour effects per region, which is
solved by preconditioned conjugate gradients. Unlike alternating demeaning, this converges quickly
even when stations overlap by only a few hours. Vectors are stored as DataFrames with one row per
region and hour; each iteration is one pass over the hourly values of the unconverged regions.
"""

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from dustline.operators.readings import hourly_values
from dustline.operators.selection import STATION_KEY
from dustline.session import cached
from dustline.sources.layout import unsorted_writes
from dustline.sources.workspace import Workspace, materialize

_CELL_KEY = ["sidoname", "hour"]
_STATE_COLUMNS = [
    *_CELL_KEY,
    "weight",
    "negligible",
    "effect",
    "residual",
    "direction",
    "linked_set",
]


def _over_station(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy(*STATION_KEY))


def _over_region(aggregate: str) -> Column:
    """Evaluate ``aggregate`` over a per-region window, which has at most 8,784 rows per year."""
    return F.expr(aggregate).over(Window.partitionBy("sidoname"))


def _initial_state(hourly_df: DataFrame, tolerance: float) -> DataFrame:
    region_hours = (
        hourly_df.withColumn("deviation", F.col("pm25") - _over_station(F.avg("pm25")))
        .groupBy(*_CELL_KEY)
        .agg(
            F.count("*").alias("weight"),
            F.sum("deviation").alias("residual"),
            F.avg(F.abs("pm25")).alias("size"),
        )
    )
    initial_columns = {
        "negligible": _over_region("max(size)") * tolerance,
        "effect": F.lit(0.0),
        "direction": F.expr("residual / weight"),
        "linked_set": F.col("hour"),
    }
    return region_hours.withColumns(initial_columns).select(*_STATE_COLUMNS)


def _conjugate_gradient_step(hourly_df: DataFrame, state: DataFrame) -> DataFrame:
    """Run one conjugate-gradient iteration for every unconverged region.

    The same pass runs one hop of label propagation, so that each connected component of stations
    (``linked_set``) is eventually labelled with its earliest hour.
    """
    matvec_df = (
        hourly_df.join(state.select(*_CELL_KEY, "direction", "linked_set"), _CELL_KEY)
        .select(
            *_CELL_KEY,
            (F.col("direction") - _over_station(F.avg("direction"))).alias("response"),
            _over_station(F.min("linked_set")).alias("reached"),
        )
        .groupBy(*_CELL_KEY)
        .agg(F.sum("response").alias("response"), F.min("reached").alias("reached"))
    )
    unconverged = _over_region("bool_or(abs(residual / weight) > negligible)")
    residual_norm_sq = _over_region("sum(residual * residual / weight)")
    curvature = _over_region("sum(direction * response)")
    return (
        state.join(matvec_df, _CELL_KEY)
        .withColumns(
            {"energy": residual_norm_sq, "curvature": curvature, "active": unconverged}
        )
        .withColumn(
            "active", F.expr("active AND curvature > 0 AND curvature < double('inf')")
        )
        .withColumn("step", F.expr("if(active, energy / curvature, 0)"))
        .withColumns(
            {
                "effect": F.expr("effect + step * direction"),
                "residual": F.expr("residual - step * response"),
            }
        )
        .withColumns(
            {"new_energy": residual_norm_sq, "active": F.col("active") & unconverged}
        )
        .withColumns(
            {
                "direction": F.expr(
                    "if(active, residual / weight + new_energy / energy * direction, 0)"
                ),
                "unsettled": F.expr("active OR reached < linked_set"),
                "linked_set": F.col("reached"),
            }
        )
        .select(*_STATE_COLUMNS, _over_region("bool_or(unsettled)").alias("unsettled"))
    )


def _solve_hour_effects(
    hourly_df: DataFrame, tolerance: float, max_steps: int, workspace: Workspace
) -> DataFrame:
    """Iterate to convergence and return the final solver state of every region.

    Each iteration writes converged and unconverged regions to separate partitions. Only the
    unconverged regions continue, and their previous state is deleted once the next is written.
    """
    spark = hourly_df.sparkSession
    state = workspace.store(_initial_state(hourly_df, tolerance))
    if state.isEmpty():
        return state
    for step in range(max_steps):
        observation = Observation()
        unconverged_count = F.count_if(F.col("unsettled")).alias("cells")
        next_state = _conjugate_gradient_step(hourly_df, state).observe(
            observation, unconverged_count
        )
        state_path = workspace.path("states", f"step={step}")
        with unsorted_writes(workspace.spark):
            next_state.write.partitionBy("unsettled").parquet(state_path)
        workspace.discard("states", f"step={step - 1}", "unsettled=true")
        reader = spark.read.schema(state.schema)
        if not observation.get["cells"]:
            return reader.parquet(workspace.path("states"))
        state = reader.parquet(
            workspace.path("states", f"step={step}", "unsettled=true")
        )
    raise RuntimeError(f"station levels did not converge in {max_steps} steps")


def _compute_station_levels(hourly_df: DataFrame, state: DataFrame) -> DataFrame:
    component_window = Window.partitionBy("sidoname", "linked_set")
    mean_effect = F.sum(F.expr("effect * weight")).over(component_window) / F.sum(
        "weight"
    ).over(component_window)
    effects = state.select(*_CELL_KEY, (F.col("effect") - mean_effect).alias("effect"))
    return (
        hourly_df.join(effects, _CELL_KEY)
        .groupBy(*STATION_KEY)
        .agg(
            F.count("*").alias("hours"),
            F.avg("pm25").alias("avg_pm25"),
            F.avg(F.expr("pm25 - effect")).alias("adjusted_pm25"),
        )
        .drop("station_hash")
    )


def station_adjusted_means(
    measurements: DataFrame,
    min_hours: int = 24,
    tolerance: float = 1e-12,
    max_steps: int = 1000,
) -> DataFrame:
    """Return each station's raw mean PM2.5 and its mean adjusted for hour effects.

    Effects have zero mean within each set of stations connected by shared hours. ``tolerance`` is
    relative to the magnitude of a region's values. Raises ``RuntimeError`` if the solver does not
    converge within ``max_steps``.
    """
    with_counts = hourly_values(measurements, "pm25").withColumn(
        "hours", _over_station(F.count("*"))
    )
    eligible = with_counts.filter(F.col("hours") >= min_hours).drop("hours")
    with Workspace(measurements.sparkSession, "adjustment") as workspace, cached(
        eligible
    ) as hourly_df:
        return materialize(
            _compute_station_levels(
                hourly_df,
                _solve_hour_effects(hourly_df, tolerance, max_steps, workspace),
            )
        )
