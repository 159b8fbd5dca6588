"""Build SCD Type 2 validity periods from a series of observations."""

from pyspark.sql import DataFrame

from tillhouse.functions.expressions import named_exprs
from tillhouse.operators.ranking import partition_by_range
from tillhouse.session import materialize


def build_validity_periods(
    observations: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Return `version`, previous value, `valid_from` and `valid_to` for each run of equal values.

    `observations` must have no nulls and be unique on `key_col` and `time_col`. To avoid sorting a
    hot key in one task, changes are detected per range partition (`piece`), and only one row per
    partition is sorted across the whole key.
    """
    partitioned = partition_by_range(
        observations.select(named_exprs(id=key_col, since=time_col, seen=value_col)),
        ["id", "since"],
    )
    change_points = materialize(_find_change_points(partitioned), "changes")
    period_exprs = {
        key_col: "id",
        "version": "int(opening_version + step)",
        value_col: "seen",
        f"previous_{value_col}": "coalesce(before, carried_in)",
        "valid_from": "since",
        "valid_to": "coalesce(until, next_change)",
    }
    changes = change_points.join(
        _get_partition_boundaries(change_points), ["id", "piece"]
    ).filter("opens_run OR step > 0")
    return changes.select(named_exprs(**period_exprs))


def _find_change_points(partitioned: DataFrame) -> DataFrame:
    """Return each partition's first observation, as `step` 0, and every later value change."""
    window = "PARTITION BY id, piece ORDER BY since"
    unbounded_window = (
        f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    return (
        partitioned.select("*", *named_exprs(before=f"lag(seen) OVER ({window})"))
        .filter("before IS DISTINCT FROM seen")
        .select(
            "*",
            *named_exprs(
                step=f"row_number() OVER ({window}) - 1",
                until=f"lead(since) OVER ({window})",
                changes=f"count(*) OVER ({unbounded_window}) - 1",
                closing=f"last(seen) OVER ({unbounded_window})",
            ),
        )
    )


def _get_partition_boundaries(change_points: DataFrame) -> DataFrame:
    """Return the boundary state needed to merge runs and number versions across partitions."""
    window = "PARTITION BY id ORDER BY piece"
    lookahead_window = f"{window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        change_points.filter("step = 0")
        .select("*", *named_exprs(carried_in=f"lag(closing) OVER ({window})"))
        .select("*", *named_exprs(opens_run="carried_in IS DISTINCT FROM seen"))
        .select(
            "id",
            "piece",
            "carried_in",
            "opens_run",
            *named_exprs(
                opening_version=f"sum(int(opens_run) + changes) OVER ({window}) - changes",
                next_change=f"min(if(opens_run, since, until)) OVER ({lookahead_window})",
            ),
        )
    )
