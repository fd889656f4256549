"""Internal rate of return (IRR) of dated cash flows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    exp,
    greatest,
    least,
    lit,
    log,
    raise_error,
    sequence,
    struct,
    transform,
    when,
)

MAX_STEPS = 64

# Convergence is quadratic: the remaining error is about the square of the last step, so it is negligible here.
CONVERGENCE_TOLERANCE = 1e-11


def daily_growth_factor(
    initial_outflow: Column, total_inflow: Column, cash_flows: Column
) -> Column:
    """Solve for the unique daily growth factor ``g`` such that ``sum(amount / g**day)`` equals the initial outflow.

    ``cash_flows`` is an array of ``(day, amount)``, both positive, and ``total_inflow`` is the exact sum of amounts.

    Applies Newton's method to the log of the present value as a function of ``ln g``, which is convex and
    nearly linear. The initial guess is the rate at which the dominant cash flow alone repays the outflow, so the
    estimate increases monotonically to the root, and no discounted cash flow can exceed the outflow or overflow,
    even for extreme loans. The query fails if it does not converge within ``MAX_STEPS`` iterations.
    """
    shares = transform(
        cash_flows,
        lambda flow: struct(
            flow["day"].cast("double").alias("day"),
            log(flow["amount"].cast("double") / initial_outflow.cast("double")).alias(
                "log_share"
            ),
        ),
    )
    # Wrap the shares in a single-element array so they are evaluated once rather than in every iteration.
    factor = exp(transform(array(shares), _solve_log_rate)[0])
    return (
        when(
            total_inflow > initial_outflow, greatest(factor, lit(math.nextafter(1, 2)))
        )
        .when(total_inflow < initial_outflow, least(factor, lit(math.nextafter(1, 0))))
        .otherwise(1.0)
    )


def _solve_log_rate(shares: Column) -> Column:
    def make_state(rate: Column, step: Column) -> Column:
        return struct(rate.alias("rate"), step.alias("step"))

    def make_sums(value: Column, weighted_days: Column) -> Column:
        return struct(value.alias("value"), weighted_days.alias("weighted_days"))

    def iterate(state: Column, _: Column) -> Column:
        def add_discounted_flow(acc: Column, flow: Column) -> Column:
            present_value = exp(flow["log_share"] - flow["day"] * state["rate"])
            return make_sums(
                acc["value"] + present_value,
                acc["weighted_days"] + present_value * flow["day"],
            )

        def apply_newton_step(sums: Column) -> Column:
            step = log(sums["value"]) * sums["value"] / sums["weighted_days"]
            return make_state(state["rate"] + step, step)

        next_state = aggregate(
            shares,
            make_sums(lit(0.0), lit(0.0)),
            add_discounted_flow,
            apply_newton_step,
        )
        return when(state["step"] > CONVERGENCE_TOLERANCE, next_state).otherwise(state)

    def get_converged_rate(final_state: Column) -> Column:
        error = raise_error(
            lit(f"a rate of return did not converge in {MAX_STEPS} steps")
        )
        return when(final_state["step"] > CONVERGENCE_TOLERANCE, error).otherwise(
            final_state["rate"]
        )

    initial_rate = array_max(
        transform(shares, lambda flow: flow["log_share"] / flow["day"])
    )
    return aggregate(
        sequence(lit(1), lit(MAX_STEPS)),
        make_state(initial_rate, lit(1.0)),
        iterate,
        get_converged_rate,
    )
