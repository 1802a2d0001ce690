"""Phone line capacity planning with the Erlang B loss formula."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def lines_needed(offered_load: Column, max_blocking: float = 0.01) -> Column:
    """Return the minimum line count for ``offered_load`` erlangs with blocking probability at most ``max_blocking``.

    The recurrence B(n) = A B(n-1) / (n + A B(n-1)) takes one iteration per line, which is too slow for
    millions of lines. However, the result lies between A(1 - p) and A(1 - p) + 1/p (Berezner, Krzesinski
    and Taylor, 1998), and below that range each iteration shrinks any error in 1/B by the factor 1 - p.
    A fixed number of warm-up iterations therefore gives the same doubles as starting from B(0) = 1.
    """
    if not 0 < max_blocking < 1:
        raise ValueError("max_blocking must lie between 0 and 1")
    warmup_steps = math.ceil(
        math.log(max_blocking * 2.0**-60) / math.log1p(-max_blocking)
    )
    lower_bound = F.floor(offered_load * (1 - max_blocking))
    start = F.greatest(lower_bound - warmup_steps, F.lit(0))

    def add_line(state: Column, num_lines: Column) -> Column:
        overflow = offered_load * state["blocking"]
        next_state = F.struct(
            num_lines.alias("lines"),
            (overflow / (num_lines + overflow)).alias("blocking"),
        )
        return F.when(state["blocking"] <= max_blocking, state).otherwise(next_state)

    line_counts = F.sequence(start + 1, lower_bound + math.ceil(1 / max_blocking) + 2)
    initial_state = F.struct(start.alias("lines"), F.lit(1.0).alias("blocking"))
    return F.aggregate(line_counts, initial_state, add_line)["lines"].cast("int")
