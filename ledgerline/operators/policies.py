"""Row filters and column masks that depend on the caller.

A principal is a ``(user, role)`` pair passed in by the serving layer. The
policies are plain ``filter`` / ``select`` expressions with the principal as
literals, so Catalyst folds the role test away and pushes the remaining row
predicate into the scan. They shape governed outputs; they are not access
control over the underlying files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import mask_card_number
from ledgerline.operators.skew import semi_join

# Role that sees every customer row.
ALL_STATES_ROLE = "DW_ANALYST"


@dataclass(frozen=True)
class Principal:
    user: str
    role: str


def rls_customer_state(dim: DataFrame, principal: Principal, state_col: str = "state_code") -> DataFrame:
    """Rows visible to ``principal``: every row for DW_ANALYST, else rows whose state equals the user."""
    if principal.role == ALL_STATES_ROLE:
        return dim
    return dim.where(F.col(state_col) == F.lit(principal.user))


def mask_card_numbers(df: DataFrame, principal: Principal, col: str = "card_number",
                      alias: str | None = None) -> DataFrame:
    """Serve ``col`` through the card-number mask for the principal's role."""
    return df.withColumn(alias or col, mask_card_number(col, principal.role))


def rls_region_manager(facts: DataFrame, current_customers: DataFrame, state_regions: DataFrame,
                       principal: Principal) -> DataFrame:
    """Facts of customers whose current region (via exact state code) equals the user's name.

    The visible customer ids are reduced to distinct values and semi-joined
    onto the facts (broadcast after a size check), so the facts are never
    shuffled and a customer holding many facts never sits in one task.
    """
    regions = state_regions.where(F.col("region") == F.lit(principal.user)).select("state_code")
    visible = semi_join(current_customers, regions, "state_code").select("customer_id")
    return semi_join(facts, visible, "customer_id")
