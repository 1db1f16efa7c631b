"""The three signal roles and how the catalogue names them."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

AMP, AMP_TOTAL, VALVE = "amp", "amp_total", "valve"
ROLES = (AMP, AMP_TOTAL, VALVE)

# Catalogue descriptions that mark a tag's role, compared exactly as stored:
# process current, hourly meter total, gas valve state.
ROLE_DESCRIPTIONS = {"전류": AMP, "전류시간당합계": AMP_TOTAL, "GAS_VALVE": VALVE}

# The only valve text that counts as open.
OPEN = "OPEN"

# Work type written on every inspection order: scheduled (regular) maintenance.
WORK_TYPE_REGULAR = "정기"


def role_of(description: Column) -> Column:
    """The role named by a tag description, or null when it names none."""
    expr = F.lit(None).cast("string")
    for text, role in ROLE_DESCRIPTIONS.items():
        expr = F.when(description == F.lit(text), F.lit(role)).otherwise(expr)
    return expr


def is_open(valve: Column) -> Column:
    """True exactly when the valve text is ``OPEN``; null and other texts are false."""
    return F.coalesce(valve == F.lit(OPEN), F.lit(False))


def sorted_roles(mask_by_role: dict[str, Column]) -> Column:
    """Alphabetically sorted array of the roles whose mask is true; empty, never null."""
    parts = [F.when(mask, F.lit(role)) for role, mask in sorted(mask_by_role.items())]
    return F.filter(F.array(*parts), lambda x: x.isNotNull())
