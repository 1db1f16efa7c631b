"""Tag catalogue: which tag carries each equipment's current, meter total and valve state."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from upkeep.functions.roles import ROLES, role_of, sorted_roles


def role_tags(tags: DataFrame) -> DataFrame:
    """Catalogue rows whose description names a role, as ``(code, role, tag_id)``."""
    return (tags.select("code", "tag_id", role_of(F.col("description")).alias("role"))
            .where(F.col("role").isNotNull()))


def tag_role_resolution(tags: DataFrame) -> DataFrame:
    """One chosen tag per ``(code, role)``: the smallest tag id, with the count of candidates."""
    return (role_tags(tags).groupBy("code", "role")
            .agg(F.min("tag_id").alias("tag_id"), F.count(F.lit(1)).alias("n_tags")))


def roles_per_code(tags: DataFrame) -> DataFrame:
    """Per catalogued code, how many tags carry each role (0 when none)."""
    rt = role_tags(tags)
    counts = [F.sum(F.when(F.col("role") == r, 1).otherwise(0)).alias(f"n_{r}") for r in ROLES]
    codes = tags.select("code").distinct()
    per = rt.groupBy("code").agg(*counts)
    return (codes.join(per, "code", "left")
            .select("code", *[F.coalesce(F.col(f"n_{r}"), F.lit(0)).alias(f"n_{r}") for r in ROLES]))


def tag_catalog_issues(tags: DataFrame) -> DataFrame:
    """Codes with a missing role tag or a role carried by several tags."""
    per = roles_per_code(tags)
    missing = sorted_roles({r: F.col(f"n_{r}") == 0 for r in ROLES})
    dup = sorted_roles({r: F.col(f"n_{r}") >= 2 for r in ROLES})
    return (per.select("code", missing.alias("missing_roles"), dup.alias("duplicated_roles"))
            .where((F.size("missing_roles") > 0) | (F.size("duplicated_roles") > 0)))


def complete_codes(resolved: DataFrame) -> DataFrame:
    """Codes whose catalogue supplies all three roles."""
    return (resolved.groupBy("code").agg(F.countDistinct("role").alias("n"))
            .where(F.col("n") == len(ROLES)).select("code"))


def missing_roles_of(requests: DataFrame, resolved: DataFrame) -> DataFrame:
    """Attach ``missing_roles`` (sorted) to each request by exact code text.

    A null code or an uncatalogued code lacks all three roles.
    """
    have = (resolved.groupBy("code")
            .agg(*[F.max(F.col("role") == r).alias(f"has_{r}") for r in ROLES]))
    joined = requests.join(have, "code", "left")
    missing = sorted_roles({r: ~F.coalesce(F.col(f"has_{r}"), F.lit(False)) for r in ROLES})
    return joined.withColumn("missing_roles", missing).drop(*[f"has_{r}" for r in ROLES])
