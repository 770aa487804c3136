"""Where redirects lead, for all redirecting URLs at once.

Links are followed by pointer doubling: a table of where one redirect leads, joined with
itself, tells where two lead, then four, and so on. Twenty redirects take at most five joins,
fewer when all chains are shorter, and only redirecting URLs take part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def follow_all(edges: DataFrame, limit: int, same_site: bool = False) -> DataFrame:
    """The end of every redirecting URL's chain after at most ``limit`` redirects.

    ``edges`` has one row per redirecting URL ``at``: its target ``to`` (another URL), the
    target's registrable ``domain`` (null if it has none) and whether the fetch of ``at`` was an
    ``error``. Output: ``at``, ``to`` (the last URL reached), ``hops``, ``error`` (of any URL
    passed on the way, ``to`` left out), ``domain`` (of the first target) and ``refused``.

    With ``same_site`` a chain ends before the first redirect whose target isn't in the domain
    of the first target, and is then ``refused``; a first target without a domain is refused
    at once. Chains that run in a circle end where the limit finds them.
    """
    refused = F.col("domain").isNull() if same_site else F.lit(False)
    to = F.when(refused, F.col("at")).otherwise(F.col("to"))
    power = edges.select("at", to.alias("to"), F.when(refused, 0).otherwise(1).alias("hops"), "error", "domain", refused.alias("refused"))
    power, total = cut_lineage(power), None
    while True:
        if limit & 1:
            total = power if total is None else cut_lineage(_then(total, power, same_site).drop("moved"))
        limit >>= 1
        if not limit:
            return total
        longer = cut_lineage(_then(power, power, same_site))
        if longer.filter("moved").isEmpty():
            return power
        power = longer.drop("moved")


def _then(first: DataFrame, second: DataFrame, same_site: bool) -> DataFrame:
    """The chains of ``first`` continued by those of ``second``; ``moved`` if there was one."""
    going = ~F.col("a.refused") & (F.col("a.to") == F.col("b.at"))
    both = first.alias("a").join(second.alias("b"), going, "left")
    moved = F.col("b.at").isNotNull()
    leaves = moved & ~F.col("a.domain").eqNullSafe(F.col("b.domain")) if same_site else F.lit(False)
    on = moved & ~leaves

    def after(column: str, combined: Column) -> Column:
        return F.when(on, combined).otherwise(F.col(f"a.{column}")).alias(column)

    return both.select(
        "a.at", after("to", F.col("b.to")), after("hops", F.col("a.hops") + F.col("b.hops")), after("error", F.col("a.error") | F.col("b.error")),
        "a.domain", (leaves | after("refused", F.col("b.refused"))).alias("refused"), moved.alias("moved"),
    )
