"""What to keep in store and whom to serve first: stock classes, a sales cube and customer segments."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfreight.operators.numbering import total_before

# Shares of all sales below which a product's predecessors leave it in class A or B.
CLASS_A, CLASS_B = 0.8, 0.95
# Largest relative spread of weekly demand in classes X and Y.
STEADY, VARIABLE = 0.5, 1.0

CUBE_LEVELS = {"by_month": "order_month", "by_region": "region", "by_category": "category_name", "by_mode": "shipping_mode"}
# Combinations of an order or customer with the levels that one task splits, at most about so many:
# its memory grows with them times the 16 subsets.
CUBE_ROWS = 50_000

SEGMENTS = 4
# Customers from which the first centres are found, in this many attempts.
SEED_CUSTOMERS, ATTEMPTS = 20_000, 40
# Passes over all customers that move the centres to the middle of their segments.
PASSES = 12
MEASURES = ("recency_days", "orders", "total_sales")


def stock_classes(lines: DataFrame) -> DataFrame:
    """Each product's class by its part in the sales (A, B, C) and by how steady its weekly demand is (X, Y, Z).

    Lines are folded to one row per product and week first.
    """
    week = F.datediff(F.date_trunc("week", F.col("order_ts").cast("date")).cast("date"), F.lit("1970-01-05").cast("date")) / 7
    weekly = lines.groupBy("product_id", week.cast("int").alias("week")).agg(
        F.sum("sales").alias("sales"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    weeks = weekly.agg((F.max("week") - F.min("week") + 1).cast("decimal(20,0)")).scalar()
    square = F.col("units").cast("decimal(18,0)") * F.col("units").cast("decimal(18,0)")
    products = weekly.groupBy("product_id").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"), F.sum("units").alias("units"), F.sum(square).cast("decimal(38,0)").alias("squares"))
    ranked = total_before(products.withColumn("rank", -F.col("total_sales")), "total_sales", "above", ["rank", "product_id"])
    everything = products.agg(F.sum("total_sales")).scalar()
    # Whole numbers, so that steady demand has no spread at all.
    spread = F.sqrt((weeks * F.col("squares") - F.col("units").cast("decimal(18,0)") * F.col("units").cast("decimal(18,0)")).cast("double"))
    variation = F.when(F.col("units") != 0, spread / F.col("units"))
    return ranked.withColumn("variation", variation).select(
        "product_id", "total_sales",
        F.when(F.col("above") < CLASS_A * everything, "A").when(F.col("above") < CLASS_B * everything, "B").otherwise("C").alias("abc"),
        "units", (F.col("units") / weeks).cast("double").alias("weekly_units"), "variation",
        F.when(F.col("variation") <= STEADY, "X").when(F.col("variation") <= VARIABLE, "Y").otherwise("Z").alias("xyz"))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Lines, orders, customers, sales, profit and lateness for every combination of month, region, category and mode.

    Sums are cubed from totals of the finest combinations.  Distinct orders and
    customers can't be added up, so each is cubed by itself from its distinct
    combinations.  All those of one order or customer are in one task, which splits them
    by each subset of the levels and counts every combination once, so that only counts
    are shuffled.
    """
    levels = list(CUBE_LEVELS.values())
    flags = [(F.grouping(c) == 0).alias(flag) for flag, c in CUBE_LEVELS.items()]

    def measured(cube: DataFrame, **found: Column) -> DataFrame:
        parts = {"lines": "bigint", "orders": "bigint", "customers": "bigint", "total_sales": "double", "total_profit": "double", "late": "bigint"}
        return cube.select(*CUBE_LEVELS, *levels, *[found.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in parts.items()])

    sums = lines.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.count_if("is_late").alias("l"))
    cubed = measured(sums.cube(*levels).agg(*flags, *[F.sum(c).alias(c) for c in "nspl"]),
                     lines=F.col("n"), total_sales=F.col("s"), total_profit=F.col("p"), late=F.col("l"))
    parts = 1 + lines.count() // CUBE_ROWS
    for name, key in (("orders", "order_id"), ("customers", "customer_id")):
        places = lines.where(F.col(key).isNotNull()).select(*levels, key).distinct()
        subsets = F.explode(F.array(*[F.struct(*[F.lit(on).alias(flag) for flag, on in zip(CUBE_LEVELS, chosen)])
                                      for chosen in product((True, False), repeat=len(levels))]))
        split = places.repartition(parts, key).select(key, *levels, subsets.alias("by")).select(
            key, "by.*", *[F.when(F.col("by")[flag], F.col(c)).alias(c) for flag, c in CUBE_LEVELS.items()])
        once = split.distinct()
        cubed = cubed.unionByName(measured(once.groupBy(*CUBE_LEVELS, *levels).agg(F.count("*").alias("n")), **{name: F.col("n")}))
    totals = ("lines", "orders", "customers", "total_sales", "total_profit", "late")
    return cubed.groupBy(*CUBE_LEVELS, *levels).agg(*[F.sum(c).alias(c) for c in totals]).select(
        *CUBE_LEVELS, *levels, *totals[:-1], (F.col("late") / F.col("lines")).alias("late_rate"))


def _middles(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The best of many attempts to place ``k`` centres among ``points``."""
    draw, best = np.random.default_rng(0), (np.inf, points[:k])
    for _ in range(ATTEMPTS):
        centres = points[[draw.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            far = weights * ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.r_[centres, points[[draw.choice(len(points), p=far / far.sum())]]]
        for _ in range(30):
            distance = ((points[:, None] - centres) ** 2).sum(axis=2)
            own = distance.argmin(axis=1)
            sums = np.stack([np.bincount(own, weights * x, k) for x in points.T], axis=1)
            size = np.bincount(own, weights, k)
            moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        cost = float((weights * distance.min(axis=1)).sum())
        if cost < best[0]:
            best = cost, centres
    return best[1]


def customer_measures(lines: DataFrame) -> DataFrame:
    """Per customer: days since its latest order, as of the latest of all; its orders; and its sales."""
    customers = lines.groupBy("customer_id").agg(
        F.max(F.to_date("order_ts")).alias("latest"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total_sales"))
    return customers.select("customer_id", F.datediff(customers.agg(F.max("latest")).scalar(), "latest").alias("recency_days"), "orders", "total_sales")


def _places(scaling: dict) -> list[Column]:
    return [(F.log1p(F.greatest(F.col(c), F.lit(0))) - F.lit(scaling[c][0])) / F.lit(scaling[c][1]) for c in MEASURES]


def assign_segments(customers: DataFrame, model: dict) -> DataFrame:
    """``customers`` with the segment (from 1) whose centre is nearest."""
    places = _places(model["scaling"])
    distances = F.array(*[sum(((p - F.lit(float(x))) ** 2 for p, x in zip(places, centre)), F.lit(0.0)) for centre in model["centres"]])
    return customers.withColumn("segment", F.array_position(distances, F.array_min(distances)).cast("int"))


def fit_segments(customers: DataFrame, k: int = SEGMENTS) -> dict | None:
    """Scaling and centres of ``k`` groups of customers; None without customers.

    The first centres come from a bounded sample; passes over all customers then move
    them to the middle of their groups.
    """
    logs = {c: F.log1p(F.greatest(F.col(c), F.lit(0))) for c in MEASURES}
    found = customers.agg(F.count("*").alias("n"), *[f(x).alias(f"{name}_{c}") for c, x in logs.items() for name, f in (("mean", F.mean), ("spread", F.stddev_pop))]).first()
    if not found.n:
        return None
    scaling = {c: (found[f"mean_{c}"], found[f"spread_{c}"] if found[f"spread_{c}"] > 1e-12 else 1.0) for c in MEASURES}
    points = customers.groupBy(*[p.alias(c) for p, c in zip(_places(scaling), MEASURES)]).count()
    sample = points.orderBy(F.xxhash64(*MEASURES)).limit(SEED_CUSTOMERS).toPandas()
    weights = sample.pop("count").to_numpy(float)
    model = {"scaling": scaling, "centres": _middles(sample.to_numpy(float), weights, min(k, len(sample))).tolist()}
    for _ in range(PASSES):
        grouped = assign_segments(customers, model).select("segment", *[p.alias(c) for p, c in zip(_places(scaling), MEASURES)])
        means = {r.segment: [r[c] for c in MEASURES] for r in grouped.groupBy("segment").agg(*[F.mean(c).alias(c) for c in MEASURES]).collect()}
        centres = [means.get(s, old) for s, old in enumerate(model["centres"], 1)]
        moved = np.abs(np.array(centres) - np.array(model["centres"])).max()
        model["centres"] = centres
        if moved < 1e-6:
            break
    return model
